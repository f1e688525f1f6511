"""Main text of web pages: blocks are labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from math import exp, log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of

#: Elements whose whole content is never text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|svg|iframe|select|button|object"
#: Elements inside a block; every other element ends the block before it.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks, and those among them that hold boilerplate or the article.
CONTAINERS = set("article aside body div dl figure footer form header li main menu nav ol section table ul".split())
BOILERPLATE, ARTICLE = {"nav", "aside", "footer", "form", "menu"}, {"article", "main"}
#: Words in the class, id or role of an element that tell of boilerplate or of the article.
BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|promoted|related|replies|search|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z])", re.I)
ARTICLE_NAMES = re.compile(r"(?<![a-z])(article|articlebody|content|entry|main|post|story)(?![a-z])", re.I)
HIDDEN_PART = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
#: Names that tell of a state of the page around an element, not of what is in it.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without|is)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled|fixed|sticky))(?!\S)", re.I)
REGION = re.compile(r"<(/?)(article|main|form)\b", re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>|<[!?/][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Costs of parting neighbouring blocks and blocks of one container.
NEXT_COST, SIBLING_COST = 0.3, 0.6


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    container: int
    score: float  # of the nearest telling containers; above 0 for an article's


def page_regions(html: str) -> tuple[int, set[int]]:
    """Where the largest article begins if it holds over a quarter of the page (else -1), and where forms begin that hold over half of it."""
    opened: dict[str, list[int]] = {"article": [], "main": [], "form": []}
    found = []
    for tag in REGION.finditer(html):
        starts = opened[tag[2].lower()]
        if not tag[1]:
            starts.append(tag.start())
        elif starts:
            found.append((tag[2].lower(), starts.pop(), tag.end()))
    found += [(name, start, len(html)) for name, starts in opened.items() for start in starts]
    largest = max(((end - start, -start) for name, start, end in found if name in ARTICLE and 4 * (end - start) > len(html)), default=(0, 1))
    return -largest[1], {start for name, start, end in found if name == "form" and 2 * (end - start) > len(html)}


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and white space reduced to single spaces."""
    html = HIDDEN_PART.sub(" ", html)
    blocks: list[Block] = []
    parts: list[str] = []
    containers = [("", 0, 0.0)]
    linked, in_link, made, last = 0, False, 0, 0
    article, wrappers = page_regions(html)

    def close() -> None:
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, linked, *containers[-1][1:]))
        parts, linked = [], 0

    for tag in TAG.finditer(html):
        if tag.start() > last:
            parts.append(html[last:tag.start()])
            linked += in_link * (tag.start() - last)
        last = tag.end()
        name = (tag[2] or "br").lower()
        if name in INLINE:
            in_link = not tag[1] if name == "a" else in_link
            parts.append(" " if name == "br" and tag[2] else "")
            continue
        close()
        in_link = False
        if name not in CONTAINERS:
            continue
        if not tag[1]:
            made += 1
            outer = containers[-1][2]
            # What lies around the article says nothing about it.
            score = 4.0 if tag.start() == article else outer if name == "body" or tag.start() in wrappers else container_score(name, tag[3], outer)
            containers.append((name, made, score))
        elif any(name == opened[0] for opened in containers):
            while containers.pop()[0] != name:
                pass
    parts.append(html[last:])
    close()
    return blocks


def container_score(name: str, attributes: str, outer: float) -> float:
    """How far a container's blocks are an article's: boilerplate inside an article stays boilerplate."""
    names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))) if attributes else ""
    names = STATES.sub(" ", names)
    if outer < 0 or name in BOILERPLATE or BOILERPLATE_NAMES.search(names) or (name == "header" and outer <= 0):
        return -6.0
    return 4.0 if name in ARTICLE or ARTICLE_NAMES.search(names) else outer


def content_probability(block: Block) -> float:
    """A logistic score of a block from its containers, length, link share and sentence marks."""
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / len(block.text))
    score = block.score + min(words, 40) / 20 - 3 * links + 0.5 * (block.text[-1] in ".!?…") - (1.0 if block.score == 0 else 0)
    return 1 / (1 + exp(-score))


def minimum_cut(costs: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Choose a side for every node at the least total cost; True is the first.

    ``costs`` holds what a node costs on the first and on the second side, and
    ``edges`` what it costs to part two nodes. Flow is pushed along all shortest
    paths at once, then along longer ones; nodes still in reach of the source are
    on the first side.
    """
    spare = [second - first for first, second in costs]  # above 0: capacity from the source, below: to the sink
    room: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), cost in edges.items():
        room[a][b] = room[b][a] = room[a].get(b, 0) + cost
    around = [list(others) for others in room]
    while True:
        level = {k: 0 for k, x in enumerate(spare) if x > 1e-12}
        queue, ends = deque(level), False
        while queue:
            a = queue.popleft()
            ends |= spare[a] < -1e-12
            for b, left in room[a].items():
                if left > 1e-12 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if not ends:
            return [k in level for k in range(len(costs))]
        tried = [0] * len(costs)
        for start in [k for k, step in level.items() if step == 0]:
            path = [start]
            while path and spare[start] > 1e-12:
                a = path[-1]
                if spare[a] < -1e-12:
                    steps = list(zip(path, path[1:]))
                    flow = min(spare[start], -spare[a], *(room[x][y] for x, y in steps))
                    spare[start] -= flow
                    spare[a] += flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    full = next((k for k, (x, y) in enumerate(steps) if room[x][y] <= 1e-12), len(path))
                    path = path[:full + 1]
                elif tried[a] < len(around[a]):
                    b = around[a][tried[a]]
                    if level.get(b) == level[a] + 1 and room[a][b] > 1e-12:
                        path.append(b)
                    else:
                        tried[a] += 1
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def main_text(html: str) -> str:
    """The blocks of a page that the cheapest labelling calls content, joined by line breaks."""
    blocks = page_blocks(html)
    costs, edges, last = [], {}, {}
    for k, block in enumerate(blocks):
        content = min(max(content_probability(block), 1e-6), 1 - 1e-6)
        costs.append((-log(content), -log(1 - content)))
        if k:
            edges[k - 1, k] = NEXT_COST
        if block.container in last:
            pair = last[block.container], k
            edges[pair] = edges.get(pair, 0) + SIBLING_COST
        last[block.container] = k
    return "\n".join(block.text for block, kept in zip(blocks, minimum_cut(costs, edges)) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add the main text of each page's whole ``html`` as ``text``, and its length in code points as ``n_chars``.

    A null html is empty, and so is the text of a page without content. Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``, one row for each row of ``pages``.
    """
    kind = dict(pages.dtypes)["page_id"]

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": [main_text(html) for html in frame["html"]]})

    found = pages.select(F.col("page_id").cast("string"), "url", text_of("html").alias("html")).mapInPandas(extract, "page_id string, url string, text string")
    return found.select(F.col("page_id").cast(kind), "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
