"""Main text of small made-up pages, and the minimum cut against all labellings."""

import random
import re
import time
from itertools import product

from talentsieve.llm.extraction import extract_pages, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a>b">Home</a></li><li><a href=/b>News</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies on this site, as every site does.</div>
<article><h1>A title &amp; more</h1><p><b>First&nbsp;part,
 with   <i>marks</i>.<br>Next line.<p>Short.</p><div class="ad">Buy this now, it is very cheap today.</div>
<section id="comments"><p>I liked this article very much, thanks for writing it.</p></section><p>Last &lt;words&gt; &#233;.</article>
<aside>See also our other stories.</aside><form><label>Name</label></form><footer>&copy; site</footer>"""


def test_article_without_boilerplate():
    assert main_text(PAGE) == "A title & more\nFirst part, with marks. Next line.\nShort.\nLast <words> é."


def test_page_without_an_article_element():
    story = "This is a long paragraph with many words that tells a story, and it goes on for quite a while before it ends."
    html = f"<div id=menu><a href=x>One</a> <a href=y>Two</a></div><div><p>{story}</p><p>{story}</p></div><div><a href=z>More</a></div>"
    assert main_text(html) == f"{story}\n{story}"


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<article>" + "<p>word " * 3000), (4, "u", "<p <a \" > ' <<< & &#xffffff; <article>x"), (5, "u", PAGE), (5, "u", PAGE), (None, "u", "<article>a<")]
    found = extract_pages(spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(pages) and all(row.n_chars == len(row.text) for row in found)
    texts = {row.page_id: row.text for row in found}
    assert texts[1] == texts[2] == "" and texts[3] == "\n".join(["word"] * 3000) and texts[None] == "a<"
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_cut_costs_least():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [(rng.random(), rng.random()) for _ in range(n)]
        edges = {(a, b): rng.random() / 2 for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def price(sides):
            return sum(c[not s] for c, s in zip(costs, sides)) + sum(c for (a, b), c in edges.items() if sides[a] != sides[b])

        assert abs(price(minimum_cut(costs, edges)) - min(map(price, product([True, False], repeat=n)))) < 1e-9


ARTICLE = "<p>The river rose for three days, and the people of the valley carried sand to the dam.</p><p>On the fourth day the rain stopped, and nobody slept before noon.</p>"
WRAPPED = [
    '<body class="has-sidebar"><article>{}</article>', '<body class="no-sidebar"><div class="content">{}</div>', '<body class="header-fixed"><main>{}</main>',
    '<body><form action="/page">' + '<div class="content">{}</div></form>', '<body><div class="comments-open"><div class="post">{}</div></div>',
    '<body><article class="post share-enabled">{}</article>', '<body><div class="sidebar"><article>{}</article></div>',
]


def test_names_around_an_article_do_not_hide_it():
    menu = '<div class="menu"><a href="/">Home</a> <a href="/news">News</a></div>'
    comments = '<div class="comments"><article class="card"><p>I was there too, and it was worse than that, believe me.</p></article></div>'
    for page in WRAPPED:
        assert main_text(page.format(menu + ARTICLE + comments)).split("\n") == re.findall("<p>(.*?)</p>", ARTICLE), page


def test_time_grows_with_the_number_of_blocks():
    start = time.process_time()
    page = "<article>" + "".join(f"<p>{'Some words of a sentence that goes on for a while. ' * (k % 3)}<a>link {k}</a></p>" for k in range(50_000))
    assert main_text(page)
    assert time.process_time() - start < 30
