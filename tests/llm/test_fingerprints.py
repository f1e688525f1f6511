"""SimHash near-duplicates against a plain all-pairs version."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from talentsieve.llm.fingerprints import drop_near_duplicates, near_duplicates, simhash
from talentsieve.llm.hamming import close_pairs, near_fingerprints
from talentsieve.operators.groups import connected_components


def plain_fingerprint(text, width=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints: dict, distance=3):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def made_up_texts():
    rng = random.Random(5)
    words = ["red", "Blue", "één", "tree", "hill", "ÉTÉ", "stone", "river"]
    base = [" ".join(rng.choices(words, k=n)) for n in (400, 300, 200, 60)]
    texts = [None, "", " \n\t", "one", "one two", "Two words", "a b c d", *base]
    for text in base:
        for _ in range(6):
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    return texts + texts[7:12]


def test_fingerprint_follows_the_definition():
    for text in made_up_texts():
        assert simhash((text or "").encode()) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rows = [(k, text, "x") for k, text in enumerate(made_up_texts())]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()}
    prints = {k: plain_fingerprint(text) for k, text, _ in rows}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == plain_groups(prints)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "a b c d")], schema)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(rows).collect()) == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(rows).collect()) == [0, 4, 4]


@pytest.mark.parametrize("most", [10, 100_000])
def test_dense_groups_lose_no_link(spark, most):
    """Many fingerprints a few bits from one centre, also when their groups are split into cells."""
    rng = np.random.default_rng(3)
    centre = int(rng.integers(1 << 63))
    values = {centre ^ int(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k, dtype=np.uint64))) for k in (1, 2, 4, 6) for _ in range(40)}
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(k, int(np.uint64(v).astype(np.int64))) for k, v in prints.items()], "member long, print long")
    links = near_fingerprints(frame, 3, most=most, one_in=1).select(F.col("root").alias("a"), F.col("member").alias("b"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in prints} == plain_groups(prints)


def test_trie_join_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 16, 600, dtype=np.uint64) << np.uint64(40)
    edges = np.array([0, 250, 251, 600])
    for a, b in zip(edges, edges[1:]):
        prints[a:b].sort()
    found = {(int(a), int(b)) for i, j in close_pairs(prints, edges, 2, leaf=4) for a, b in zip(i, j)}
    group = np.searchsorted(edges, np.arange(600), side="right")
    assert found == {(a, b) for a in range(600) for b in range(a + 1, 600) if group[a] == group[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(1000, 999), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 999: 999, 1000: 999}
