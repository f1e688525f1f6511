"""Weights, repeats and order of mixed sources."""

from collections import Counter
from math import log

import pytest

from talentsieve.llm.mixing import exponent, mix_sources


def test_exponent_meets_entropy_and_repeat_limits():
    sizes = [(1, 900.0), (9, 10.0)]

    def even(power):
        weights = [t**power for n, t in sizes for _ in range(n)]
        return -sum(w / sum(weights) * log(w / sum(weights)) for w in weights) / log(10)

    assert even(exponent(sizes, 0.8, 1e9)) == pytest.approx(0.8)
    assert 90 ** (1 - exponent(sizes, 0.8, 3)) == pytest.approx(3)
    assert exponent([(4, 7.0)], 0.9, 2) == exponent([(1, 7.0)], 0.9, 2) == 1


def test_sources_reach_their_weights_and_keep_every_document(spark):
    rows = [(k, "a b c d e f g h i", "big" if k < 6000 else f"s{k % 3}") for k in range(9000)]
    rows += [(9001, None, None), (9002, "", None), (9003, "x", "")]
    mixed = mix_sources(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int"), entropy=0.98)
    assert mixed.columns[:4] == ["doc_id", "text", "source", "copies"]
    found = mixed.collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    weights = {r.mix_source: r.mix_weight for r in found}
    assert sum(weights.values()) == pytest.approx(1)
    count = Counter(r.mix_source for r in found)
    for source in ("big", "s0", "s1", "s2"):
        assert count[source] / len(found) == pytest.approx(weights[source], rel=0.02)
    assert count["big"] == 6000 and max(Counter(r.doc_id for r in found).values()) <= 4
    blocks = Counter((r.mix_block // 64, r.mix_source) for r in found)
    for part in range(4):
        assert blocks[part, "s1"] == pytest.approx(count["s1"] / 4, rel=0.15)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
