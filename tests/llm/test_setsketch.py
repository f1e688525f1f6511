"""SetSketch near-duplicates against a plain all-pairs version on full shingle sets."""

import random
import re

import numpy as np
import pytest

from talentsieve.llm import setsketch
from talentsieve.llm.setsketch import likely_similar, linked_groups, near_duplicate_sets, shingle_set, sketch


def plain_set(text, width=5):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(sets: dict, percent=85):
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def made_up_texts():
    """Invented texts: chains of small edits, similarities on both sides of the limit, short, empty and missing ones."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)] + ["Été", "日本", "ÀB"]
    texts = [None, "", " \t\n", "one", "One", "one two three", "a b c d e", "A B C D E", "a b c d e f"]
    for length in (30, 120, 500, 3000):
        base = rng.choices(words, k=length)
        for changes in (1, 1, 2, 3, 5, 8):
            text = list(base)
            for _ in range(max(1, changes * length // 300)):
                text[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(text))
            base = text if changes < 3 else base
    return texts + texts[12:15]


def test_groups_equal_all_pairs(spark):
    rows = [(k, text, "x") for k, text in enumerate(made_up_texts())]
    found = near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    sets = {k: plain_set(text) for k, text, _ in rows}
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    groups = plain_groups(sets)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert {r.doc_id for r in found if r.kept} == {k for k, g in groups.items() if k == g}


@pytest.mark.parametrize("most", [12, 10_000])
def test_dense_groups_lose_no_link(spark, monkeypatch, most):
    """One text with many slightly changed copies, also when its group is split into cells."""
    monkeypatch.setattr(setsketch, "GROUP_ROWS", most)
    monkeypatch.setattr(setsketch, "GROUP_SHINGLES", most * 200)
    rng = random.Random(9)
    base = [f"t{k}" for k in range(200)]
    rows = []
    for k in range(80):
        text = list(base)
        for _ in range(rng.randrange(1, 5)):
            text[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(text)))
    found = near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups({k: plain_set(text) for k, text in rows})


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_sets(spark.createDataFrame([], schema)).count() == 0
    same, other = "a b c d e f g", "p q r s t u v"
    rows = [(None, same), (4, same), (4, same), (4, other), (9, other), (2, None), (3, "")]
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in near_duplicate_sets(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 3, 0, False), (2, 0, 2, True), (3, 0, 3, True), (4, 3, 4, True), (4, 3, 4, True), (4, 3, 4, True), (9, 3, 4, False)]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64)
    one, other = pool[:3000], pool[1000:5000]
    assert (sketch(np.union1d(one, other)) == np.maximum(sketch(one), sketch(other))).all()
    hits = {0.6: 0, 0.85: 0}
    for similarity in hits:
        for k in range(200):
            of = pool[150 * k:150 * k + 300]
            common = round(300 * 2 * similarity / (1 + similarity))
            changed = np.append(of[:common], rng.integers(0, 1 << 63, 300 - common, dtype=np.uint64))
            hits[similarity] += likely_similar(sketch(of), sketch(changed)[None], 300, np.array([300]), setsketch.LEAST_ESTIMATE)[0]
    assert hits[0.85] == 200 and hits[0.6] <= 4


def test_text_of_many_words_and_groups_of_a_chain():
    assert len(shingle_set(b"word " * 300_000)) == 1
    assert len(shingle_set(" ".join(map(str, range(50_000))).encode())) == 49_996
    assert linked_groups(6, lambda row, others: abs(others - row) == 2).tolist() == [0, 1, 0, 1, 0, 1]
