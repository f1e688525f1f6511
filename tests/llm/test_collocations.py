"""Collocations against a plain version that counts every phrase in one dictionary."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from talentsieve.llm import collocations as module
from talentsieve.llm.collocations import collocations, count_pairs

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_collocations(rows, longest=3, least=10, absorbed=50, top=2000):
    counts = {}
    for _, text, lang, _ in rows:
        seen = counts.setdefault(lang if lang is not None else "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                seen.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        scored = []
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [c for p, c in seen.items() if c >= least and len(p) > len(phrase) and any(p[k:k + len(phrase)] == phrase for k in range(len(p)))]
            if any(100 * c >= absorbed * a for c in longer):
                continue
            cuts = [(1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_up_rows():
    """Invented texts with phrases that stand together, odd white space, missing languages and empty texts."""
    rng = random.Random(6)
    words = ["the", "of", "New", "york", "city", "été", "x y", "日本", "a-b", "Ünit", "\x00", "red"] + [f"r{k}" for k in range(300)]
    rows = [(0, None, "en", "p"), (1, "", "en", "p"), (2, " .,\t\n", None, "p"), (3, "lonely", "xx", "p")]
    for k in range(4, 300):
        parts = [rng.choice(words[:12] if rng.random() < 0.7 else words) + rng.choice([" "] * 12 + [". ", ", ", "\n", "\t", "  ", "!", " "]) for _ in range(rng.randrange(1, 120))]
        if k % 3 == 0:
            parts.insert(len(parts) // 2, "New York City ")
        rows.append((k, "".join(parts), rng.choice(["en", "en", "en", "de", None, ""]), "p"))
    return rows + rows[4:20]


@pytest.mark.parametrize("side, dense, at_once", [(512, 1 << 14, 1 << 21), (4, 30, 500)])
def test_equals_plain_counts(spark, monkeypatch, side, dense, at_once):
    for name, value in (("SIDE", side), ("DENSE", dense), ("WORDS_AT_ONCE", at_once)):
        monkeypatch.setattr(module, name, value)
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows)
    assert len(found) > 50


def test_longer_phrases_and_limits(spark):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA), longest=4, least=5, absorbed=80, top=7).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 5, 80, 7)


def test_empty_table_and_one_long_text(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    found = collocations(spark.createDataFrame([(1, "so it goes " * 100_000, "en", "")], SCHEMA)).collect()
    assert {r.phrase: r.a for r in found} == {"so it goes": 100_000, "it goes so": 99_999, "goes so it": 99_999}


def test_tiles_count_every_pair():
    rng = np.random.default_rng(8)
    left, right = (np.minimum(rng.geometric(0.002, 200_000), 5000) for _ in range(2))
    a, b, counts, numbers = count_pairs(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (a[numbers] == left).all() and (b[numbers] == right).all()
