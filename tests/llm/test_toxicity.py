"""Held-out accuracy on made-up texts, and the score against its definition."""

import random
from itertools import combinations

import numpy as np
import pytest

from talentsieve.llm.toxicity import BUCKETS, FACTORS, FactorizationMachine, document_toxicity, fit, fit_toxicity, flatten, learning_fold, score_toxicity, term_buckets

PLAIN = [f"{a}{b}{c}ing" for a in "bcdfgh" for b in "aeiou" for c in "lmnrst"]
INSULTS = ["blockheads", "nitwits", "dunces", "numskulls"]


def made_up_rows(n):
    """Made-up texts; one in eight holds insults, some of them in forms that others don't use."""
    rng = random.Random(2)
    rows = []
    for k in range(n):
        toxic = rng.random() < 0.125
        words = rng.choices(PLAIN, k=rng.randint(5, 60)) + [rng.choice(INSULTS)[:-1] + rng.choice(["", "s", "ish"]) for _ in range(toxic * rng.randint(1, 4))]
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_score_is_the_sum_over_terms_and_pairs():
    random_state = np.random.default_rng(1)
    model = FactorizationMachine(0.3, random_state.normal(size=BUCKETS), random_state.normal(size=(BUCKETS, FACTORS)), random_state.random(BUCKETS))
    rows = [np.array([5, 9, 70]), np.array([], dtype=int), np.array([9])]
    for row, found in zip(rows, model.raw(*flatten(rows))[0]):
        value = model.rarity[row] / np.sqrt((model.rarity[row] ** 2).sum() + 1e-9)
        pairs = sum(model.factors[row[a]] @ model.factors[row[b]] * value[a] * value[b] for a, b in combinations(range(len(row)), 2))
        assert np.isclose(found, 0.3 + model.weights[row] @ value + pairs)


def test_separates_held_out_rows(spark, tmp_path):
    rows = made_up_rows(4000)
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path)).where("held_out").collect()
    assert 600 < len(found) < 1000
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_held_out_labels_change_nothing(spark):
    rows = spark.createDataFrame(made_up_rows(400), "doc_id long, text string, toxic int")
    flipped = rows.selectExpr("doc_id", "text", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - toxic, toxic) as toxic")
    first, second = (fit_toxicity(rows.select("doc_id", "text"), x.select("doc_id", "toxic")) for x in (rows, flipped))
    assert first.offset == second.offset and np.array_equal(first.weights, second.weights)
    assert rows.where(learning_fold(rows.doc_id)).count() < 400


def test_odd_rows_and_missing_labels(spark):
    documents = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (None, "a " * 50_000, 1)], "doc_id long, text string, score int")
    for labels in ([], [(1, 0), (2, 0), (7, None)]):
        model = fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = score_toxicity(documents, model).collect()
        assert len(scores) == 4 and all(r.score < 0.5 for r in scores)
    assert score_toxicity(documents.limit(0), model).count() == 0


def ranking_quality(labels, scores):
    """The share of pairs of a toxic and another text in which the toxic one scores higher."""
    toxic, others = scores[labels == 1], np.sort(scores[labels == 0])
    return (np.searchsorted(others, toxic, "left") + np.searchsorted(others, toxic, "right")).mean() / 2 / len(others)


@pytest.mark.parametrize("toxic_if", [lambda insult, group: insult and group, lambda insult, group: insult != group])
def test_learns_words_that_only_tell_together(toxic_if):
    """Made-up texts whose label depends on two words at once, so that weights of single words don't suffice."""
    rng = random.Random(3)
    rows, labels = [], []
    for _ in range(6000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(PLAIN, k=rng.randint(5, 25)) + ["insult"] * insult + ["members"] * group
        rows.append(np.array(term_buckets(" ".join(words))))
        labels.append(float(toxic_if(insult, group)))
    labels = np.array(labels)
    model = fit(rows[:4500], labels[:4500])
    linear = model._replace(factors=np.zeros((BUCKETS, FACTORS)))
    whole, alone = (ranking_quality(labels[4500:], x.raw(*flatten(rows[4500:]))[0]) for x in (model, linear))
    assert whole > 0.95 and whole > alone + 0.1


def test_terms_cover_whole_words_in_any_script():
    first, second = "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u554a", "\u4eca\u5929\u5929\u6c14\u5f88\u574f\u554a"
    assert term_buckets(first) != term_buckets(second)
    assert term_buckets("blockhead") != term_buckets("blockbuster")
    assert set(term_buckets("blockhead")) & set(term_buckets("blockheads"))
