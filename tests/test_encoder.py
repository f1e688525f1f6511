"""The learned text encoder against a full decomposition of the same word weights."""

from collections import Counter

import numpy as np
import pytest
import regex

from talentsieve.operators.encoder import encode_texts, learn_encoder
from talentsieve.plans.encoder import learned_text_vectors
from talentsieve.plans.ingest import job_description_ingest
from talentsieve.plans.profiles import retrieval_document


def plain_weights(texts: list[str], known: list[str]) -> np.ndarray:
    """Unit word vectors of ``texts``, with the words and their weights from ``known``."""
    counts = [Counter(word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")) for text in (*known, *texts)]
    found = Counter(word for count in counts[:len(known)] for word in count)
    words = sorted(found)
    rows = np.array([[count[word] * np.log(len(known) / found[word]) for word in words] for count in counts[len(known):]])
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_vectors_keep_what_the_best_projection_keeps(spark, data_dir, tmp_path, name):
    tables, stored = f"{data_dir}/{name}", str(tmp_path / "encoder")
    rows = {(r.source, r.id): r for r in learned_text_vectors(spark, tables, stored).collect()}
    profiles = {("profile", r[0]): r[1] for r in retrieval_document(spark, tables).collect()}
    jobs = {("job", r.query_id): r.jd_text for r in job_description_ingest(spark, tables).collect()}
    assert set(rows) == {*profiles, *jobs}
    known = list(profiles.values())
    weights = plain_weights(known, known)
    best = (np.linalg.svd(weights, compute_uv=False)[:64] ** 2).sum()
    kept = sum(rows[key].captured ** 2 for key in profiles)
    assert 0.98 * best <= kept <= best * (1 + 1e-9)

    encoder = {r.word: r.vector for r in spark.read.parquet(stored).collect()}
    basis = np.array([encoder[word] for word in sorted(encoder)])
    across = basis.T @ basis
    assert np.allclose(across, np.diag(np.round(np.diag(across))), atol=1e-8)
    texts = profiles | jobs
    for key, projected in zip(texts, plain_weights(list(texts.values()), known) @ basis):
        length = np.linalg.norm(projected)
        assert rows[key].captured == pytest.approx(length, abs=1e-9)
        assert np.allclose(rows[key].embedding, projected / length if length >= 1e-6 else 0, atol=1e-5)


def test_few_equal_and_empty_texts(spark):
    texts = ["red fish", "Red  fish!", "blue fish", None, "", "blue fish", "İstanbul é 12"]
    frame = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "id int, text string, digest string")
    encoder = learn_encoder(frame)
    rows = {r.id: r for r in encode_texts(frame, encoder).collect()}
    assert rows[2].embedding == rows[5].embedding and len(rows) == len(texts) and rows[0].digest == "x"
    assert [round(rows[k].captured, 6) for k in range(7)] == [1, 1, 1, 0, 0, 1, 1] and set(rows[3].embedding) == {0.0}
    later = encode_texts(spark.createDataFrame([("fish RED",), ("fish",), ("unknown words",)], "text string"), encoder).collect()
    # "fish" alone lies partly outside the plane of "red fish" and "blue fish"; both have this much of it.
    share = np.log(7 / 4) / np.hypot(np.log(7 / 4), np.log(7 / 2))
    assert {r.text: r.captured for r in later} == pytest.approx({"fish RED": 1, "fish": np.sqrt(2 * share**2 / (1 + share**2)), "unknown words": 0})


def test_no_texts(spark):
    none = spark.createDataFrame([], "text string")
    assert encode_texts(none, learn_encoder(none)).count() == 0
