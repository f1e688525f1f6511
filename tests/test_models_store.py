"""Model hooks with per-row fallbacks, the hashing encoder, and the persisted vector store."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import base_record, records_frame
from talentsieve.operators import models
from talentsieve.operators.store import check_store, load_store, store_rows, write_store


def test_generate_falls_back_per_row(spark):
    class Flaky:
        """A made-up model: fails on 'boom', answers blank on 'blank', echoes otherwise."""

        def __call__(self, prompts):
            if any("boom" in p for p in prompts):
                raise RuntimeError("model failure")
            return ["  " if "blank" in p else f" said {p} " for p in prompts]

    rows = [("a", "hello", "job text"), ("b", "boom", "job text"), ("c", "blank", "job text"),
            ("d", "hello", "   "), ("e", None, "job text")]
    df = spark.createDataFrame(rows, "id string, prompt string, jd string").repartition(1)
    got = {r["id"]: (r["out"], r["out_status"]) for r in models.generate(df, "prompt", "out", Flaky, jd_col="jd").collect()}
    assert got == {
        "a": ("said hello", "done"),
        "b": (None, "failed"),
        "c": (None, "blank"),
        "d": (None, "no_job_text"),
        "e": ("said", "done"),
    }


def test_embed_with_an_encoder_gives_unit_vectors(spark):
    def factory():
        def encode(texts):
            return np.asarray([[len(t), 0.0, 0.0] if t else [0.0, 0.0, 0.0] for t in texts])
        return encode

    df = spark.createDataFrame([("abc",), ("",), (None,)], "t string")
    got = [r["embedding"] for r in models.embed(df, "t", "embedding", factory, dim=3).collect()]
    assert sorted(map(tuple, got)) == [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0)]


def test_hashing_encoder_is_unit_length_and_deterministic(spark):
    df = spark.createDataFrame([("Search ranking with FAISS",), ("search RANKING with faiss",), ("",)], "t string")
    rows = [r["v"] for r in df.select(models.hashing_embed(F.col("t"), 16).alias("v")).collect()]
    assert rows[0] == rows[1]
    assert np.isclose(np.linalg.norm(np.asarray(rows[0], dtype=np.float64)), 1.0, atol=1e-6)
    assert rows[2] == [0.0] * 16


def store_inputs(spark):
    recs = []
    for cid in ("CAND_0000001", "CAND_0000002", "CAND_0000003", "CAND_0000004"):
        r = base_record()
        r["candidate_id"] = cid
        recs.append(r)
    current = records_frame(spark, recs)
    vectors = spark.createDataFrame(
        [
            ("CAND_0000001", [1.0, 0.0]),
            ("CAND_0000001", [1.0, 0.0]),          # a repeat of the same vector is fine
            ("CAND_0000002", [0.0, 1.0]),
            ("CAND_0000002", [1.0, 1.0]),          # two different vectors: rejected
            ("CAND_0000003", [0.0, 0.0]),          # all zero: not valid, so no vector
            ("CAND_0000009", [1.0, 1.0]),          # no profile
        ],
        "candidate_id string, embedding array<float>",
    )
    return current, vectors


def test_store_rows_and_rejects(spark):
    current, vectors = store_inputs(spark)
    stored, rejects = store_rows(current, vectors, 2)
    assert [r["candidate_id"] for r in stored.collect()] == ["CAND_0000001"]
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("CAND_0000002", "conflicting_vectors"), ("CAND_0000003", "no_valid_vector"), ("CAND_0000004", "no_valid_vector"),
    ]


def test_store_round_trip_and_check(spark, tmp_path):
    current, vectors = store_inputs(spark)
    write_store(current, vectors, str(tmp_path / "store"), 2)
    loaded = load_store(spark, str(tmp_path / "store"), 2)
    row = loaded.collect()
    assert [(r["candidate_id"], list(r["embedding"])) for r in row] == [("CAND_0000001", [1.0, 0.0])]
    assert row[0]["profile"]["current_company"] == "Acme"

    bad_vectors = spark.createDataFrame(
        [("CAND_0000001", [1.0, 0.0, 0.0]), ("CAND_0000005", [1.0, 0.0]), ("CAND_0000005", [0.0, 1.0])],
        "candidate_id string, embedding array<float>",
    )
    records = current.where(F.col("candidate_id").isin("CAND_0000001", "CAND_0000002"))
    faults = sorted(tuple(r) for r in check_store(bad_vectors, records, 2).collect())
    assert faults == [
        ("CAND_0000001", "dimension"), ("CAND_0000002", "no_vector"),
        ("CAND_0000005", "no_record"), ("CAND_0000005", "repeated_vector"),
    ]


def test_load_refuses_an_inconsistent_store(spark, tmp_path):
    current, vectors = store_inputs(spark)
    root = str(tmp_path / "store")
    write_store(current, vectors, root, 2)
    with pytest.raises(RuntimeError, match="inconsistent"):
        load_store(spark, root, 3)
