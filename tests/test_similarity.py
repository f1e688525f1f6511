"""Exact top-k search against a NumPy brute force, with ties and invalid vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentsieve.functions.numeric import py_round, py_round_np
from talentsieve.operators import similarity
from talentsieve.operators.similarity import best_in_batches, top_k_pairs, unique_valid_vectors, valid_queries


def brute_force(cands, queries, k):
    out = []
    for qid, q in queries:
        scored = []
        for cid, v in cands:
            s = 0.0
            for a, b in zip(np.asarray(q, dtype=np.float32), np.asarray(v, dtype=np.float32)):
                s += float(a) * float(b)
            scored.append((-s, cid, s))
        scored.sort()
        out += [(qid, i + 1, cid, s) for i, (_, cid, s) in enumerate(scored[:k])]
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_top_k_matches_brute_force(spark, partitions):
    rng = np.random.default_rng(7)
    dim = 8
    vecs = rng.integers(-3, 4, size=(60, dim)).astype(np.float32)
    vecs[10] = vecs[11] = vecs[12]  # identical vectors force ties broken by id
    cands = [(f"C{i:03d}", vecs[i].tolist()) for i in range(60)]
    queries = [(f"Q{j}", rng.integers(-2, 3, size=dim).astype(np.float32).tolist()) for j in range(5)]
    cdf = spark.createDataFrame(cands, "candidate_id string, embedding array<float>").repartition(partitions)
    qdf = spark.createDataFrame(queries, "query_id string, embedding array<float>")
    for k in (1, 7, 60, 100):
        got = sorted(tuple(r) for r in top_k_pairs(cdf, qdf, k).collect())
        want = sorted(brute_force(cands, queries, k))
        assert got == want


def test_small_query_blocks_give_the_same_answer(spark):
    rng = np.random.default_rng(3)
    cands = [(f"C{i:03d}", rng.normal(size=4).astype(np.float32).tolist()) for i in range(30)]
    queries = [(f"Q{j:02d}", rng.normal(size=4).astype(np.float32).tolist()) for j in range(9)]
    cdf = spark.createDataFrame(cands, "candidate_id string, embedding array<float>")
    qdf = spark.createDataFrame(queries, "query_id string, embedding array<float>")
    one = sorted(tuple(r) for r in top_k_pairs(cdf, qdf, 5).collect())
    blocks = sorted(tuple(r) for r in top_k_pairs(cdf, qdf, 5, max_block=2).collect())
    assert one == blocks == sorted(brute_force(cands, queries, 5))


def test_unique_valid_vectors(spark):
    nan = float("nan")
    rows = [
        ("ok", [1.0, 0.0]),
        ("dup_same", [0.0, 1.0]),
        ("dup_same", [0.0, 1.0]),
        ("dup_diff", [1.0, 1.0]),
        ("dup_diff", [1.0, 2.0]),
        ("one_bad", [nan, 1.0]),
        ("one_bad", [2.0, 1.0]),
        ("zero", [0.0, 0.0]),
        ("short", [1.0]),
        ("inf", [float("inf"), 1.0]),
        ("null", None),
    ]
    df = spark.createDataFrame(rows, "candidate_id string, embedding array<float>")
    got = {r["candidate_id"] for r in unique_valid_vectors(df, 2).collect()}
    assert got == {"ok", "dup_same", "one_bad"}
    q = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 0.0]), ("c", None)], "query_id string, embedding array<float>")
    assert [r["query_id"] for r in valid_queries(q, 2).collect()] == ["b"]


def test_py_round_matches_python(spark):
    rng = np.random.default_rng(11)
    values = list(rng.random(3000)) + [k / 1e6 for k in range(0, 1000001, 997)]
    values += [0.5, 2.5, 0.125, 0.00005, 0.00015, 0.00025, 1.00005, 0.123450, 0.746250, 0.7475]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got6 = [r[0] for r in df.select(py_round(F.col("x"), 6)).collect()]
    got4 = [r[0] for r in df.select(py_round(F.col("x"), 4)).collect()]
    assert got6 == [round(v, 6) for v in values]
    assert got4 == [round(v, 4) for v in values]
    assert py_round_np(np.asarray(values), 4).tolist() == [round(v, 4) for v in values]


def test_memory_of_a_task_does_not_follow_the_batch(spark):
    rng = np.random.default_rng(9)
    n, jobs = 20_000, 300
    batch = pa.RecordBatch.from_pydict({
        "candidate_id": [f"C{k:05d}" for k in range(n)],
        "embedding": pa.FixedSizeListArray.from_arrays(pa.array(rng.normal(size=n * 8)), 8).cast(pa.list_(pa.float64())),
        "gate": [False] * n, **{name: [1.0] * n for name in ("availability", "engagement", "fit", "honeypot_penalty")},
    })
    tracemalloc.start()
    rows = sum(found.num_rows for found in best_in_batches([batch], [f"Q{k}" for k in range(jobs)], rng.normal(size=(jobs, 8)), 10, by_final=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == jobs * 10
    assert peak < 8 * n * jobs  # less than one score for each pair


@pytest.mark.parametrize("by_final", [False, True])
def test_most_pairs_are_ruled_out_by_their_bound(monkeypatch, by_final):
    """Later tiles are not scored as a whole, and ties at the last place still go to the smallest ids."""
    rng = np.random.default_rng(4)
    n, jobs, k = 30_000, 70, 5
    vectors = rng.integers(-4, 5, size=(n, 8)).astype(float) / 16
    batch = pa.RecordBatch.from_pydict({
        "candidate_id": [f"C{x:05d}" for x in rng.permutation(n)],
        "embedding": pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 8).cast(pa.list_(pa.float64())),
        "gate": (rng.random(n) < 0.2).tolist(), **{name: (rng.integers(5, 12, n) / 10).tolist() for name in ("availability", "engagement", "fit", "honeypot_penalty")},
    })
    qmat, qids = rng.integers(-4, 5, size=(jobs, 8)).astype(float) / 4, [f"Q{x:02d}" for x in range(jobs)]
    sem = similarity._dot_sequential(qmat, vectors)
    key = similarity._final_scores(sem, batch) if by_final else sem
    ids = np.asarray(batch.column("candidate_id").to_pylist())
    expected = {(qids[q], ids[x]) for q in range(jobs) for x in np.lexsort((ids, -key[q]))[:k]}
    whole = []
    monkeypatch.setattr(similarity, "_dot_sequential", lambda q, x, dots=similarity._dot_sequential: whole.append(len(q) * len(x)) or dots(q, x))
    found = [tuple(row.values())[:2] for part in best_in_batches([batch], qids, qmat, k, by_final) for row in part.to_pylist()]
    assert len(found) == jobs * k and set(found) == expected
    assert sum(whole) < n * jobs / 2


@pytest.mark.parametrize("partitions", [1, 3])
def test_groups_leave_out_whom_the_common_group_beats(spark, partitions):
    """Candidates that tie with the last of the common group stay; groups keep their own best where it is small."""
    scores = {"": [9, 8, 7, 6], "x": [8.5, 7, 5, 4], "y": [1]}
    rows = [(f"{group or 'c'}{n}", [float(score), 0.0], group) for group, values in scores.items() for n, score in enumerate(values)]
    candidates = spark.createDataFrame(rows, "candidate_id string, embedding array<float>, part string")
    queries = spark.createDataFrame([("q", [1.0, 0.0])], "query_id string, embedding array<float>")
    found = {k: {r.candidate_id for r in top_k_pairs(candidates.repartition(partitions), queries, k, group="part").collect()} for k in (3, 5)}
    assert found[3] >= {"c0", "c1", "c2", "x0", "x1"} and "c3" not in found[3]
    assert found[5] == {name for name, *_ in rows}
    if partitions == 1:
        assert found[3] == {"c0", "c1", "c2", "x0", "x1"}
