"""Exact top-k search of query vectors against a candidate vector table.

The search never materialises the query x candidate product as rows. Query
vectors are broadcast in blocks of bounded size (one block is searched at a
time when there are several); each task scores its Arrow
batch of candidates against the block with NumPy and keeps only its own top k
per query (the map-side half of a top-k). A ``row_number`` window over those
survivors then picks the global top k per query; Spark plans it as a
``WindowGroupLimit`` before and after the shuffle, so at most
``partitions x k`` rows per query cross the network.

Scores are inner products of the float vectors as given, summed dimension by
dimension in doubles, so they equal the sequential SQL sum exactly. Ties are
broken by candidate id ascending. Most pairs are ruled out before that by an
upper bound of their score, which one matrix product gives for a whole tile.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentsieve.functions.numeric import py_round_np
from talentsieve.functions.vectors import valid_vector
from talentsieve.session import materialize, scratch_path

# Largest number of query vectors broadcast to every task at once (64 wide:
# 2,048 x 64 doubles is 1 MiB). Larger query sets are split into blocks.
MAX_QUERY_BLOCK = 2048
# Pairs that leave a task in one batch.
PAIRS_AT_ONCE = 65_536
# Queries and candidates that are scored against each other at once, so that a
# task's memory depends neither on the block nor on the Arrow batch.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 64, 4096
# Vector entries that are gathered at once to score single pairs.
ENTRIES_AT_ONCE = 1 << 20
# Most queries that are sent out at once when only the best query of each candidate is kept.
MAX_CHOICE_BLOCK = 32_768
# More than rounding to 6 places can change a score.
ROUNDING = 1e-6


def unique_valid_vectors(vectors: DataFrame, dim: int, key: str = "candidate_id") -> DataFrame:
    """Ids with exactly one distinct valid vector, with that vector.

    Invalid rows are dropped first; an id is kept when the smallest and largest
    of its valid vectors are equal. The min/max aggregate combines map-side.
    """
    valid = vectors.where(valid_vector(F.col("embedding"), dim))
    agg = valid.groupBy(key).agg(
        F.min("embedding").alias("lo"), F.max("embedding").alias("hi")
    )
    return agg.where(F.col("lo") == F.col("hi")).select(key, F.col("lo").alias("embedding"))


def valid_queries(queries: DataFrame, dim: int) -> DataFrame:
    """Query rows whose vector is valid."""
    return queries.where(valid_vector(F.col("embedding"), dim)).select("query_id", "embedding")


def topk_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Per row, the column positions of the k best (score descending, id ascending).

    ``scores`` is (q, w); ``ids`` is (w,) when shared by every row, else (q, w).
    Rows are cut with ``argpartition``; only rows whose k-th score is tied
    across the cut sort their tied ids.
    """
    q, w = scores.shape
    if w <= k:
        return np.tile(np.arange(w), (q, 1))
    idx = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    kth = np.take_along_axis(scores, idx, 1).min(axis=1)
    above = (scores > kth[:, None]).sum(axis=1)
    equal = (scores == kth[:, None]).sum(axis=1)
    for r in np.nonzero(above + equal > k)[0]:
        row = scores[r]
        row_ids = ids if ids.ndim == 1 else ids[r]
        keep = np.nonzero(row > kth[r])[0]
        tied = np.nonzero(row == kth[r])[0].tolist()
        tied = sorted(tied, key=lambda j: row_ids[j])[: k - len(keep)]
        idx[r] = np.concatenate([keep, np.asarray(tied, dtype=np.int64)])
    return idx


def _dot_sequential(qmat: np.ndarray, xmat: np.ndarray) -> np.ndarray:
    """(q, d) x (n, d) -> (q, n) inner products, summed over d in order."""
    out = np.zeros((qmat.shape[0], xmat.shape[0]), dtype=np.float64)
    for d in range(qmat.shape[1]):
        out += qmat[:, d : d + 1] * xmat[:, d][None, :]
    return out


def _pair_dots(qmat: np.ndarray, xmat: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of one matrix with the rows ``j`` of the other, summed in order as above."""
    out = np.zeros(len(i), dtype=np.float64)
    step = max(1, ENTRIES_AT_ONCE // qmat.shape[1])
    for start in range(0, len(i), step):
        some = slice(start, start + step)
        for products in np.ascontiguousarray((qmat[i[some]] * xmat[j[some]]).T):
            out[some] += products
    return out


def _with_error(mat: np.ndarray, error: float = 1.0) -> np.ndarray:
    """The vectors with ``error`` times their length as a further entry."""
    return np.column_stack([mat, error * np.sqrt((mat * mat).sum(axis=1))])


def _bounding(qmat: np.ndarray) -> np.ndarray:
    """Query vectors whose products with ``_with_error(candidates)`` are never below the scores, in whatever order they are summed."""
    return _with_error(qmat, 4 * (qmat.shape[1] + 2) * np.finfo(np.float64).eps)


def _multipliers(batch: pa.RecordBatch) -> np.ndarray:
    """What a candidate's similarity is multiplied by in the final score, 0 behind the gate."""
    product = np.where(batch.column("gate").to_numpy(zero_copy_only=False).astype(bool), 0.0, 1.0)
    for name in RANK_COLUMNS[1:]:
        product = product * batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)
    return product


def _final_scores(sem: np.ndarray, batch: pa.RecordBatch, places: int = 6) -> np.ndarray:
    """The ranking score of every (query, candidate) pair, as the final-score column computes it.

    With ``places`` 4 it is the published score: the final score rounded again to 4 places.
    """
    def col(name: str) -> np.ndarray:
        return batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)

    raw = sem * col("availability")[None, :]
    raw = raw * col("engagement")[None, :]
    raw = raw * col("fit")[None, :]
    raw = raw * col("honeypot_penalty")[None, :]
    clamped = np.maximum(0.0, np.minimum(1.0, raw))
    final = py_round_np(clamped, 6)
    gate = batch.column("gate").to_numpy(zero_copy_only=False).astype(bool)
    final[:, gate] = 0.0
    return final if places == 6 else py_round_np(final, places)


RANK_COLUMNS = ["gate", "availability", "engagement", "fit", "honeypot_penalty"]


def _by_group(batches, group: str | None):
    """Each batch with its group, '' if the rows have none; batches of several groups are taken apart."""
    for batch in batches:
        if batch.num_rows and group is None:
            yield "", batch
        elif batch.num_rows:
            values = batch.column(group)
            for value in pc.unique(values).to_pylist():
                yield value, batch.filter(pc.equal(values, value))


def _small_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
            yield batch.slice(start, CANDIDATES_AT_ONCE)


def _ids_and_vectors(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(batch.column("candidate_id").to_pylist(), dtype=object)
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return ids, flat.astype(np.float64).reshape(batch.num_rows, dim)


def _found_pairs(qmat, xmat, ids, i, j, batch: pa.RecordBatch | None, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, similarity and id of the pairs (i, j), one row per query; ``i`` is sorted, and short rows end in keys of minus infinity."""
    sem = _pair_dots(qmat, xmat, i, j)
    key = sem if batch is None else _final_scores(sem[None, :], batch.select(RANK_COLUMNS).take(pa.array(j)), places)[0]
    counts = np.bincount(i, minlength=len(qmat))
    column = np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)
    shape = len(qmat), counts.max()
    found = np.full(shape, -np.inf), np.zeros(shape), np.full(shape, "", dtype=object)
    for to, values in zip(found, (key, sem, ids[j])):
        to[i, column] = values
    return found


def best_in_batches(batches, qids: list[str], qmat: np.ndarray, k: int, by_final: bool = False, places: int = 6, group: str | None = None):
    """Top k of every query among the candidates of all ``batches``, for each group of them, a few queries in one batch.

    Candidates of other groups that score below k of the group '' are left out.
    Besides the k best per query, memory holds one tile of scores only.
    """
    kept: dict = {}
    bounding = _bounding(qmat)
    for value, batch in _by_group(_small_batches(batches), group):
        best = kept.setdefault(value, {})
        ids, xmat = _ids_and_vectors(batch, qmat.shape[1])
        reach = _with_error(xmat)
        if by_final:
            reach *= _multipliers(batch)[:, None]
        for start in range(0, len(qids), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            before, able = best.get(start), None
            if before is not None and before[0].shape[1] == k:
                most = bounding[some] @ reach.T
                if by_final:
                    most = np.clip(most, 0.0, 1.0) + (ROUNDING if places == 6 else 10.0**-places)
                able = ~(most < before[0].min(axis=1)[:, None])
                if not able.any():
                    continue
            if able is not None and able.mean() < 0.25:
                found = _found_pairs(qmat[some], xmat, ids, *np.nonzero(able), batch if by_final else None, places)
            else:
                sem = _dot_sequential(qmat[some], xmat)
                key = _final_scores(sem, batch, places) if by_final else sem
                idx = topk_indices(key, ids, k)
                found = (
                    np.take_along_axis(key, idx, 1),
                    np.take_along_axis(sem, idx, 1),
                    ids[idx],
                )
            if before is not None:
                merged = tuple(np.concatenate([a, b], axis=1) for a, b in zip(before, found))
                idx = topk_indices(merged[0], merged[2], k)
                found = tuple(np.take_along_axis(a, idx, 1) for a in merged)
            best[start] = found
    rivals = kept.get("", {})
    for value, best in kept.items():
        for start, (key, sem, ids) in best.items():
            able = np.ones(key.shape, dtype=bool)
            if value and start in rivals and rivals[start][0].shape[1] == k:
                able = ~(key < rivals[start][0].min(axis=1)[:, None])
            some = np.asarray(qids[start:start + QUERIES_AT_ONCE], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(some, able.sum(axis=1)).tolist(), pa.string()),
                    pa.array(ids[able].tolist(), pa.string()),
                    pa.array(sem[able], pa.float64()),
                    pa.array(key[able], pa.float64()),
                    pa.array([value] * int(able.sum()), pa.string()),
                ],
                names=["query_id", "candidate_id", "semantic_score", "_key", "_group"],
            )


def _block_topk(candidates: DataFrame, shared, k: int, by_final: bool, places: int = 6, group: str | None = None) -> DataFrame:
    """Per-task top k of every query in the broadcast block ``shared`` = (ids, matrix), for each group of candidates."""
    out_schema = "query_id string, candidate_id string, semantic_score double, _key double, _group string"
    return candidates.select(*_search_columns(by_final, group)).mapInArrow(
        lambda batches: best_in_batches(batches, *shared.value, k, by_final, places, group), out_schema
    )


def _search_columns(by_final: bool, group: str | None) -> list[str]:
    return ["candidate_id", "embedding", *(RANK_COLUMNS if by_final else []), *([group] if group else [])]


def _blockwise_topk(candidates: DataFrame, blocks, k: int, by_final: bool, places: int = 6, group: str | None = None) -> DataFrame:
    """Top k per query for a query set larger than one block.

    The candidates are checkpointed once, so the blocks rescan that table
    rather than its upstream plan. Each block is then searched and written to
    the shared folder before the next block is collected, and its broadcast is
    released. The driver holds one block at a time, however many queries there
    are.
    """
    spark = candidates.sparkSession
    stored = materialize(candidates.select(*_search_columns(by_final, group)))
    out = scratch_path(spark, "topk-blocks")
    for i, (ids, mat) in enumerate(blocks):
        shared = spark.sparkContext.broadcast((ids, mat))
        _block_topk(stored, shared, k, by_final, places, group).write.mode("overwrite").parquet(f"{out}/block={i}")
        shared.destroy()
    return spark.read.parquet(out).drop("block")


def _row_blocks(queries: DataFrame, max_block: int, seed: int = 0):
    """Yield the rows in lists of at most ``max_block``, splitting by hash as needed."""
    rows = queries.limit(max_block + 1).collect()
    if not rows:
        return
    if len(rows) <= max_block:
        yield rows
        return
    del rows
    n = queries.count()
    parts = math.ceil(2 * n / max_block)
    bucket = F.pmod(F.xxhash64(F.col("query_id"), F.lit(seed)), F.lit(parts))
    for b in range(parts):
        yield from _row_blocks(queries.where(bucket == b), max_block, seed + 1)


def _query_blocks(queries: DataFrame, max_block: int):
    """Yield (ids, matrix) blocks of at most ``max_block`` queries."""
    for rows in _row_blocks(queries.select("query_id", "embedding"), max_block):
        yield [r["query_id"] for r in rows], np.asarray([r["embedding"] for r in rows], dtype=np.float64)


def top_k_pairs(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    by_final: bool = False,
    max_block: int = MAX_QUERY_BLOCK,
    final_places: int = 6,
    group: str | None = None,
) -> DataFrame:
    """Per query, the k candidates of highest score, ties by candidate id; numbered ``hit_rank``.

    ``candidates`` has ``candidate_id`` and a valid ``embedding``; ``queries``
    has ``query_id`` and a valid ``embedding`` of the same width. The score is
    the inner product, or with ``by_final`` the final score computed from the
    inner product and the candidate's ``gate`` and multiplier columns, rounded to
    ``final_places`` (4 ranks on the published score).
    With ``group``, a text column of the candidates without nulls, every group has
    its own k best in the same search. Those of the group '' compete with every
    other group: candidates that k of them beat may be missing from the others.
    Returns ``query_id, hit_rank, candidate_id, semantic_score``, and the group column if there is one.
    """
    spark = candidates.sparkSession
    extra = [F.col("_group").alias(group)] if group else []
    blocks = _query_blocks(queries.select("query_id", "embedding"), max_block)
    first = next(blocks, None)
    if first is None:
        return spark.createDataFrame(
            [], "query_id string, hit_rank int, candidate_id string, semantic_score double, _group string"
        ).select("query_id", "hit_rank", "candidate_id", "semantic_score", *extra)
    second = next(blocks, None)
    if second is None:
        ids, mat = first
        local = _block_topk(
            candidates, spark.sparkContext.broadcast((ids, mat)), k, by_final, final_places, group
        )
    else:
        local = _blockwise_topk(candidates, itertools.chain([first, second], blocks), k, by_final, final_places, group)
    w = Window.partitionBy("query_id", "_group").orderBy(F.desc("_key"), F.asc("candidate_id"))
    ranked = local.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= k)
    return ranked.select("query_id", "hit_rank", "candidate_id", "semantic_score", *extra)


def best_query_in_batches(batches, qids: list[str], qmat: np.ndarray, last_scores: np.ndarray, last_ids: list[str]):
    """For each candidate, the query of highest final score that would take it; ties go to the smallest query id.

    ``qids`` is sorted. A query takes candidates that score more than 0 and don't come
    after its last place, given as a score and a candidate id.
    """
    bounding, last_names = _bounding(qmat), np.asarray(last_ids, dtype=object)
    for batch in _small_batches(batches):
        ids, xmat = _ids_and_vectors(batch, qmat.shape[1])
        reach = _with_error(xmat) * _multipliers(batch)[:, None]
        best, chosen = np.zeros(len(ids)), np.full(len(ids), -1)

        def consider(x: np.ndarray, q: np.ndarray) -> None:
            score = _final_scores(_pair_dots(qmat, xmat, q, x)[None, :], batch.select(RANK_COLUMNS).take(pa.array(x)))[0]
            able = (score > 0) & (score >= last_scores[q])
            tied = np.flatnonzero(able & (score == last_scores[q]))
            able[tied] = ids[x[tied]] <= last_names[q[tied]]
            x, q, score = x[able], q[able], score[able]
            order = np.lexsort((q, -score, x))
            order = order[np.diff(x[order], prepend=-1) > 0]
            x, q, score = x[order], q[order], score[order]
            better = (score > best[x]) | ((score == best[x]) & (q < chosen[x]))
            best[x[better]], chosen[x[better]] = score[better], q[better]

        for start in range(0, len(qids), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            most = np.minimum(reach @ bounding[some].T, 1.0) + ROUNDING
            most[most < last_scores[some]] = -1.0
            # The likely best comes first, as it rules out most others.
            top = most.argmax(axis=1)
            rows = np.flatnonzero(most[np.arange(len(ids)), top] > np.maximum(best, ROUNDING))
            consider(rows, start + top[rows])
            x, q = np.nonzero(most[rows] > np.maximum(best[rows], ROUNDING)[:, None])
            consider(rows[x], start + q)
        found = np.flatnonzero(chosen >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([qids[q] for q in chosen[found]], pa.string()), pa.array(ids[found].tolist(), pa.string()), pa.array(best[found])],
            names=["query_id", "candidate_id", "final_score"],
        )


def best_queries(candidates: DataFrame, queries: DataFrame, max_block: int = MAX_CHOICE_BLOCK) -> DataFrame:
    """``query_id, candidate_id, final_score``: the query of highest final score for each candidate, among those that would take it.

    ``queries`` has ``query_id``, ``embedding`` and its last place, ``last_score`` and
    ``last_id``, which are null while it takes everybody. Candidates that no query
    takes are absent. No pairs leave the tasks but the best of each candidate, for
    each block of queries.
    """
    spark = candidates.sparkSession
    out, schema = scratch_path(spark, "best-queries"), "query_id string, candidate_id string, final_score double"
    spark.createDataFrame([], schema).write.parquet(f"{out}/block=-1")
    for number, rows in enumerate(_row_blocks(queries.select("query_id", "embedding", "last_score", "last_id"), max_block)):
        rows.sort(key=lambda r: r["query_id"])
        shared = spark.sparkContext.broadcast((
            [r["query_id"] for r in rows], np.asarray([r["embedding"] for r in rows], dtype=np.float64),
            np.asarray([r["last_score"] or 0.0 for r in rows]), [r["last_id"] or "" for r in rows],
        ))
        found = candidates.select(*_search_columns(True, None)).mapInArrow(lambda batches, shared=shared: best_query_in_batches(batches, *shared.value), schema)
        found.write.parquet(f"{out}/block={number}")
        shared.destroy()
    # The smallest of (score falling, query) is a candidate's best.
    best = spark.read.parquet(out).groupBy("candidate_id").agg(F.min(F.struct((-F.col("final_score")).alias("key"), "query_id")).alias("best"))
    return best.select("best.query_id", "candidate_id", (-F.col("best.key")).alias("final_score"))


def similarity_ranks(candidates: DataFrame, targets: DataFrame, max_block: int = MAX_QUERY_BLOCK) -> DataFrame:
    """``query_id`` and ``similarity_rank``, the place of one candidate per query among all, most similar first, ties by candidate id.

    ``targets`` has ``query_id``, its ``embedding``, and the candidate's ``candidate_id``
    and ``semantic_score``. Tasks only count who is ahead, so no pair is written or
    shuffled. ``candidates`` is read once for each block of queries.
    """
    spark = candidates.sparkSession
    out, schema = scratch_path(spark, "similarity-ranks"), "query_id string, similarity_rank long"
    spark.createDataFrame([], schema).write.parquet(f"{out}/block=-1")
    for number, rows in enumerate(_row_blocks(targets.select("query_id", "embedding", "candidate_id", "semantic_score"), max_block)):
        values = ([r[name] for r in rows] for name in ("query_id", "embedding", "candidate_id", "semantic_score"))
        shared = spark.sparkContext.broadcast(tuple(values))

        def count(batches, shared=shared):
            qids, vectors, last_ids, last = shared.value
            qmat, last = np.asarray(vectors, dtype=np.float64), np.asarray(last)
            counts = np.zeros(len(qids), np.int64)
            for batch in _small_batches(batches):
                ids, xmat = _ids_and_vectors(batch, qmat.shape[1])
                for start in range(0, len(qids), QUERIES_AT_ONCE):
                    some = slice(start, start + QUERIES_AT_ONCE)
                    sem = _dot_sequential(qmat[some], xmat)
                    counts[some] += (sem > last[some, None]).sum(axis=1)
                    for q, x in zip(*np.nonzero(sem == last[some, None])):
                        counts[start + q] += ids[x] <= last_ids[start + q]
            yield pa.RecordBatch.from_arrays([pa.array(qids, pa.string()), pa.array(counts)], names=["query_id", "similarity_rank"])

        counted = candidates.select("candidate_id", "embedding").mapInArrow(count, schema)
        counted.groupBy("query_id").agg(F.sum("similarity_rank").alias("similarity_rank")).write.parquet(f"{out}/block={number}")
        shared.destroy()
    return spark.read.parquet(out).drop("block")


def all_pair_scores(candidates: DataFrame, queries: DataFrame, max_block: int = MAX_QUERY_BLOCK) -> DataFrame:
    """Both scores of every (query, candidate) pair: ``query_id, candidate_id, semantic_score, final_score``.

    Its output has one row per pair, so it grows with queries x candidates; the
    shortlist plans use :func:`top_k_pairs` instead, which never ships more than
    k rows per query from a task. Query vectors are broadcast in bounded blocks
    as there. The final score is worked out beside the inner product, so no pair
    is joined with its candidate, and pairs leave a task some at a time.
    """
    spark = candidates.sparkSession
    out_schema = "query_id string, candidate_id string, semantic_score double, final_score double"
    parts = []
    for block_ids, block_vecs in _query_blocks(queries.select("query_id", "embedding"), max_block):
        shared = spark.sparkContext.broadcast((block_ids, block_vecs))
        dim = block_vecs.shape[1]

        def per_partition(batches, shared=shared, dim=dim):
            qids, qmat = shared.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                ids = batch.column("candidate_id").to_pylist()
                flat = batch.column("embedding").values.to_numpy(zero_copy_only=False).astype(np.float64)
                step = max(1, PAIRS_AT_ONCE // len(ids))
                for start in range(0, len(qids), step):
                    some = qids[start:start + step]
                    sem = _dot_sequential(qmat[start:start + step], flat.reshape(batch.num_rows, dim))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(np.asarray(some, dtype=object), len(ids)).tolist(), pa.string()),
                            pa.array(ids * len(some), pa.string()),
                            pa.array(sem.reshape(-1), pa.float64()),
                            pa.array(_final_scores(sem, batch).reshape(-1), pa.float64()),
                        ],
                        names=["query_id", "candidate_id", "semantic_score", "final_score"],
                    )

        parts.append(candidates.select(*_search_columns(True, None)).mapInArrow(per_partition, out_schema))
    if not parts:
        return spark.createDataFrame([], out_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
