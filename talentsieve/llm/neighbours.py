"""Nearest neighbours by inner product with vantage-point trees, one tree per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table
from talentsieve.operators.similarity import topk_indices
from talentsieve.session import materialize

#: Vectors in a shard's tree and in a leaf, and queries that search a tree at once.
SHARD_ROWS, LEAF_ROWS, QUERIES_AT_ONCE = 16_384, 256, 4_096
#: 1 searches exactly; a larger factor prunes as if the best neighbours so far were that much nearer.
PRUNING = 1.0


class VantagePointTree:
    """Points halved again and again by their distance to a vantage point, searched for large inner products."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int = LEAF_ROWS):
        self.points, self.ids, self.leaf = points, ids, leaf
        self.lengths = np.sqrt((points * points).sum(axis=1))
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        # The point farthest from another one lies at the rim, where distances spread most.
        vantage = self.points[rows[np.argmax(_distances(self.points[rows], self.points[rows[0]]))]]
        away = _distances(self.points[rows], vantage)
        order = np.argsort(away, kind="stable")
        rows, away, half = rows[order], away[order], len(rows) // 2
        halves = [(away[a], away[b - 1], self.lengths[rows[a:b]].max(), self._grow(rows[a:b])) for a, b in ((0, half), (half, len(rows)))]
        return vantage, halves

    def search(self, queries: np.ndarray, k: int, pruning: float = PRUNING) -> np.ndarray:
        """Positions of each query's ``k`` points of largest inner product, ties to the smaller id; -1 where there are fewer."""
        best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._visit(self.root, queries, np.sqrt((queries * queries).sum(axis=1)), np.arange(len(queries)), best, rows, pruning)
        return rows

    def _visit(self, node, queries, lengths, active, best, rows, pruning) -> None:
        if isinstance(node, np.ndarray):
            near = np.concatenate([best[active], queries[active] @ self.points[node].T], axis=1)
            of = np.concatenate([rows[active], np.broadcast_to(node, (len(active), len(node)))], axis=1)
            top = topk_indices(near, np.where(of < 0, np.iinfo(np.int64).max, self.ids[of]), best.shape[1])
            best[active], rows[active] = np.take_along_axis(near, top, 1), np.take_along_axis(of, top, 1)
            return
        vantage, halves = node
        away, own = _distances(queries[active], vantage), lengths[active]
        bounds = []
        for low, high, longest, _ in halves:
            # By the triangle inequality no point of a half is nearer than this, which limits its inner product.
            least = np.maximum(0, np.maximum(low - away, away - high) - 1e-12 * (away + high)) * pruning
            bounds.append(np.minimum(own * longest, (own**2 + longest**2 - least**2) / 2) + 1e-12 * (own**2 + longest**2))
        second = bounds[1] > bounds[0]
        for better in (True, False):  # each query's more promising half first, so that the other can be pruned
            for side in (0, 1):
                mine = (second == bool(side)) == better
                mine &= bounds[side] >= best[active].min(axis=1)
                if mine.any():
                    self._visit(halves[side][3], queries, lengths, active[mine], best, rows, pruning)


def _distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    away = points - one
    return np.sqrt((away * away).sum(axis=1))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pruning: float = PRUNING, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner product, ties to the smaller id.

    Both tables hold ``vec_id`` and ``embedding``. Vectors that are null, zero or
    not finite take no part, and vectors of another length are not compared.
    Equal vectors enter the trees once, with the ids that could be returned. Every
    vector goes to one shard, whose tree is built once; the queries then stream
    past it, and each shard gives its own ``k`` best of every query. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision.
    """
    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        kept = kept.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return kept.withColumn("width", F.size("embedding"))

    points = clean(vectors)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = points.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    points = points.groupBy("width", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = materialize(points, "vectors")
    shards = max(1, -(-points.count() // shard_rows))
    points = points.select("width", F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "ids", "embedding")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = clean(queries).select("width", every.alias("shard"), F.lit(True).alias("asks"), F.array("vec_id").alias("ids"), "embedding")
    kind = dict(vectors.dtypes)["vec_id"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A shard's vectors come first, then the queries that it answers."""
        at, held, tree = None, [], None
        for frame in frames:
            for (width, shard, asks), rows in frame.groupby(["width", "shard", "asks"]):
                if at != (width, shard):
                    at, held, tree = (width, shard), [], None
                if not asks:
                    held.append(rows)
                elif held:
                    if tree is None:
                        ids = np.array([x for part in held for x in part["ids"]] + [None], dtype=object)[:-1]
                        tree = VantagePointTree(np.stack([x for part in held for x in part["embedding"]]), np.array([x[0] for x in ids]))
                    yield from answers(tree, ids, rows)

    def answers(tree: VantagePointTree, ids: np.ndarray, asked: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            part = asked.iloc[start:start + QUERIES_AT_ONCE]
            wanted, found = np.stack(part["embedding"]), []
            # One more than k, as a query may find itself.
            for query, vector, near in zip(part["ids"], wanted, tree.search(wanted, k + 1, pruning)):
                near = near[near >= 0]
                hits = [(-score, other) for score, row in zip((tree.points[near] * vector).sum(1).tolist(), near) for other in ids[row] if other != query[0]]
                found += [(query[0], other, -score) for score, other in sorted(hits)[:k]]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["width", "shard"]
    rows = points.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "asks")
    hits = rows.mapInPandas(search, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
