"""Whitening of embeddings from their exact covariance, which bit planes and population counts give."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table
from talentsieve.session import materialize

#: Vector entries count in steps of 1 / SCALE, from OFFSET upwards.
SCALE, OFFSET = 64, 1_000_000
#: Most components, and the share of the largest eigenvalue below which a component has no variance to speak of.
COMPONENTS, LEAST_VARIANCE = 32, 1e-12
#: Steps beyond this many either way count as this many, so that every entry fits a long.
MOST_STEPS = 1 << 60
#: Exact sums are added up by Spark in parts of 32 bits; this many parts hold any sum of products of longs.
PARTS = 6
ROWS_AT_ONCE = 8_192


def complete(vector: Column) -> Column:
    """Whether a vector is neither null nor holds null or non-finite entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers of steps."""
    return np.clip(np.floor(SCALE * vectors), -MOST_STEPS, MOST_STEPS).astype(np.int64) + OFFSET


def cross_products(values: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the columns of whole numbers, and of the products of every two columns.

    Columns are shifted to start at 0 and cut into bit planes, 64 rows to a
    word. The rows in which two planes both have a bit are counted in the AND of
    their words, and count as much as the two bits together. The shift is then
    taken out again with whole numbers of any size.
    """
    rows, width = values.shape
    low = values.min(axis=0)
    shifted = (values - low).astype(np.uint64)
    bits = int(shifted.max()).bit_length()
    planes = np.zeros((width * bits, -(-rows // 64) * 8), dtype=np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=0)
        planes[bit::bits, :len(packed)] = packed.T
    used = np.flatnonzero(planes.any(axis=1))
    words = planes[used].view(np.uint64)
    column, bit = used // max(1, bits), used % max(1, bits)
    weights = [1 << int(b) for b in bit]
    sums, products = [0] * width, [[0] * width for _ in range(width)]
    for k, word in enumerate(words):
        sums[column[k]] += weights[k] * int(np.bitwise_count(word).sum())
        counts = np.bitwise_count(words[k:] & word).sum(axis=1, dtype=np.int64).tolist()
        for other, count in enumerate(counts, k):
            part = weights[k] * weights[other] * count
            products[column[k]][column[other]] += part
            if other != k:
                products[column[other]][column[k]] += part
    low = low.tolist()
    exact = [[products[i][j] + low[i] * sums[j] + low[j] * sums[i] + rows * low[i] * low[j] for j in range(width)] for i in range(width)]
    return [s + rows * x for s, x in zip(sums, low)], exact


def in_parts(value: int) -> list[int]:
    """A whole number as parts of 32 bits, lowest first; the last one carries the sign."""
    return [value >> 32 * k & 0xFFFFFFFF for k in range(PARTS - 1)] + [value >> 32 * (PARTS - 1)]


def exact_moments(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Row count, column sums and cross-products of complete vectors (column ``embedding``) of the most common width.

    Every task sends the sums of its own rows, Spark adds them up, and the driver
    receives one number for each two dimensions.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = defaultdict(int)
        for batch in batches:
            for width, values, _ in same_width(batch.column(0)):
                for start in range(0, len(values), ROWS_AT_ONCE):
                    part = values[start:start + ROWS_AT_ONCE]
                    sums, products = cross_products(whole_steps(part))
                    totals[width, -1, -1] += len(part)
                    for i in range(width):
                        totals[width, i, -1] += sums[i]
                        for j in range(i, width):
                            totals[width, i, j] += products[i][j]
        columns = [*zip(*totals)] or [[], [], []]
        parts = [*zip(*map(in_parts, totals.values()))] or [[]] * PARTS
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in columns), *(pa.array(p, pa.int64()) for p in parts)], names=names)

    names = ["width", "i", "j", *(f"part{k}" for k in range(PARTS))]
    found = vectors.select("embedding").mapInArrow(count, "width int, i int, j int, " + ", ".join(f"part{k} long" for k in range(PARTS)))
    found = found.groupBy("width", "i", "j").agg(*[F.sum(name).alias(name) for name in names[3:]])
    found = materialize(found, "moments")
    rows = F.col("part0") + F.shiftleft(F.col("part1"), 32)
    common = found.where("i = -1").orderBy(F.desc(rows), "width").first()
    if common is None:
        return 0, [], []
    width = common.width
    totals = {(row.i, row.j): sum(row[f"part{k}"] << 32 * k for k in range(PARTS)) for row in found.where(F.col("width") == width).collect()}
    return totals[-1, -1], [totals[i, -1] for i in range(width)], [[totals[min(i, j), max(i, j)] for j in range(width)] for i in range(width)]


def same_width(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The complete vectors of an Arrow list column by width: the width, the vectors as a matrix of doubles, and their positions."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    first = np.cumsum(sizes) - sizes
    for width in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == width)
        yield width, values[first[rows][:, None] + np.arange(width)], rows


class Whitening:
    """Principal components of whole-number vectors, scaled to unit variance."""

    def __init__(self, n: int, sums: list[int], products: list[list[int]], components: int = COMPONENTS):
        self.n, self.sums, width = n, sums, len(sums)
        # The mean is middle + rest / n.
        self.middle, self.rest = (np.array([f(s, n) for s in sums], dtype=np.int64) for f in (int.__floordiv__, int.__mod__))
        # Centred as whole numbers; only the quotient is rounded.
        centred = [[(n * products[i][j] - sums[i] * sums[j]) / (n * n) for j in range(width)] for i in range(width)]
        covariance = np.array(centred, dtype=np.float64).reshape(width, width)
        values, vectors = np.linalg.eigh(covariance) if width else (np.empty(0), np.empty((0, 0)))
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > LEAST_VARIANCE * max(values.max(initial=0), 0)]
        self.explained = values[order] / np.trace(covariance)
        self.matrix = vectors[:, order] / np.sqrt(values[order])
        error = self.matrix.T @ covariance @ self.matrix - np.eye(len(order))
        self.identity_error = float(np.abs(error).max(initial=0))

    def deviations(self, values: np.ndarray) -> list[int]:
        """The squared distance of each row from the mean, times the square of the row count, exactly."""
        away = values - self.middle
        largest = self.n * (int(np.abs(away).max()) + 1)
        kind = np.int64 if len(self.sums) * largest**2 < 1 << 63 else object
        away = self.n * away.astype(kind) - self.rest.astype(kind)
        return (away * away).sum(axis=1).tolist()

    def whitened(self, values: np.ndarray) -> np.ndarray:
        """Each row's place on the components. The whole part of the mean is taken off first, as that is exact."""
        return (values - self.middle - self.rest / self.n) @ self.matrix


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all vectors (``vec_id``, ``embedding``), one row for each vector and component.

    Entries are counted in steps of 1/64. Rows whose vector is null or has null or
    non-finite entries take no part, and neither do rows of another width than
    the most common one. Components without variance are left out, so vectors
    that are all alike give no rows. Returns ``vec_id``, ``component`` from 1 by
    falling variance, ``n`` (rows that the covariance is over), ``deviation`` (the
    exact squared distance from the mean times n squared; null if beyond 38
    digits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the
    identity).
    """
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(complete(F.col("embedding")))
    model = Whitening(*exact_moments(kept), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.explained)
        for batch in batches:
            for width, values, rows in same_width(batch.column(1)):
                if width != len(model.sums) or not count:
                    continue
                steps = whole_steps(values)
                digits = [str(d) if d < 10**38 else None for d in model.deviations(steps)]
                of = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)).take(of),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(digits, pa.string()).take(of),
                    pa.array(model.whitened(steps).ravel()),
                    pa.array(np.tile(model.explained, len(rows))),
                ], names=["vec_id", "component", "deviation", "whitened", "explained"])

    kind = dict(vectors.dtypes)["vec_id"]
    rows = kept.mapInArrow(project, f"vec_id {kind}, component int, deviation string, whitened double, explained double")
    return rows.select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
