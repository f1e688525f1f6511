"""A text encoder learned from the texts themselves: word weights, projected to the few directions that keep most of them.

The encoder is a table with one row per word, so it is stored, joined and
shuffled like any other and may hold more words than fit one machine. Only
square matrices as wide as the vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentsieve.functions.text import empty_if_null
from talentsieve.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"
DIMENSIONS = 64
#: Directions that are followed beside those that are kept, and how often all are multiplied by the texts.
SPARE, ROUNDS = 32, 3
#: Directions with a smaller share of the greatest variance have none to speak of.
LEAST_VARIANCE = 1e-11
#: Texts that keep less of their length get a vector of zeros.
LEAST_LENGTH = 1e-6


def word_counts(texts: DataFrame) -> DataFrame:
    """``digest``, ``word`` and ``count`` for every word of the different texts in column ``text``."""
    different = texts.select(text_digest(), empty_if_null(F.col("text")).alias("text")).dropDuplicates(["digest"])
    words = different.select("digest", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy("digest", F.lower("word").alias("word")).agg(F.count("*").alias("count"))


def text_digest() -> Column:
    """What equal texts share, so that each is encoded once."""
    return F.md5(empty_if_null(F.col("text")).cast("binary")).alias("digest")


def unit_weights(counts: DataFrame, words: DataFrame) -> DataFrame:
    """``digest``, ``word`` and ``weight``: counts times the words' ``rarity``, each text scaled to length 1. Unknown words don't count."""
    weights = counts.join(words.select("word", "rarity"), "word").select("digest", "word", (F.col("count") * F.col("rarity")).alias("weight")).where("weight > 0")
    lengths = weights.groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weights.join(lengths, "digest").select("digest", "word", (F.col("weight") / F.col("length")).alias("weight"))


def sum_vectors(rows: DataFrame, key: str, weight: Column, width: int) -> DataFrame:
    """For each ``key``, the sum of column ``vector`` times ``weight``."""
    sums = rows.withColumn("_weight", weight).groupBy(key).agg(*[F.sum(F.col("_weight") * F.get("vector", F.lit(k))).alias(f"v{k}") for k in range(width)])
    return sums.select(key, F.array(*[f"v{k}" for k in range(width)]).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def inner_products(rows: DataFrame, width: int) -> np.ndarray:
    """The square matrix of the products of every two entries of ``vector``, summed over all rows; a row counts ``times`` times."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            total += vectors.T @ (vectors * batch.column(1).to_numpy()[:, None])
        i, j = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "value"])

    result = np.zeros((width, width))
    for i, j, value in rows.select("vector", "times").mapInArrow(add_up, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        result[i, j] = value
    return result


def turn(rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``word`` and its ``vector`` times ``matrix``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(1), len(matrix)) @ matrix
            edges = np.arange(len(turned) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(edges, turned.ravel())], names=["word", "vector"])

    return rows.select("word", "vector").mapInArrow(multiply, "word string, vector array<double>")


def orthonormal(words: DataFrame, width: int) -> DataFrame:
    """Vectors of words turned so that their columns are perpendicular and of length 1; columns that depend on others become 0."""
    values, axes = np.linalg.eigh(inner_products(words.withColumn("times", F.lit(1.0)), width))
    used = values > LEAST_VARIANCE * max(values.max(), 1e-300)
    return materialize(turn(words, axes * np.where(used, 1 / np.sqrt(np.where(used, values, 1)), 0)), "word-directions")


def learn_encoder(texts: DataFrame, dimensions: int = DIMENSIONS, rounds: int = ROUNDS) -> DataFrame:
    """``word``, ``rarity`` and ``vector`` for every word of column ``text``.

    Rarity is the logarithm of the number of texts per text with the word. The
    vectors project a text's weights to the ``dimensions`` directions that keep
    the most of all texts. They are found by subspace iteration from random
    signs: directions are multiplied by the texts and made perpendicular, in
    turn. Repeated texts count as often as they occur.
    """
    width = dimensions + SPARE
    times = materialize(texts.groupBy(text_digest()).agg(F.count("*").cast("double").alias("times")), "text-times")
    counts = materialize(word_counts(texts), "word-counts")
    total = times.agg(F.coalesce(F.sum("times"), F.lit(0.0))).first()[0]
    words = counts.join(times, "digest").groupBy("word").agg(F.log(F.lit(total) / F.sum("times")).alias("rarity"))
    words = materialize(words, "word-rarity")
    weights = materialize(unit_weights(counts, words), "word-weights")
    signs = [F.when(F.xxhash64("word", F.lit(k)) < 0, -1.0).otherwise(1.0) for k in range(width)]
    directions = orthonormal(words.select("word", F.array(*signs).alias("vector")), width)
    for _ in range(rounds):
        projected = sum_vectors(weights.join(directions, "word"), "digest", F.col("weight"), width).join(times, "digest")
        moved = sum_vectors(weights.join(projected, "digest"), "word", F.col("weight") * F.col("times"), width)
        directions = orthonormal(materialize(moved, "moved-directions"), width)
    # Once more, as rounding leaves the columns slightly askew the first time.
    directions = orthonormal(directions, width)
    projected = sum_vectors(weights.join(directions, "word"), "digest", F.col("weight"), width).join(times, "digest")
    best = np.linalg.eigh(inner_products(projected, width))[1][:, ::-1][:, :dimensions]
    none = F.array_repeat(F.lit(0.0), dimensions)
    return words.join(turn(directions, best), "word", "left").select("word", "rarity", F.coalesce("vector", none).alias("vector"))


def encode_texts(texts: DataFrame, encoder: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``texts`` with ``captured``, the share of a text's length that the encoder keeps, and ``embedding``, its vector of length 1.

    Columns of these names are replaced. Equal texts get equal vectors. Texts without a known word, null ones
    included, get 0 and a vector of zeros.
    """
    texts = texts.drop("captured", "embedding")
    weights = unit_weights(word_counts(texts), encoder)
    found = sum_vectors(weights.join(encoder.select("word", "vector"), "word"), "digest", F.col("weight"), dimensions)
    found = found.withColumn("captured", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    unit = F.when(F.col("captured") >= LEAST_LENGTH, F.transform("vector", lambda x: (x / F.col("captured")).cast("float")))
    # Written, so that a task that runs again can't give equal texts vectors that differ in their last bits.
    found = materialize(found.select("digest", "captured", unit.alias("embedding")), "text-vectors")
    none = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    rows = texts.select(F.struct("*").alias("row"), text_digest()).join(found, "digest", "left")
    return rows.select(
        "row.*", F.coalesce("captured", F.lit(0.0)).alias("captured"), F.coalesce("embedding", none).alias("embedding"),
    )
