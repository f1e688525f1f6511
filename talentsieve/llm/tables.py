"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bytes of a table that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def broadcast_if_small(written: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for a written table of numbers, short texts and arrays of numbers if it has at most ``most`` bytes.

    Beyond that Spark shuffles. A row counts with its overhead in a hash table.
    """
    arrays = [F.coalesce(F.size(name), F.lit(0)) for name, kind in written.dtypes if kind.startswith("array")]
    values = sum(arrays, F.lit(len(written.columns) + 6)) * 8
    size = written.agg(F.sum(values.cast("long"))).first()[0] or 0
    return F.broadcast(written) if size <= most else written


def text_of(column: str) -> Column:
    """The column as text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
