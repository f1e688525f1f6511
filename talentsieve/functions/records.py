"""Row-level helpers over whole nested records: how complete a row is, and a hash of its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentsieve.schema import RECORD_COLUMNS


def completeness(columns: list[str] = RECORD_COLUMNS[1:]) -> Column:
    """Number of non-null record fields of a row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def _hashable(schema: T.StructType, name: str) -> Column:
    """A column with the same content as ``name`` that ``xxhash64`` accepts: maps become entry arrays."""
    dtype = schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.map_entries(F.col(name))
    if isinstance(dtype, T.StructType) and any(isinstance(f.dataType, T.MapType) for f in dtype.fields):
        return F.struct(*[
            (F.map_entries(F.col(name)[f.name]) if isinstance(f.dataType, T.MapType) else F.col(name)[f.name]).alias(f.name)
            for f in dtype.fields
        ])
    return F.col(name)


def content_hash(df: DataFrame, columns: list[str] = RECORD_COLUMNS) -> Column:
    """A 64-bit hash of a row's record fields, nested values included.

    Like Spark's ``xxhash64`` it skips null values, so rows that differ only in
    which fields are null can share a hash. It serves as a cheap last tie-break,
    not as a test of distinctness.
    """
    schema = df.schema
    return F.xxhash64(*[_hashable(schema, c) for c in columns])
