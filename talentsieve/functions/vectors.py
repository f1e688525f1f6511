"""Vector column predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite_values(c: Column) -> Column:
    """Every element is present and finite (no null, NaN or infinity)."""
    return F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF)))


def valid_vector(c: Column, dim: int) -> Column:
    """Usable for search: not null, ``dim`` wide, finite and not all zero."""
    return F.coalesce(
        c.isNotNull()
        & (F.size(c) == F.lit(dim))
        & finite_values(c)
        & F.exists(c, lambda x: x != F.lit(0.0)),
        F.lit(False),
    )


def dot(a: Column, b: Column) -> Column:
    """Inner product summed left to right in doubles."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
