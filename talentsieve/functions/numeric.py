"""Numeric helpers: clamping and rounding that agrees with Python's ``round``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant 2**27 + 1, used to split a double into two halves
# whose products are exact.
_SPLITTER = 134217729.0


def clamp(c: Column, low: float, high: float) -> Column:
    """``max(low, min(high, c))`` as Python evaluates it."""
    return F.greatest(F.lit(low), F.least(F.lit(high), c))


def py_round(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals exactly as Python's ``round`` does.

    Python rounds the exact binary value to nearest, ties to even. Computing
    ``x * 10**places`` in doubles can itself round, turning a value just above or
    below a half into an apparent tie. The rounding error of that product is
    recovered exactly (Dekker's two-product with a Veltkamp split), and an
    apparent tie is broken in the direction of the error. ``x`` should be a
    column reference, as the formula uses it several times.
    """
    scale = float(10**places)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    n = (
        F.when(tie & (err > 0), fl + F.lit(1.0))
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(n / F.lit(scale))


def py_round_np(x: np.ndarray, places: int) -> np.ndarray:
    """The same rounding as :func:`py_round`, over a NumPy array of doubles."""
    x = np.asarray(x, dtype=np.float64)
    scale = float(10**places)
    p = x * scale
    c = x * _SPLITTER
    hi = c - (c - x)
    err = (hi * scale - p) + (x - hi) * scale
    fl = np.floor(p)
    tie = (p - fl) == 0.5
    n = np.where(tie & (err > 0), fl + 1.0, np.where(tie & (err < 0), fl, np.rint(p)))
    return n / scale
