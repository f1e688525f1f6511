"""Column-expression building blocks shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so expressions stay inside whole-stage code generation.
"""

from talentsieve.functions.dates import days_between, iso_date
from talentsieve.functions.numeric import clamp, py_round
from talentsieve.functions.text import contains_any, empty_if_null, norm, strip

__all__ = [
    "clamp",
    "contains_any",
    "days_between",
    "empty_if_null",
    "iso_date",
    "norm",
    "py_round",
    "strip",
]
