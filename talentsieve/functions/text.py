"""String helpers with the exact semantics the screening rules need."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four
# information separators U+001C..U+001F, which Java's \s does not include.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def empty_if_null(c: Column) -> Column:
    """Null text counts as the empty string."""
    return F.coalesce(c, F.lit(""))


def strip(c: Column) -> Column:
    """Remove Unicode white space at both ends; null becomes ''.

    Spark's ``trim`` only removes spaces, so tabs, newlines and no-break spaces
    would survive it.
    """
    return F.regexp_replace(empty_if_null(c), _STRIP_PATTERN, "")


def norm(c: Column) -> Column:
    """Strip, then lower-case; null becomes ''."""
    return F.lower(strip(c))


def literal_alternation(words: Iterable[str]) -> str:
    """A Java regex matching any of ``words`` literally, as a plain substring."""
    parts = [r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in words]
    return "(?:" + "|".join(parts) + ")"


def contains_any(c: Column, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words`` as a substring, ignoring word boundaries."""
    return c.rlike(literal_alternation(words))


def _sql_string(w: str) -> str:
    return "'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lit_array(words: Iterable[str]) -> Column:
    """A constant array<string> of ``words``, built as one SQL expression rather than one literal per word."""
    words = list(words)
    if not words:
        return F.array().cast("array<string>")
    return F.expr("array(" + ", ".join(_sql_string(w) for w in words) + ")")


def safe_size(c: Column) -> Column:
    """Number of elements, 0 for a null array (whatever ``spark.sql.legacy.sizeOfNull`` says)."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))
