"""Date parsing with a strict ``yyyy-MM-dd`` form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: Column) -> Column:
    """Parse text of the exact form ``yyyy-MM-dd`` into a date; anything else is null.

    The regex rejects partial forms such as ``2026-05`` and compact ones such as
    ``20260501``; ``try_to_date`` then rejects impossible days such as
    ``2026-02-30``.
    """
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def days_between(c: Column, as_of: dt.date) -> Column:
    """Whole days from the date text ``c`` to ``as_of``; null if ``c`` is not a valid date."""
    return F.datediff(F.lit(as_of), iso_date(c))
