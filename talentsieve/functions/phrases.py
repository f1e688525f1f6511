"""Finding many phrases in a text at once."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE = r"[\p{L}\p{N}]"


def _quoted(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E" if text else ""


def phrase_pattern(phrase: str, phrases: Iterable[str]) -> str:
    """A Java regex for ``phrase`` with no letter or digit beside it, except inside a longer one of ``phrases``.

    Each longer phrase that holds this one is ruled out by what would have to
    stand before and after it there, so phrases that only overlap are both found.
    """
    inside = []
    for longer in phrases:
        if len(longer) > len(phrase):
            for start in (m.start() for m in re.finditer(f"(?={re.escape(phrase)})", longer)):
                before, after = longer[:start], longer[start + len(phrase):]
                inside.append(f"(?!(?<=(?<!{_EDGE}){_quoted(before)}){_quoted(phrase + after)}(?!{_EDGE}))")
    return f"(?<!{_EDGE})" + "".join(inside) + _quoted(phrase) + f"(?!{_EDGE})"


def named_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """The different ``phrases`` (in lower case) that a text names, ascending; null text names none.

    Case is ignored. An occurrence counts if no letter or digit touches it and if it
    isn't part of a longer phrase that is named there.
    """
    phrases = sorted(set(phrases))
    lowered = F.lower(F.coalesce(text, F.lit("")))
    found = [F.when(lowered.rlike(phrase_pattern(phrase, phrases)), F.lit(phrase)) for phrase in phrases]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
