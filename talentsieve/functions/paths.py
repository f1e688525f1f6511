"""File paths as the readers report them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URI scheme with its authority, as in ``file:``, ``file://`` or ``hdfs://host:8020``.
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to the ``root`` folder, comparing both without scheme and authority."""
    prefix = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    bare = F.regexp_replace(path, _SCHEME, "")
    return F.when(
        F.startswith(bare, F.lit(prefix)), F.substring(bare, len(prefix) + 1, 1 << 30)
    ).otherwise(path)
