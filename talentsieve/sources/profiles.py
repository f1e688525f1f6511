"""Profile exports: merging repeated exports into one current record per candidate.

Exports repeat candidates: a later file can carry changed signals, a file can
be loaded twice, and late rows can arrive in a later file with an older
``exported_at``. The current record of a candidate is its row with the greatest
``exported_at``, then the greatest ``source_file``. Rows equal in both are
normally exact repeats; when they differ, the row with more of the requested
record fields filled wins, then the greater hash of what was requested, so the
choice never depends on the order in which tasks see the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.records import completeness, content_hash
from talentsieve.schema import RECORD_COLUMNS
from talentsieve.sources.tables import read_table


def current_profiles(exports: DataFrame, fields: list[str] = RECORD_COLUMNS[1:]) -> DataFrame:
    """One row per exact ``candidate_id``: the latest export of that candidate, with the given record fields.

    Written as a ``max_by`` aggregate rather than a ranking window: the
    aggregate combines map-side, so each task ships one row per candidate it
    saw, and a candidate repeated across a third of all rows still reduces in
    the partial aggregation before the shuffle. No field is parsed, validated or
    defaulted. The result is idempotent and ignores rows older than the winner.
    Fields that aren't asked for are neither read nor shuffled.
    """
    columns = ["candidate_id", *fields, "source_file", "exported_at"]
    order = F.struct("exported_at", "source_file", completeness(fields), content_hash(exports, ["candidate_id", *fields]))
    latest = exports.groupBy("candidate_id").agg(F.max_by(F.struct(*columns), order).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in columns])


def current_values(exports: DataFrame, fields: list[str], **values: Column) -> DataFrame:
    """``candidate_id`` and values worked out from each candidate's current record.

    ``fields`` names the record fields that the values are made from. The values
    are made before the merge, so the scan reads only the nested fields behind
    them and the shuffle carries only the values.
    """
    rows = exports.withColumn("filled", completeness(fields))
    rows = rows.select("candidate_id", "exported_at", "source_file", "filled", *[value.alias(name) for name, value in values.items()])
    order = F.struct("exported_at", "source_file", "filled", F.xxhash64(*values))
    return rows.groupBy("candidate_id").agg(F.max_by(F.struct(*values), order).alias("v")).select("candidate_id", "v.*")


def load_current_profiles(spark: SparkSession, tables_dir: str, fields: list[str] = RECORD_COLUMNS[1:]) -> DataFrame:
    """Current profiles from the ``profiles`` export table."""
    return current_profiles(read_table(spark, tables_dir, "profiles"), fields)
