"""Quality-report jobs and id lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentsieve.operators.quality import profile_violations, vector_quality
from talentsieve.plans.ingest import shortlist_scan
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import scratch_path
from talentsieve.sources.profiles import load_current_profiles
from talentsieve.sources.tables import read_table

RECORD_FIELDS = ["profile", "career_history", "skills", "signals"]


def profile_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every schema violation of every profile export row, and each id repeated on distinct rows.

    Writes the table ``violations`` under ``out_dir`` (by default a fresh folder
    under the checkpoint folder) and returns it read back.
    """
    path = (out_dir or scratch_path(spark, "profile-quality")).rstrip("/") + "/violations"
    profile_violations(read_table(spark, tables_dir, "profiles")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vector_quality_report(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-table summary of null, wrong-width, NaN, infinite, all-zero and repeated vectors."""
    return vector_quality(
        read_table(spark, tables_dir, "profile_vectors"),
        read_table(spark, tables_dir, "job_vectors"),
        policy.vector_dim,
    )


def lookup_profiles_for(current: DataFrame, ids: DataFrame) -> DataFrame:
    """Full current records of the given ids, compared exactly; each id once.

    A semi join: the id set is never collected to the driver, and adaptive
    execution broadcasts it at run time when it is small.
    """
    wanted = ids.select("candidate_id").where("candidate_id IS NOT NULL").distinct()
    return current.join(wanted, "candidate_id", "left_semi").select("candidate_id", *RECORD_FIELDS)


def lookup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records of every candidate id named in a submitted shortlist."""
    return lookup_profiles_for(load_current_profiles(spark, tables_dir, RECORD_FIELDS), shortlist_scan(spark, tables_dir))


def _vector_summary_sql(table: str, key: str, dim: int) -> str:
    return f"""SELECT '{table}' AS "table", rows, null_vectors, wrong_dimension, with_nan, with_infinity, all_zero,
       repeated_ids,
       (null_vectors + wrong_dimension + with_nan + with_infinity + all_zero + repeated_ids) = 0 AS ok
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
         count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> {dim}) AS wrong_dimension,
         count(*) FILTER (WHERE list_bool_or(list_transform(embedding, lambda x: isnan(x)))) AS with_nan,
         count(*) FILTER (WHERE list_bool_or(list_transform(embedding, lambda x: isinf(x)))) AS with_infinity,
         count(*) FILTER (WHERE embedding IS NOT NULL
                          AND coalesce(list_bool_and(list_transform(embedding, lambda x: x = 0)), true)) AS all_zero,
         (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS repeated_ids
  FROM {table}
)"""


# The vector summary stated as plain SQL (DuckDB dialect), to test the job against.
VECTOR_QUALITY_SQL = (
    _vector_summary_sql("profile_vectors", "candidate_id", DEFAULT_POLICY.vector_dim)
    + "\nUNION ALL\n"
    + _vector_summary_sql("job_vectors", "query_id", DEFAULT_POLICY.vector_dim)
)
