"""Screening as it stood on past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.records import completeness
from talentsieve.operators.screening import F_ACTIVE_DAYS, first_reason, with_features
from talentsieve.plans.candidates import RECORD_FIELDS
from talentsieve.policy import DEFAULT_POLICY, REASONS, Policy
from talentsieve.sources.tables import read_table

#: First day of the weekly history.
FIRST_DAY = dt.date(2026, 1, 5)
WEEK = dt.timedelta(days=7)


def weekly_labels(exports: DataFrame, first: dt.date, weeks: int, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``candidate_id`` and ``labels``, the screening result on each of ``weeks`` days from ``first``, a week apart.

    A day's label comes from the latest export before that day, with idle time
    counted up to it; it is null before a candidate's first export and '' for
    those who pass. Only the rule on idle time depends on the day, so each
    export is screened twice, as active and as idle, and not once for each day.
    What is shuffled is these two labels and a date, for one row per candidate
    and week at most.
    """
    rows = with_features(exports, policy).withColumn("idle_days", F.col(F_ACTIVE_DAYS) - (policy.as_of - first).days)
    rows = rows.withColumn(F_ACTIVE_DAYS, F.lit(0)).withColumn("if_active", first_reason(policy))
    rows = rows.withColumn(F_ACTIVE_DAYS, F.lit(policy.ghost_idle_days + 1)).withColumn("if_idle", first_reason(policy))
    start = int(dt.datetime.combine(first, dt.time(), dt.timezone.utc).timestamp() * 1_000_000)
    passed = F.floor((F.unix_micros("exported_at") - F.lit(start)) / F.lit(WEEK // dt.timedelta(microseconds=1)))
    rows = rows.withColumn("week", F.greatest(F.lit(0), passed + 1).cast("int")).where(F.col("week") < weeks)
    values = ["idle_days", "if_active", "if_idle"]
    order = F.struct("exported_at", "source_file", completeness(RECORD_FIELDS), F.xxhash64(*values))
    latest = rows.groupBy("candidate_id", "week").agg(F.max_by(F.struct(*values), order).alias("result"))
    versions = latest.groupBy("candidate_id").agg(F.array_sort(F.collect_list(F.struct("week", "result"))).alias("versions"))

    def label(week: Column) -> Column:
        result = F.get(F.reverse(F.filter("versions", lambda version: version["week"] <= week)), F.lit(0))["result"]
        idle = F.coalesce(result["idle_days"] + week * WEEK.days, F.lit(policy.unknown_idle_days))
        return F.when(idle > policy.ghost_idle_days, result["if_idle"]).otherwise(result["if_active"])

    return versions.select("candidate_id", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), label).alias("labels"))


def screening_history(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_DAY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many candidates passed screening or fell to each rule, every week from ``first`` to the policy's day.

    ``arrived`` counts those who had another result, or no record yet, a week before.
    """
    weeks = (policy.as_of - first) // WEEK + 1
    labels = weekly_labels(read_table(spark, tables_dir, "profiles"), first, weeks, policy)
    results = labels.select("labels", F.posexplode("labels").alias("week", "filter_reason")).where("filter_reason is not null")
    before = F.when(F.col("week") > 0, F.get("labels", F.col("week") - 1))
    counts = results.groupBy("week", "filter_reason").agg(F.count("*").alias("candidates"), F.count_if(~before.eqNullSafe(F.col("filter_reason"))).alias("arrived"))
    every = spark.range(weeks).select(F.col("id").cast("int").alias("week"), F.explode(F.array(*map(F.lit, ("", *REASONS)))).alias("filter_reason"))
    none = F.lit(0).cast("long")
    return every.join(counts, ["week", "filter_reason"], "left").select(
        F.date_add(F.lit(first), F.col("week") * WEEK.days).alias("day"), "filter_reason",
        F.coalesce("candidates", none).alias("candidates"), F.coalesce("arrived", none).alias("arrived"),
    )
