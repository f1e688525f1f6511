"""Laws of the current-record merge on the odd tables (nulls, repeats, equal export keys)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from talentsieve.plans.runs import upsert_current, write_current
from talentsieve.functions.records import content_hash
from talentsieve.sources.profiles import current_profiles
from talentsieve.sources.tables import read_table


def keyed(df):
    """Rows as comparable tuples: id, export keys and a hash of the whole record."""
    return sorted(
        tuple(r) for r in df.select("candidate_id", "exported_at", "source_file", content_hash(df).alias("h")).collect()
    )


def test_merge_is_idempotent_and_one_row_per_id(spark, data_dir):
    exports = read_table(spark, os.path.join(data_dir, "odd"), "profiles")
    once = current_profiles(exports)
    assert once.count() == exports.select("candidate_id").distinct().count()
    assert keyed(current_profiles(once)) == keyed(once)


def test_older_rows_never_change_the_result(spark, data_dir):
    exports = read_table(spark, os.path.join(data_dir, "odd"), "profiles")
    older = exports.withColumn("exported_at", F.col("exported_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "profile", F.lit(None).cast(exports.schema["profile"].dataType)
    )
    assert keyed(current_profiles(exports.unionByName(older))) == keyed(current_profiles(exports))


def test_upsert_applies_later_rows_once(spark, data_dir, tmp_path):
    exports = read_table(spark, os.path.join(data_dir, "sf0.001"), "profiles")
    first_id = exports.select("candidate_id").orderBy("candidate_id").first()[0]
    later = exports.where(F.col("candidate_id") == first_id).withColumn(
        "exported_at", F.lit(dt.datetime(2026, 6, 2))
    ).withColumn("source_file", F.lit("exports/2026-06-02/later.jsonl"))
    current = write_current(exports, str(tmp_path / "v1"))
    v2 = upsert_current(current, later, str(tmp_path / "v2"))
    v3 = upsert_current(v2, later, str(tmp_path / "v3"))
    assert v2.count() == current.count()
    assert v2.where(F.col("candidate_id") == first_id).first()["source_file"] == "exports/2026-06-02/later.jsonl"
    assert keyed(v3) == keyed(v2)


def test_a_hot_candidate_reduces_map_side(spark, data_dir):
    exports = read_table(spark, os.path.join(data_dir, "sf0.01"), "profiles")
    hot_id = exports.select("candidate_id").orderBy("candidate_id").first()[0]
    n = exports.count()
    # Made-up repeats of one candidate's rows, about half as many as all other rows, each a minute apart.
    hot = exports.where(F.col("candidate_id") == hot_id)
    per_row = n // (2 * hot.count()) + 1
    copies = hot.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(per_row)))).withColumn(
        "exported_at", F.col("exported_at") + F.make_interval(mins=F.col("k"))
    ).drop("k")
    skewed = exports.unionByName(copies).repartition(8)
    merged = current_profiles(skewed)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning")  # partial step sits below
    assert merged.count() == exports.select("candidate_id").distinct().count()
    latest = merged.where(F.col("candidate_id") == hot_id).first()["exported_at"]
    assert latest == hot.unionByName(copies).agg(F.max("exported_at")).first()[0]
