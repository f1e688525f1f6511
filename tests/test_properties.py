"""Properties of the scores and plans: clamps hold for any signals, and results do not depend on partitioning."""

import copy
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import base_record, featured_frame
from talentsieve.operators import scoring
from talentsieve.plans import profiles, shortlist
from talentsieve.policy import DEFAULT_POLICY as P


def maybe_num(lo, hi):
    return st.one_of(st.none(), st.floats(lo, hi, allow_nan=False))


def maybe_int(lo, hi):
    return st.one_of(st.none(), st.integers(lo, hi))


SIGNALS = st.fixed_dictionaries({
    "last_active_date": st.one_of(st.none(), st.sampled_from(["2026-05-31", "2025-01-01", "2026-07-01", "bad", ""])),
    "open_to_work_flag": st.one_of(st.none(), st.booleans()),
    "notice_period_days": maybe_int(-5, 400),
    "recruiter_response_rate": maybe_num(-1, 2),
    "verified_email": st.one_of(st.none(), st.booleans()),
    "verified_phone": st.one_of(st.none(), st.booleans()),
    "github_activity_score": maybe_num(-1, 150),
    "saved_by_recruiters_30d": maybe_int(-1, 20),
    "interview_completion_rate": maybe_num(-1, 2),
    "profile_completeness_score": maybe_num(-10, 200),
    "skill_assessment_scores": st.one_of(st.none(), st.dictionaries(
        st.sampled_from(["Python", "python", "NLP", "Excel"]), st.floats(-50, 150, allow_nan=False), max_size=3)),
    "willing_to_relocate": st.one_of(st.none(), st.booleans()),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(signals=SIGNALS, yoe=maybe_num(-5, 60), location=st.sampled_from([None, "Pune", "Delhi", ""]))
def test_multipliers_stay_within_their_clamps(spark, signals, yoe, location):
    rec = copy.deepcopy(base_record())
    rec["signals"].update(signals)
    rec["profile"]["years_of_experience"] = yoe
    rec["profile"]["location"] = location
    row = featured_frame(spark, [rec]).select(
        scoring.availability().alias("a"), scoring.engagement().alias("e"), scoring.fit().alias("f"),
        scoring.honeypot_score().alias("h"),
    ).collect()[0]
    assert P.availability_range[0] <= row["a"] <= P.availability_range[1]
    assert P.engagement_range[0] <= row["e"] <= P.engagement_range[1]
    assert P.fit_range[0] <= row["f"] <= P.fit_range[1]
    assert 0.0 <= row["h"] <= 1.0


def test_reason_counts_and_survivors_add_up(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    summary = profiles.screen_summary(spark, tables).collect()[0]
    rejected = sum(r["rejected"] for r in profiles.reject_reason_counts(spark, tables).collect())
    assert rejected + summary["passed"] == summary["total"]
    assert profiles.screening_survivors(spark, tables).count() == summary["passed"]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                sorted(tuple(r) for r in profiles.screen_profiles(spark, tables).collect()),
                sorted(tuple(r) for r in shortlist.candidate_shortlist(spark, tables).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screening_and_scoring_plans_run_no_python(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for df in (profiles.screen_profiles(spark, tables), profiles.fit_multiplier(spark, tables),
               profiles.honeypot_score(spark, tables), profiles.reject_reason_counts(spark, tables)):
        text = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
            assert node not in text


def test_shortlist_plan_has_no_global_sort(spark, data_dir):
    text = plan_text(shortlist.candidate_shortlist(spark, os.path.join(data_dir, "sf0.01")))
    assert "rangepartitioning" not in text
    assert "SinglePartition" not in text
