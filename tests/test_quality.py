"""Profile schema checks on hand-built records (made up for the tests)."""

import copy
import datetime as dt

from pyspark.sql import functions as F

from conftest import base_record, records_frame
from talentsieve.operators.quality import profile_violations


def rows(spark, recs):
    return records_frame(spark, recs).withColumn("exported_at", F.lit(dt.datetime(2026, 5, 1)))


def found(spark, recs):
    return sorted((r["candidate_id"], r["field"], r["rule"]) for r in profile_violations(rows(spark, recs)).collect())


def test_base_record_is_clean(spark):
    assert found(spark, [base_record()]) == []


def test_each_rule_family_fires(spark):
    rec = copy.deepcopy(base_record())
    rec["candidate_id"] = "cand-0000001 "
    rec["profile"]["years_of_experience"] = 55.0
    rec["skills"][1]["proficiency"] = "Expert"
    rec["career_history"][0]["start_date"] = "2026-05"
    rec["signals"]["notice_period_days"] = -1
    rec["signals"]["skill_assessment_scores"] = {"Python": 120.0}
    rec["education"][0]["end_year"] = 2040
    rec["signals"]["preferred_work_mode"] = "Remote"
    cid = rec["candidate_id"]
    assert found(spark, [rec]) == sorted([
        (cid, "candidate_id", "pattern"),
        (cid, "profile.years_of_experience", "range"),
        (cid, "skills[1].proficiency", "enum"),
        (cid, "career_history[0].start_date", "date"),
        (cid, "signals.notice_period_days", "range"),
        (cid, "signals.skill_assessment_scores.Python", "range"),
        (cid, "education[0].end_year", "range"),
        (cid, "signals.preferred_work_mode", "enum"),
    ])


def test_required_fields_and_lengths(spark):
    rec = copy.deepcopy(base_record())
    rec["career_history"] = []
    rec["profile"]["summary"] = None
    rec["skills"].append(None)
    rec["education"] = [rec["education"][0]] * 6
    cid = rec["candidate_id"]
    assert found(spark, [rec]) == sorted([
        (cid, "career_history", "length"),
        (cid, "profile.summary", "required"),
        (cid, "skills[3]", "required"),
        (cid, "education", "length"),
    ])


def test_repeated_id_once_per_id_on_distinct_rows(spark):
    a = base_record()
    b = copy.deepcopy(a)
    b["signals"]["connection_count"] = 101
    got = found(spark, [a, copy.deepcopy(a), b, copy.deepcopy(b)])
    assert got == [(a["candidate_id"], "candidate_id", "repeated_id")]
    assert found(spark, [a, copy.deepcopy(a)]) == []


def test_rows_differing_only_in_which_field_is_null_are_distinct(spark):
    a = copy.deepcopy(base_record())
    a["profile"]["headline"], a["profile"]["summary"] = None, "same text"
    b = copy.deepcopy(base_record())
    b["profile"]["headline"], b["profile"]["summary"] = "same text", None
    got = [r for r in found(spark, [a, b]) if r[2] == "repeated_id"]
    assert got == [(a["candidate_id"], "candidate_id", "repeated_id")]
