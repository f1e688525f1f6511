"""Skill jobs against plain versions over whole tables."""

import dataclasses
from collections import Counter
from itertools import combinations

import pytest

from talentsieve.plans import ingest, profiles, shortlist, skills
from talentsieve.policy import DEFAULT_POLICY
from talentsieve.sources.profiles import load_current_profiles

from conftest import base_record, records_frame
from test_phrases import plain_named


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def names(spark, tables):
    rows = load_current_profiles(spark, tables, ["skills"]).collect()
    return {r.candidate_id: {(s.name or "").strip().lower() for s in r.skills or [] if s is not None} for r in rows}


def test_review_of_submissions(spark, tables, names):
    screened = {r.candidate_id: r for r in profiles.screen_profiles(spark, tables).collect()}
    expected = {}
    for r in ingest.shortlist_scan(spark, tables).collect():
        known = screened.get(r.candidate_id.strip())
        row = (r.candidate_id.strip(), "unknown", None, None, None)
        if known:
            claimed = [s for s in plain_named(r.reasoning, DEFAULT_POLICY.relevant) if s not in names[known.candidate_id]]
            row = (known.candidate_id, "rejected" if known.filter_reason else "passed", known.filter_reason, known.honeypot_score, claimed)
        expected[r.path, r.line_num] = row
    found = {tuple(r)[:2]: tuple(r)[2:] for r in skills.submission_review(spark, tables).collect()}
    assert found == expected


def test_skill_gaps(spark, tables, names):
    wanted = {r.query_id: plain_named(r.jd_text, DEFAULT_POLICY.relevant) for r in ingest.job_description_ingest(spark, tables).collect()}
    expected = {}
    for r in shortlist.candidate_shortlist(spark, tables).collect():
        asked, has = wanted.get(r.query_id, []), names[r.candidate_id]
        matched = [s for s in asked if s in has]
        expected[r.query_id, r.rank] = (r.candidate_id, matched, [s for s in asked if s not in has], len(matched) / len(asked) if asked else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in skills.shortlist_skill_gaps(spark, tables).collect()} == expected


def test_cost_of_requirements(spark, tables, names):
    passed = [names[r.candidate_id] for r in profiles.screen_profiles(spark, tables).where("passed_hard_filters").collect()]
    expected = {}
    for r in ingest.job_description_ingest(spark, tables).collect():
        asked = set(plain_named(r.jd_text, DEFAULT_POLICY.relevant))
        for skill in asked:
            excluded = sum(asked - has == {skill} for has in passed)
            expected[r.query_id, skill] = (sum(skill in has for has in passed), sum(asked <= has for has in passed), excluded)
    assert expected
    assert {tuple(r)[:2]: tuple(r)[2:] for r in skills.requirement_cost(spark, tables).collect()} == expected


@pytest.mark.parametrize("asked", [["faiss"], ["faiss", "python"], ["faiss", "python", "bm25"], ["faiss", "python", "bm25", "nlp"]])
def test_cost_of_few_requirements(spark, tmp_path, monkeypatch, asked):
    """Jobs that ask for one to three skills, over made-up candidates with every mix of them."""
    entries = ("bm25", "faiss", "nlp", "python")
    policy = dataclasses.replace(DEFAULT_POLICY, nlp_ir=entries, required=entries)
    mixes = [set(c) for n in range(5) for c in combinations(entries, n)]
    records = [base_record() | {"candidate_id": f"C{k}", "skills": [{"name": s} for s in sorted(mix)]} for k, mix in enumerate(mixes)]
    table = records_frame(spark, records).selectExpr("*", "timestamp'2026-05-01' as exported_at", "'a' as source_file")
    table.write.parquet(f"{tmp_path}/profiles.parquet")
    jobs = spark.createDataFrame([("job", " and ".join(asked)), ("other", "nothing")], "query_id string, jd_text string")
    monkeypatch.setattr(skills, "job_description_ingest", lambda *_: jobs)
    found = {r.skill: (r.with_skill, r.with_all, r.excluded) for r in skills.requirement_cost(spark, str(tmp_path), policy).collect()}
    assert found == {s: (8, 2 ** (4 - len(asked)), 2 ** (4 - len(asked))) for s in asked}


def test_requirements_are_compared_with_candidates_once(spark, tmp_path, monkeypatch):
    """Made-up records: one without skills, one with null names, and a job text that came twice."""
    skill_lists = {"none": None, "odd": [{"name": None}, {"name": " FAISS "}, {"name": "faiss"}], "all": [{"name": s} for s in ("bm25", "faiss", "python")]}
    records = [base_record() | {"candidate_id": name, "skills": found} for name, found in skill_lists.items()]
    table = records_frame(spark, records).selectExpr("*", "timestamp'2026-05-01' as exported_at", "'a' as source_file")
    table.write.parquet(f"{tmp_path}/profiles.parquet")
    jobs = spark.createDataFrame([("job", "Faiss, BM25")] * 2 + [("empty", None)], "query_id string, jd_text string")
    monkeypatch.setattr(skills, "job_description_ingest", lambda *_: jobs)
    result = skills.requirement_cost(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == [("job", "bm25", 1, 1, 1)] * 2 + [("job", "faiss", 2, 1, 0)] * 2
    # What is left to do reads the skill sets for the people with each skill only.
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Relation [has#") == 1


def test_unlisted_skills(spark, tables, names):
    p = DEFAULT_POLICY
    entries = sorted({*p.off_domain, *p.nlp_ir, *p.required, *p.hype})
    reasons = {r.candidate_id: r.filter_reason for r in profiles.screen_profiles(spark, tables).collect()}
    relevant = {c for c, has in names.items() if has & set(p.relevant)}
    share = len(relevant) / len(names)
    listed = Counter(s for has in names.values() for s in has if s and s not in entries)
    found = {r.skill: r for r in skills.unlisted_skills(spark, tables).collect()}
    assert {s: r.candidates for s, r in found.items()} == listed
    for skill, r in found.items():
        having = [c for c, has in names.items() if skill in has]
        assert r.with_relevant == sum(c in relevant for c in having)
        assert r.rejected == sum(reasons[c] == "no_relevant_ai_ml_skills" for c in having)
        assert r.lift == pytest.approx(r.with_relevant / len(having) / share)
        squashed = "".join(filter(str.isalnum, skill))
        assert r.near_entry == next((e for e in entries if "".join(filter(str.isalnum, e)) == squashed), None)
