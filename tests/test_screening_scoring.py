"""Hand-worked cases on both sides of every screening threshold, score and text template."""

import copy

import pytest
from pyspark.sql import functions as F

from conftest import base_record, featured_frame, records_frame
from talentsieve.operators import scoring, screening, text


def variant(**changes):
    """The base record with nested changes given as 'part.field' keys."""
    rec = copy.deepcopy(base_record())
    for key, value in changes.items():
        part, _, field = key.partition("__")
        if field:
            rec[part][field] = value
        else:
            rec[part] = value
    return rec


def reason_of(spark, rec):
    row = screening.screen(records_frame(spark, [rec])).collect()[0]
    return row["filter_reason"], row["honeypot_score"]


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, ""),
        ({"profile__years_of_experience": 3.9}, "insufficient_yoe"),
        ({"profile__years_of_experience": 4.0}, ""),
        ({"profile__years_of_experience": None}, "insufficient_yoe"),
        (
            {"signals__open_to_work_flag": False, "signals__recruiter_response_rate": 0.09,
             "signals__last_active_date": "2025-12-02"},
            "ghost_candidate",
        ),
        (
            {"signals__open_to_work_flag": False, "signals__recruiter_response_rate": 0.09,
             "signals__last_active_date": "2025-12-03"},
            "",
        ),
        (
            {"signals__open_to_work_flag": False, "signals__recruiter_response_rate": 0.09,
             "signals__last_active_date": "bad"},
            "ghost_candidate",
        ),
        (
            {"signals__open_to_work_flag": False, "signals__recruiter_response_rate": 0.09,
             "signals__last_active_date": "20250101"},
            "ghost_candidate",
        ),
        ({"profile__country": "USA"}, "location_mismatch"),
        ({"profile__country": " IN "}, ""),
        ({"profile__country": "\tindia\n"}, ""),
        ({"profile__country": ""}, ""),
        ({"profile__country": None}, ""),
        ({"profile__country": "USA", "signals__willing_to_relocate": True}, ""),
        ({"profile__years_of_experience": 3.9, "profile__country": "USA"}, "insufficient_yoe"),
        ({"career_history": [dict(base_record()["career_history"][0], company="Navigate Labs")]}, "consulting_only"),
        ({"career_history": [dict(base_record()["career_history"][0], industry="Education")]}, "research_only"),
        ({"career_history": [dict(base_record()["career_history"][0], title="Postdoc, NLP")]}, "research_only"),
        ({"career_history": []}, ""),
        ({"career_history": None}, ""),
    ],
)
def test_screen_reasons(spark, changes, expected):
    assert reason_of(spark, variant(**changes))[0] == expected


def skill(name, level="intermediate", months=12):
    return {"name": name, "proficiency": level, "endorsements": 1, "duration_months": months}


def test_off_domain_and_irrelevant(spark):
    rec = variant(skills=[skill("YOLO"), skill("SLAM"), skill("ROS"), skill("Python")])
    assert reason_of(spark, rec)[0] == "wrong_domain_cv_speech_robotics"
    rec = variant(skills=[skill("YOLO"), skill("yolo "), skill("SLAM")])
    assert reason_of(spark, rec)[0] == ""
    rec = variant(
        skills=[skill("Excel")],
        career_history=[dict(base_record()["career_history"][0], title="Accountant")],
    )
    assert reason_of(spark, rec)[0] == "no_relevant_ai_ml_skills"
    rec = variant(
        skills=[skill("Excel")],
        career_history=[dict(base_record()["career_history"][0], title="Research Engineer, Platform")],
    )
    # 'research engineer' contains 'search engineer'; but the only role is research, so that rule fires first
    assert reason_of(spark, rec)[0] == "research_only"


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"skills": [skill(f"s{i}", "expert", 0) for i in range(5)]}, 0.40),
        ({"skills": [skill(f"s{i}", "expert", 0) for i in range(4)]}, 0.0),
        ({"skills": [skill(f"s{i}", "Expert", 0) for i in range(5)]}, 0.0),
        ({"career_history": [dict(base_record()["career_history"][0], start_date="2024-06-01")]}, 0.35),
        ({"career_history": [dict(base_record()["career_history"][0], start_date="2024-6-01")]}, 0.0),
        ({"skills": [skill(f"s{i}", "expert" if i < 16 else "beginner", 3) for i in range(26)]}, 0.25),
        (
            {"profile__current_title": " HR Manager",
             "skills": [skill(n) for n in ("python", "faiss", "bert", "nlp", "rag")]},
            0.30,
        ),
        ({"signals__profile_completeness_score": 100, "signals__last_active_date": "2024-05-31"}, 0.15),
        ({"signals__profile_completeness_score": 100, "signals__last_active_date": "2024-06-01"}, 0.0),
        ({"signals__profile_completeness_score": 100, "signals__last_active_date": "bad"}, 0.0),
    ],
)
def test_honeypot(spark, changes, expected):
    df = featured_frame(spark, [variant(**changes)])
    got = df.select(scoring.honeypot_score().alias("h")).collect()[0]["h"]
    assert got == pytest.approx(expected)


def scores(spark, rec, sem):
    df = scoring.with_rank_inputs(records_frame(spark, [rec]))
    df = df.withColumn("semantic_score", F.lit(sem))
    return scoring.with_final_score(df).collect()[0]


def test_multipliers_base_record(spark):
    row = scores(spark, base_record(), 0.4)
    assert row["availability"] == 1.25
    assert row["engagement"] == 1.30
    assert row["fit"] == 1.15
    assert row["honeypot_penalty"] == 1.0
    assert row["final_score"] == 0.7475
    assert scores(spark, base_record(), 0.6)["final_score"] == 1.0
    assert scores(spark, base_record(), -0.1)["final_score"] == 0.0


def unclamped():
    return variant(
        signals__last_active_date="2026-02-16",
        signals__open_to_work_flag=False,
        signals__notice_period_days=90,
        signals__recruiter_response_rate=0.5,
        signals__verified_phone=False,
        signals__github_activity_score=40,
        signals__saved_by_recruiters_30d=0,
        signals__interview_completion_rate=0.5,
        signals__skill_assessment_scores={},
        profile__location="Mumbai",
    )


def test_multipliers_without_clamps(spark):
    row = scores(spark, unclamped(), 0.5)
    assert row["availability"] == pytest.approx(0.80)
    assert row["engagement"] == pytest.approx(1.12)
    assert row["fit"] == pytest.approx(1.05)
    assert row["final_score"] == 0.4704


def test_gates_zero_the_score(spark):
    ghost = variant(
        signals__open_to_work_flag=False, signals__recruiter_response_rate=0.04, signals__last_active_date="2020-01-01"
    )
    assert scores(spark, ghost, 0.9)["final_score"] == 0.0
    not_ghost = variant(
        signals__open_to_work_flag=False, signals__recruiter_response_rate=0.05, signals__last_active_date="2020-01-01"
    )
    assert scores(spark, not_ghost, 0.9)["final_score"] > 0.0
    away = variant(profile__country=" Germany ")
    assert scores(spark, away, 0.9)["final_score"] == 0.0


def test_days_inactive_bounds(spark):
    recs = [
        variant(candidate_id="a", signals__last_active_date="2026-07-01"),
        variant(candidate_id="b", signals__last_active_date="2026-05"),
        variant(candidate_id="c", signals__last_active_date=None),
        variant(candidate_id="d", signals__last_active_date="2026-05-02"),
        variant(candidate_id="e", signals__last_active_date="2026-02-30"),
    ]
    df = featured_frame(spark, recs).select("candidate_id", scoring.days_inactive().alias("d"))
    got = {r["candidate_id"]: r["d"] for r in df.collect()}
    assert got == {"a": 0, "b": 999, "c": 999, "d": 30, "e": 999}


def test_engagement_assessment_keys(spark):
    rec = variant(signals__skill_assessment_scores={"NLP": 50, "nlp": 90, "Excel": 0})
    df = featured_frame(spark, [rec]).select(scoring.engagement().alias("e"))
    # mean of the two relevant keys is 70: +0.05; github 75 +0.20, saves +0.08, interview +0.05
    assert df.collect()[0]["e"] == pytest.approx(1.30)


def test_lexical_score(spark):
    rec = variant(
        profile__years_of_experience=6.0,
        skills=[skill("Python"), skill("PYTHON"), skill(" FAISS "), skill("BERT")],
    )
    df = featured_frame(spark, [rec]).select(scoring.lexical_score().alias("s"))
    # distinct relevant: python, bert -> 0.30 + 0.10 + 0.10
    assert df.collect()[0]["s"] == pytest.approx(0.5)


def test_embed_text_matches_worked_example(spark):
    df = featured_frame(spark, [base_record()]).select(text.embed_text().alias("t"))
    assert df.collect()[0]["t"] == (
        "Search engineer | Builds ranking systems. | ML Engineer at Acme: Shipped vector search. | "
        "Skills: FAISS (30m), Python (72m) | B.Tech in CS from State University"
    )


@pytest.mark.parametrize(
    "rank, expected_tail",
    [
        (20, "Strong fit — open to work; short notice (30d)."),
        (21, "Moderate fit — open to work."),
        (61, "Marginal — limited signals; retained on skill adjacency."),
    ],
)
def test_template_reasoning(spark, rank, expected_tail):
    df = featured_frame(spark, [base_record()]).select(text.template_reasoning(F.lit(rank)).alias("r"))
    assert df.collect()[0]["r"] == "6-yr ML Engineer at Acme; skills: Python, FAISS. " + expected_tail


def test_template_reasoning_unclamped_case(spark):
    df = featured_frame(spark, [unclamped()]).select(text.reasoning_verdict(F.lit(1)).alias("r"))
    assert df.collect()[0]["r"] == "Strong fit — GitHub 40/100; product co exp. Note: inactive 105d."


def test_reasoning_lead_without_company(spark):
    rec = variant(profile__current_company="", profile__current_title=None, skills=[skill("Go")])
    df = featured_frame(spark, [rec]).select(text.reasoning_lead().alias("r"))
    assert df.collect()[0]["r"] == "6-yr Engineer ; skills: applied ML."


def test_retrieval_document(spark):
    df = featured_frame(spark, [base_record()]).select(text.retrieval_document().alias("d"))
    assert df.collect()[0]["d"] == (
        "Current Title:\nML Engineer\n\nYears of Experience:\n6.5\n\nHeadline:\nSearch engineer\n\n"
        "Professional Summary:\nBuilds ranking systems.\n\nSkills:\n- Python (Advanced)\n- FAISS (Expert)\n"
        "- Go (Beginner)\n\nCareer History:\n\nML Engineer | Acme\nShipped vector search.\n\n"
        "Education:\nB.Tech in CS"
    )


def test_context_history_cut(spark):
    long = "x" * 99 + " " + "y" * 10
    rec = variant(career_history=[dict(base_record()["career_history"][0], description=long, title=None)])
    df = featured_frame(spark, [rec]).select(text.context_history().alias("h"))
    assert df.collect()[0]["h"] == "- Unknown at Acme: " + "x" * 99 + " ..."
