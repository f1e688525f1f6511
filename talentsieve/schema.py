"""Declared schemas of the tables the jobs read and write.

Profiles are always read with an explicit nested schema: inference would turn
the open-keyed assessment map into a struct and guess types from one sample.
Dates stay text so that a bad date takes its default instead of failing a scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROFILE_DDL = (
    "anonymized_name STRING, headline STRING, summary STRING, location STRING, country STRING, "
    "years_of_experience DOUBLE, current_title STRING, current_company STRING, "
    "current_company_size STRING, current_industry STRING"
)
CAREER_DDL = (
    "company STRING, title STRING, start_date STRING, end_date STRING, duration_months INT, "
    "is_current BOOLEAN, industry STRING, company_size STRING, description STRING"
)
EDUCATION_DDL = (
    "institution STRING, degree STRING, field_of_study STRING, start_year INT, end_year INT, "
    "grade STRING, tier STRING"
)
SKILL_DDL = "name STRING, proficiency STRING, endorsements INT, duration_months INT"
CERTIFICATION_DDL = "name STRING, issuer STRING, year INT"
LANGUAGE_DDL = "language STRING, proficiency STRING"
SIGNALS_DDL = (
    "profile_completeness_score DOUBLE, signup_date STRING, last_active_date STRING, "
    "open_to_work_flag BOOLEAN, profile_views_received_30d INT, applications_submitted_30d INT, "
    "recruiter_response_rate DOUBLE, avg_response_time_hours DOUBLE, "
    "skill_assessment_scores MAP<STRING, DOUBLE>, connection_count INT, endorsements_received INT, "
    "notice_period_days INT, expected_salary_range_inr_lpa STRUCT<min: DOUBLE, max: DOUBLE>, "
    "preferred_work_mode STRING, willing_to_relocate BOOLEAN, github_activity_score DOUBLE, "
    "search_appearance_30d INT, saved_by_recruiters_30d INT, interview_completion_rate DOUBLE, "
    "offer_acceptance_rate DOUBLE, verified_email BOOLEAN, verified_phone BOOLEAN, "
    "linkedin_connected BOOLEAN"
)

# One candidate record, as exported.
CANDIDATE_DDL = (
    "candidate_id STRING, "
    f"profile STRUCT<{PROFILE_DDL}>, "
    f"career_history ARRAY<STRUCT<{CAREER_DDL}>>, "
    f"education ARRAY<STRUCT<{EDUCATION_DDL}>>, "
    f"skills ARRAY<STRUCT<{SKILL_DDL}>>, "
    f"certifications ARRAY<STRUCT<{CERTIFICATION_DDL}>>, "
    f"languages ARRAY<STRUCT<{LANGUAGE_DDL}>>, "
    f"signals STRUCT<{SIGNALS_DDL}>"
)


def candidate_schema() -> T.StructType:
    """The candidate record as a StructType (needs an active session to parse the DDL)."""
    return T.StructType.fromDDL(CANDIDATE_DDL)


# The record columns of a candidate, in order.
RECORD_COLUMNS = [
    "candidate_id", "profile", "career_history", "education", "skills", "certifications",
    "languages", "signals",
]

# Columns of an exported profile row: the record plus where and when it was exported.
EXPORT_COLUMNS = RECORD_COLUMNS + ["source_file", "exported_at"]

# Published shortlist row.
SHORTLIST_COLUMNS = ["candidate_id", "rank", "score", "reasoning"]
SHORTLIST_HEADER = ",".join(SHORTLIST_COLUMNS)

SCREENED_COLUMNS = [
    "candidate_id",
    "passed_hard_filters",
    "filter_reason",
    "honeypot_score",
    "years_of_experience",
    "text_to_embed",
]
