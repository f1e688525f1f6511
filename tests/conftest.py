import json
import os

import pytest
from pyspark.sql import SparkSession

from talentsieve.schema import CANDIDATE_DDL
from talentsieve.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=4, app="talentsieve-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def base_record() -> dict:
    """A hand-built candidate record (made up for the tests) that passes every rule."""
    return {
        "candidate_id": "CAND_0000001",
        "profile": {
            "anonymized_name": "Test Person", "headline": "Search engineer",
            "summary": "Builds ranking systems.", "location": "Pune, Maharashtra", "country": "India",
            "years_of_experience": 6.5, "current_title": "ML Engineer", "current_company": "Acme",
            "current_company_size": "51-200", "current_industry": "Software",
        },
        "career_history": [{
            "company": "Acme", "title": "ML Engineer", "start_date": "2019-06-01", "end_date": None,
            "duration_months": 84, "is_current": True, "industry": "Software", "company_size": "51-200",
            "description": "Shipped vector search.",
        }],
        "education": [{
            "institution": "State University", "degree": "B.Tech", "field_of_study": "CS",
            "start_year": 2015, "end_year": 2019,
        }],
        "skills": [
            {"name": "Python", "proficiency": "advanced", "endorsements": 9, "duration_months": 72},
            {"name": "FAISS", "proficiency": "expert", "endorsements": 4, "duration_months": 30},
            {"name": "Go", "proficiency": "beginner", "endorsements": 0},
        ],
        "signals": {
            "profile_completeness_score": 90, "signup_date": "2023-01-01", "last_active_date": "2026-05-02",
            "open_to_work_flag": True, "profile_views_received_30d": 10, "applications_submitted_30d": 1,
            "recruiter_response_rate": 0.8, "avg_response_time_hours": 5,
            "skill_assessment_scores": {"Python": 80, "Excel": 10}, "connection_count": 100,
            "endorsements_received": 13, "notice_period_days": 30,
            "expected_salary_range_inr_lpa": {"min": 25, "max": 40}, "preferred_work_mode": "hybrid",
            "willing_to_relocate": False, "github_activity_score": 75, "search_appearance_30d": 20,
            "saved_by_recruiters_30d": 3, "interview_completion_rate": 0.9, "offer_acceptance_rate": -1,
            "verified_email": True, "verified_phone": True, "linkedin_connected": True,
        },
    }


def records_frame(spark: SparkSession, records: list[dict]):
    """Parse records with the declared schema, as the JSON readers do."""
    lines = [json.dumps(r) for r in records]
    return spark.read.schema(CANDIDATE_DDL).json(spark.sparkContext.parallelize(lines, 1))


def featured_frame(spark: SparkSession, records: list[dict]):
    """Parsed records with the shared per-profile features that rule and score columns read."""
    from talentsieve.operators.screening import with_features

    return with_features(records_frame(spark, records))
