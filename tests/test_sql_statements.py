"""Whole-table jobs against SQL statements of the same result, run by DuckDB over the same files."""

import math
import os

import duckdb
import pytest

from talentsieve.plans import profiles, quality, scoring_sql, screening_sql

TABLES = ["profiles", "profile_vectors", "job_vectors"]

CASES = [
    (profiles.reject_experience, screening_sql.EXPERIENCE_REJECTS_SQL),
    (profiles.reject_inactive, screening_sql.INACTIVE_REJECTS_SQL),
    (profiles.reject_location, screening_sql.LOCATION_REJECTS_SQL),
    (profiles.reject_services_only, screening_sql.SERVICES_ONLY_REJECTS_SQL),
    (profiles.reject_research_only, screening_sql.RESEARCH_ONLY_REJECTS_SQL),
    (profiles.reject_off_domain, screening_sql.OFF_DOMAIN_REJECTS_SQL),
    (profiles.reject_irrelevant, screening_sql.IRRELEVANT_REJECTS_SQL),
    (profiles.disqualify_inactive, screening_sql.INACTIVE_GATE_SQL),
    (profiles.disqualify_location, screening_sql.LOCATION_GATE_SQL),
    (profiles.days_inactive, screening_sql.DAYS_INACTIVE_SQL),
    (profiles.reject_reason_counts, screening_sql.REJECT_REASON_COUNTS_SQL),
    (profiles.screen_summary, screening_sql.SCREEN_SUMMARY_SQL),
    (quality.vector_quality_report, quality.VECTOR_QUALITY_SQL),
    (profiles.honeypot_score, scoring_sql.HONEYPOT_SCORE_SQL),
    (profiles.honeypot_penalty, scoring_sql.HONEYPOT_PENALTY_SQL),
    (profiles.availability_multiplier, scoring_sql.AVAILABILITY_SQL),
    (profiles.engagement_multiplier, scoring_sql.ENGAGEMENT_SQL),
    (profiles.fit_multiplier, scoring_sql.FIT_SQL),
    (profiles.lexical_score, scoring_sql.LEXICAL_SCORE_SQL),
]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    got = [tuple(r) for r in job(spark, tables_dir).collect()]
    want = duck_rows(tables_dir, sql)
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:5]
