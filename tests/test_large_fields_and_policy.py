"""Long CSV fields, exports of single jobs, and jobs under another policy."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from talentsieve.plans import profiles
from talentsieve.policy import DEFAULT_POLICY
from talentsieve.sources.shortlists import _tokenise, read_written_shortlists, write_shortlists


def test_a_reason_of_any_length_is_read():
    status, records = _tokenise(b'candidate_id,rank,score,reasoning\r\nCAND_0000001,1,0.5,"' + b"x" * 200_000 + b'"\r\n')
    assert status == "ok" and len(records[1][2][3]) == 200_000


def test_writing_one_job_leaves_the_others(spark, tmp_path):
    schema = "query_id string, candidate_id string, rank int, score double, reasoning string"
    for query, reason in (("j1", "a"), ("j2", "b"), ("j1", "c")):
        write_shortlists(spark.createDataFrame([(query, "CAND_0000001", 1, 0.5, reason)], schema), str(tmp_path))
    rows = read_written_shortlists(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r.reasoning) for r in rows) == [("j1", "c"), ("j2", "b")]


def test_jobs_follow_the_given_day(spark, sf001):
    later = replace(DEFAULT_POLICY, as_of=_year_after(DEFAULT_POLICY.as_of))
    now, then = (profiles.days_inactive(spark, sf001, p).agg(F.sum("days_inactive")).first()[0] for p in (DEFAULT_POLICY, later))
    assert then > now
    now, then = (profiles.reject_inactive(spark, sf001, p).where("rejected").count() for p in (DEFAULT_POLICY, later))
    assert then > now


def _year_after(day):
    return f"{int(day[:4]) + 1}{day[4:]}" if isinstance(day, str) else day + timedelta(days=365)
