"""Jobs read only what they need, encode each text once and write their tables."""

import os
import re
import uuid

import numpy as np
import pytest

from talentsieve.plans import explain, ingest, profiles


def scanned(df) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", df._jdf.queryExecution().toString()))


@pytest.mark.parametrize("job, fields", [
    (profiles.reject_experience, "profile:struct<years_of_experience:double>"),
    (profiles.reject_services_only, "career_history:array<struct<company:string>>"),
    (profiles.context_skills, "skills:array<struct<name:string>>"),
])
def test_narrow_jobs_read_only_their_fields(spark, sf001, job, fields):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert scanned(job(spark, sf001)) == f"struct<candidate_id:string,{fields},source_file:string,exported_at:timestamp>"


def test_funnel_encodes_each_text_once(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    seen = str(tmp_path)

    def encoder():
        def encode(texts):
            with open(os.path.join(seen, uuid.uuid4().hex), "w") as out:
                out.write(str(len(texts)))
            return np.array([[1.0 + len(t), 1.0 + t.count("a"), 1.0 + t.count("e")] for t in texts])
        return encode

    rows = explain.funnel(spark, tables, encoder_factory=encoder, dim=3).collect()
    survivors = profiles.screening_survivors(spark, tables).count()
    jobs = ingest.job_description_ingest(spark, tables).count()
    assert sum(int((tmp_path / name).read_text()) for name in os.listdir(seen)) == survivors + jobs
    per_job = min(100, survivors)
    assert sorted((r["query_id"], r["rank"]) for r in rows) == sorted(
        (q["query_id"], k) for q in ingest.job_description_ingest(spark, tables).collect() for k in range(1, per_job + 1))
    assert all(r["reasoning"] for r in rows)
