"""Incremental screening over arriving export files, checked against the batch merge."""

import copy
import datetime as dt

from pyspark.sql import functions as F

from conftest import base_record, records_frame
from talentsieve.operators.screening import screen
from talentsieve.sources.profiles import current_profiles
from talentsieve.streaming import exports


def record(cid: str, yoe: float) -> dict:
    rec = copy.deepcopy(base_record())
    rec["candidate_id"] = cid
    rec["profile"]["years_of_experience"] = yoe
    return rec


def write_export(spark, folder: str, name: str, rows: list[tuple[dict, str]]) -> None:
    """One export file: records with their export times (made-up test candidates)."""
    frames = []
    for rec, stamp in rows:
        frames.append(
            records_frame(spark, [rec])
            .withColumn("source_file", F.lit(f"dumps/{name}.jsonl"))
            .withColumn("exported_at", F.lit(dt.datetime.fromisoformat(stamp)))
        )
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def run_once(spark, src, out, ckpt):
    query = exports.start_screening(spark, f"{src}/*", out, ckpt, available_now=True)
    query.awaitTermination(120)
    assert query.exception() is None


def test_stream_keeps_latest_export_and_matches_batch(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_export(spark, src, "day1", [(record("CAND_0000001", 6.0), "2026-03-01 10:00:00"),
                                      (record("CAND_0000002", 3.0), "2026-03-01 10:00:00")])
    run_once(spark, src, out, ckpt)
    first = {r["candidate_id"]: r["filter_reason"] for r in exports.latest_screening(spark, out).collect()}
    assert first == {"CAND_0000001": "", "CAND_0000002": "insufficient_yoe"}

    # A later export fixes candidate 2; a late row for candidate 1 is older than its current record.
    write_export(spark, src, "day2", [(record("CAND_0000002", 7.0), "2026-03-02 10:00:00"),
                                      (record("CAND_0000001", 1.0), "2026-02-01 10:00:00")])
    run_once(spark, src, out, ckpt)
    got = {r["candidate_id"]: r["filter_reason"] for r in exports.latest_screening(spark, out).collect()}
    assert got == {"CAND_0000001": "", "CAND_0000002": ""}

    # Same answer as the batch merge over every file.
    batch = screen(current_profiles(spark.read.parquet(f"{src}/*")))
    assert {r["candidate_id"]: r["filter_reason"] for r in batch.collect()} == got


def test_incremental_screening_of_a_table_equals_batch_screening(spark, data_dir):
    import os

    from talentsieve.plans import profiles

    tables = os.path.join(data_dir, "sf0.001")
    streamed = exports.screen_exports_incrementally(spark, tables)
    batch = profiles.screen_profiles(spark, tables)
    streamed = streamed.select(*batch.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
