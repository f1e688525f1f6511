"""Ingest jobs: profile dump files, job documents and shortlist files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.paths import relative_path
from talentsieve.session import materialize, scratch_path
from talentsieve.sources.dumps import read_json_arrays, read_jsonl
from talentsieve.sources.jobs import job_quarantine, jobs_table, parse_job_files
from talentsieve.sources.shortlists import csv_records, scan_rows
from talentsieve.sources.tables import read_table


def profile_ingest_jsonl_folder(spark: SparkSession, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read every ``*.jsonl`` / ``*.jsonl.gz`` file under ``root``: ``(records, quarantine)`` with relative paths."""
    records, quarantine = read_jsonl(spark, root, strict)
    return (
        records.withColumn("path", relative_path(F.col("path"), root)),
        quarantine.withColumn("path", relative_path(F.col("path"), root)),
    )


def profile_ingest_json_array_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read every ``*.json`` array file under ``root``: ``(records, quarantine)`` with relative paths."""
    records, quarantine = read_json_arrays(spark, root)
    return (
        records.withColumn("path", relative_path(F.col("path"), root)),
        quarantine.withColumn("path", relative_path(F.col("path"), root)),
    )


def job_description_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(query_id, jd_text)`` row per readable uploaded job document."""
    return jobs_table(parse_job_files(read_table(spark, tables_dir, "job_files")))


def job_description_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, reason)`` of the uploaded job documents that cannot be read."""
    return job_quarantine(parse_job_files(read_table(spark, tables_dir, "job_files")))


def write_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables ``jobs`` and ``quarantine`` under ``out_dir``; returns the jobs table read back.

    By default ``out_dir`` is a fresh folder under the checkpoint folder.
    """
    parsed = materialize(parse_job_files(read_table(spark, tables_dir, "job_files")), "job-documents")
    base = (out_dir or scratch_path(spark, "jobs")).rstrip("/")
    jobs_table(parsed).write.mode("overwrite").parquet(f"{base}/jobs")
    job_quarantine(parsed).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/jobs")


def shortlist_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records of every submitted shortlist file."""
    return csv_records(read_table(spark, tables_dir, "shortlist_files"))


def shortlist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted shortlist files read back into typed rows."""
    return scan_rows(shortlist_records(spark, tables_dir))
