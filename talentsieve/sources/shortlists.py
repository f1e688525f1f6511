"""Shortlist CSV files: tokenising, reading back and writing.

Shortlist files arrive as a binary-file listing (``path, content``), one row per
file, as ``spark.read.format("binaryFile")`` produces. Tokenising a file into
CSV records (quotes doubled, line breaks inside quotes, CR LF or LF) is the
one per-file step done in Python, by the standard ``csv`` module in an
Arrow-batched ``mapInPandas``; it emits one row per record with its first line
number. Every check and parse after that is a Spark expression.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.functions.paths import relative_path
from talentsieve.functions.text import strip

# Per-record output of the tokeniser. ``status`` is 'ok', 'empty', 'encoding'
# or 'unreadable' and repeats on every record of a file; a file that is not
# 'ok' has one row with null record fields.
RECORD_SCHEMA = (
    "path string, status string, record_no int, line_num int, cells array<string>"
)


def _tokenise(content: bytes) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Split CSV bytes into ``(record_no, first_line, cells)``; record 0 is the header."""
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", []
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text, newline=""))
    records = []
    start = 1
    try:
        for i, cells in enumerate(reader):
            records.append((i, start, cells))
            start = reader.line_num + 1
    except csv.Error:
        return "unreadable", []
    if not records:
        return "empty", []
    return "ok", records


def _tokenise_batches(batches):
    for pdf in batches:
        out = {"path": [], "status": [], "record_no": [], "line_num": [], "cells": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            status, records = _tokenise(content if content is not None else b"")
            if not records:
                records = [(None, None, None)]
            for record_no, line_num, cells in records:
                out["path"].append(path)
                out["status"].append(status)
                out["record_no"].append(record_no)
                out["line_num"].append(line_num)
                out["cells"].append(cells)
        frame = pd.DataFrame(out)
        frame["record_no"] = frame["record_no"].astype("Int32")
        frame["line_num"] = frame["line_num"].astype("Int32")
        yield frame


def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file in a binary listing (``path, content``)."""
    return files.select("path", "content").mapInPandas(_tokenise_batches, RECORD_SCHEMA)


def data_rows(records: DataFrame) -> DataFrame:
    """Records after the header with some non-blank cell, numbered from 2 in file order.

    Adds ``row_num``, ``width`` and the trimmed ``id``, ``rank_text`` and
    ``score_text`` of four-cell rows.
    """
    body = records.where((F.col("status") == "ok") & (F.col("record_no") >= 1))
    body = body.where(F.exists("cells", lambda c: strip(c) != F.lit("")))
    w = Window.partitionBy("path").orderBy("record_no")
    body = body.withColumn("row_num", (F.row_number().over(w) + 1).cast("int"))
    four = F.size("cells") == 4
    return body.select(
        "path",
        "row_num",
        "line_num",
        "cells",
        F.size("cells").alias("width"),
        F.when(four, strip(F.get("cells", 0))).alias("id"),
        F.when(four, strip(F.get("cells", 1))).alias("rank_text"),
        F.when(four, strip(F.get("cells", 2))).alias("score_text"),
        F.when(four, F.get("cells", 3)).alias("reasoning"),
    )


# An integer written in its canonical decimal form: no sign but '-', no leading zeros.
CANONICAL_INT = r"^(0|-?[1-9][0-9]*)$"
# A decimal numeral with optional sign, fraction and exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Anything Python's float() accepts: decimals with optional underscores between
# digits, exponents, and nan / inf / infinity in any case, with a sign.
_DIGITS = r"[0-9](_?[0-9])*"
FLOAT_LITERAL = (
    rf"^[+-]?(({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)
CANDIDATE_ID = r"^CAND_[0-9]{7}$"


def float_value(text: F.Column) -> F.Column:
    """The double a float literal denotes (NaN and infinities included); null if not one."""
    low = F.lower(text)
    unsigned = F.regexp_replace(low, r"^[+-]", "")
    negative = F.startswith(low, F.lit("-"))
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    numeric = F.regexp_replace(text, "_", "").try_cast("double")
    return F.when(text.rlike(FLOAT_LITERAL), F.coalesce(special, numeric))


def scan_rows(records: DataFrame, trim: bool = True) -> DataFrame:
    """Typed shortlist rows from CSV records: four-cell, non-blank data rows only.

    Ids lose white space at both ends unless ``trim`` is off.
    ``rank`` and ``score`` are null unless the trimmed text is a plain number.
    """
    rows = data_rows(records).where(F.col("width") == 4)
    rank = F.when(
        F.col("rank_text").rlike(r"^[+-]?[0-9]+$"), F.col("rank_text").try_cast("int")
    )
    score = F.when(F.col("score_text").rlike(PLAIN_NUMBER), F.col("score_text").try_cast("double"))
    return rows.select(
        "path",
        "line_num",
        (F.col("id") if trim else F.get("cells", F.lit(0))).alias("candidate_id"),
        rank.alias("rank"),
        score.alias("score"),
        "reasoning",
    )


def read_shortlist_folder(spark: SparkSession, root: str, glob: str | None = "*.csv") -> DataFrame:
    """Binary listing of the files under ``root`` whose names match ``glob`` (every file when None),
    with paths relative to ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(relative_path(F.col("path"), root).alias("path"), "content")


def scan_shortlists(spark: SparkSession, root: str, glob: str | None = "*.csv") -> DataFrame:
    """Read the shortlist files under ``root`` (see :func:`read_shortlist_folder`) back into typed rows."""
    return scan_rows(csv_records(read_shortlist_folder(spark, root, glob)))


def _csv_cell(c: F.Column) -> F.Column:
    """A CSV cell: quoted, with inner quotes doubled, when it holds a comma, quote or line break."""
    needs = c.rlike("[,\"\r\n]")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def shortlist_lines(shortlist: DataFrame) -> DataFrame:
    """One CSV line per shortlist row: ``query_id, rank, line``; 4-place scores, never exponent form."""
    score = F.col("score").cast("decimal(20,4)").cast("string")
    line = F.concat_ws(
        ",",
        _csv_cell(F.coalesce(F.col("candidate_id"), F.lit(""))),
        F.col("rank").cast("string"),
        score,
        _csv_cell(F.coalesce(F.col("reasoning"), F.lit(""))),
    )
    return shortlist.select("query_id", "rank", line.alias("line"))


def write_shortlists(shortlist: DataFrame, out_dir: str) -> str:
    """Write one CSV file per job, ``out_dir/query_id=<id>/shortlist.csv``. Files of other jobs stay.

    Each job's rows go to one task (a job has at most ``top_n`` rows), sorted by
    rank behind the header line; lines end in CR LF and the text is UTF-8
    without a byte-order mark. The text writer names its files ``part-*``; the
    driver then gives each job's single file its ``.csv`` name.
    """
    lines = shortlist_lines(shortlist)
    jobs = shortlist.select("query_id").distinct()
    header = jobs.select("query_id", F.lit(0).alias("rank"), F.lit(",".join(SHORTLIST_HEADER)).alias("line"))
    (
        header.unionByName(lines)
        .repartition("query_id")
        .sortWithinPartitions("query_id", "rank")
        .drop("rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("query_id")
        .option("lineSep", "\r\n")
        .text(out_dir)
    )
    _name_parts(shortlist.sparkSession, out_dir, "shortlist.csv")
    return out_dir


def _name_parts(spark: SparkSession, out_dir: str, name: str) -> None:
    """Rename the one ``part-*`` file in each partition folder of ``out_dir`` to ``name``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = base.getFileSystem(conf)
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(out_dir.rstrip("/") + "/*/part-*")) or []:
        src = status.getPath()
        if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(src.getParent(), name)):
            raise OSError(f"could not rename {src} to {name}")


SHORTLIST_HEADER = ("candidate_id", "rank", "score", "reasoning")


def read_written_shortlists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read files written by :func:`write_shortlists` back into typed rows with their job id."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(out_dir)
        .select("path", "content")
    )
    rows = scan_rows(csv_records(files), trim=False)
    escaped = F.regexp_extract(F.col("path"), r"query_id=([^/]*)/", 1)
    job = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return rows.select(job.alias("query_id"), "rank", "candidate_id", "score", "reasoning")
