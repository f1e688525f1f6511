"""Job descriptions: word-processor (.docx) files into one text per job.

Files arrive as a binary-file listing (``path, content``), one row per file.
Opening the zip container and reading its ``word/document.xml`` part is a
per-file step done with the standard library in an Arrow-batched
``mapInPandas``; the text of each body paragraph is joined in Spark's
schema. Text inside tables, headers and footers is not body paragraph text.
"""

from __future__ import annotations

import io
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"

PARSED_SCHEMA = "path string, query_id string, jd_text string, reason string"


def _paragraph_text(p: ET.Element) -> str:
    parts = []
    for node in p.iter():
        if node.tag == _W + "t":
            parts.append(node.text or "")
        elif node.tag == _W + "tab":
            parts.append("\t")
        elif node.tag in (_W + "br", _W + "cr"):
            parts.append("\n")
    return "".join(parts)


def docx_text(content: bytes) -> tuple[str | None, str | None]:
    """``(text, None)`` for a readable document, else ``(None, reason)``.

    The text is the document body's paragraphs in order, each stripped of
    white space at both ends, empty ones dropped, joined by newlines.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
            try:
                xml = z.read("word/document.xml")
            except KeyError:
                return None, "no word/document.xml part"
    except (zipfile.BadZipFile, EOFError, ValueError, OSError) as exc:
        return None, f"not a readable zip container: {type(exc).__name__}"
    except Exception as exc:  # any other failure to open the container
        return None, f"unreadable document: {type(exc).__name__}"
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, "document.xml is not well-formed XML"
    body = root.find(_W + "body")
    if body is None:
        return "", None
    paragraphs = [_paragraph_text(p).strip() for p in body.findall(_W + "p")]
    return "\n".join(p for p in paragraphs if p), None


def _parse_batches(batches):
    for pdf in batches:
        texts, reasons = [], []
        for content in pdf["content"]:
            text, reason = docx_text(content if content is not None else b"")
            texts.append(text)
            reasons.append(reason)
        yield pd.DataFrame(
            {"path": pdf["path"], "query_id": pdf["query_id"], "jd_text": texts, "reason": reasons}
        )


def query_id_of(path: F.Column) -> F.Column:
    """The file name without folder and without a ``.docx`` suffix."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"(?i)\.docx$", "")


def parse_job_files(files: DataFrame) -> DataFrame:
    """``path, query_id, jd_text, reason`` per file; ``reason`` is set for unreadable files."""
    listing = files.select("path", query_id_of(F.col("path")).alias("query_id"), "content")
    return listing.mapInPandas(_parse_batches, PARSED_SCHEMA)


def jobs_table(parsed: DataFrame) -> DataFrame:
    """``query_id, jd_text`` for the readable documents."""
    return parsed.where(F.col("reason").isNull()).select("query_id", "jd_text")


def job_quarantine(parsed: DataFrame) -> DataFrame:
    """``path, reason`` for the unreadable documents."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "reason")


def read_job_folder(spark: SparkSession, root: str) -> DataFrame:
    """Binary listing of every ``.docx`` file under ``root``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.docx")
        .load(root)
        .select("path", "content")
    )
