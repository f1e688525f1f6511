"""Web archives: WARC files with an index of their records, and reading records back by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of
from talentsieve.session import materialize, scratch_path

#: Records are read together if at most so many bytes lie between them, and up to so many bytes at once.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: The time of capture, as the page table has none.
DATE = "1970-01-01T00:00:00Z"
INDEX = "file string, offset long, length long, page_id string, url string, payload_digest string, payload_bytes long, record_type string, refers_to string"


def base32_sha1(column: Column) -> Column:
    """The SHA-1 digest of a text as 32 upper-case base-32 letters, from Spark's own functions."""
    digest = F.sha1(column.cast("binary"))
    eights = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*eights)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page_id: str | None, url: str | None, html: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block += b"" if revisit else html
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}"]
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id}>"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a WARC record for every page, one file per task, and return the written index of all records.

    A null html is an empty payload. Of the pages with equal payloads of at
    least ``least_revisit`` bytes, the one with the smallest ``page_id`` is
    stored as a response and the others as revisits of it; smaller payloads are
    always stored. Pages without an id are responses of their own. The index
    (file, offset, length, URL, digest and so on) names only files of tasks
    that ended well, so what a lost executor leaves behind is never read.
    ``folder`` is any location that ``pyarrow.fs`` can open from all executors.
    """
    pages = pages.select("page_id", "url", text_of("html").alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    digests = materialize(pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= least_revisit)).select("page_id", "digest"), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    again = materialize(digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    kind = dict(pages.dtypes)["page_id"]
    pages = pages.join(again, ["page_id", "digest"], "left")
    # Ids go through pandas as text, which keeps them exact beside nulls.
    pages = pages.withColumns({"page_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
        offset, out = 0, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                html = (row.html or "").encode()
                data = record(row.page_id, row.url, html, row.digest, row.refers_to)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                rows.append((name, offset, len(data), row.page_id, row.url, row.digest, len(html), "response" if row.refers_to is None else "revisit", row.refers_to))
                offset += len(data)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    index = pages.mapInPandas(write, INDEX)
    return materialize(index.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")}), "archive-index")


def read_ranges(store: fs.FileSystem, path: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes at each sorted (offset, length), with neighbouring ranges fetched in one read."""
    with store.open_input_file(path) as file:
        start = 0
        while start < len(ranges):
            end = start + 1
            while end < len(ranges) and ranges[end][0] - sum(ranges[end - 1]) <= GAP_BYTES and sum(ranges[end]) - ranges[start][0] <= RANGE_BYTES:
                end += 1
            begin = ranges[start][0]
            data = file.read_at(sum(ranges[end - 1]) - begin, begin)
            yield from (data[offset - begin:offset - begin + length] for offset, length in ranges[start:end])
            start = end


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects back from their archives.

    Index rows are sorted by file and offset, so that each task reads a few long
    ranges. Returns ``page_id``, ``url``, ``html`` (null for a revisit, whose
    payload is that of ``refers_to``), ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, all taken from the archive but the two
    ids. A stored payload that doesn't match its digest raises an error.
    """
    kind = dict(index.dtypes)["page_id"]
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            entries = batch.itertuples(index=False)
            for name, group in groupby(entries, key=lambda entry: entry.file):
                group = list(group)
                for entry, data in zip(group, read_ranges(store, f"{root}/{name}", [(e.offset, e.length) for e in group])):
                    head, http, payload = parse_record(data)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = head["WARC-Type"] == "response"
                    if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name} at {entry.offset}: the payload doesn't match its digest")
                    size = len(payload) if stored else int(http["Content-Length"])
                    rows.append((entry.page_id, entry.url, payload.decode() if stored else None, size, digest, head["WARC-Type"], entry.refers_to))
            yield pd.DataFrame(rows, columns=["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    wanted = index.select("file", "offset", "length", F.col("page_id").cast("string"), "url", F.col("refers_to").cast("string")).repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    schema = "page_id string, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return wanted.mapInPandas(read, schema).withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read all records back and describe them."""
    folder = scratch_path(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder).drop("html")
