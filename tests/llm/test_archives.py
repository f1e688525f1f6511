"""WARC files as an exact round trip."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from talentsieve.llm.archives import read_archives, write_archives

PAGES = [(5, "http://a/", "<p>één\r\n\r\n</p>"), (3, None, "<p>één\r\n\r\n</p>"), (9, "http://b/\n x", None), (8, "http://c/", ""), (7, "http://d/", "z" * 200_000), (2, "u", "<i>"), (3, None, "<p>één\r\n\r\n</p>"), (None, "n", "<i>")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*row, "x") for row in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = write_archives(pages.drop("digest"), str(tmp_path))
    rows = read_archives(index, str(tmp_path)).collect()
    assert len(rows) == len(PAGES)
    html = {i: h or "" for i, _, h in PAGES}
    for row in rows:
        data = html[row.page_id].encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = min(i for i, h in html.items() if i is not None and h == html[row.page_id])
        again = row.page_id is not None and first != row.page_id
        assert (row.record_type, row.refers_to, row.html) == (("revisit", first, None) if again else ("response", None, html[row.page_id]))


def test_files_are_gzip_members_that_the_index_covers(spark, tmp_path):
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("ab"), F.col("id").cast("int")).alias("html"))
    index = write_archives(pages, str(tmp_path), least_revisit=1)
    entries = index.orderBy("file", "offset").collect()
    for name in {e.file for e in entries}:
        data = (tmp_path / name).read_bytes()
        own = [e for e in entries if e.file == name]
        assert own[0].offset == 0 and sum(e.length for e in own) == len(data)
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(own)
    chosen = read_archives(index.where("page_id % 7 = 3"), str(tmp_path)).collect()
    assert {r.page_id: r.html for r in chosen} == {k: "ab" * k for k in range(3, 40, 7)}


def test_small_payloads_are_stored_and_empty_tables_pass(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r.record_type for r in write_archives(pages, str(tmp_path), least_revisit=3).collect()} == {"response"}
    assert read_archives(write_archives(pages.limit(0), str(tmp_path)), str(tmp_path)).count() == 0
