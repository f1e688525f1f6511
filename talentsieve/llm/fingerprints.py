"""Near-duplicate documents by SimHash: fingerprints of whole texts, and a trie self-join over them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.hamming import near_fingerprints
from talentsieve.llm.tables import broadcast_if_small, read_table
from talentsieve.operators.groups import connected_components
from talentsieve.session import materialize

#: Words in a shingle, most differing bits of a link, and the seed of the shingle hash (that of Spark's xxhash64).
SHINGLE_WORDS, DISTANCE, SEED = 3, 3, 42


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at ASCII white
    space only. Shingles count as often as they occur. A text of fewer words
    than ``width`` is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row; a null text counts as empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.fromiter((simhash(text.as_py() or b"", width) for text in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.astype(np.int64))], names=["doc_id", "print"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(prints, f"doc_id {kind}, print long")


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of the group. Equal
    fingerprints are reduced to one before the search, so exact copies cost
    nothing there. Rows without an id get no component. Other columns are not read.
    """
    prints = materialize(fingerprint_documents(documents, width), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    nodes = first.where("first is not null").withColumnRenamed("first", "member")
    links = near_fingerprints(nodes, distance).select(F.col("root").alias("a"), F.col("member").alias("b"))
    moved = materialize(connected_components(links).where("node <> component"), "components")
    groups = first.join(broadcast_if_small(moved), F.col("first") == F.col("node"), "left")
    groups = materialize(groups.select("print", F.coalesce("component", "first").alias("component_id")), "groups")
    return prints.join(groups, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates; rows without an id stay."""
    groups = near_duplicates(documents, width, distance)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return documents.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*documents.columns)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
