"""Near-duplicate documents by SetSketch: banded registers, a joint likelihood, and a check of the full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of
from talentsieve.operators.groups import connected_components, split_large_groups, whole_groups
from talentsieve.session import materialize

#: Words in a shingle, and least similarity of a link in hundredths of the union.
SHINGLE_WORDS, PERCENT = 5, 85
#: Two sets of similarity 0.85 agree in none of the bands with a chance of one in a million.
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register values, and rate of the exponential variables whose minima they hold.
BASE, RATE = 1.001, 20.0
#: Estimates of the similarity spread by about 0.033, so this is four times that below the similarity of a link.
LEAST_ESTIMATE = 0.72
#: Most rows, and most shingles, of a group that one task compares at once; larger groups are dealt into cells.
GROUP_ROWS, GROUP_SHINGLES = 10_000, 5_000_000
SALTS, FACTORS = np.random.default_rng(11).integers(0, 1 << 64, (2, REGISTERS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different shingles of a UTF-8 text.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at ASCII white
    space only. A text of fewer words than ``width`` is one shingle; one without
    words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles, repeat(0)), dtype=np.uint64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty: the level of the least of its exponential variables, one per register.

    Levels are spaced by powers of ``BASE``. The registers of a union of sets are
    the largest of theirs, place by place.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[start:start + 1024, None] ^ SALTS) * FACTORS).min(axis=0))
    variables = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(variables) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest similarity of a set to others, given all their registers and sizes, is at least ``least``.

    The likelihood of the counts of larger, smaller and equal registers has one
    peak, so its slope at ``least`` tells on which side the peak lies. No size may
    be less than ``least`` of the other.
    """
    larger, smaller = (one > others).sum(axis=1), (one < others).sum(axis=1)
    share = size / (size + sizes)
    step = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -np.log1p(-x * step) / np.log(BASE), step / np.log(BASE) / (1 - x * step)

    (p, p_slope), (q, q_slope) = chance(share - (1 - share) * least), chance(1 - share - share * least)
    p_slope, q_slope = p_slope * (1 - share), q_slope * share
    equal = REGISTERS - larger - smaller
    return equal * (p_slope + q_slope) / (1 - p - q) >= larger * p_slope / p + smaller * q_slope / q


def linked_groups(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first row of each row's group, where ``linked`` tells which of some rows a row is linked to.

    A row is compared only with rows that no group has reached yet, so a group in
    which most rows are linked takes few comparisons.
    """
    labels, left = np.arange(size), np.arange(size)
    while len(left):
        seed, left = left[0], left[1:]
        reached = [seed]
        while reached and len(left):
            near = linked(reached.pop(), left)
            found, left = left[near], left[~near]
            labels[found] = seed
            reached += found.tolist()
    return labels


def sketch_documents(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``member`` (a 128-bit hash of the set) and ``registers`` of every row; a null text counts as empty."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, members, registers = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                members.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                registers.append(sketch(shingles).tobytes() if len(shingles) else b"")
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(members, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "member", "registers"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", text_of("text")).mapInArrow(sketches, f"doc_id {kind}, n_shingles long, member binary, registers binary")


def likely_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that join all sets which share a band and are similar by their registers, one row for each set joined.

    Only sets that share a band with another take their registers along.
    """
    width = 2 * BAND_REGISTERS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(BANDS)])
    dealt = sets.select("member", F.explode(bands).alias("band"))
    dealt = dealt.withColumn("times", F.count("*").over(Window.partitionBy("band"))).where("times > 1").drop("times")
    dealt = split_large_groups(materialize(dealt, "shared-bands"), ["band"], "member", GROUP_ROWS)
    keys = ["band", "cell"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in whole_groups(frames, keys):
            registers = np.frombuffer(b"".join(frame["registers"]), "<u2").reshape(len(frame), REGISTERS)
            sizes, labels = frame["n_shingles"].to_numpy(), np.arange(len(frame))
            for start, end in zip(edges[:-1], edges[1:]):
                def linked(row: int, others: np.ndarray) -> np.ndarray:
                    row, others = start + row, start + others
                    near = 100 * np.minimum(sizes[row], sizes[others]) >= percent * np.maximum(sizes[row], sizes[others])
                    near[near] = likely_similar(registers[row], registers[others[near]], sizes[row], sizes[others[near]], LEAST_ESTIMATE * percent / PERCENT)
                    return near

                labels[start:end] = start + linked_groups(end - start, linked)
            yield _joined(frame["member"].to_numpy(), labels)

    rows = dealt.join(sets.select("member", "n_shingles", "registers"), "member")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a binary, b binary").distinct()


def _joined(members: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return pd.DataFrame({"a": members[labels[moved]], "b": members[moved]})


def confirmed_links(documents: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Links ``a``, ``b`` that join the sets of each cluster (``node``, ``component``) whose full shingle sets are similar enough."""
    wanted = clusters.select(F.col("node").alias("member"), F.col("component").alias("cluster")).join(sets.select("member", "first", "n_shingles"), "member")
    wanted = split_large_groups(wanted, ["cluster"], "member", GROUP_SHINGLES, one_in=1, weight=F.col("n_shingles"))
    texts = documents.select(F.col("doc_id").alias("first"), text_of("text").alias("text"))
    texts = texts.join(wanted.select("first", "member").distinct(), "first").select("member", "text")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for member, text in zip(*(column.cast(pa.large_binary()) for column in batch.columns)):
                found = shingle_set(text.as_py(), width)
                # Rows with one id can have different texts.
                if xxhash.xxh3_128_digest(found.tobytes()) == member.as_py():
                    yield pa.RecordBatch.from_arrays([pa.array([member.as_py()], pa.binary()), pa.array([found.view(np.int64)])], names=["member", "shingles"])

    full = texts.mapInArrow(shingles, "member binary, shingles array<long>").dropDuplicates(["member"])
    keys = ["cluster", "cell"]

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in whole_groups(frames, keys, 1_000):
            sizes, labels = frame["shingles"].map(len).to_numpy(), np.arange(len(frame))
            for start, end in zip(edges[:-1], edges[1:]):
                size = sizes[start:end]
                different, terms = np.unique(np.concatenate(frame["shingles"].iloc[start:end].to_numpy()), return_inverse=True)
                first, mark = np.cumsum(size) - size, np.zeros(len(different), dtype=np.int64)

                def linked(row: int, others: np.ndarray) -> np.ndarray:
                    own = terms[first[row]:first[row] + size[row]]
                    mark[own] = 1
                    starts = np.cumsum(size[others]) - size[others]
                    at = np.arange(size[others].sum()) + np.repeat(first[others] - starts, size[others])
                    common = np.add.reduceat(mark[terms[at]], starts)
                    mark[own] = 0
                    return 100 * common >= percent * (size[row] + size[others] - common)

                labels[start:end] = start + linked_groups(end - start, linked)
            yield _joined(frame["member"].to_numpy(), labels)

    rows = wanted.select("member", *keys).join(full, "member")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(verify, "a binary, b binary").distinct()


def near_duplicate_sets(documents: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that share at least ``percent`` hundredths of their different shingles, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (different ones),
    ``component_id``, the smallest ``doc_id`` of the group, and ``kept``, whether
    the row has that id. Equal sets are reduced to one before the search. Texts
    without words, null ones included, are linked with nothing. Rows without an
    id get no component and aren't kept; rows that share an id are linked by
    their own texts. Other columns are not read.
    """
    rows = materialize(sketch_documents(documents, width), "sketches")
    full = rows.where("n_shingles > 0")
    sets = full.where("doc_id is not null").groupBy("member").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    sets = materialize(sets, "sets")
    clusters = materialize(connected_components(likely_links(sets, percent)), "clusters")
    groups = connected_components(confirmed_links(documents, sets, clusters, percent, width))
    named = sets.select("member", "first").join(groups, F.col("member") == F.col("node"), "left")
    named = materialize(named.select("member", "first", F.coalesce("component", "member").alias("group")), "groups")
    named = named.join(named.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("member", "component_id")
    found = full.join(named, "member", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by its five-word shingles."""
    return near_duplicate_sets(read_table(spark, tables_dir, "documents"))
