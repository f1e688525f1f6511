"""Mixing of sources: a temperature flattens their shares, and blocks of documents realise the weights."""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.llm.tables import broadcast_if_small, read_table, text_of
from talentsieve.session import materialize

#: Wanted entropy of the weights as a share of the largest possible, and most passes over a source.
TARGET_ENTROPY, MOST_PASSES = 0.9, 4.0
#: Blocks that a source is dealt into; a source's weight is met to within one of them. Blocks of the training order.
SOURCE_BLOCKS, ORDER_BLOCKS = 512, 256


def exponent(sizes: list[tuple[int, float]], entropy: float, passes: float) -> float:
    """Bisect the power of the token shares, 1 (as they are) to 0 (all alike), that the weights need.

    ``sizes`` lists how many sources have how many tokens. It is the largest
    power whose weights reach the wanted share of the largest entropy, but one
    large enough that no source needs more than ``passes`` passes for the
    largest to be used once.
    """
    largest, smallest, count = max(t for _, t in sizes), min(t for _, t in sizes), sum(n for n, _ in sizes)

    def even(power: float) -> float:
        weights = [(n, exp(power * log(t / largest))) for n, t in sizes]
        total = sum(n * w for n, w in weights)
        return -sum(n * w / total * log(w / total) for n, w in weights) / log(count)

    def last_true(holds) -> float:
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(middle) else (low, middle)
        return (low + high) / 2

    if count == 1 or largest == smallest:
        return 1.0
    power = 1.0 if even(1.0) >= entropy else last_true(lambda p: even(p) >= entropy)
    if (largest / smallest) ** (1 - power) > passes:
        power = last_true(lambda p: (largest / smallest) ** (1 - p) > passes)
    return power


def source_block(source: Column, doc_id: Column) -> tuple[Column, Column]:
    """The source of a document, null read as empty, and its block there."""
    return F.coalesce(source.cast("string"), F.lit("")), F.pmod(F.xxhash64(doc_id), F.lit(SOURCE_BLOCKS))


def block_copies(sized: DataFrame, entropy: float, passes: float) -> DataFrame:
    """How often each block of a source is used, from ``source``, ``block`` and ``tokens`` of documents.

    The budget is what lets the source with the most tokens for its weight be
    used once, so no document is lost. The others are passed over again, whole
    or in part: blocks are taken in a random order until the source's budget is
    spent. Returns ``mix_source``, ``block``, ``copies``, ``weight``, ``start``
    and ``part`` (where the block lies in its source's stream, as shares).
    """
    blocks = materialize(sized.groupBy("mix_source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    sources = blocks.groupBy("mix_source").agg(F.sum("tokens").cast("double").alias("all_tokens"))
    # Sources of nearly equal size are counted together, so the driver gets some thousand rows at most.
    like = sources.groupBy(F.floor(F.log2("all_tokens") * 64)).agg(F.count("*").alias("n"), F.avg("all_tokens").alias("t"))
    sizes = [(row.n, row.t) for row in like.collect()]
    power = exponent(sizes, entropy, passes) if sizes else 1.0
    total = sum(n * t**power for n, t in sizes)
    largest = max((t for _, t in sizes), default=1.0)
    sources = sources.withColumn("weight", F.pow("all_tokens", F.lit(power)) / F.lit(total or 1.0))
    sources = sources.withColumn("passes", F.greatest(F.lit(1.0), F.pow(F.lit(largest) / F.col("all_tokens"), F.lit(1 - power))))
    order = Window.partitionBy("mix_source").orderBy(F.xxhash64(F.lit(11), "block"), "block")
    start = (F.sum("tokens").over(order) - F.col("tokens")) / F.col("all_tokens")
    part = F.col("tokens") / F.col("all_tokens")
    again = (start + part / 2 < F.col("passes") - F.floor("passes")).cast("int")
    placed = blocks.join(sources, "mix_source").withColumn("copies", (F.floor("passes") + again).cast("int"))
    placed = placed.select("mix_source", "block", "copies", "weight", "passes", start.alias("start"), part.alias("part"))
    return materialize(placed, "source-mix")


def mix_sources(documents: DataFrame, entropy: float = TARGET_ENTROPY, passes: float = MOST_PASSES) -> DataFrame:
    """Repeat documents so that each source has its weight, and give them a training order.

    Tokens are words, and one for a document's end. Adds ``mix_source``,
    ``mix_weight``, ``mix_copy`` (from 1), ``mix_block`` and ``mix_order``:
    sorted by the last two, every block of the order holds each source in
    proportion to its weight, in random order. Every document occurs at least
    once. A null source counts as an empty one; an empty table stays empty.
    """
    documents = documents.drop("mix_source", "mix_weight", "mix_copy", "mix_block", "mix_order")
    source, block = source_block(F.col("source"), F.col("doc_id"))
    tokens = F.regexp_count(text_of("text"), F.lit(r"\S+")) + 1
    copies = block_copies(documents.select(source.alias("mix_source"), block.alias("block"), tokens.alias("tokens")), entropy, passes)
    placed = documents.select(F.struct("*").alias("document"), source.alias("mix_source"), block.alias("block"))
    placed = placed.join(broadcast_if_small(copies), ["mix_source", "block"])
    placed = placed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    within = F.pmod(F.xxhash64(F.lit(13), "document.doc_id"), F.lit(1 << 20)) / (1 << 20)
    at = (F.col("mix_copy") - 1 + F.col("start") + F.col("part") * within) / F.col("passes")
    return placed.select(
        "document.*", "mix_source", F.col("weight").alias("mix_weight"), "mix_copy",
        F.least(F.floor(at * ORDER_BLOCKS), F.lit(ORDER_BLOCKS - 1)).cast("int").alias("mix_block"),
        F.xxhash64(F.lit(17), "document.doc_id", "mix_copy").alias("mix_order"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents after mixing, without their texts."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_weight", "mix_copy", "mix_block", "mix_order")
