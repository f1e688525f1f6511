"""Persisted vector store: a vector table and a profile-record table keyed by candidate id.

The store is two Parquet tables in one folder. Building it keeps every current
profile that has exactly one distinct valid vector; ids with conflicting
vectors or none are listed with a reason. Loading re-checks that the two
tables agree before returning anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.vectors import valid_vector
from talentsieve.operators.models import Encoder, embed
from talentsieve.operators.similarity import top_k_pairs, valid_queries
from talentsieve.operators.text import retrieval_document
from talentsieve.schema import RECORD_COLUMNS
from talentsieve.session import materialize

VECTORS = "vectors"
RECORDS = "records"
REJECTS = "rejects"


def store_rows(current: DataFrame, vectors: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """``(stored, rejects)``: stored rows carry the vector, the document and the record.

    ``rejects`` lists current ids left out: ``conflicting_vectors`` when an id
    has two different valid vectors, ``no_valid_vector`` when it has none.
    """
    valid = vectors.where(valid_vector(F.col("embedding"), dim))
    per_id = valid.groupBy("candidate_id").agg(
        F.min("embedding").alias("lo"), F.max("embedding").alias("hi")
    )
    stored = current.join(
        per_id.where(F.col("lo") == F.col("hi")).select("candidate_id", F.col("lo").alias("embedding")),
        "candidate_id",
        "inner",
    ).withColumn("document", retrieval_document())
    ids = current.select("candidate_id")
    conflicting = ids.join(per_id.where(F.col("lo") != F.col("hi")), "candidate_id", "left_semi")
    missing = ids.join(per_id, "candidate_id", "left_anti")
    rejects = conflicting.select("candidate_id", F.lit("conflicting_vectors").alias("reason")).unionByName(
        missing.select("candidate_id", F.lit("no_valid_vector").alias("reason"))
    )
    return stored, rejects


def check_store(vectors: DataFrame, records: DataFrame, dim: int) -> DataFrame:
    """One row per fault: ``dimension``, ``no_record``, ``no_vector`` or ``repeated_vector``; empty when consistent."""
    e = F.col("embedding")
    per_id = vectors.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(e.isNull() | (F.size(e) != dim)).alias("bad_dim"),
    )
    dimension = per_id.where("bad_dim").select("candidate_id", F.lit("dimension").alias("fault"))
    repeated = per_id.where(F.col("n") > 1).select("candidate_id", F.lit("repeated_vector").alias("fault"))
    record_ids = records.select("candidate_id").distinct()
    no_record = per_id.join(record_ids, "candidate_id", "left_anti").select(
        "candidate_id", F.lit("no_record").alias("fault")
    )
    no_vector = record_ids.join(per_id, "candidate_id", "left_anti").select(
        "candidate_id", F.lit("no_vector").alias("fault")
    )
    return dimension.unionByName(no_record).unionByName(no_vector).unionByName(repeated)


def write_store(current: DataFrame, vectors: DataFrame, out_dir: str, dim: int) -> DataFrame:
    """Build and write the store under ``out_dir``; returns the rejects read back.

    Fails before returning when the written tables do not agree.
    """
    stored, rejects = store_rows(current, vectors, dim)
    # Both tables come from one checkpoint, so the merge and join run once.
    stored = materialize(stored)
    spark = current.sparkSession
    base = out_dir.rstrip("/")
    stored.select("candidate_id", "embedding", "document").write.mode("overwrite").parquet(f"{base}/{VECTORS}")
    rec_cols = [c for c in RECORD_COLUMNS if c in stored.columns]
    stored.select(*rec_cols).write.mode("overwrite").parquet(f"{base}/{RECORDS}")
    rejects.write.mode("overwrite").parquet(f"{base}/{REJECTS}")
    faults = check_store(
        spark.read.parquet(f"{base}/{VECTORS}"), spark.read.parquet(f"{base}/{RECORDS}"), dim
    )
    if not faults.isEmpty():
        raise RuntimeError(f"vector store at {base} is inconsistent: {faults.limit(5).collect()}")
    return spark.read.parquet(f"{base}/{REJECTS}")


def write_encoded_store(current: DataFrame, store_dir: str, encoder_factory: Callable[[], Encoder] | None = None) -> None:
    """Write a store of all current profiles whose vectors an encoder makes from their documents."""
    refresh_store(current, None, store_dir, encoder_factory)


def refresh_store(current: DataFrame, old_dir: str | None, new_dir: str, encoder_factory: Callable[[], Encoder] | None = None) -> DataFrame:
    """Write a new version of an encoded store, with the records of ``current`` and vectors made only where needed.

    A document that is unchanged in every character keeps its stored vector; new
    and changed ones are encoded. Records are always replaced, as signals change
    without the document. The old version isn't touched, so a run that fails can
    start again. Raises if the written tables don't hold the same ids. Returns
    ``candidate_id``, ``action`` (new, changed or unchanged), ``document`` and
    ``embedding``, read back.
    """
    spark = current.sparkSession
    base = new_dir.rstrip("/")
    current.select(*[c for c in RECORD_COLUMNS if c in current.columns]).write.parquet(f"{base}/{RECORDS}")
    records = spark.read.parquet(f"{base}/{RECORDS}")
    documents = records.select("candidate_id", retrieval_document().alias("document"))
    columns = ["candidate_id", "action", "document", "embedding"]
    if old_dir is None:
        vectors = embed(documents.withColumn("action", F.lit("new")), "document", encoder_factory=encoder_factory).select(*columns)
    else:
        stored = spark.read.parquet(f"{old_dir.rstrip('/')}/{VECTORS}").select("candidate_id", F.col("document").alias("old_document"), "embedding")
        action = F.when(F.col("old_document").isNull(), "new").when(F.col("old_document") != F.col("document"), "changed").otherwise("unchanged")
        compared = materialize(documents.join(stored, "candidate_id", "left").withColumn("action", action).drop("old_document"), "store-changes")
        encoded = embed(compared.where("action <> 'unchanged'").drop("embedding"), "document", encoder_factory=encoder_factory)
        vectors = compared.where("action = 'unchanged'").select(*columns).unionByName(encoded.select(*columns))
    vectors.write.parquet(f"{base}/{VECTORS}")
    written = spark.read.parquet(f"{base}/{VECTORS}")
    sides = [side.groupBy("candidate_id").agg(F.count("*").alias(name)) for name, side in (("vectors", written), ("records", records))]
    unlike = sides[0].join(sides[1], "candidate_id", "full_outer").where("vectors is distinct from 1 or records is distinct from 1")
    if not unlike.isEmpty():
        raise RuntimeError(f"the tables of the vector store at {base} hold different ids")
    return written.select(*columns)


def load_store(spark: SparkSession, store_dir: str, dim: int) -> DataFrame:
    """Stored vectors joined with their records; raises if the store is inconsistent."""
    base = store_dir.rstrip("/")
    vectors = spark.read.parquet(f"{base}/{VECTORS}")
    records = spark.read.parquet(f"{base}/{RECORDS}")
    faults = check_store(vectors, records, dim)
    if not faults.isEmpty():
        raise RuntimeError(f"vector store at {base} is inconsistent: {faults.limit(5).collect()}")
    return vectors.select("candidate_id", "embedding").join(records, "candidate_id", "inner")


def search_store(stored: DataFrame, queries: DataFrame, k: int, dim: int) -> DataFrame:
    """Per valid query, the ``min(k, store size)`` most similar stored profiles.

    Returns ``query_id, hit_rank, candidate_id, similarity_score``.
    """
    hits = top_k_pairs(stored.select("candidate_id", "embedding"), valid_queries(queries, dim), k)
    return hits.withColumnRenamed("semantic_score", "similarity_score")
