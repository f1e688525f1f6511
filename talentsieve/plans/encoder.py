"""Text vectors without model weights: the encoder is learned from the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators.encoder import encode_texts, learn_encoder
from talentsieve.operators.text import retrieval_document
from talentsieve.plans.ingest import job_description_ingest
from talentsieve.session import materialize, scratch_path
from talentsieve.sources.profiles import load_current_profiles


def learned_text_vectors(spark: SparkSession, tables_dir: str, encoder_dir: str | None = None) -> DataFrame:
    """Vectors of every current profile and job description, by an encoder learned from the profiles.

    The encoder is written to ``encoder_dir``, by default a fresh folder under the
    checkpoint folder. ``operators.encoder.encode_texts`` encodes later texts with it.
    """
    current = load_current_profiles(spark, tables_dir).select(F.lit("profile").alias("source"), F.col("candidate_id").alias("id"), retrieval_document().alias("text"))
    current = materialize(current, "profile-texts")
    path = encoder_dir or scratch_path(spark, "text-encoder")
    learn_encoder(current).write.mode("overwrite").parquet(path)
    jobs = job_description_ingest(spark, tables_dir).select(F.lit("job").alias("source"), F.col("query_id").alias("id"), F.col("jd_text").alias("text"))
    texts = materialize(current.unionByName(jobs), "texts")
    return encode_texts(texts, spark.read.parquet(path)).select("source", "id", "captured", "embedding")
