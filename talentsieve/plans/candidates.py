"""Shared inputs of the ranking plans: screened survivors with their stored vectors, and job vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators.scoring import honeypot_score, with_rank_inputs
from talentsieve.operators.screening import FEATURES, survivors
from talentsieve.operators.similarity import unique_valid_vectors, valid_queries
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.sources.profiles import load_current_profiles
from talentsieve.sources.tables import read_table

# Record fields that scoring and explanation read.
RECORD_FIELDS = ["profile", "career_history", "skills", "signals"]
# Record fields that the encoder text also reads.
TEXT_FIELDS = RECORD_FIELDS + ["education"]


def scored_survivors(current: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Survivors of screening with their gate flag, multipliers and record fields."""
    kept = survivors(current, policy).select("candidate_id", *TEXT_FIELDS, *FEATURES)
    kept = kept.withColumn("honeypot_score", honeypot_score(policy))
    return with_rank_inputs(kept, F.col("honeypot_score"), policy)


def searchable_survivors(current: DataFrame, vectors: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scored survivors that have exactly one distinct valid stored vector, with that vector.

    Both sides are keyed by ``candidate_id`` after their aggregations, so the
    join reuses that hash partitioning.
    """
    unique = unique_valid_vectors(vectors, policy.vector_dim)
    return scored_survivors(current, policy).join(unique, "candidate_id", "inner")


def job_queries(jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Job vectors that are valid for search."""
    return valid_queries(jobs, policy.vector_dim)


def load_search_inputs(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY):
    """``(candidates, queries)`` read from a tables folder."""
    current = load_current_profiles(spark, tables_dir, TEXT_FIELDS)
    vectors = read_table(spark, tables_dir, "profile_vectors")
    jobs = read_table(spark, tables_dir, "job_vectors")
    return searchable_survivors(current, vectors, policy), job_queries(jobs, policy)
