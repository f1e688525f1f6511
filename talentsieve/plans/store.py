"""Vector-store jobs: build, reopen, check and search the persisted store, and re-rank its hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentsieve.operators.ranking import rerank
from talentsieve.operators.store import check_store, load_store, search_store, write_store
from talentsieve.plans.shortlist import SHORTLIST_OUT
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import scratch_path
from talentsieve.sources.profiles import load_current_profiles
from talentsieve.sources.tables import read_table


def build_store(spark: SparkSession, tables_dir: str, store_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the store for every current profile with one valid vector; returns the rejected ids."""
    current = load_current_profiles(spark, tables_dir)
    vectors = read_table(spark, tables_dir, "profile_vectors")
    return write_store(current, vectors, store_dir, policy.vector_dim)


def vector_store_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the store (in a fresh folder under the checkpoint folder by default); returns its vector table."""
    store_dir = store_dir or scratch_path(spark, "vector-store")
    build_store(spark, tables_dir, store_dir, policy)
    return spark.read.parquet(f"{store_dir.rstrip('/')}/vectors")


def vector_store_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the store, then reopen it: vectors with their profile records."""
    store_dir = store_dir or scratch_path(spark, "vector-store")
    build_store(spark, tables_dir, store_dir, policy)
    loaded = load_store(spark, store_dir, policy.vector_dim)
    return loaded.select("candidate_id", "embedding", "profile", "skills", "career_history")


def vector_store_check(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Faults between the stored profile vectors and the current profiles."""
    vectors = read_table(spark, tables_dir, "profile_vectors")
    records = load_current_profiles(spark, tables_dir, [])
    return check_store(vectors, records, policy.vector_dim)


def _searched(spark: SparkSession, tables_dir: str, policy: Policy):
    store_dir = scratch_path(spark, "vector-store")
    build_store(spark, tables_dir, store_dir, policy)
    stored = load_store(spark, store_dir, policy.vector_dim)
    jobs = read_table(spark, tables_dir, "job_vectors")
    return stored, search_store(stored, jobs, policy.store_k, policy.vector_dim)


def vector_store_search(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each valid job vector, the 500 most similar stored profiles."""
    return _searched(spark, tables_dir, policy)[1]


def store_search_rerank(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                        similarity: str = "similarity_score") -> DataFrame:
    """Store hits per job re-ranked into a 100-row shortlist, the store similarity as semantic score.

    Hits are not screened, so the rank-time gates can zero a score.
    """
    stored, hits = _searched(spark, tables_dir, policy)
    rows = hits.join(stored.drop("embedding"), "candidate_id", "inner")
    return rerank(rows, policy, semantic=similarity).select(*SHORTLIST_OUT)
