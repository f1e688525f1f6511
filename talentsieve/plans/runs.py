"""Jobs with sinks: each writes its tables or files under an output folder and returns its main result.

Where one intermediate feeds several outputs it is checkpointed once in the
shared checkpoint folder, so the outputs do not recompute it and a lost
executor re-reads the checkpoint instead of the whole lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators import screening
from talentsieve.operators.ranking import score_order_warnings
from talentsieve.plans import explain, shortlist
from talentsieve.plans.candidates import TEXT_FIELDS
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import materialize, scratch_path
from talentsieve.sources.profiles import current_profiles, load_current_profiles
from talentsieve.sources.shortlists import read_written_shortlists, write_shortlists
from talentsieve.sources.tables import read_table

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or scratch_path(spark, name)).rstrip("/")


def run_screening(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Screen all current profiles; write reason counts, the summary and the survivors table.

    Returns the survivors read back from ``<out>/survivors``.
    """
    out = _out(spark, out_dir, "screening")
    screened = materialize(screening.screen(load_current_profiles(spark, tables_dir, TEXT_FIELDS), policy))
    screening.reject_reason_counts(screened).coalesce(1).write.mode("overwrite").parquet(f"{out}/reason_counts")
    screening.screen_summary(screened).coalesce(1).write.mode("overwrite").parquet(f"{out}/summary")
    screened.where(F.col("passed_hard_filters")).write.mode("overwrite").parquet(f"{out}/survivors")
    return spark.read.parquet(f"{out}/survivors")


def screening_run(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`run_screening` into a fresh folder under the checkpoint folder."""
    return run_screening(spark, tables_dir, None, policy)


def publish(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one shortlist CSV per job and log score-order warnings; returns the written rows read back."""
    rows = materialize(rows.select(*shortlist.SHORTLIST_OUT))
    warnings = score_order_warnings(rows)
    for w in warnings.toLocalIterator():
        log.warning("score at rank %s of %s rises above the previous rank", w["rank"], w["query_id"])
    write_shortlists(rows, out_dir)
    return read_written_shortlists(spark, out_dir)


def run_candidate_shortlist(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The stored-vector shortlist, written as one CSV per job."""
    out = _out(spark, out_dir, "shortlists")
    return publish(spark, shortlist.candidate_shortlist(spark, tables_dir, policy), out)


def shortlist_export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the shortlist CSVs and return every written line read back, typed."""
    out = _out(spark, out_dir, "shortlists")
    return publish(spark, shortlist.candidate_shortlist(spark, tables_dir, policy), out).select(
        "query_id", "candidate_id", "rank", "score", "reasoning"
    )


def run_rerank_survivors(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every survivor re-ranked per job with no similarity cut, written as CSV."""
    return publish(spark, shortlist.rerank_survivors(spark, tables_dir, policy), _out(spark, out_dir, "rerank"))


def run_lexical_shortlist(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The model-free shortlist, written as CSV."""
    return publish(spark, shortlist.lexical_shortlist(spark, tables_dir, policy), _out(spark, out_dir, "lexical"))


def run_store_search_rerank(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store hits re-ranked per job, written as CSV."""
    from talentsieve.plans.store import store_search_rerank

    return publish(spark, store_search_rerank(spark, tables_dir, policy), _out(spark, out_dir, "store-rerank"))


def run_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY,
               encoder_factory=None, generator_factory=None) -> DataFrame:
    """The whole model funnel, written as one CSV per job."""
    kwargs = {} if generator_factory is None else {"generator_factory": generator_factory}
    rows = explain.funnel(spark, tables_dir, policy, encoder_factory=encoder_factory, **kwargs)
    return publish(spark, rows, _out(spark, out_dir, "funnel"))


def funnel_with_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`run_funnel` with the built-in encoder and explainer."""
    return run_funnel(spark, tables_dir)


def write_current(exports: DataFrame, out_dir: str) -> DataFrame:
    """Write the current-profile table merged from ``exports``; returns it read back."""
    current_profiles(exports).write.mode("overwrite").parquet(out_dir)
    return exports.sparkSession.read.parquet(out_dir)


def upsert_current(current: DataFrame, later: DataFrame, out_dir: str) -> DataFrame:
    """Merge later export rows into a current table, writing the new version to ``out_dir``.

    The latest export per candidate still wins, so rows older than a
    candidate's current record change nothing and re-applying a batch is a
    no-op.
    """
    merged = current_profiles(current.unionByName(later.select(*current.columns)))
    merged.write.mode("overwrite").parquet(out_dir)
    return current.sparkSession.read.parquet(out_dir)


def profile_current_merge_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-profile table from the ``profiles`` exports; returns it read back."""
    return write_current(read_table(spark, tables_dir, "profiles"), _out(spark, out_dir, "current-profiles"))
