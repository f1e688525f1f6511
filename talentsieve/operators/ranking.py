"""Ranking: per-job top-n, numbering, published scores and score-order diagnostics.

Top-n per job is a ``row_number`` window filtered to ``<= n``. Spark plans it
as a ``WindowGroupLimit`` on each map task before the shuffle by job, so a job
with millions of scored rows ships only ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentsieve.functions.numeric import py_round
from talentsieve.operators.scoring import with_final_score, with_rank_inputs
from talentsieve.operators.text import template_reasoning
from talentsieve.policy import DEFAULT_POLICY, Policy


def top_n(scored: DataFrame, n: int, score: str = "final_score", position: str = "position") -> DataFrame:
    """Per ``query_id``, the ``n`` rows of highest ``score``, ties by ``candidate_id``; numbered from 1."""
    w = Window.partitionBy("query_id").orderBy(F.desc(score), F.asc("candidate_id"))
    return scored.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def publish_score(final: str = "final_score") -> F.Column:
    """The published score: the final score rounded to 4 places as Python rounds doubles."""
    return py_round(F.col(final), 4)


def ranked_top(scored: DataFrame, policy: Policy = DEFAULT_POLICY, n: int | None = None) -> DataFrame:
    """:func:`top_n` on the final score, or on the published score when the policy says so."""
    n = policy.top_n if n is None else n
    if not policy.rank_on_published_score:
        return top_n(scored, n)
    return top_n(scored.withColumn("_published", publish_score()), n, "_published").drop("_published")


def number_shortlist(top: DataFrame) -> DataFrame:
    """``query_id, rank, candidate_id, score`` from ``top_n`` rows."""
    return top.select(
        "query_id",
        F.col("position").alias("rank"),
        "candidate_id",
        publish_score().alias("score"),
    )


def rerank(
    rows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    semantic: str = "semantic_score",
    n: int | None = None,
    with_inputs: bool = True,
) -> DataFrame:
    """Re-rank rows that carry a similarity column into a numbered shortlist per job.

    ``rows`` holds ``query_id``, ``candidate_id``, the similarity column named by
    ``semantic`` and the profile record. Raises ``ValueError`` when that column
    is missing. Returns ``query_id, rank, candidate_id, score, reasoning, final_score``.
    """
    if semantic not in rows.columns:
        raise ValueError(f"re-ranking needs a '{semantic}' column; found {rows.columns}")
    scored = with_rank_inputs(rows, policy=policy) if with_inputs else rows
    scored = with_final_score(scored, semantic)
    top = ranked_top(scored, policy, n)
    return top.select(
        "query_id",
        F.col("position").alias("rank"),
        "candidate_id",
        publish_score().alias("score"),
        template_reasoning(F.col("position"), policy).alias("reasoning"),
        "final_score",
    )


def score_order_warnings(shortlist: DataFrame) -> DataFrame:
    """Rows whose published score exceeds the score at the previous rank of the same job."""
    w = Window.partitionBy("query_id").orderBy("rank")
    prev = shortlist.select(
        "query_id",
        "rank",
        "score",
        F.lag("score").over(w).alias("previous_score"),
        F.lag("rank").over(w).alias("_prev_rank"),
    )
    return prev.where(
        (F.col("_prev_rank") == F.col("rank") - 1) & (F.col("score") > F.col("previous_score"))
    ).drop("_prev_rank")


def zero_score_count(scored: DataFrame) -> DataFrame:
    """Per job, the number of scored rows whose final score is 0."""
    return scored.groupBy("query_id").agg(F.count_if(F.col("final_score") == 0.0).alias("zero_scores"))


def score_range(shortlist: DataFrame) -> DataFrame:
    """Per job, the highest and lowest published score."""
    return shortlist.groupBy("query_id").agg(
        F.max("score").alias("max_score"), F.min("score").alias("min_score")
    )


def leaderboard(scanned: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` ranks of each shortlist file (every rank when ``n`` is None); a repeated
    rank keeps its earliest line."""
    w = Window.partitionBy("path", "rank").orderBy("line_num")
    ranked = F.col("rank").isNotNull()
    first = scanned.where(ranked if n is None else ranked & (F.col("rank") <= n))
    first = first.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return first.select("path", "rank", "candidate_id", "score")
