"""Shortlist plans: similarity retrieval, re-ranking and the published shortlist per job.

``candidate_shortlist`` is the funnel on stored vectors: per job the 300 most
similar screened candidates, re-ranked on availability, engagement, fit and
the honeypot penalty, cut to 100 and explained with the template. The cut at
300 is part of the answer: a candidate outside it never appears, however good
its multipliers. ``rerank_survivors`` ranks every survivor with no similarity
cut, and ``lexical_shortlist`` ranks on a model-free skill score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators.ranking import (
    number_shortlist,
    ranked_top,
    rerank,
    score_order_warnings,
    score_range,
    zero_score_count,
)
from talentsieve.operators.scoring import lexical_score, with_final_score
from talentsieve.operators.similarity import top_k_pairs
from talentsieve.operators.text import template_reasoning
from talentsieve.plans.candidates import RECORD_FIELDS, TEXT_FIELDS, load_search_inputs, scored_survivors
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.sources.profiles import load_current_profiles

SHORTLIST_OUT = ["query_id", "rank", "candidate_id", "score", "reasoning"]
RANK_INPUT_COLUMNS = ["gate", "availability", "engagement", "fit", "honeypot_penalty", "honeypot_score"]


def similarity_hits(candidates: DataFrame, queries: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per job, the ``retrieve_k`` most similar candidates: ``query_id, hit_rank, candidate_id, semantic_score``."""
    return top_k_pairs(candidates.select("candidate_id", "embedding"), queries, policy.retrieve_k)


def scored_hits(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hits joined back to their candidates' records and multipliers, with ``final_score``."""
    rows = hits.join(candidates.drop("embedding"), "candidate_id", "inner")
    return with_final_score(rows)


def shortlist_from_scored(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top ``top_n`` per job by final score, numbered, published and explained."""
    top = ranked_top(scored, policy)
    return top.select(
        "query_id",
        F.col("position").alias("rank"),
        "candidate_id",
        number_score(),
        template_reasoning(F.col("position"), policy).alias("reasoning"),
    )


def number_score():
    from talentsieve.operators.ranking import publish_score

    return publish_score().alias("score")


def candidate_shortlist_frames(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY):
    """``(hits, scored, shortlist)`` of the stored-vector funnel."""
    candidates, queries = load_search_inputs(spark, tables_dir, policy)
    hits = similarity_hits(candidates, queries, policy)
    scored = scored_hits(hits, candidates)
    return hits, scored, shortlist_from_scored(scored, policy)


def candidate_shortlist(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every job, the best 100 screened candidates from the top 300 by stored-vector similarity."""
    return candidate_shortlist_frames(spark, tables_dir, policy)[2]


def similarity_topk(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact top 300 screened candidates per job by inner product of stored vectors."""
    return candidate_shortlist_frames(spark, tables_dir, policy)[0]


def attach_hits(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Similarity hits joined to their screened rows."""
    from talentsieve.operators.screening import screen

    hits = candidate_shortlist_frames(spark, tables_dir, policy)[0]
    screened = screen(load_current_profiles(spark, tables_dir, TEXT_FIELDS), policy)
    return hits.join(screened, "candidate_id", "inner").select(
        "query_id", "candidate_id", "semantic_score", "honeypot_score", "years_of_experience", "text_to_embed"
    )


def final_scores(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``final_score`` of every (valid job, searchable survivor) pair.

    Its output has one row per pair; the shortlist plans never build it.
    """
    from talentsieve.operators.similarity import all_pair_scores

    candidates, queries = load_search_inputs(spark, tables_dir, policy)
    return all_pair_scores(candidates, queries)


def top_candidates(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per job, the 100 hits of highest final score, ties by candidate id, with their position."""
    scored = candidate_shortlist_frames(spark, tables_dir, policy)[1]
    return ranked_top(scored, policy).select("query_id", "position", "candidate_id", "final_score")


def number_shortlist_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Numbered top candidates with the score published at four places."""
    scored = candidate_shortlist_frames(spark, tables_dir, policy)[1]
    return number_shortlist(ranked_top(scored, policy))


def zero_score_count_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per job, how many of the re-ranked hits score 0."""
    return zero_score_count(candidate_shortlist_frames(spark, tables_dir, policy)[1])


def score_range_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per job, the highest and lowest published shortlist score."""
    return score_range(candidate_shortlist(spark, tables_dir, policy))


def score_order_warnings_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shortlist rows whose published score rises above the previous rank's."""
    return score_order_warnings(candidate_shortlist(spark, tables_dir, policy))


def template_reasoning_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The template explanation of each shortlist row."""
    return candidate_shortlist(spark, tables_dir, policy).select("query_id", "rank", "candidate_id", "reasoning")


def template_reasoning_verdict_query(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rank-tier verdict of each shortlist row."""
    from talentsieve.operators.text import reasoning_verdict

    scored = candidate_shortlist_frames(spark, tables_dir, policy)[1]
    top = ranked_top(scored, policy)
    return top.select("query_id", F.col("position").alias("rank"), reasoning_verdict(F.col("position"), policy).alias("verdict"))


def attach_profiles(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shortlist rows joined to the full current profiles."""
    shortlist = candidate_shortlist(spark, tables_dir, policy)
    current = load_current_profiles(spark, tables_dir, RECORD_FIELDS)
    return shortlist.select("query_id", "rank", "candidate_id").join(current, "candidate_id", "inner").select(
        "query_id", "rank", "candidate_id", *RECORD_FIELDS
    )


def rerank_survivors(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every searchable survivor ranked per job by final score, with no similarity cut.

    Each task keeps only its own 100 best pairs per job by final score before
    anything is shuffled; the kept pairs carry ``semantic_score`` into the
    same re-ranking used everywhere else.
    """
    candidates, queries = load_search_inputs(spark, tables_dir, policy)
    places = 4 if policy.rank_on_published_score else 6
    pairs = top_k_pairs(candidates, queries, policy.top_n, by_final=True, final_places=places)
    rows = pairs.drop("hit_rank").join(candidates.drop("embedding"), "candidate_id", "inner")
    return rerank(rows, policy, with_inputs=False).select(*SHORTLIST_OUT)


def lexical_shortlist(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Model-free shortlist: survivors scored by skill overlap and experience band, re-ranked to 100.

    The best are found by id and score alone, so that no records but theirs
    reach the task that numbers them.
    """
    rows = scored_survivors(load_current_profiles(spark, tables_dir, TEXT_FIELDS), policy)
    rows = rows.withColumn("query_id", F.lit("lexical")).withColumn("semantic_score", lexical_score(policy))
    best = ranked_top(with_final_score(rows).select("query_id", "candidate_id", "final_score"), policy)
    rows = rows.join(F.broadcast(best.select("candidate_id")), "candidate_id", "left_semi")
    return rerank(rows, policy, with_inputs=False).select(*SHORTLIST_OUT)
