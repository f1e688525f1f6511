"""Shortlists compared: over time, under other rules, at other depths, and shared out among the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators.assignment import assign_by_search
from talentsieve.operators.ranking import number_shortlist, publish_score, ranked_top, top_n
from talentsieve.operators.scoring import RANK_INPUTS, honeypot_score, with_final_score, with_rank_inputs
from talentsieve.operators.screening import first_reason, sole_reason, with_features
from talentsieve.operators.similarity import all_pair_scores, similarity_ranks, top_k_pairs, unique_valid_vectors
from talentsieve.plans.candidates import RECORD_FIELDS, TEXT_FIELDS, job_queries, load_search_inputs, scored_survivors
from talentsieve.plans.shortlist import scored_hits, similarity_hits
from talentsieve.policy import DEFAULT_POLICY, REASONS, Policy
from talentsieve.session import materialize
from talentsieve.sources.profiles import current_profiles, load_current_profiles
from talentsieve.sources.tables import read_table

#: Exports from here on count as new when shortlists are compared.
CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def candidate_assignment(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every candidate put forward for one job at most, and every job given its ``top_n`` best at most.

    Goes by the final scores of all pairs, with no similarity cut; pairs that score 0 are never put forward.
    """
    candidates, queries = load_search_inputs(spark, tables_dir, policy)
    candidates = candidates.select("candidate_id", "embedding", *RANK_INPUTS)
    return assign_by_search(candidates, queries, policy.top_n).select("query_id", "rank", "candidate_id", publish_score().alias("score"))


def compare_shortlists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two numbered shortlists that differ in rank or score, with the kind of ``change``."""
    sides = [side.select("query_id", "candidate_id", F.col("rank").alias(f"{name}_rank"), F.col("score").alias(f"{name}_score")) for name, side in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], ["query_id", "candidate_id"], "full_outer")
    change = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
        .when(F.col("old_score") != F.col("new_score"), "rescored")
    )
    return both.withColumn("change", change).where("change is not null")


def shortlist_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who enters, leaves or moves in each job's shortlist because of the exports from ``cutoff`` on.

    Both shortlists are as of the policy's day and use the same vectors, which are
    cleaned once. Those who left carry the reason they are screened out for now, or ''
    if others outrank them.
    """
    exports = read_table(spark, tables_dir, "profiles")
    vectors = materialize(unique_valid_vectors(read_table(spark, tables_dir, "profile_vectors"), policy.vector_dim), "vectors")
    queries = materialize(job_queries(read_table(spark, tables_dir, "job_vectors"), policy), "job-vectors")

    def shortlist(rows: DataFrame) -> DataFrame:
        candidates = scored_survivors(current_profiles(rows, TEXT_FIELDS), policy).join(vectors, "candidate_id")
        candidates = candidates.select("candidate_id", "embedding", *RANK_INPUTS)
        return number_shortlist(ranked_top(scored_hits(similarity_hits(candidates, queries, policy), candidates), policy))

    changes = compare_shortlists(shortlist(exports.where(F.col("exported_at") < F.lit(cutoff))), shortlist(exports))
    now = with_features(current_profiles(exports, RECORD_FIELDS), policy).select("candidate_id", first_reason(policy).alias("reason_now"))
    return changes.join(now, "candidate_id", "left").select(
        "query_id", "candidate_id", "change", "old_rank", "new_rank", "old_score", "new_score",
        F.when(F.col("change") == "left", F.col("reason_now")).alias("filter_reason"),
    )


def screening_rule_cost(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each reject rule alone costs each job: candidates that only this rule keeps out of its shortlist.

    One search finds the most similar survivors and, for each rule, the most
    similar candidates that only this rule rejects. A shortlist without the rule
    comes from these two lists, so none is searched for anew.
    """
    current = with_features(load_current_profiles(spark, tables_dir, RECORD_FIELDS), policy).withColumn("rejected_by", sole_reason(policy))
    current = with_rank_inputs(current.where("rejected_by is not null"), honeypot_score(policy), policy)
    vectors = unique_valid_vectors(read_table(spark, tables_dir, "profile_vectors"), policy.vector_dim)
    rows = materialize(current.select("candidate_id", "rejected_by", *RANK_INPUTS).join(vectors, "candidate_id", "left"), "rule-trials")
    queries = materialize(job_queries(read_table(spark, tables_dir, "job_vectors"), policy), "job-vectors")
    hits = top_k_pairs(rows.where("embedding is not null"), queries, policy.retrieve_k, group="rejected_by")
    # Survivors take part in the trial of every rule, the others in that of their own.
    trials = F.when(F.col("rejected_by") == "", F.array(*map(F.lit, REASONS))).otherwise(F.array("rejected_by"))
    hits = hits.withColumn("filter_reason", F.explode(trials)).withColumn("query_id", F.struct("query_id", "filter_reason"))
    hits = top_n(hits, policy.retrieve_k, "semantic_score", "hit_rank").select("query_id", "candidate_id", "semantic_score", "rejected_by")
    scored = with_final_score(hits.join(rows.select("candidate_id", *RANK_INPUTS), "candidate_id"))
    gained = ranked_top(scored, policy).where("rejected_by <> '' and final_score > 0")
    gained = gained.groupBy("query_id").agg(F.count("*").alias("shortlisted"), F.min("position").alias("best_rank")).select("query_id.*", "shortlisted", "best_rank")
    alone = rows.groupBy(F.col("rejected_by").alias("filter_reason")).agg(F.count("*").alias("sole_rejects"))
    every = queries.select("query_id", F.explode(F.array(*map(F.lit, REASONS))).alias("filter_reason"))
    every = every.join(alone, "filter_reason", "left").join(gained, ["query_id", "filter_reason"], "left")
    none = F.lit(0).cast("long")
    return every.select("query_id", "filter_reason", F.coalesce("sole_rejects", none).alias("sole_rejects"), F.coalesce("shortlisted", none).alias("shortlisted"), "best_rank")


def retrieval_depth(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many candidates each job's similarity search must return for a shortlist that lacks nobody.

    The deserving are those with the best final scores over all pairs. The depth is
    found by counting the candidates that are at least as similar as the least similar
    of them, so no pairs are stored and no task has to number all pairs of a job.
    """
    candidates, queries = load_search_inputs(spark, tables_dir, policy)
    candidates = materialize(candidates.select("candidate_id", "embedding", *RANK_INPUTS), "scored-candidates")
    queries = materialize(queries, "job-vectors")
    best = top_k_pairs(candidates, queries, policy.top_n, by_final=True).drop("hit_rank")
    scored = with_final_score(best.join(candidates.drop("embedding"), "candidate_id"))
    deserving = materialize(scored.where("final_score > 0").select("query_id", "candidate_id", "semantic_score"), "deserving")
    found = similarity_hits(candidates, queries, policy).select("query_id", "candidate_id")
    lost = deserving.join(found, ["query_id", "candidate_id"], "left_anti").groupBy("query_id").agg(F.count("*").alias("lost"))
    # Least similar first; among equals the greatest id comes last in the search.
    last = deserving.groupBy("query_id").agg(F.count("*").alias("deserving"), F.max(F.struct((-F.col("semantic_score")).alias("key"), "candidate_id")).alias("last"))
    last = materialize(last.select("query_id", "deserving", "last.candidate_id", (-F.col("last.key")).alias("semantic_score")), "least-similar")
    depth = similarity_ranks(candidates, queries.join(last, "query_id"))
    result = queries.select("query_id").join(last, "query_id", "left").join(lost, "query_id", "left").join(depth, "query_id", "left")
    none = F.lit(0).cast("long")
    return result.select(
        "query_id", F.lit(candidates.count()).cast("long").alias("candidates"), F.coalesce("deserving", none).alias("deserving"),
        F.coalesce("lost", none).alias("lost"), F.col("similarity_rank").alias("needed_depth"),
    )
