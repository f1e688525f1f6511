"""Explanation and model jobs: prompts, compact records, generation, encoding and the full funnel.

Models are supplied as factories (see :mod:`talentsieve.operators.models`).
Without an encoder the funnel uses the built-in hashing encoder; without a
generator the built-in overlap explainer stands in, so every job runs where
no model weights exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.text import empty_if_null
from talentsieve.operators import models
from talentsieve.operators.ranking import rerank
from talentsieve.operators.screening import screen
from talentsieve.operators.similarity import top_k_pairs, valid_queries
from talentsieve.operators.text import cut, embed_text, explanation_context, prompt
from talentsieve.plans.audit import leaderboard
from talentsieve.plans.candidates import RECORD_FIELDS, TEXT_FIELDS, scored_survivors
from talentsieve.plans.ingest import job_description_ingest
from talentsieve.plans.shortlist import SHORTLIST_OUT, candidate_shortlist
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import materialize
from talentsieve.sources.profiles import load_current_profiles


#: Stands where the model gave no explanation.
UNEXPLAINED = "No explanation available."


def _with_profiles_and_jobs(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    current = load_current_profiles(spark, tables_dir, RECORD_FIELDS).drop("source_file", "exported_at")
    jobs = job_description_ingest(spark, tables_dir)
    joined = rows.join(current, "candidate_id", "inner")
    return joined.join(jobs, "query_id", "left").withColumn("jd_text", empty_if_null(F.col("jd_text")))


def _explained(prompts: DataFrame, generator_factory: Callable[[], models.Generator]) -> DataFrame:
    """Prompts with the model's ``explanation``, or a fixed text where it gave none."""
    out = models.generate(prompts, "prompt", "explanation", generator_factory, jd_col="jd_text")
    return out.withColumn("explanation", F.coalesce("explanation", F.lit(UNEXPLAINED)))


def explanation_prompt(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                       template: str | None = None) -> DataFrame:
    """Per shortlist row, the model context and the chat prompt wrapping it with the job text."""
    rows = candidate_shortlist(spark, tables_dir, policy).select("query_id", "candidate_id")
    return _prompts(spark, tables_dir, rows, template).drop("jd_text")


def _prompts(spark: SparkSession, tables_dir: str, shortlist: DataFrame, template: str | None = None) -> DataFrame:
    rows = _with_profiles_and_jobs(spark, tables_dir, shortlist).withColumn("context", explanation_context())
    tpl = {} if template is None else {"template": template}
    return rows.select(*shortlist.columns, "context", prompt(F.col("jd_text"), F.col("context"), **tpl).alias("prompt"), "jd_text")


def compact_record() -> list[Column]:
    """Size-limited record columns: five skill names, yoe, a cut first-role description and a cut job text."""
    first_role = F.get(F.col("career_history"), 0)
    has_role = F.coalesce(F.size(F.col("career_history")) > 0, F.lit(False))
    return [
        F.coalesce(
            F.transform(F.slice(F.col("skills"), 1, 5), lambda s: s["name"]), F.array().cast("array<string>")
        ).alias("skills"),
        F.col("profile.years_of_experience").alias("years_of_experience"),
        F.when(has_role, cut(empty_if_null(first_role["description"]), 300)).alias("recent_job"),
        cut(F.col("jd_text"), 1500).alias("jd_excerpt"),
    ]


def compact_context(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The compact record of each shortlisted (job, candidate)."""
    rows = candidate_shortlist(spark, tables_dir, policy).select("query_id", "candidate_id")
    rows = _with_profiles_and_jobs(spark, tables_dir, rows)
    return rows.select("query_id", "candidate_id", *compact_record())


def _compact_prompt(template: str | None = None) -> Column:
    context = F.concat(
        F.lit("Skills: "),
        F.array_join(F.col("skills"), ", "),
        F.lit("\nYears of Experience: "),
        F.coalesce(F.col("years_of_experience").cast("string"), F.lit("Unknown")),
        F.lit("\nRecent Role: "),
        F.coalesce(F.col("recent_job"), F.lit("No recent history.")),
    )
    tpl = {} if template is None else {"template": template}
    return prompt(F.col("jd_excerpt"), context, **tpl)


def generate_explanations(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                          generator_factory: Callable[[], models.Generator] = models.overlap_explainer) -> DataFrame:
    """Model text for every shortlist row's prompt, with a fallback string per failed row."""
    prompts = _prompts(spark, tables_dir, candidate_shortlist(spark, tables_dir, policy).select("query_id", "candidate_id"))
    out = _explained(prompts, generator_factory)
    return out.select("query_id", "candidate_id", "explanation")


def explain_shortlist(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                      generator_factory: Callable[[], models.Generator] = models.overlap_explainer) -> DataFrame:
    """The shortlist with each template reason replaced by a model explanation."""
    prompts = _prompts(spark, tables_dir, candidate_shortlist(spark, tables_dir, policy).drop("reasoning"))
    out = _explained(prompts, generator_factory)
    return out.select("query_id", "rank", "candidate_id", "score", F.col("explanation").alias("reasoning"))


def explain_selected_candidates(spark: SparkSession, tables_dir: str, n: int | None = None,
                                generator_factory: Callable[[], models.Generator] = models.overlap_explainer) -> DataFrame:
    """One model explanation for each ranked candidate of every submitted shortlist.

    ``n`` limits the selection to the first ``n`` ranks of each file, as a
    dashboard showing the top of each submission would.
    """
    chosen = leaderboard(spark, tables_dir, n).withColumn(
        "query_id", F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)
    )
    rows = _with_profiles_and_jobs(spark, tables_dir, chosen)
    compact = rows.select("path", "rank", "query_id", "candidate_id", "jd_text", *compact_record())
    prompts = compact.withColumn("prompt", _compact_prompt())
    out = _explained(prompts, generator_factory)
    return out.select("path", "rank", "query_id", "candidate_id", "explanation")


def embed_texts(spark: SparkSession, tables_dir: str, encoder_factory=None, dim: int = models.DEFAULT_DIM) -> DataFrame:
    """Unit-length vectors of every profile's encoder text and every job's text."""
    profiles = screen(load_current_profiles(spark, tables_dir, TEXT_FIELDS)).select(
        F.lit("profile").alias("source"), F.col("candidate_id").alias("id"), F.col("text_to_embed").alias("text")
    )
    jobs = job_description_ingest(spark, tables_dir).select(
        F.lit("job").alias("source"), F.col("query_id").alias("id"), F.col("jd_text").alias("text")
    )
    texts = profiles.unionByName(jobs)
    return models.embed(texts, "text", "embedding", encoder_factory, dim).select("source", "id", "embedding")


def funnel(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, encoder_factory=None,
           generator_factory: Callable[[], models.Generator] = models.overlap_explainer,
           dim: int = models.DEFAULT_DIM) -> DataFrame:
    """The whole funnel per job: screen, embed survivors and job texts, top 300, re-rank to 100, explain.

    Returns ``query_id, rank, candidate_id, score, reasoning`` with the model's
    explanation as the reasoning. The encoder sees only ids and texts, each text
    once: the vectors are written before the search reads them.
    """
    survivors = scored_survivors(load_current_profiles(spark, tables_dir, TEXT_FIELDS), policy)
    texts = survivors.select("candidate_id", embed_text().alias("text"))
    vectors = materialize(models.embed(texts, "text", "embedding", encoder_factory, dim).drop("text"), "profile-vectors")
    jobs = job_description_ingest(spark, tables_dir)
    job_vectors = materialize(models.embed(jobs, "jd_text", "embedding", encoder_factory, dim).drop("jd_text"), "job-vectors")
    hits = top_k_pairs(vectors, valid_queries(job_vectors, dim), policy.retrieve_k)
    rows = hits.drop("hit_rank").join(survivors, "candidate_id", "inner")
    shortlist = rerank(rows, policy, with_inputs=False).select(*SHORTLIST_OUT)
    prompts = _prompts(spark, tables_dir, shortlist.drop("reasoning"))
    explained = _explained(prompts, generator_factory)
    return explained.select("query_id", "rank", "candidate_id", "score", F.col("explanation").alias("reasoning"))
