"""Per-candidate jobs over the current profiles: merge, screening, scores and text.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame with one row per current candidate (or one row per reason or
summary where stated).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.operators import scoring, screening, text
from talentsieve.plans.candidates import RECORD_FIELDS, TEXT_FIELDS
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.sources.profiles import current_values, load_current_profiles
from talentsieve.sources.tables import read_table

# Record fields behind the encoder text and the store document.
DOCUMENT_FIELDS = ["profile", "career_history", "education", "skills"]


def profile_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per candidate id: the latest export wins."""
    return load_current_profiles(spark, tables_dir)


def _per_candidate(spark: SparkSession, tables_dir: str, fields: list[str], policy: Policy = DEFAULT_POLICY, **values: Column) -> DataFrame:
    exports = screening.with_features(read_table(spark, tables_dir, "profiles"), policy)
    return current_values(exports, fields, **values)


def _flag(spark: SparkSession, tables_dir: str, fields: list[str], rule: Column, policy: Policy) -> DataFrame:
    return _per_candidate(spark, tables_dir, fields, policy, rejected=F.coalesce(rule, F.lit(False)))


def reject_experience(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Under four years of experience (null counts as 0)."""
    return _flag(spark, tables_dir, ["profile"], screening.reject_experience_rule(policy), policy)


def reject_inactive(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Long idle, not open to work and rarely responding."""
    return _flag(spark, tables_dir, ["signals"], screening.reject_inactive_rule(policy), policy)


def reject_location(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outside the home country and unwilling to relocate."""
    return _flag(spark, tables_dir, ["profile", "signals"], screening.reject_location_rule(policy), policy)


def reject_services_only(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every role at an IT-services firm."""
    return _flag(spark, tables_dir, ["career_history"], screening.reject_services_only_rule(policy), policy)


def reject_research_only(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every role academic or research."""
    return _flag(spark, tables_dir, ["career_history"], screening.reject_research_only_rule(policy), policy)


def reject_off_domain(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Vision, speech or robotics skills with no language or retrieval skill."""
    return _flag(spark, tables_dir, ["skills"], screening.reject_off_domain_rule(policy), policy)


def reject_irrelevant(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Neither a relevant skill nor an AI job title in the career."""
    return _flag(spark, tables_dir, ["career_history", "skills"], screening.reject_irrelevant_rule(policy), policy)


def disqualify_inactive(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank-time gate on idle, closed, very unresponsive profiles."""
    return _flag(spark, tables_dir, ["signals"], scoring.disqualify_inactive(policy), policy)


def disqualify_location(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank-time gate on profiles outside the home country unwilling to relocate."""
    return _flag(spark, tables_dir, ["profile", "signals"], scoring.disqualify_location(policy), policy)


def screen_profiles(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every current profile labelled with its first reject reason, honeypot score, yoe and text."""
    return screening.screen(load_current_profiles(spark, tables_dir, TEXT_FIELDS), policy)


def screening_survivors(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Full records of the current profiles that pass all seven rules."""
    kept = screening.survivors(load_current_profiles(spark, tables_dir, RECORD_FIELDS), policy)
    return kept.select("candidate_id", *RECORD_FIELDS)


def reject_reason_counts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rejected current profiles per reason, largest first."""
    return screening.reject_reason_counts(screen_profiles(spark, tables_dir, policy))


def screen_summary(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Total, passed and pass percentage of screening."""
    return screening.screen_summary(screen_profiles(spark, tables_dir, policy))


def days_inactive(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days from last activity to the as-of date, never negative, the unknown default when invalid."""
    return _per_candidate(spark, tables_dir, ["signals"], policy, days_inactive=scoring.days_inactive(policy))


def honeypot_score(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fake-profile inconsistency score, capped at 1."""
    return _per_candidate(spark, tables_dir, RECORD_FIELDS, policy, honeypot_score=scoring.honeypot_score(policy))


def availability_multiplier(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Availability multiplier in [0.30, 1.25]."""
    return _per_candidate(spark, tables_dir, ["signals"], policy, availability=scoring.availability(policy))


def engagement_multiplier(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Engagement multiplier in [0.70, 1.30]."""
    return _per_candidate(spark, tables_dir, ["signals", "skills"], policy, engagement=scoring.engagement(policy))


def fit_multiplier(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fit multiplier in [0.50, 1.15]."""
    return _per_candidate(spark, tables_dir, ["profile", "signals", "skills"], policy, fit=scoring.fit(policy))


def honeypot_penalty(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Penalty multiplier from the honeypot score."""
    return _per_candidate(spark, tables_dir, RECORD_FIELDS, policy, honeypot_penalty=scoring.honeypot_penalty(scoring.honeypot_score(policy), policy)
    )


def lexical_score(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Model-free relevance from distinct relevant skills and the experience band."""
    return _per_candidate(spark, tables_dir, ["profile", "skills"], policy, lexical_score=scoring.lexical_score(policy))


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line encoder text per profile."""
    return _per_candidate(spark, tables_dir, DOCUMENT_FIELDS, text_to_embed=text.embed_text())


def retrieval_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectioned store document per profile."""
    return _per_candidate(spark, tables_dir, DOCUMENT_FIELDS, document=text.retrieval_document())


def template_reasoning_lead(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First clause of a shortlist explanation."""
    return _per_candidate(spark, tables_dir, ["profile", "skills"], policy, lead=text.reasoning_lead(policy))


def context_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, experience and summary block for the explanation model."""
    return _per_candidate(spark, tables_dir, ["profile"], block=text.context_profile())


def context_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to fifteen skill names for the explanation model."""
    return _per_candidate(spark, tables_dir, ["skills"], skills_text=text.context_skills())


def context_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most recent roles for the explanation model."""
    return _per_candidate(spark, tables_dir, ["career_history"], history=text.context_history())
