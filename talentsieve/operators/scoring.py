"""Per-candidate scores: inconsistency (honeypot) score, behavioural multipliers and final score.

Each multiplier starts at 1, adds its terms in a fixed order in doubles and is
clamped, so the result is reproducible to the last bit in any engine that
evaluates the same additions in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentsieve.functions.dates import iso_date
from talentsieve.functions.numeric import clamp, py_round
from talentsieve.functions.text import contains_any, empty_if_null, lit_array, norm, safe_size
from talentsieve.operators.screening import (
    F_ACTIVE_DAYS,
    F_LOWER_NAMES,
    with_features,
    idle_days,
    inactive_rule,
    not_true,
    reject_location_rule,
    skill_names_norm,
    yoe,
)
from talentsieve.policy import DEFAULT_POLICY, Policy

STRONG = ("expert", "advanced")


def _when_add(acc: Column, cond: Column, amount: float) -> Column:
    return acc + F.when(F.coalesce(cond, F.lit(False)), F.lit(amount)).otherwise(F.lit(0.0))


def days_inactive(policy: Policy = DEFAULT_POLICY) -> Column:
    """Days since last activity, never negative; the unknown default when the date is invalid."""
    return F.greatest(F.lit(0), idle_days(policy))


def skill_names_lower() -> Column:
    """Distinct lower-cased (not stripped) skill names; null names count as ''."""
    return F.col(F_LOWER_NAMES)


def honeypot_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Sum of five inconsistency flags, capped at 1."""
    w = policy.honeypot_weights
    skills = F.col("skills")
    strong_zero = F.size(
        F.filter(skills, lambda s: s["proficiency"].isin(*STRONG) & (s["duration_months"] == 0))
    )
    strong = F.size(F.filter(skills, lambda s: s["proficiency"].isin(*STRONG)))
    earliest = F.array_min(F.transform(F.col("career_history.start_date"), iso_date))
    career_days = F.datediff(F.lit(policy.as_of), earliest)
    career_years = career_days / F.lit(365.25) + F.lit(policy.honeypot_career_slack_years)
    relevant = F.size(F.array_intersect(skill_names_norm(), lit_array(policy.relevant)))
    idle0 = F.coalesce(F.col(F_ACTIVE_DAYS), F.lit(0))
    completeness = F.coalesce(F.col("signals.profile_completeness_score"), F.lit(0.0))

    s = F.lit(0.0)
    s = _when_add(s, strong_zero > F.lit(policy.honeypot_zero_duration_strong), w[0])
    s = _when_add(s, earliest.isNotNull() & (yoe() > career_years), w[1])
    s = _when_add(
        s,
        (safe_size(skills) > F.lit(policy.honeypot_many_skills))
        & (strong > F.lit(policy.honeypot_many_strong)),
        w[2],
    )
    s = _when_add(
        s,
        norm(F.col("profile.current_title")).isin(*policy.non_tech)
        & (relevant >= F.lit(policy.honeypot_non_tech_relevant)),
        w[3],
    )
    s = _when_add(
        s, (completeness == F.lit(100.0)) & (idle0 > F.lit(policy.honeypot_stale_idle_days)), w[4]
    )
    return F.least(F.lit(1.0), s)


def availability(policy: Policy = DEFAULT_POLICY) -> Column:
    """Multiplier from recency, openness, notice, response rate and verified contact."""
    p = policy
    d = days_inactive(p)
    decay = (d - F.lit(p.recent_days)) / F.lit(float(p.ghost_idle_days - p.recent_days))
    recency = (
        F.when(d <= F.lit(p.recent_days), F.lit(p.availability_recent_boost))
        .when(d > F.lit(p.ghost_idle_days), F.lit(p.availability_ghost_penalty))
        .otherwise(-(decay * F.lit(p.availability_decay)))
    )
    notice = F.coalesce(F.col("signals.notice_period_days"), F.lit(30))
    notice_term = (
        F.when(notice <= F.lit(p.ideal_notice_days), F.lit(p.short_notice_boost))
        .when(notice > F.lit(p.hard_notice_days), F.lit(p.notice_90_penalty))
        .when(notice > F.lit(p.long_notice_days), F.lit(p.notice_60_penalty))
        .otherwise(F.lit(0.0))
    )
    rate = F.coalesce(F.col("signals.recruiter_response_rate"), F.lit(0.5))
    rate_term = (
        F.when(rate < F.lit(p.low_response_rate), F.lit(p.low_response_penalty))
        .when(rate >= F.lit(p.excellent_response_rate), F.lit(p.strong_response_boost))
        .otherwise(F.lit(0.0))
    )
    verified = F.coalesce(F.col("signals.verified_email"), F.lit(False)) & F.coalesce(
        F.col("signals.verified_phone"), F.lit(False)
    )
    m = F.lit(1.0) + recency
    m = _when_add(m, F.col("signals.open_to_work_flag"), p.open_to_work_boost)
    m = m + notice_term
    m = m + rate_term
    m = _when_add(m, verified, p.verified_contact_boost)
    return clamp(m, *p.availability_range)


def engagement(policy: Policy = DEFAULT_POLICY) -> Column:
    """Multiplier from GitHub activity, recruiter saves, interviews, completeness and assessments."""
    p = policy
    github = F.coalesce(F.col("signals.github_activity_score"), F.lit(-1.0))
    github_term = (
        F.when(github >= F.lit(p.strong_github), F.lit(p.github_strong_boost))
        .when(github >= F.lit(p.good_github), F.lit(p.github_good_boost))
        .otherwise(F.lit(0.0))
    )
    saves = F.coalesce(F.col("signals.saved_by_recruiters_30d"), F.lit(0))
    interview = F.coalesce(F.col("signals.interview_completion_rate"), F.lit(0.5))
    completeness = F.coalesce(F.col("signals.profile_completeness_score"), F.lit(100.0))
    relevant = lit_array(p.relevant)
    scores = F.filter(
        F.map_values(
            F.map_filter(
                F.col("signals.skill_assessment_scores"),
                lambda k, v: F.array_contains(relevant, F.lower(k)),
            )
        ),
        lambda v: v.isNotNull(),
    )
    n = safe_size(scores)
    mean = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + v) / n
    assessment_term = (
        F.when(n == 0, F.lit(0.0))
        .when(mean >= F.lit(p.assessment_high), F.lit(p.assessment_high_boost))
        .when(mean >= F.lit(p.assessment_good), F.lit(p.assessment_good_boost))
        .otherwise(F.lit(0.0))
    )
    m = F.lit(1.0) + github_term
    m = _when_add(m, saves >= F.lit(p.saved_by_recruiters), p.saved_boost)
    m = _when_add(m, interview >= F.lit(p.interview_rate), p.interview_boost)
    m = _when_add(m, completeness < F.lit(p.min_completeness), p.low_completeness_penalty)
    m = m + assessment_term
    return clamp(m, *p.engagement_range)


def fit(policy: Policy = DEFAULT_POLICY) -> Column:
    """Multiplier from preferred location, salary band, hype-only skills and experience band."""
    p = policy
    location = F.lower(empty_if_null(F.col("profile.location")))
    country = F.lower(empty_if_null(F.col("profile.country")))
    willing = F.coalesce(F.col("signals.willing_to_relocate"), F.lit(False))
    location_term = (
        F.when(contains_any(location, p.preferred), F.lit(p.preferred_location_boost))
        .when(country.isin(*p.home) & willing, F.lit(p.preferred_location_boost * p.relocation_factor))
        .otherwise(F.lit(0.0))
    )
    salary = F.coalesce(F.col("signals.expected_salary_range_inr_lpa.max"), F.lit(30.0))
    names = skill_names_lower()
    hype_only = F.arrays_overlap(names, lit_array(p.hype)) & ~F.arrays_overlap(
        names, lit_array(p.required)
    )
    years = yoe()
    m = F.lit(1.0) + location_term
    m = _when_add(m, (salary > F.lit(p.salary_high)) | (salary < F.lit(p.salary_low)), p.salary_penalty)
    m = _when_add(m, hype_only, p.hype_penalty)
    m = _when_add(
        m, (years >= F.lit(p.target_yoe[0])) & (years <= F.lit(p.target_yoe[1])), p.target_yoe_boost
    )
    return clamp(m, *p.fit_range)


def honeypot_penalty(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """``1 - score * weight``: 1 for a clean profile, 0.2 at the cap."""
    return F.lit(1.0) - F.coalesce(score, F.lit(0.0)) * F.lit(policy.honeypot_penalty_weight)


def disqualify_inactive(policy: Policy = DEFAULT_POLICY) -> Column:
    """Rank-time gate: idle, closed and very unresponsive."""
    return F.coalesce(inactive_rule(policy.hard_ghost_response_rate, policy), F.lit(False))


def disqualify_location(policy: Policy = DEFAULT_POLICY) -> Column:
    """Rank-time gate: outside the home country and unwilling to relocate."""
    return F.coalesce(reject_location_rule(policy), F.lit(False))


def lexical_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Model-free relevance from distinct relevant skills and the experience band."""
    p = policy
    r = F.size(F.array_intersect(skill_names_lower(), lit_array(p.relevant)))
    years = yoe()
    band = F.when(
        (years >= F.lit(p.target_yoe[0])) & (years <= F.lit(p.target_yoe[1])), F.lit(p.lexical_band_boost)
    ).otherwise(F.lit(0.0))
    skill_part = F.least(r * F.lit(p.lexical_per_skill), F.lit(p.lexical_skill_cap))
    return F.least(F.lit(p.lexical_cap), F.lit(p.lexical_base) + skill_part + band)


# Columns a scored candidate carries into ranking.
RANK_INPUTS = ["gate", "availability", "engagement", "fit", "honeypot_penalty"]


def with_rank_inputs(profiles: DataFrame, honeypot: Column | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the gate flag and the four multipliers computed from each current profile.

    ``honeypot`` is the honeypot score column to penalise; by default it is
    computed from the profile.
    """
    hp = honeypot if honeypot is not None else honeypot_score(policy)
    return with_features(profiles, policy).withColumns(
        {
            "gate": disqualify_inactive(policy) | disqualify_location(policy),
            "availability": availability(policy),
            "engagement": engagement(policy),
            "fit": fit(policy),
            "honeypot_penalty": honeypot_penalty(hp, policy),
        }
    )


def with_final_score(df: DataFrame, semantic: str = "semantic_score") -> DataFrame:
    """Add ``final_score``: 0 when gated, else the clamped product rounded to 6 places.

    The product runs left to right in doubles: similarity, availability,
    engagement, fit, honeypot penalty. A missing similarity counts as 0.
    """
    raw = (
        F.coalesce(F.col(semantic), F.lit(0.0))
        * F.col("availability")
        * F.col("engagement")
        * F.col("fit")
        * F.col("honeypot_penalty")
    )
    out = df.withColumn("_clamped", clamp(raw, 0.0, 1.0))
    out = out.withColumn(
        "final_score",
        F.when(F.col("gate"), F.lit(0.0)).otherwise(py_round(F.col("_clamped"), 6)),
    )
    return out.drop("_clamped")


__all__ = [
    "availability",
    "days_inactive",
    "disqualify_inactive",
    "disqualify_location",
    "engagement",
    "fit",
    "honeypot_penalty",
    "honeypot_score",
    "lexical_score",
    "not_true",
    "with_final_score",
    "with_rank_inputs",
]
