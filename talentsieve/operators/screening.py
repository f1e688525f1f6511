"""Hard screening: seven ordered reject rules over current profiles.

Every rule is a Column predicate over the nested record, true when the profile
is rejected. :func:`screen` labels each row with the first rule that fires in
one projection, so screening is a single narrow stage after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentsieve.functions.dates import days_between
from talentsieve.functions.text import contains_any, empty_if_null, lit_array, norm, safe_size
from talentsieve.policy import DEFAULT_POLICY, REASONS, Policy

def empty_strings():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


# Per-profile features that several rules and scores read. ``with_features``
# adds them in one projection; the rules refer to them by name, so each is
# computed once per row and the rule expressions stay small for the optimizer.
F_NAMES = "f_skill_names"
F_LOWER_NAMES = "f_skill_names_lower"
F_ACTIVE_DAYS = "f_active_days"
F_COUNTRY = "f_country"
F_YOE = "f_yoe"
F_CAREER_N = "f_career_n"
FEATURES = (F_NAMES, F_LOWER_NAMES, F_ACTIVE_DAYS, F_COUNTRY, F_YOE, F_CAREER_N)


def feature_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """The shared features of a profile record."""
    return {
        # distinct stripped, lower-cased skill names
        F_NAMES: F.coalesce(F.array_distinct(F.transform(F.col("skills.name"), norm)), empty_strings()),
        # distinct lower-cased skill names, not stripped
        F_LOWER_NAMES: F.coalesce(
            F.array_distinct(F.transform(F.col("skills.name"), lambda n: F.lower(empty_if_null(n)))),
            empty_strings(),
        ),
        # days since last activity; null when the date is missing or not yyyy-MM-dd
        F_ACTIVE_DAYS: days_between(F.col("signals.last_active_date"), policy.as_of),
        F_COUNTRY: norm(F.col("profile.country")),
        F_YOE: F.coalesce(F.col("profile.years_of_experience"), F.lit(0.0)),
        # counted on one nested field, so that a scan needn't read the others
        F_CAREER_N: safe_size(F.col("career_history.company")),
    }


def with_features(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the shared features unless present. Every rule and score expression expects them."""
    if F_NAMES in df.columns:
        return df
    return df.withColumns(feature_columns(policy))


def drop_features(df: DataFrame) -> DataFrame:
    return df.drop(*FEATURES)


def idle_days(policy: Policy = DEFAULT_POLICY) -> Column:
    """Days since last activity; the unknown-idle default when the date is missing or invalid."""
    return F.coalesce(F.col(F_ACTIVE_DAYS), F.lit(policy.unknown_idle_days))


def not_true(c: Column) -> Column:
    """True unless ``c`` is true; null counts as false."""
    return ~F.coalesce(c, F.lit(False))


def skill_names_norm() -> Column:
    """Distinct normalised skill names of a profile (never null)."""
    return F.col(F_NAMES)


def yoe() -> Column:
    """Years of experience, null as 0."""
    return F.col(F_YOE)


def _career_size() -> Column:
    return F.col(F_CAREER_N)


def reject_experience_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    return yoe() < F.lit(policy.min_yoe)


def inactive_rule(response_rate: float, policy: Policy = DEFAULT_POLICY) -> Column:
    rate = F.coalesce(F.col("signals.recruiter_response_rate"), F.lit(0.0))
    return (
        (idle_days(policy) > F.lit(policy.ghost_idle_days))
        & not_true(F.col("signals.open_to_work_flag"))
        & (rate < F.lit(response_rate))
    )


def reject_inactive_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    return inactive_rule(policy.ghost_response_rate, policy)


def reject_location_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    country = F.col(F_COUNTRY)
    return ~country.isin("", *policy.home) & not_true(F.col("signals.willing_to_relocate"))


def reject_services_only_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    every = F.forall(
        F.col("career_history.company"), lambda c: contains_any(norm(c), policy.services)
    )
    return (_career_size() > 0) & F.coalesce(every, F.lit(False))


def reject_research_only_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    every = F.forall(
        F.col("career_history"),
        lambda r: norm(r["industry"]).isin(*policy.academic)
        | contains_any(norm(r["title"]), policy.research_titles),
    )
    return (_career_size() > 0) & F.coalesce(every, F.lit(False))


def reject_off_domain_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    names = skill_names_norm()
    off = F.size(F.array_intersect(names, lit_array(policy.off_domain)))
    return (off >= F.lit(policy.min_off_domain_skills)) & ~F.arrays_overlap(names, lit_array(policy.nlp_ir))


def reject_irrelevant_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    names = skill_names_norm()
    has_skill = F.arrays_overlap(names, lit_array(policy.relevant))
    has_title = F.coalesce(
        F.exists(F.col("career_history.title"), lambda t: contains_any(norm(t), policy.ai_titles)),
        F.lit(False),
    )
    return ~has_skill & ~has_title


def rules(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """The seven reject rules with their reason codes, in the order they are tried."""
    preds = [
        reject_experience_rule(policy),
        reject_inactive_rule(policy),
        reject_location_rule(policy),
        reject_services_only_rule(policy),
        reject_research_only_rule(policy),
        reject_off_domain_rule(policy),
        reject_irrelevant_rule(policy),
    ]
    return list(zip(REASONS, preds))


def first_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Reason code of the first rule that fires, or '' when none does."""
    expr = None
    for reason, pred in rules(policy):
        expr = F.when(pred, F.lit(reason)) if expr is None else expr.when(pred, F.lit(reason))
    return expr.otherwise(F.lit(""))


def sole_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Code of the only rule that holds, '' when none does, null when several do."""
    fired = F.array_compact(F.array(*[F.when(pred, F.lit(reason)) for reason, pred in rules(policy)]))
    return F.when(F.size(fired) == 0, F.lit("")).when(F.size(fired) == 1, F.get(fired, F.lit(0)))


def flag(profiles: DataFrame, rule: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``(candidate_id, rejected)`` for one rule."""
    return with_features(profiles, policy).select("candidate_id", F.coalesce(rule, F.lit(False)).alias("rejected"))


def screen(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label every profile: first reject reason, pass flag, honeypot score, yoe and text to embed."""
    from talentsieve.operators.scoring import honeypot_score
    from talentsieve.operators.text import embed_text

    labelled = with_features(profiles, policy).select(
        "candidate_id",
        first_reason(policy).alias("filter_reason"),
        honeypot_score(policy).alias("honeypot_score"),
        yoe().alias("years_of_experience"),
        embed_text().alias("text_to_embed"),
    )
    return labelled.select(
        "candidate_id",
        (F.col("filter_reason") == "").alias("passed_hard_filters"),
        "filter_reason",
        "honeypot_score",
        "years_of_experience",
        "text_to_embed",
    )


def survivors(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The full records of profiles that pass every rule, with their features."""
    return with_features(profiles, policy).where(first_reason(policy) == "")


def reject_reason_counts(screened: DataFrame) -> DataFrame:
    """Rejected candidates per reason, largest first, then by reason."""
    return (
        screened.where(F.col("filter_reason") != "")
        .groupBy("filter_reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .orderBy(F.desc("rejected"), F.asc("filter_reason"))
    )


def screen_summary(screened: DataFrame) -> DataFrame:
    """Total, passed and pass percentage, as one row."""
    agg = screened.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed_hard_filters")).alias("passed"),
    )
    return agg.select(
        "total",
        "passed",
        (F.lit(100.0) * F.col("passed") / F.greatest(F.col("total"), F.lit(1))).alias("pass_pct"),
    )
