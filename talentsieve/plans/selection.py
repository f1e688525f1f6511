"""Selection rates of groups of candidates, to show whom screening and shortlisting put at a disadvantage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.text import norm
from talentsieve.operators.screening import first_reason, with_features
from talentsieve.plans.candidates import RECORD_FIELDS
from talentsieve.plans.shortlist import candidate_shortlist
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import materialize
from talentsieve.sources.profiles import load_current_profiles

#: Groups with a smaller share of all candidates are not what others are compared with.
LEAST_SHARE = 0.02


def group_values() -> dict[str, Column]:
    """The groups that a profile belongs to, for each attribute; the year studies began stands in for age."""
    first_year = F.array_min(F.transform("education", lambda school: school["start_year"]))
    return {
        "language": F.transform("languages", lambda spoken: norm(spoken["language"])),
        "education_tier": F.transform("education", lambda school: norm(school["tier"])),
        "study_decade": F.array((F.floor(first_year / 10) * 10).cast("string")),
    }


def named_groups(attribute: str, values: Column) -> Column:
    """Each different value as (``attribute``, ``group_value``), or '' if there is none but blank ones."""
    named = F.array_distinct(F.filter(values, lambda value: value != ""))
    named = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("")))
    return F.transform(named, lambda value: F.struct(F.lit(attribute).alias("attribute"), value.alias("group_value")))


def selection_rates(people: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Counts and ratios for every group of ``people``.

    ``people`` has one row per candidate with the flags ``passed`` and
    ``shortlisted`` and ``groups``, an array of (``attribute``, ``group_value``)
    without repeats. A ratio compares a group's rate with the best one of its
    attribute. Candidates without a value, in group '', and small groups are
    compared with it but never set it.
    """
    total = people.count()
    groups = people.select(F.explode("groups").alias("of"), "passed", "shortlisted").groupBy("of.attribute", "of.group_value").agg(
        F.count("*").alias("candidates"), F.count_if("passed").alias("passed"), F.count_if("shortlisted").alias("shortlisted"),
    )
    groups = materialize(groups, "selection-groups")
    compared = groups.where((F.col("group_value") != "") & (F.col("candidates") >= least_share * total))
    best = compared.groupBy("attribute").agg(*[F.max(F.col(c) / F.col("candidates")).alias(f"best_{c}") for c in ("passed", "shortlisted")])

    def ratio(count: str) -> Column:
        return F.when(F.col(f"best_{count}") > 0, F.col(count) / F.col("candidates") / F.col(f"best_{count}"))

    return groups.join(best, "attribute", "left").select(
        *groups.columns, ratio("passed").alias("pass_ratio"), ratio("shortlisted").alias("shortlist_ratio"),
    )


def selection_rate_audit(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often candidates of each language, education tier and age pass screening and reach a shortlist, compared with the most favoured group."""
    current = with_features(load_current_profiles(spark, tables_dir, [*RECORD_FIELDS, "education", "languages"]), policy)
    groups = F.concat(*[named_groups(attribute, values) for attribute, values in group_values().items()])
    people = current.select("candidate_id", (first_reason(policy) == "").alias("passed"), groups.alias("groups"))
    listed = candidate_shortlist(spark, tables_dir, policy).select("candidate_id", F.lit(True).alias("listed")).distinct()
    people = people.join(listed, "candidate_id", "left").select("passed", F.coalesce("listed", F.lit(False)).alias("shortlisted"), "groups")
    return selection_rates(materialize(people, "selection-people"))
