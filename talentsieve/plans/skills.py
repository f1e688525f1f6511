"""Jobs on skill names: what jobs ask for, what candidates have, what explanations claim, and what the lexicons lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.functions.phrases import named_phrases
from talentsieve.functions.text import lit_array, strip
from talentsieve.operators.scoring import honeypot_score
from talentsieve.operators.screening import first_reason, skill_names_norm, survivors, with_features
from talentsieve.plans.candidates import RECORD_FIELDS
from talentsieve.plans.ingest import job_description_ingest, shortlist_scan
from talentsieve.plans.shortlist import candidate_shortlist
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.session import materialize
from talentsieve.sources.profiles import load_current_profiles


def submission_review(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every row of the submitted shortlists held against the candidate's own record.

    Tells unknown and screened-out candidates, likely fake profiles, and relevant
    skills that the explanation names but the candidate doesn't list.
    """
    rows = shortlist_scan(spark, tables_dir).select("path", "line_num", strip(F.col("candidate_id")).alias("candidate_id"), "reasoning")
    wanted = rows.select("candidate_id").distinct()
    current = load_current_profiles(spark, tables_dir, RECORD_FIELDS).join(wanted, "candidate_id", "left_semi")
    known = with_features(current, policy).select(
        "candidate_id", first_reason(policy).alias("filter_reason"), honeypot_score(policy).alias("honeypot_score"), skill_names_norm().alias("skill_names"),
    )
    claimed = named_phrases(F.col("reasoning"), policy.relevant)
    status = F.when(F.col("filter_reason").isNull(), "unknown").when(F.col("filter_reason") != "", "rejected").otherwise("passed")
    return rows.join(known, "candidate_id", "left").select(
        "path", "line_num", "candidate_id", status.alias("status"), "filter_reason", "honeypot_score",
        F.array_sort(F.array_except(claimed, "skill_names")).alias("unsupported_skills"),
    )


def wanted_skills(jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``query_id`` and ``wanted``, the relevant skills that each job text names."""
    return jobs.select("query_id", named_phrases(F.col("jd_text"), policy.relevant).alias("wanted"))


def shortlist_skill_gaps(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which of the skills that its job asks for each shortlisted candidate has, and which not."""
    shortlist = candidate_shortlist(spark, tables_dir, policy).select("query_id", "rank", "candidate_id")
    names = with_features(load_current_profiles(spark, tables_dir, RECORD_FIELDS), policy).select("candidate_id", skill_names_norm().alias("skill_names"))
    wanted = wanted_skills(job_description_ingest(spark, tables_dir), policy)
    rows = shortlist.join(names, "candidate_id").join(wanted, "query_id", "left")
    rows = rows.withColumn("wanted", F.coalesce("wanted", F.array().cast("array<string>")))
    matched = F.array_intersect("wanted", "skill_names")
    return rows.select(
        "query_id", "rank", "candidate_id", F.array_sort(matched).alias("matched"), F.array_sort(F.array_except("wanted", "skill_names")).alias("missing"),
        F.when(F.size("wanted") > 0, F.size(matched) / F.size("wanted")).alias("coverage"),
    )


def requirement_cost(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each skill that a job asks for, the screened candidates who lack only that one.

    Candidates are first counted by the set of relevant skills they have. Whoever
    lacks one skill at most has two of any three that a job asks for, so jobs and
    sets are joined on these pairs and not compared all with all.
    """
    current = survivors(load_current_profiles(spark, tables_dir, RECORD_FIELDS), policy)
    has = F.array_sort(F.array_intersect(skill_names_norm(), lit_array(policy.relevant)))
    sets = materialize(current.select(has.alias("has")).groupBy("has").agg(F.count("*").alias("people")), "skill-sets")
    with_skill = sets.select(F.explode("has").alias("skill"), "people").groupBy("skill").agg(F.sum("people").alias("with_skill"))
    everyone = sets.agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0]

    jobs = materialize(wanted_skills(job_description_ingest(spark, tables_dir), policy).where("size(wanted) > 0"), "wanted-skills")
    lists = jobs.select(F.array_sort("wanted").alias("wanted")).distinct()
    first, has = F.slice("wanted", 1, 3), F.col("has")
    # What is left of the first three without one of them; for shorter lists a single skill.
    keys = F.when(F.size("wanted") == 1, F.array("wanted")).otherwise(F.transform(first, lambda skill: F.array_remove(first, skill)))
    singles = F.transform(has, lambda skill: F.array(skill))
    twos = F.flatten(F.transform(has, lambda one, at: F.transform(F.slice(has, at + 2, F.size(has)), lambda other: F.array(one, other))))
    pairs = lists.withColumn("key", F.explode(keys)).join(sets.withColumn("key", F.explode(F.concat(singles, twos))), "key")
    pairs = pairs.withColumn("lacks", F.array_except("wanted", "has")).where("size(lacks) <= 1")
    # A set with all of the first three meets the list under each key; one of them counts.
    pairs = pairs.where(F.col("key") == F.slice(F.array_intersect(first, has), F.lit(1), F.size("key")))
    found = pairs.groupBy("wanted", F.get("lacks", F.lit(0)).alias("skill")).agg(F.sum("people").alias("people"))
    found = materialize(found, "nearly-complete")
    complete = found.where("skill is null").select("wanted", F.col("people").alias("with_all"))
    lacking = found.where("skill is not null").select("wanted", "skill", F.col("people").alias("excluded"))

    rows = jobs.select("query_id", F.array_sort("wanted").alias("wanted")).withColumn("skill", F.explode("wanted"))
    rows = rows.join(complete, "wanted", "left").join(lacking, ["wanted", "skill"], "left").join(with_skill, "skill", "left")
    none = F.lit(0).cast("long")
    with_all = F.coalesce("with_all", none)
    # Everyone without the only skill of a list lacks nothing else.
    excluded = F.when(F.size("wanted") == 1, F.lit(everyone).cast("long") - with_all).otherwise(F.coalesce("excluded", none))
    return rows.select("query_id", "skill", F.coalesce("with_skill", none).alias("with_skill"), with_all.alias("with_all"), excluded.alias("excluded"))


def _squashed(name: str) -> str:
    return "".join(filter(str.isalnum, name))


def unlisted_skills(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Skill names that no lexicon holds, with how much more often than usual they come with a relevant skill.

    ``near_entry`` is the lexicon entry that a name equals but for spaces and marks.
    """
    entries = sorted({*policy.off_domain, *policy.nlp_ir, *policy.required, *policy.hype})
    current = with_features(load_current_profiles(spark, tables_dir, RECORD_FIELDS), policy).select(
        skill_names_norm().alias("skill_names"),
        F.arrays_overlap(skill_names_norm(), lit_array(policy.relevant)).alias("relevant"),
        (first_reason(policy) == "no_relevant_ai_ml_skills").alias("rejected"),
    )
    current = materialize(current, "skill-names")
    unlisted = F.array_except("skill_names", lit_array([*entries, ""]))
    counts = current.select(F.explode(unlisted).alias("skill"), "relevant", "rejected").groupBy("skill").agg(
        F.count("*").alias("candidates"), F.count_if("relevant").alias("with_relevant"), F.count_if("rejected").alias("rejected"),
    )
    share = current.agg(F.avg(F.col("relevant").cast("int"))).first()[0]
    near: dict[str, str] = {}
    for entry in entries:
        near.setdefault(_squashed(entry), entry)
    spellings = spark.createDataFrame(list(near.items()), "squashed string, near_entry string")
    squashed = F.regexp_replace("skill", r"[^\p{L}\p{N}]", "")
    counts = counts.withColumn("squashed", squashed).join(F.broadcast(spellings), "squashed", "left")
    return counts.select(
        "skill", "candidates", "with_relevant", "rejected",
        (F.col("with_relevant") / F.col("candidates") / F.lit(share or None)).cast("double").alias("lift"), "near_entry",
    )
