"""Data-quality reports on profile records and stored vectors.

The profile report checks every row against the declared record schema:
required fields, the id pattern, enums (case matters), numeric ranges, date
form and array lengths. All checks of a row are built as one array of
``(field, rule, broken)`` structs in a single projection, including the checks
of every array element (``transform`` with the element index), and only the
broken ones are exploded, so the scan is read once and nothing is shuffled
except for the repeated-id count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentsieve.functions.dates import iso_date
from talentsieve.functions.text import safe_size

COMPANY_SIZES = ("1-10", "11-50", "51-200", "201-500", "501-1000", "1001-5000", "5001-10000", "10001+")
PROFICIENCIES = ("beginner", "intermediate", "advanced", "expert")
TIERS = ("tier_1", "tier_2", "tier_3", "tier_4", "unknown")
LANGUAGE_LEVELS = ("basic", "conversational", "professional", "native")
WORK_MODES = ("remote", "hybrid", "onsite", "flexible")
ID_PATTERN = r"^CAND_[0-9]{7}$"

PROFILE_FIELDS = (
    "anonymized_name", "headline", "summary", "location", "country", "years_of_experience",
    "current_title", "current_company", "current_company_size", "current_industry",
)
CAREER_REQUIRED = (
    "company", "title", "start_date", "duration_months", "is_current", "industry", "company_size",
    "description",
)
EDUCATION_REQUIRED = ("institution", "degree", "field_of_study", "start_year", "end_year")
SKILL_REQUIRED = ("name", "proficiency", "endorsements")
CERTIFICATION_REQUIRED = ("name", "issuer", "year")
LANGUAGE_REQUIRED = ("language", "proficiency")
SIGNAL_FIELDS = (
    "profile_completeness_score", "signup_date", "last_active_date", "open_to_work_flag",
    "profile_views_received_30d", "applications_submitted_30d", "recruiter_response_rate",
    "avg_response_time_hours", "skill_assessment_scores", "connection_count",
    "endorsements_received", "notice_period_days", "expected_salary_range_inr_lpa",
    "preferred_work_mode", "willing_to_relocate", "github_activity_score", "search_appearance_30d",
    "saved_by_recruiters_30d", "interview_completion_rate", "offer_acceptance_rate",
    "verified_email", "verified_phone", "linkedin_connected",
)
SIGNAL_NON_NEGATIVE = (
    "profile_views_received_30d", "applications_submitted_30d", "avg_response_time_hours",
    "connection_count", "endorsements_received", "search_appearance_30d", "saved_by_recruiters_30d",
)
SIGNAL_RANGES = {
    "profile_completeness_score": (0, 100),
    "recruiter_response_rate": (0, 1),
    "interview_completion_rate": (0, 1),
    "notice_period_days": (0, 180),
    "github_activity_score": (-1, 100),
    "offer_acceptance_rate": (-1, 1),
}


def _check(field: Column | str, rule: str, broken: Column) -> Column:
    name = F.lit(field) if isinstance(field, str) else field
    return F.struct(name.alias("field"), F.lit(rule).alias("rule"), F.coalesce(broken, F.lit(False)).alias("broken"))


def _required(prefix: Column | str, names, parent: Column) -> list[Column]:
    out = []
    for n in names:
        path = F.concat(prefix, F.lit("." + n)) if isinstance(prefix, Column) else f"{prefix}.{n}"
        out.append(_check(path, "required", parent.isNotNull() & parent[n].isNull()))
    return out


def _outside(c: Column, low: float | None, high: float | None) -> Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond


def _bad_date(c: Column) -> Column:
    return c.isNotNull() & iso_date(c).isNull()


def _element_checks(array_col: str, build) -> Column:
    """Flattened checks of every element of ``array_col``; ``build(elem, path)`` returns a list."""
    def per(elem, i):
        path = F.concat(F.lit(f"{array_col}["), i.cast("string"), F.lit("]"))
        return F.array(_check(path, "required", elem.isNull()), *build(elem, path))

    return F.coalesce(F.flatten(F.transform(F.col(array_col), per)), F.array().cast(_CHECK_ARRAY))


_CHECK_ARRAY = "array<struct<field:string,rule:string,broken:boolean>>"


def _sub(path: Column):
    """Builder of the dotted path of a field inside the element at ``path``."""
    def field(n: str) -> Column:
        return F.concat(path, F.lit("." + n))

    return field


def _career(elem: Column, path: Column) -> list[Column]:
    p = _sub(path)
    return _required(path, CAREER_REQUIRED, elem) + [
        _check(p("start_date"), "date", _bad_date(elem["start_date"])),
        _check(p("end_date"), "date", _bad_date(elem["end_date"])),
        _check(p("duration_months"), "range", _outside(elem["duration_months"], 0, None)),
        _check(p("company_size"), "enum", elem["company_size"].isNotNull() & ~elem["company_size"].isin(*COMPANY_SIZES)),
    ]


def _education(elem: Column, path: Column) -> list[Column]:
    p = _sub(path)
    return _required(path, EDUCATION_REQUIRED, elem) + [
        _check(p("start_year"), "range", _outside(elem["start_year"], 1970, 2030)),
        _check(p("end_year"), "range", _outside(elem["end_year"], 1970, 2035)),
        _check(p("tier"), "enum", elem["tier"].isNotNull() & ~elem["tier"].isin(*TIERS)),
    ]


def _skill(elem: Column, path: Column) -> list[Column]:
    p = _sub(path)
    return _required(path, SKILL_REQUIRED, elem) + [
        _check(p("proficiency"), "enum", elem["proficiency"].isNotNull() & ~elem["proficiency"].isin(*PROFICIENCIES)),
        _check(p("endorsements"), "range", _outside(elem["endorsements"], 0, None)),
        _check(p("duration_months"), "range", _outside(elem["duration_months"], 0, None)),
    ]


def _certification(elem: Column, path: Column) -> list[Column]:
    return _required(path, CERTIFICATION_REQUIRED, elem)


def _language(elem: Column, path: Column) -> list[Column]:
    p = _sub(path)
    return _required(path, LANGUAGE_REQUIRED, elem) + [
        _check(p("proficiency"), "enum", elem["proficiency"].isNotNull() & ~elem["proficiency"].isin(*LANGUAGE_LEVELS)),
    ]


def profile_checks() -> Column:
    """Every check of one profile row as an array of ``(field, rule, broken)``."""
    profile = F.col("profile")
    signals = F.col("signals")
    salary = signals["expected_salary_range_inr_lpa"]
    top = [
        _check("candidate_id", "required", F.col("candidate_id").isNull()),
        _check("candidate_id", "pattern", F.col("candidate_id").isNotNull() & ~F.col("candidate_id").rlike(ID_PATTERN)),
        *[_check(c, "required", F.col(c).isNull()) for c in ("profile", "career_history", "education", "skills", "signals")],
        _check(
            "career_history",
            "length",
            F.col("career_history").isNotNull() & ~safe_size(F.col("career_history")).between(1, 10),
        ),
        _check("education", "length", safe_size(F.col("education")) > 5),
    ]
    prof = _required("profile", PROFILE_FIELDS, profile) + [
        _check("profile.years_of_experience", "range", _outside(profile["years_of_experience"], 0, 50)),
        _check(
            "profile.current_company_size",
            "enum",
            profile["current_company_size"].isNotNull() & ~profile["current_company_size"].isin(*COMPANY_SIZES),
        ),
    ]
    sig = _required("signals", SIGNAL_FIELDS, signals) + [
        _check("signals.signup_date", "date", _bad_date(signals["signup_date"])),
        _check("signals.last_active_date", "date", _bad_date(signals["last_active_date"])),
        *[_check(f"signals.{n}", "range", _outside(signals[n], 0, None)) for n in SIGNAL_NON_NEGATIVE],
        *[_check(f"signals.{n}", "range", _outside(signals[n], lo, hi)) for n, (lo, hi) in SIGNAL_RANGES.items()],
        _check(
            "signals.preferred_work_mode",
            "enum",
            signals["preferred_work_mode"].isNotNull() & ~signals["preferred_work_mode"].isin(*WORK_MODES),
        ),
        *_required("signals.expected_salary_range_inr_lpa", ("min", "max"), salary),
        _check("signals.expected_salary_range_inr_lpa.min", "range", _outside(salary["min"], 0, None)),
        _check("signals.expected_salary_range_inr_lpa.max", "range", _outside(salary["max"], 0, None)),
    ]
    assessments = F.coalesce(
        F.transform(
            F.map_entries(signals["skill_assessment_scores"]),
            lambda e: _check(
                F.concat(F.lit("signals.skill_assessment_scores."), e["key"]),
                "range",
                _outside(e["value"], 0, 100),
            ),
        ),
        F.array().cast(_CHECK_ARRAY),
    )
    return F.concat(
        F.array(*top, *prof, *sig),
        assessments,
        _element_checks("career_history", _career),
        _element_checks("education", _education),
        _element_checks("skills", _skill),
        _element_checks("certifications", _certification),
        _element_checks("languages", _language),
    )


def profile_violations(rows: DataFrame) -> DataFrame:
    """One row per (row, field path, rule) broken, plus ``repeated_id`` once per id on several distinct rows."""
    broken = rows.select(
        "candidate_id",
        "exported_at",
        F.explode(F.filter(profile_checks(), lambda c: c["broken"])).alias("c"),
    ).select("candidate_id", "exported_at", F.col("c.field").alias("field"), F.col("c.rule").alias("rule"))
    # Serialised rows, not content_hash: a hash that skips nulls could merge rows that differ only
    # in which fields are null, and this rule must tell every distinct row apart.
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in rows.columns])))
    repeated = (
        rows.select("candidate_id", row_hash.alias("h"))
        .groupBy("candidate_id")
        .agg(F.count_distinct("h").alias("n"))
        .where(F.col("n") > 1)
        .select(
            "candidate_id",
            F.lit(None).cast("timestamp").alias("exported_at"),
            F.lit("candidate_id").alias("field"),
            F.lit("repeated_id").alias("rule"),
        )
    )
    return broken.unionByName(repeated)


def vector_summary(vectors: DataFrame, table: str, key: str, dim: int) -> DataFrame:
    """One summary row of a vector table: counts of null, wrong-width, NaN, infinite and all-zero
    vectors, and of ids on more than one row.

    Two aggregation levels: per id (which also counts repeats), then over all
    ids; both combine map-side.
    """
    e = F.col("embedding")
    has_nan = F.coalesce(F.exists(e, lambda x: F.isnan(x)), F.lit(False))
    has_inf = F.coalesce(F.exists(e, lambda x: F.abs(x) == F.lit(float("inf"))), F.lit(False))
    all_zero = F.coalesce(e.isNotNull() & F.forall(e, lambda x: x == F.lit(0.0)), F.lit(False))
    problems = ["null_vectors", "wrong_dimension", "with_nan", "with_infinity", "all_zero"]
    per_id = vectors.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(e.isNull()).alias("null_vectors"),
        F.count_if(e.isNotNull() & (F.size(e) != dim)).alias("wrong_dimension"),
        F.count_if(has_nan).alias("with_nan"),
        F.count_if(has_inf).alias("with_infinity"),
        F.count_if(all_zero).alias("all_zero"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        *[F.coalesce(F.sum(p), F.lit(0)).cast("long").alias(p) for p in problems],
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    )
    ok = None
    for p in problems + ["repeated_ids"]:
        ok = (F.col(p) == 0) if ok is None else ok & (F.col(p) == 0)
    return totals.select(F.lit(table).alias("table"), "rows", *problems, "repeated_ids", ok.alias("ok"))


def vector_quality(profile_vectors: DataFrame, job_vectors: DataFrame, dim: int) -> DataFrame:
    """Summary rows for the profile and job vector tables."""
    return vector_summary(profile_vectors, "profile_vectors", "candidate_id", dim).unionByName(
        vector_summary(job_vectors, "job_vectors", "query_id", dim)
    )
