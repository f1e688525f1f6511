"""Text projections: encoder text, store documents, template explanations and model context.

All are built from Spark's array and string functions (``transform``,
``filter``, ``slice``, ``array_join``, ``concat``) over the nested record, so
none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentsieve.functions.text import contains_any, empty_if_null, lit_array, safe_size, strip
from talentsieve.operators.scoring import days_inactive
from talentsieve.operators.screening import empty_strings
from talentsieve.policy import DEFAULT_POLICY, Policy

SKILL_LEVELS = ("expert", "advanced", "intermediate")


def _s(c: Column) -> Column:
    return empty_if_null(c)


def _strings(c: Column) -> Column:
    """An array<string> column, empty when null."""
    return F.coalesce(c, empty_strings())


def _has_level(level: str):
    def pred(s: Column) -> Column:
        return s["proficiency"] == F.lit(level)

    return pred


def embed_text() -> Column:
    """One line for the encoder: headline | summary | three roles | ranked skills | two degrees.

    Blank parts are dropped; the skills part always stays.
    """
    roles = F.transform(
        F.slice(F.col("career_history"), 1, 3),
        lambda r: F.concat(_s(r["title"]), F.lit(" at "), _s(r["company"]), F.lit(": "), _s(r["description"])),
    )
    ranked = F.concat(*[F.filter(F.col("skills"), _has_level(lvl)) for lvl in SKILL_LEVELS])
    skills_text = F.concat(
        F.lit("Skills: "),
        F.coalesce(
            F.array_join(
                F.transform(
                    ranked,
                    lambda s: F.concat(
                        _s(s["name"]),
                        F.lit(" ("),
                        F.coalesce(s["duration_months"], F.lit(0)).cast("string"),
                        F.lit("m)"),
                    ),
                ),
                ", ",
            ),
            F.lit(""),
        ),
    )
    degrees = F.transform(
        F.slice(F.col("education"), 1, 2),
        lambda e: F.concat(
            _s(e["degree"]), F.lit(" in "), _s(e["field_of_study"]), F.lit(" from "), _s(e["institution"])
        ),
    )
    parts = F.concat(
        F.array(_s(F.col("profile.headline")), _s(F.col("profile.summary"))),
        _strings(roles),
        F.array(skills_text),
        _strings(degrees),
    )
    return F.array_join(F.filter(parts, lambda p: strip(p) != F.lit("")), " | ")


def yoe_text(c: Column) -> Column:
    """A double printed as Python prints a float: ``6.0``, ``6.5``."""
    return c.cast("double").cast("string")


def retrieval_document() -> Column:
    """Sectioned multi-line profile text for the vector store; nothing is truncated."""
    skills = F.array_join(
        F.transform(
            F.col("skills"),
            lambda s: F.concat(
                F.lit("- "),
                _s(s["name"]),
                F.lit(" ("),
                F.coalesce(F.initcap(s["proficiency"]), F.lit("Unknown")),
                F.lit(")"),
            ),
        ),
        "\n",
    )
    careers = F.array_join(
        F.transform(
            F.col("career_history"),
            lambda r: F.concat(_s(r["title"]), F.lit(" | "), _s(r["company"]), F.lit("\n"), _s(r["description"])),
        ),
        "\n\n",
    )
    education = F.array_join(
        F.transform(
            F.col("education"),
            lambda e: F.concat(_s(e["degree"]), F.lit(" in "), _s(e["field_of_study"])),
        ),
        "\n",
    )
    lines = [
        F.lit("Current Title:"), _s(F.col("profile.current_title")), F.lit(""),
        F.lit("Years of Experience:"), _s(yoe_text(F.col("profile.years_of_experience"))), F.lit(""),
        F.lit("Headline:"), _s(F.col("profile.headline")), F.lit(""),
        F.lit("Professional Summary:"), _s(F.col("profile.summary")), F.lit(""),
        F.lit("Skills:"), _s(skills), F.lit(""),
        F.lit("Career History:"), F.lit(""), _s(careers), F.lit(""),
        F.lit("Education:"), _s(education),
    ]
    return strip(F.concat_ws("\n", *lines))


def whole_number(c: Column) -> Column:
    """A double printed with no decimals, rounding half to even as Python's ``:.0f`` does."""
    return F.rint(c).cast("long").cast("string")


def reasoning_lead(policy: Policy = DEFAULT_POLICY) -> Column:
    """``<y>-yr <title> at <company>; skills: <first three relevant skills>.``"""
    years = whole_number(F.coalesce(F.col("profile.years_of_experience"), F.lit(0.0)))
    title = F.col("profile.current_title")
    title = F.when(title.isNull() | (title == ""), F.lit("Engineer")).otherwise(title)
    company = F.col("profile.current_company")
    company_part = F.when(company.isNull() | (company == ""), F.lit("")).otherwise(
        F.concat(F.lit("at "), company)
    )
    relevant = lit_array(policy.relevant)
    names = F.filter(
        F.col("skills.name"), lambda n: F.array_contains(relevant, F.lower(empty_if_null(n)))
    )
    skills = F.array_join(F.slice(_strings(names), 1, 3), ", ")
    skills = F.when(safe_size(names) == 0, F.lit("applied ML")).otherwise(skills)
    return F.concat(years, F.lit("-yr "), title, F.lit(" "), company_part, F.lit("; skills: "), skills, F.lit("."))


def _positives(policy: Policy) -> Column:
    sig = "signals."
    notice = F.coalesce(F.col(sig + "notice_period_days"), F.lit(30))
    github = F.coalesce(F.col(sig + "github_activity_score"), F.lit(-1.0))
    rate = F.coalesce(F.col(sig + "recruiter_response_rate"), F.lit(0.0))
    product = F.coalesce(
        F.exists(
            F.col("career_history.company"),
            lambda c: ~contains_any(F.lower(empty_if_null(c)), policy.services),
        ),
        F.lit(False),
    )
    items = F.array(
        F.when(F.coalesce(F.col(sig + "open_to_work_flag"), F.lit(False)), F.lit("open to work")),
        F.when(
            notice <= F.lit(policy.ideal_notice_days),
            F.concat(F.lit("short notice ("), notice.cast("string"), F.lit("d)")),
        ),
        F.when(
            github >= F.lit(policy.good_github),
            F.concat(F.lit("GitHub "), whole_number(github), F.lit("/100")),
        ),
        F.when(product, F.lit("product co exp")),
        F.when(
            rate >= F.lit(policy.excellent_response_rate),
            F.concat(F.lit("high response rate ("), whole_number(rate * F.lit(100.0)), F.lit("%)")),
        ),
    )
    return F.array_compact(items)


def _concerns(policy: Policy) -> Column:
    sig = "signals."
    notice = F.coalesce(F.col(sig + "notice_period_days"), F.lit(30))
    github = F.coalesce(F.col(sig + "github_activity_score"), F.lit(-1.0))
    days = days_inactive(policy)
    items = F.array(
        F.when(days > F.lit(90), F.concat(F.lit("inactive "), days.cast("string"), F.lit("d"))),
        F.when(notice > F.lit(policy.long_notice_days), F.concat(F.lit("notice "), notice.cast("string"), F.lit("d"))),
        F.when(~F.coalesce(F.col(sig + "open_to_work_flag"), F.lit(False)), F.lit("passive candidate")),
        F.when(github < F.lit(0.0), F.lit("no GitHub")),
    )
    return F.array_compact(items)


def reasoning_verdict(rank: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Rank-tier verdict worded from ordered positives and concerns."""
    pos = _positives(policy)
    con = _concerns(policy)
    n_con = F.size(con)
    first_pos = F.coalesce(F.get(pos, 0), F.lit("some signals"))
    two_pos = F.when(F.size(pos) == 0, F.lit("solid signals")).otherwise(F.array_join(F.slice(pos, 1, 2), "; "))
    two_con = F.array_join(F.slice(con, 1, 2), ", ")
    strong = F.concat(
        F.lit("Strong fit — "),
        two_pos,
        F.lit("."),
        F.when(n_con > 0, F.concat(F.lit(" Note: "), F.get(con, 0), F.lit("."))).otherwise(F.lit("")),
    )
    moderate = F.concat(
        F.lit("Moderate fit — "),
        first_pos,
        F.when(n_con > 0, F.concat(F.lit("; concern: "), two_con)).otherwise(F.lit("")),
        F.lit("."),
    )
    marginal = F.concat(
        F.lit("Marginal — "),
        F.when(n_con > 0, F.concat(F.lit("Gaps: "), two_con)).otherwise(F.lit("limited signals")),
        F.lit("; retained on skill adjacency."),
    )
    return (
        F.when(rank <= F.lit(policy.strong_tier), strong)
        .when(rank <= F.lit(policy.moderate_tier), moderate)
        .otherwise(marginal)
    )


def template_reasoning(rank: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Lead and verdict joined by a space."""
    return F.concat(reasoning_lead(policy), F.lit(" "), reasoning_verdict(rank, policy))


def context_profile() -> Column:
    """``Title / Years of Experience / Summary`` block for the explanation model."""
    return F.concat(
        F.lit("Title: "),
        F.coalesce(F.col("profile.current_title"), F.lit("Unknown Title")),
        F.lit("\nYears of Experience: "),
        F.coalesce(yoe_text(F.col("profile.years_of_experience")), F.lit("Unknown")),
        F.lit("\nSummary: "),
        F.coalesce(F.col("profile.summary"), F.lit("No summary provided.")),
    )


def context_skills(limit: int = 15) -> Column:
    """The first ``limit`` non-empty skill names, joined by ', '."""
    names = F.filter(F.col("skills.name"), lambda n: n.isNotNull() & (n != ""))
    picked = F.slice(_strings(names), 1, limit)
    return F.when(F.size(picked) == 0, F.lit("No skills listed.")).otherwise(F.array_join(picked, ", "))


def cut(c: Column, n: int) -> Column:
    """The first ``n`` characters plus ``...`` when longer."""
    return F.when(F.length(c) > F.lit(n), F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def context_history(limit: int = 2, width: int = 100) -> Column:
    """One line per recent role with a short description."""
    lines = F.transform(
        F.slice(F.col("career_history"), 1, limit),
        lambda r: F.concat(
            F.lit("- "),
            F.coalesce(r["title"], F.lit("Unknown")),
            F.lit(" at "),
            F.coalesce(r["company"], F.lit("Unknown")),
            F.lit(": "),
            strip(cut(empty_if_null(r["description"]), width)),
        ),
    )
    size = safe_size(F.col("career_history"))
    return F.when(size == 0, F.lit("No recent history.")).otherwise(F.array_join(lines, "\n"))


def explanation_context() -> Column:
    """The model context: profile block, skills line and recent history."""
    return F.concat(
        context_profile(),
        F.lit("\nSkills: "),
        context_skills(),
        F.lit("\nRecent History:\n"),
        context_history(),
    )


# Chat prompt around a job text and a candidate context; {jd} and {context} are filled in.
DEFAULT_PROMPT_TEMPLATE = (
    "<|user|>\n"
    "You review candidates for a technical role. Using only the facts in the candidate "
    "profile below, say which of the candidate's skills and past work match the job.\n\n"
    "Job Description:\n{jd}\n\n"
    "Candidate Profile:\n{context}\n\n"
    "Answer in one or two sentences, with no greeting.\n"
    "<|end|>\n"
    "<|assistant|>\n"
)


def prompt(jd: Column, context: Column, template: str = DEFAULT_PROMPT_TEMPLATE) -> Column:
    """Fill ``template`` with the job text and the context, verbatim."""
    head, rest = template.split("{jd}", 1)
    middle, tail = rest.split("{context}", 1)
    return F.concat(F.lit(head), empty_if_null(jd), F.lit(middle), empty_if_null(context), F.lit(tail))


__all__ = [
    "context_history",
    "context_profile",
    "context_skills",
    "cut",
    "embed_text",
    "explanation_context",
    "prompt",
    "reasoning_lead",
    "reasoning_verdict",
    "retrieval_document",
    "template_reasoning",
]
