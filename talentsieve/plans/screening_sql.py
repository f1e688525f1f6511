"""The per-candidate screening results stated as plain SQL over the ``profiles`` export table.

Each constant is one SELECT (DuckDB dialect, tables registered as views under
their names) that returns what the job of the same purpose in
:mod:`talentsieve.plans.profiles` returns. They are a second, independent
statement of the rules, used to test the Spark jobs; the jobs themselves never
run them. Lexicons and thresholds come from the default policy.
"""

from __future__ import annotations

from talentsieve.policy import DEFAULT_POLICY as P

# What Python's str.strip() removes: Unicode white space and U+001C..U+001F.
_WS = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"


def norm_sql(expr: str) -> str:
    return f"lower(regexp_replace(coalesce({expr}, ''), '^{_WS}+|{_WS}+$', '', 'g'))"


def list_sql(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def contains_any_sql(expr: str, words) -> str:
    return f"list_bool_or(list_transform({list_sql(words)}, lambda w: contains({expr}, w)))"


def iso_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


AS_OF_SQL = f"DATE '{P.as_of.isoformat()}'"

_FIELDS_PRESENT = " + ".join(
    f"CAST({c} IS NOT NULL AS INTEGER)"
    for c in ("profile", "career_history", "education", "skills", "certifications", "languages", "signals")
)

# The latest export of every candidate id; of rows equal in both keys, the most complete.
CURRENT_PROFILES_CTE = f"""
current AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (
    PARTITION BY candidate_id ORDER BY exported_at DESC, source_file DESC, {_FIELDS_PRESENT} DESC) = 1
)"""

# The inputs of the rules, one row per current candidate.
FEATURES_CTE = f"""
features AS (
  SELECT
    candidate_id,
    coalesce(profile.years_of_experience, 0.0) AS yoe,
    coalesce(date_diff('day', {iso_date_sql('signals.last_active_date')}, {AS_OF_SQL}), {P.unknown_idle_days}) AS idle,
    coalesce(signals.open_to_work_flag, false) AS open_to_work,
    coalesce(signals.recruiter_response_rate, 0.0) AS response_rate,
    {norm_sql('profile.country')} AS country,
    coalesce(signals.willing_to_relocate, false) AS relocates,
    coalesce(len(career_history), 0) AS roles,
    career_history,
    coalesce(list_distinct(list_transform(skills, lambda s: {norm_sql('s.name')})), []) AS names
  FROM current
)"""

_HOME = ", ".join(f"'{h}'" for h in ("",) + P.home)

RULES = {
    "insufficient_yoe": f"yoe < {P.min_yoe}",
    "ghost_candidate": (
        f"idle > {P.ghost_idle_days} AND NOT open_to_work AND response_rate < {P.ghost_response_rate}"
    ),
    "location_mismatch": f"country NOT IN ({_HOME}) AND NOT relocates",
    "consulting_only": (
        "roles > 0 AND coalesce(list_bool_and(list_transform(career_history, lambda r: "
        f"coalesce({contains_any_sql(norm_sql('r.company'), P.services)}, false))), false)"
    ),
    "research_only": (
        "roles > 0 AND coalesce(list_bool_and(list_transform(career_history, lambda r: "
        f"{norm_sql('r.industry')} IN ({', '.join(repr(a) for a in P.academic)}) "
        f"OR coalesce({contains_any_sql(norm_sql('r.title'), P.research_titles)}, false))), false)"
    ),
    "wrong_domain_cv_speech_robotics": (
        f"len(list_intersect(names, {list_sql(P.off_domain)})) >= {P.min_off_domain_skills} "
        f"AND NOT list_has_any(names, {list_sql(P.nlp_ir)})"
    ),
    "no_relevant_ai_ml_skills": (
        f"NOT list_has_any(names, {list_sql(P.relevant)}) "
        "AND NOT coalesce(list_bool_or(list_transform(career_history, lambda r: "
        f"coalesce({contains_any_sql(norm_sql('r.title'), P.ai_titles)}, false))), false)"
    ),
}

_WITH = f"WITH {CURRENT_PROFILES_CTE},{FEATURES_CTE}"


def _flag_sql(predicate: str) -> str:
    return f"{_WITH}\nSELECT candidate_id, coalesce({predicate}, false) AS rejected FROM features"


EXPERIENCE_REJECTS_SQL = _flag_sql(RULES["insufficient_yoe"])
INACTIVE_REJECTS_SQL = _flag_sql(RULES["ghost_candidate"])
LOCATION_REJECTS_SQL = _flag_sql(RULES["location_mismatch"])
SERVICES_ONLY_REJECTS_SQL = _flag_sql(RULES["consulting_only"])
RESEARCH_ONLY_REJECTS_SQL = _flag_sql(RULES["research_only"])
OFF_DOMAIN_REJECTS_SQL = _flag_sql(RULES["wrong_domain_cv_speech_robotics"])
IRRELEVANT_REJECTS_SQL = _flag_sql(RULES["no_relevant_ai_ml_skills"])

# Rank-time gates: the inactivity rule with a lower response-rate bar, and the location rule.
INACTIVE_GATE_SQL = _flag_sql(
    f"idle > {P.ghost_idle_days} AND NOT open_to_work AND response_rate < {P.hard_ghost_response_rate}"
)
LOCATION_GATE_SQL = _flag_sql(RULES["location_mismatch"])

DAYS_INACTIVE_SQL = f"""{_WITH}
SELECT candidate_id, CAST(greatest(0, idle) AS INTEGER) AS days_inactive FROM features"""

_FIRST_REASON = "CASE " + " ".join(
    f"WHEN coalesce({pred}, false) THEN '{reason}'" for reason, pred in RULES.items()
) + " ELSE '' END"

SCREEN_REASONS_CTE = f"""
screened AS (
  SELECT candidate_id, {_FIRST_REASON} AS filter_reason FROM features
)"""

REJECT_REASON_COUNTS_SQL = f"""{_WITH},{SCREEN_REASONS_CTE}
SELECT filter_reason, count(*) AS rejected
FROM screened WHERE filter_reason <> ''
GROUP BY filter_reason
ORDER BY rejected DESC, filter_reason ASC"""

SCREEN_SUMMARY_SQL = f"""{_WITH},{SCREEN_REASONS_CTE}
SELECT count(*) AS total,
       count(*) FILTER (WHERE filter_reason = '') AS passed,
       CAST(100.0 * count(*) FILTER (WHERE filter_reason = '') / greatest(count(*), 1) AS DOUBLE) AS pass_pct
FROM screened"""
