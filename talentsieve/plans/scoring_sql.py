"""The per-candidate scores stated as plain SQL over the ``profiles`` export table.

Like :mod:`talentsieve.plans.screening_sql`: one SELECT per score (DuckDB
dialect), a second statement of the formulas that the Spark jobs are tested
against. Terms are added left to right in doubles, as the jobs add them.
"""

from __future__ import annotations

from talentsieve.plans.screening_sql import (
    AS_OF_SQL,
    CURRENT_PROFILES_CTE,
    contains_any_sql,
    iso_date_sql,
    list_sql,
    norm_sql,
)
from talentsieve.policy import DEFAULT_POLICY as P


def d(x: float) -> str:
    """A double literal (DuckDB reads bare decimals as DECIMAL)."""
    return f"CAST({x!r} AS DOUBLE)"


_STRONG = "s.proficiency IN ('expert', 'advanced')"

SCORE_INPUTS_CTE = f"""
inputs AS (
  SELECT
    candidate_id,
    coalesce(profile.years_of_experience, 0.0) AS yoe,
    date_diff('day', {iso_date_sql('signals.last_active_date')}, {AS_OF_SQL}) AS idle_or_null,
    coalesce(len(skills), 0) AS n_skills,
    coalesce(len(list_filter(skills, lambda s: {_STRONG})), 0) AS n_strong,
    coalesce(len(list_filter(skills, lambda s: {_STRONG} AND s.duration_months = 0)), 0) AS n_strong_unused,
    list_min(list_transform(career_history, lambda r: {iso_date_sql('r.start_date')})) AS first_start,
    {norm_sql('profile.current_title')} AS title,
    coalesce(list_distinct(list_transform(skills, lambda s: {norm_sql('s.name')})), []) AS names,
    coalesce(list_distinct(list_transform(skills, lambda s: lower(coalesce(s.name, '')))), []) AS lower_names,
    profile, signals
  FROM current
)"""

_WITH = f"WITH {CURRENT_PROFILES_CTE},{SCORE_INPUTS_CTE}"

_HONEYPOT = (
    f"least({d(1.0)}, {d(0.0)}"
    f" + CASE WHEN n_strong_unused > {P.honeypot_zero_duration_strong} THEN {d(P.honeypot_weights[0])} ELSE {d(0.0)} END"
    f" + CASE WHEN first_start IS NOT NULL AND yoe > date_diff('day', first_start, {AS_OF_SQL}) / {d(365.25)}"
    f" + {d(P.honeypot_career_slack_years)} THEN {d(P.honeypot_weights[1])} ELSE {d(0.0)} END"
    f" + CASE WHEN n_skills > {P.honeypot_many_skills} AND n_strong > {P.honeypot_many_strong}"
    f" THEN {d(P.honeypot_weights[2])} ELSE {d(0.0)} END"
    f" + CASE WHEN title IN ({list_sql(P.non_tech)[1:-1]})"
    f" AND len(list_intersect(names, {list_sql(P.relevant)})) >= {P.honeypot_non_tech_relevant}"
    f" THEN {d(P.honeypot_weights[3])} ELSE {d(0.0)} END"
    f" + CASE WHEN coalesce(signals.profile_completeness_score, 0.0) = 100"
    f" AND coalesce(idle_or_null, 0) > {P.honeypot_stale_idle_days} THEN {d(P.honeypot_weights[4])} ELSE {d(0.0)} END)"
)

HONEYPOT_SCORE_SQL = f"""{_WITH}
SELECT candidate_id, {_HONEYPOT} AS honeypot_score FROM inputs"""

HONEYPOT_PENALTY_SQL = f"""{_WITH}
SELECT candidate_id, {d(1.0)} - {_HONEYPOT} * {d(P.honeypot_penalty_weight)} AS honeypot_penalty FROM inputs"""

_DAYS = f"greatest(0, coalesce(idle_or_null, {P.unknown_idle_days}))"
_NOTICE = f"coalesce(signals.notice_period_days, {P.ideal_notice_days})"
_RATE = "coalesce(signals.recruiter_response_rate, 0.5)"

AVAILABILITY_SQL = f"""{_WITH}
SELECT candidate_id, greatest({d(P.availability_range[0])}, least({d(P.availability_range[1])}, {d(1.0)}
  + CASE WHEN {_DAYS} <= {P.recent_days} THEN {d(P.availability_recent_boost)}
         WHEN {_DAYS} > {P.ghost_idle_days} THEN {d(P.availability_ghost_penalty)}
         ELSE -(({_DAYS} - {P.recent_days}) / {d(float(P.ghost_idle_days - P.recent_days))}) * {d(P.availability_decay)} END
  + CASE WHEN coalesce(signals.open_to_work_flag, false) THEN {d(P.open_to_work_boost)} ELSE {d(0.0)} END
  + CASE WHEN {_NOTICE} <= {P.ideal_notice_days} THEN {d(P.short_notice_boost)}
         WHEN {_NOTICE} <= {P.long_notice_days} THEN {d(0.0)}
         WHEN {_NOTICE} <= {P.hard_notice_days} THEN {d(P.notice_60_penalty)}
         ELSE {d(P.notice_90_penalty)} END
  + CASE WHEN {_RATE} < {P.low_response_rate} THEN {d(P.low_response_penalty)}
         WHEN {_RATE} >= {P.excellent_response_rate} THEN {d(P.strong_response_boost)} ELSE {d(0.0)} END
  + CASE WHEN coalesce(signals.verified_email AND signals.verified_phone, false)
         THEN {d(P.verified_contact_boost)} ELSE {d(0.0)} END)) AS availability
FROM inputs"""

_GITHUB = "coalesce(signals.github_activity_score, -1)"
_ASSESSED = (
    "list_transform(list_filter(map_entries(signals.skill_assessment_scores), "
    f"lambda e: lower(e.key) IN ({list_sql(P.relevant)[1:-1]})), lambda e: e.value)"
)

ENGAGEMENT_SQL = f"""{_WITH}
SELECT candidate_id, greatest({d(P.engagement_range[0])}, least({d(P.engagement_range[1])}, {d(1.0)}
  + CASE WHEN {_GITHUB} >= {P.strong_github} THEN {d(P.github_strong_boost)}
         WHEN {_GITHUB} >= {P.good_github} THEN {d(P.github_good_boost)} ELSE {d(0.0)} END
  + CASE WHEN coalesce(signals.saved_by_recruiters_30d, 0) >= {P.saved_by_recruiters} THEN {d(P.saved_boost)} ELSE {d(0.0)} END
  + CASE WHEN coalesce(signals.interview_completion_rate, 0.5) >= {P.interview_rate} THEN {d(P.interview_boost)} ELSE {d(0.0)} END
  + CASE WHEN coalesce(signals.profile_completeness_score, 100) < {P.min_completeness}
         THEN {d(P.low_completeness_penalty)} ELSE {d(0.0)} END
  + CASE WHEN coalesce(len({_ASSESSED}), 0) = 0 THEN {d(0.0)}
         WHEN list_avg({_ASSESSED}) >= {P.assessment_high} THEN {d(P.assessment_high_boost)}
         WHEN list_avg({_ASSESSED}) >= {P.assessment_good} THEN {d(P.assessment_good_boost)} ELSE {d(0.0)} END
  )) AS engagement
FROM inputs"""

_LOCATION = "lower(profile.location)"
_SALARY = "coalesce(signals.expected_salary_range_inr_lpa.max, 30.0)"

FIT_SQL = f"""{_WITH}
SELECT candidate_id, greatest({d(P.fit_range[0])}, least({d(P.fit_range[1])}, {d(1.0)}
  + CASE WHEN coalesce({contains_any_sql(_LOCATION, P.preferred)}, false) THEN {d(P.preferred_location_boost)}
         WHEN lower(profile.country) IN ({list_sql(P.home)[1:-1]}) AND coalesce(signals.willing_to_relocate, false)
         THEN {d(P.preferred_location_boost * P.relocation_factor)} ELSE {d(0.0)} END
  + CASE WHEN {_SALARY} > {P.salary_high} OR {_SALARY} < {P.salary_low} THEN {d(P.salary_penalty)} ELSE {d(0.0)} END
  + CASE WHEN list_has_any(lower_names, {list_sql(P.hype)}) AND NOT list_has_any(lower_names, {list_sql(P.required)})
         THEN {d(P.hype_penalty)} ELSE {d(0.0)} END
  + CASE WHEN yoe BETWEEN {P.target_yoe[0]} AND {P.target_yoe[1]} THEN {d(P.target_yoe_boost)} ELSE {d(0.0)} END
  )) AS fit
FROM inputs"""

LEXICAL_SCORE_SQL = f"""{_WITH}
SELECT candidate_id, least({d(P.lexical_cap)}, {d(P.lexical_base)}
  + least(len(list_intersect(lower_names, {list_sql(P.relevant)})) * {d(P.lexical_per_skill)}, {d(P.lexical_skill_cap)})
  + CASE WHEN yoe BETWEEN {P.target_yoe[0]} AND {P.target_yoe[1]} THEN {d(P.lexical_band_boost)} ELSE {d(0.0)} END
  ) AS lexical_score
FROM inputs"""
