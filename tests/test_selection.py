"""Selection rates and scores of submitted lists, against plain versions over whole tables."""

import math
from collections import defaultdict

import pytest

from talentsieve.plans import profiles, selection, shortlist
from talentsieve.session import materialize
from talentsieve.sources.profiles import load_current_profiles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def named(values):
    return {v.strip().lower() for v in values if v and v.strip()} or {""}


def test_selection_rates(spark, tables):
    passed = {r.candidate_id for r in profiles.screening_survivors(spark, tables).select("candidate_id").collect()}
    listed = {r.candidate_id for r in shortlist.candidate_shortlist(spark, tables).collect()}
    people = load_current_profiles(spark, tables, ["education", "languages"]).collect()
    counts = defaultdict(lambda: [0, 0, 0])
    for r in people:
        schools = [s for s in r.education or [] if s]
        years = [s.start_year for s in schools if s.start_year is not None]
        groups = {
            "language": named(x.language for x in r.languages or [] if x), "education_tier": named(s.tier for s in schools),
            "study_decade": {str(min(years) // 10 * 10) if years else ""},
        }
        for attribute, values in groups.items():
            for value in values:
                row = counts[attribute, value]
                row[0] += 1
                row[1] += r.candidate_id in passed
                row[2] += r.candidate_id in listed
    expected = {}
    for (attribute, value), row in counts.items():
        ratios = []
        for k in (1, 2):
            best = max((c[k] / c[0] for (a, v), c in counts.items() if a == attribute and v and 50 * c[0] >= len(people)), default=0)
            ratios.append(pytest.approx(row[k] / row[0] / best) if best else None)
        expected[attribute, value] = (*row, *ratios)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in selection.selection_rate_audit(spark, tables).collect()}
    assert found == expected and len(found) > 3


def test_small_and_unnamed_groups_do_not_set_the_best_rate(spark):
    rows = [(k < 40, False, [("language", "a")]) for k in range(80)] + [(True, False, [("language", "")])] * 19 + [(True, True, [("language", "b")])]
    people = spark.createDataFrame(rows, "passed boolean, shortlisted boolean, groups array<struct<attribute string, group_value string>>")
    found = {r.group_value: (r.candidates, r.pass_ratio, r.shortlist_ratio) for r in selection.selection_rates(people).collect()}
    assert found == {"a": (80, 1.0, None), "": (19, 2.0, None), "b": (1, 2.0, None)}
