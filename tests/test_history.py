"""Weekly screening results against screening anew for each day."""

import dataclasses
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentsieve.operators.screening import screen
from talentsieve.plans.candidates import TEXT_FIELDS
from talentsieve.plans.history import FIRST_DAY, screening_history
from talentsieve.policy import DEFAULT_POLICY, REASONS
from talentsieve.sources.profiles import current_profiles
from talentsieve.sources.tables import read_table


def labels_on(exports, day):
    """Each candidate's result on one day, from the exports before it."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    current = current_profiles(exports.where(F.col("exported_at") < F.lit(start)), TEXT_FIELDS)
    return {r.candidate_id: r.filter_reason for r in screen(current, dataclasses.replace(DEFAULT_POLICY, as_of=day)).select("candidate_id", "filter_reason").collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_equals_screening_on_each_day(spark, data_dir, tables):
    exports = read_table(spark, f"{data_dir}/{tables}", "profiles")
    found = {(r.day, r.filter_reason): (r.candidates, r.arrived) for r in screening_history(spark, f"{data_dir}/{tables}").collect()}
    days = [FIRST_DAY + dt.timedelta(days=7 * k) for k in range(22)]
    assert set(found) == {(day, reason) for day in days for reason in ("", *REASONS)}
    for k in (0, 1, 9, 17, 21):
        now, before = labels_on(exports, days[k]), labels_on(exports, days[k - 1]) if k else {}
        candidates, arrived = Counter(now.values()), Counter(label for c, label in now.items() if before.get(c) != label)
        assert {reason: found[days[k], reason] for reason in ("", *REASONS)} == {reason: (candidates[reason], arrived[reason]) for reason in ("", *REASONS)}
