"""Jobs that compare shortlists, against plain versions over whole tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from talentsieve.operators.scoring import with_rank_inputs
from talentsieve.operators.screening import rules, with_features
from talentsieve.operators.similarity import unique_valid_vectors, valid_queries
from talentsieve.plans import comparisons, shortlist
from talentsieve.policy import REASONS
from talentsieve.sources.profiles import load_current_profiles
from talentsieve.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def pairs(spark, tables):
    return [tuple(r) for r in shortlist.final_scores(spark, tables).collect()]


def plain_groups(vectors: dict, threshold: float) -> dict:
    ids = sorted(vectors)
    points = np.array([vectors[k] for k in ids], dtype=float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    group = dict(zip(ids, ids))
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(points @ points.T >= threshold))]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    sizes = Counter(group.values())
    return {k: (g, sizes[g]) for k, g in group.items() if sizes[g] > 1}


def plain_assignment(pairs, capacity):
    taken, places = set(), defaultdict(list)
    for query, candidate, score in sorted(pairs, key=lambda p: (-p[2], p[1], p[0])):
        if candidate not in taken and len(places[query]) < capacity:
            taken.add(candidate)
            places[query].append((candidate, score))
    return {(q, k): found for q, rows in places.items() for k, found in enumerate(rows, 1)}


def test_assignment_equals_one_pass(spark, tables, pairs):
    positive = [(q, c, final) for q, c, _, final in pairs if final > 0]
    found = comparisons.candidate_assignment(spark, tables).collect()
    assert {(r.query_id, r.rank): (r.candidate_id, r.score) for r in found} == {k: (c, round(s, 4)) for k, (c, s) in plain_assignment(positive, 100).items()}


def test_assignment_stores_no_pairs(spark, tables, monkeypatch):
    def never(*_):
        raise AssertionError("all pairs were built")

    monkeypatch.setattr(comparisons, "all_pair_scores", never)
    assert comparisons.candidate_assignment(spark, tables).count() > 0


def test_retrieval_depth_equals_sorted_pairs(spark, tables, pairs):
    jobs = {r.query_id for r in valid_queries(read_table(spark, tables, "job_vectors"), 64).collect()}
    expected = {}
    for job in jobs:
        mine = [(c, semantic, final) for q, c, semantic, final in pairs if q == job]
        places = {c: k for k, (c, _, _) in enumerate(sorted(mine, key=lambda p: (-p[1], p[0])), 1)}
        best = [places[c] for c, _, final in sorted(mine, key=lambda p: (-p[2], p[0]))[:100] if final > 0]
        expected[job] = (len(mine), len(best), sum(k > 300 for k in best), max(best, default=None))
    assert {r[0]: tuple(r)[1:] for r in comparisons.retrieval_depth(spark, tables).collect()} == expected


def test_retrieval_depth_stores_no_pairs(spark, tables, monkeypatch):
    def never(*_):
        raise AssertionError("all pairs were built")

    monkeypatch.setattr(comparisons, "all_pair_scores", never)
    assert comparisons.retrieval_depth(spark, tables).count() > 0


def test_changes_equal_two_separate_shortlists(spark, tables, tmp_path):
    cutoff = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    read_table(spark, tables, "profiles").where(F.col("exported_at") < F.lit(cutoff)).write.parquet(f"{tmp_path}/profiles.parquet")
    for name in ("profile_vectors", "job_vectors"):
        read_table(spark, tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    old, new = ({(r.query_id, r.candidate_id): (r.rank, r.score) for r in shortlist.candidate_shortlist(spark, d).collect()} for d in (str(tmp_path), tables))
    found = {(r.query_id, r.candidate_id): r for r in comparisons.shortlist_changes(spark, tables).collect()}
    assert set(found) == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    for key, r in found.items():
        assert (r.old_rank, r.old_score) == old.get(key, (None, None)) and (r.new_rank, r.new_score) == new.get(key, (None, None))
        kind = "entered" if key not in old else "left" if key not in new else "moved" if r.old_rank != r.new_rank else "rescored"
        assert r.change == kind and (r.filter_reason is not None) == (kind == "left")
    assert comparisons.shortlist_changes(spark, tables, dt.datetime(2027, 1, 1)).count() == 0


def test_rule_cost_equals_separate_trials(spark, tables):
    current = with_features(load_current_profiles(spark, tables))
    fired = [F.coalesce(rule, F.lit(False)).alias(code) for code, rule in rules()]
    vectors = unique_valid_vectors(read_table(spark, tables, "profile_vectors"), 64)
    flags = {r[0]: {code for code in REASONS if r[code]} for r in current.select("candidate_id", *fired).collect()}
    ranked = with_rank_inputs(current).join(vectors, "candidate_id")
    inputs = {r.candidate_id: r for r in ranked.select("candidate_id", "embedding", "gate", "availability", "engagement", "fit", "honeypot_penalty").collect()}
    expected = {}
    for job in valid_queries(read_table(spark, tables, "job_vectors"), 64).collect():
        similar = {}
        for c, r in inputs.items():
            total = 0.0
            for x, y in zip(job.embedding, r.embedding):
                total += x * y
            similar[c] = total
        for code in REASONS:
            able = sorted((c for c in inputs if flags[c] <= {code}), key=lambda c: (-similar[c], c))[:300]
            final = {}
            for c in able:
                r = inputs[c]
                raw = similar[c] * r.availability * r.engagement * r.fit * r.honeypot_penalty
                final[c] = 0.0 if r.gate else round(max(0.0, min(1.0, raw)), 6)
            top = sorted(able, key=lambda c: (-final[c], c))[:100]
            gained = [k for k, c in enumerate(top, 1) if flags[c] and final[c] > 0]
            expected[job.query_id, code] = (sum(f == {code} for f in flags.values()), len(gained), min(gained, default=None))
    found = comparisons.screening_rule_cost(spark, tables).collect()
    assert {(r.query_id, r.filter_reason): (r.sole_rejects, r.shortlisted, r.best_rank) for r in found} == expected
    assert all(r.shortlisted == 0 for r in found if r.filter_reason == "location_mismatch")
