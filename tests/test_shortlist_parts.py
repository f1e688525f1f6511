"""The parts of the shortlist jobs against plain-Python versions over whole tables."""

import csv
import io
import os
from collections import defaultdict

import duckdb
import pytest

from talentsieve.operators.ranking import score_order_warnings
from talentsieve.plans import profiles, quality, shortlist


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def hits(spark, tables):
    """The 300 most similar candidates of each job with their final scores, from the scores of all pairs."""
    pairs = defaultdict(list)
    for r in shortlist.final_scores(spark, tables).collect():
        pairs[r["query_id"]].append((-r["semantic_score"], r["candidate_id"], r["final_score"]))
    return {job: sorted(rows)[:300] for job, rows in pairs.items()}


@pytest.fixture(scope="module")
def best(hits):
    """Each job's 100 best hits: final score and id, best first."""
    return {job: sorted((-final, cid) for _, cid, final in rows)[:100] for job, rows in hits.items()}


def test_attach_hits_joins_each_hit_to_its_screened_row(spark, tables, hits):
    screened = {r["candidate_id"]: r for r in profiles.screen_profiles(spark, tables).collect()}
    names = ["honeypot_score", "years_of_experience", "text_to_embed"]
    want = {(job, cid, -score, *(screened[cid][n] for n in names)) for job, rows in hits.items() for score, cid, _ in rows}
    got = [tuple(r) for r in shortlist.attach_hits(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_top_candidates_and_their_numbers(spark, tables, best):
    got = {(r["query_id"], r["position"]): (-r["final_score"], r["candidate_id"]) for r in shortlist.top_candidates(spark, tables).collect()}
    assert got == {(job, k): row for job, rows in best.items() for k, row in enumerate(rows, 1)}
    numbered = {tuple(r) for r in shortlist.number_shortlist_query(spark, tables).collect()}
    assert numbered == {(job, k, cid, round(-final, 4)) for job, rows in best.items() for k, (final, cid) in enumerate(rows, 1)}


def test_zero_scores_and_score_range(spark, tables, hits, best):
    zeros = {r["query_id"]: r["zero_scores"] for r in shortlist.zero_score_count_query(spark, tables).collect()}
    assert zeros == {job: sum(final == 0 for *_, final in rows) for job, rows in hits.items()}
    ranges = {r["query_id"]: (r["max_score"], r["min_score"]) for r in shortlist.score_range_query(spark, tables).collect()}
    assert ranges == {job: (round(-rows[0][0], 4), round(-rows[-1][0], 4)) for job, rows in best.items()}


def test_score_order_warnings(spark, tables):
    rows = [("a", 1, 0.9), ("a", 2, 0.8), ("a", 3, 0.85), ("a", 5, 0.99), ("b", 1, 0.1), ("b", 2, 0.1)]
    found = score_order_warnings(spark.createDataFrame(rows, "query_id string, rank int, score double"))
    assert [tuple(r) for r in found.collect()] == [("a", 3, 0.85, 0.8)]
    assert shortlist.score_order_warnings_query(spark, tables).isEmpty()


def test_attach_profiles_carries_the_current_records(spark, tables, best):
    years = {r["candidate_id"]: r["profile"]["years_of_experience"] for r in profiles.profile_current_merge(spark, tables).collect() if r["profile"]}
    got = {(r["query_id"], r["rank"], r["candidate_id"]): r["profile"]["years_of_experience"] for r in shortlist.attach_profiles(spark, tables).collect()}
    assert got == {(job, k, cid): years[cid] for job, rows in best.items() for k, (_, cid) in enumerate(rows, 1)}


def submitted(tables):
    """Path and data rows of every readable shortlist file, by Python's csv module."""
    for path, content in duckdb.sql(f"SELECT path, content FROM '{tables}/shortlist_files.parquet'").fetchall():
        try:
            lines = list(csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline="")))
        except UnicodeDecodeError:
            continue
        yield path, [[cell.strip() for cell in line] for line in lines[1:] if len(line) == 4]


def test_lookup_finds_every_submitted_candidate_once(spark, tables):
    named = {line[0] for _, lines in submitted(tables) for line in lines}
    known = {r[0] for r in duckdb.sql(f"SELECT DISTINCT candidate_id FROM '{tables}/profiles.parquet'").fetchall()}
    got = [r["candidate_id"] for r in quality.lookup_profiles(spark, tables).collect()]
    assert sorted(got) == sorted(named & known)
