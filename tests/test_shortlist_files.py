"""Shortlist files read back what was written."""

from talentsieve.sources.shortlists import read_written_shortlists, write_shortlists


def test_written_rows_come_back_unchanged(spark, tmp_path):
    rows = [("job 1", 1, "CAND_0000001 ", 0.5, "good, \"very\" good"), ("job 1", 2, "\tCAND_0000002", 0.25, " two\nlines "), ("j/2", 1, "é", 0.0, "")]
    table = spark.createDataFrame(rows, "query_id string, rank int, candidate_id string, score double, reasoning string")
    write_shortlists(table, str(tmp_path / "out"))
    assert sorted(map(tuple, read_written_shortlists(spark, str(tmp_path / "out")).collect())) == sorted(rows)
