"""Shortlist audit: each planted fault is reported, and a clean file gives nothing."""
from talentsieve.sources.shortlists import csv_records, scan_rows


def clean_rows():
    return [(f"CAND_{i:07d}", str(i), f"{1 - 0.008 * i:.4f}", f"reason {i}, with comma") for i in range(1, 101)]


def render(rows, header="candidate_id,rank,score,reasoning", eol="\r\n"):
    def cell(c):
        return '"' + c.replace('"', '""') + '"' if any(ch in c for ch in ',"\r\n') else c

    lines = [header] + [",".join(cell(c) for c in r) for r in rows]
    return (eol.join(lines) + eol).encode("utf-8")


def rules_of(found, path):
    return sorted(((row, rule) for p, row, rule in found if p == path), key=lambda t: (t[0] or 0, t[1]))


def test_scan_reads_quoted_multiline_cells(spark):
    rows = clean_rows()[:3]
    rows[1] = (rows[1][0], rows[1][1], rows[1][2], 'says "hi"\nand more')
    content = render(rows)
    df = spark.createDataFrame([("f.csv", content)], "path string, content binary")
    got = sorted((r["line_num"], r["candidate_id"], r["rank"], r["score"], r["reasoning"]) for r in scan_rows(csv_records(df)).collect())
    assert got == [
        (2, "CAND_0000001", 1, 0.992, "reason 1, with comma"),
        (3, "CAND_0000002", 2, 0.984, 'says "hi"\nand more'),
        (5, "CAND_0000003", 3, 0.976, "reason 3, with comma"),
    ]
