"""Text projections over whole tables against plain-Python statements of their formats."""

import os

import pytest

from talentsieve.plans import profiles
from talentsieve.sources.profiles import load_current_profiles


def f(struct, name, default=""):
    if struct is None or struct[name] is None:
        return default
    return struct[name]


def yoe_text(prof, default):
    y = f(prof, "years_of_experience", None)
    return default if y is None else repr(float(y))


def embed_text(rec) -> str:
    prof = rec["profile"]
    parts = [f(prof, "headline"), f(prof, "summary")]
    for r in (rec["career_history"] or [])[:3]:
        parts.append(f"{f(r, 'title')} at {f(r, 'company')}: {f(r, 'description')}")
    skills = rec["skills"] or []
    listed = []
    for level in ("expert", "advanced", "intermediate"):
        for s in skills:
            if s is not None and s["proficiency"] == level:
                listed.append(f"{f(s, 'name')} ({f(s, 'duration_months', 0)}m)")
    parts.append("Skills: " + ", ".join(listed))
    for e in (rec["education"] or [])[:2]:
        parts.append(f"{f(e, 'degree')} in {f(e, 'field_of_study')} from {f(e, 'institution')}")
    return " | ".join(p for p in parts if p.strip())


def retrieval_document(rec) -> str:
    prof = rec["profile"]
    skills = "\n".join(
        f"- {f(s, 'name')} ({f(s, 'proficiency', None).title() if f(s, 'proficiency', None) is not None else 'Unknown'})"
        for s in (rec["skills"] or [])
    )
    careers = "\n\n".join(
        f"{f(r, 'title')} | {f(r, 'company')}\n{f(r, 'description')}" for r in (rec["career_history"] or [])
    )
    education = "\n".join(f"{f(e, 'degree')} in {f(e, 'field_of_study')}" for e in (rec["education"] or []))
    lines = ["Current Title:", f(prof, "current_title"), "", "Years of Experience:", yoe_text(prof, ""), "",
             "Headline:", f(prof, "headline"), "", "Professional Summary:", f(prof, "summary"), "",
             "Skills:", skills, "", "Career History:", "", careers, "", "Education:", education]
    return "\n".join(lines).strip()


def context_profile(rec) -> str:
    prof = rec["profile"]
    return (f"Title: {f(prof, 'current_title', 'Unknown Title')}\n"
            f"Years of Experience: {yoe_text(prof, 'Unknown')}\n"
            f"Summary: {f(prof, 'summary', 'No summary provided.')}")


def context_skills(rec) -> str:
    names = [s["name"] for s in (rec["skills"] or []) if s is not None and s["name"]][:15]
    return ", ".join(names) if names else "No skills listed."


def context_history(rec) -> str:
    roles = rec["career_history"] or []
    if not roles:
        return "No recent history."
    lines = []
    for r in roles[:2]:
        d = f(r, "description")
        d = (d[:100] + "...") if len(d) > 100 else d
        lines.append(f"- {f(r, 'title', 'Unknown')} at {f(r, 'company', 'Unknown')}: {d.strip()}")
    return "\n".join(lines)


CASES = [
    (profiles.embed_text, "text_to_embed", embed_text),
    (profiles.retrieval_document, "document", retrieval_document),
    (profiles.context_profile, "block", context_profile),
    (profiles.context_skills, "skills_text", context_skills),
    (profiles.context_history, "history", context_history),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_projections_follow_their_formats(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    records = {r["candidate_id"]: r for r in load_current_profiles(spark, tables).collect()}
    for job, column, expected in CASES:
        got = {r["candidate_id"]: r[column] for r in job(spark, tables).collect()}
        assert set(got) == set(records)
        bad = [cid for cid, text in got.items() if text != expected(records[cid])]
        assert not bad, (job.__name__, bad[:3], [got[c] for c in bad[:1]], [expected(records[c]) for c in bad[:1]])


def cut(text, n):
    return text[:n] + "..." if len(text) > n else text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compact_context_and_prompt(spark, data_dir, scale):
    from talentsieve.plans import explain, ingest

    tables = os.path.join(data_dir, scale)
    records = {r["candidate_id"]: r for r in load_current_profiles(spark, tables).collect()}
    jobs = {r["query_id"]: r["jd_text"] for r in ingest.job_description_ingest(spark, tables).collect()}

    compact = explain.compact_context(spark, tables).collect()
    assert compact
    for r in compact:
        rec = records[r["candidate_id"]]
        roles = rec["career_history"] or []
        recent = None if not roles else cut(f(roles[0], "description"), 300)
        want = ([None if s is None else s["name"] for s in (rec["skills"] or [])[:5]],
                f(rec["profile"], "years_of_experience", None), recent, cut(jobs.get(r["query_id"], ""), 1500))
        assert (list(r["skills"] or []), r["years_of_experience"], r["recent_job"], r["jd_excerpt"]) == want

    prompts = explain.explanation_prompt(spark, tables).collect()
    assert prompts
    for r in prompts:
        rec = records[r["candidate_id"]]
        context = (context_profile(rec) + "\nSkills: " + context_skills(rec) + "\nRecent History:\n"
                   + context_history(rec))
        assert r["context"] == context
        assert context in r["prompt"] and jobs.get(r["query_id"], "") in r["prompt"]
