"""Screening and ranking policy: every lexicon, threshold and weight in one place.

A :class:`Policy` is frozen; jobs turn its fields into literals, so Catalyst
folds them into the plan (``In`` sets, constant arithmetic). Replace a field
with :func:`dataclasses.replace` to run the same jobs under another policy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lexicons, all lower case. Sets of names, listed alphabetically.

# IT-services and consulting firms; matched as substrings of a company name.
SERVICES = (
    "accenture", "capgemini", "cognizant", "hcl", "hcl technologies", "hexaware", "igate",
    "infosys", "l&t infotech", "ltimindtree", "mastech", "mindtree", "mphasis",
    "niit technologies", "patni", "persistent systems", "syntel", "tata consultancy", "tcs",
    "tech mahindra", "wipro", "zensar",
)

# Vision, speech and robotics skills; matched as whole skill names.
OFF_DOMAIN = (
    "3d reconstruction", "asr", "autonomous driving", "computer vision", "cv",
    "image classification", "image segmentation", "lidar", "object detection", "resnet",
    "robotics", "ros", "slam", "speech recognition", "text-to-speech", "tts", "yolo",
)

# Language and retrieval skills; matched as whole skill names.
NLP_IR = (
    "bert", "bm25", "elasticsearch", "embeddings", "faiss", "fine-tuning", "fine-tuning llms",
    "gpt", "haystack", "information retrieval", "langchain", "large language models",
    "llamaindex", "llm", "milvus", "named entity recognition", "natural language processing",
    "ner", "nlp", "opensearch", "pinecone", "qdrant", "rag", "ranking", "retrieval",
    "retrieval augmented generation", "semantic search", "sentence-transformers",
    "text classification", "tfidf", "transformers", "vector database", "vector search",
    "weaviate",
)

# Skills the role requires; matched as whole skill names.
REQUIRED = (
    "a/b testing", "dense retrieval", "elasticsearch", "embeddings", "faiss",
    "information retrieval", "map", "milvus", "mrr", "ndcg", "opensearch", "pinecone", "python",
    "pytorch", "qdrant", "ranking evaluation", "recommendation systems", "semantic search",
    "sentence-transformers", "tensorflow", "vector search", "weaviate",
)

# Wrapper-level skills that count against a profile without a required skill.
HYPE = ("chatgpt", "gpt wrapper", "langchain", "llamaindex", "openai api", "prompt engineering")

# Research-only job titles; matched as substrings of a title.
RESEARCH_TITLES = (
    "academic researcher", "phd researcher", "postdoc", "postdoctoral researcher",
    "research engineer", "research fellow", "research intern", "research scientist",
)

# Academic industries; matched as whole industry names.
ACADEMIC = ("academic", "education", "research", "university")

# AI and ML job titles; matched as substrings of a title.
AI_TITLES = (
    "ai engineer", "applied ml", "applied scientist", "computer vision", "data scientist",
    "deep learning", "machine learning", "ml engineer", "nlp", "ranking engineer",
    "recommendation", "research scientist", "search engineer",
)

# Non-technical current titles; matched as whole titles.
NON_TECH = (
    "accountant", "customer support", "finance manager", "hr manager", "marketing manager",
    "operations manager", "sales manager",
)

# Preferred locations; matched as substrings of a location.
PREFERRED = ("noida", "pune")

# Home-country spellings; matched as whole country names.
HOME = ("in", "india")

# Reason codes of the seven screening rules, in the order they are tried.
REASONS = (
    "insufficient_yoe",
    "ghost_candidate",
    "location_mismatch",
    "consulting_only",
    "research_only",
    "wrong_domain_cv_speech_robotics",
    "no_relevant_ai_ml_skills",
)


def _union(*lists: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(sorted(set().union(*lists)))


@dataclass(frozen=True)
class Policy:
    """All policy data used by screening, scoring, ranking and explanation."""

    as_of: dt.date = dt.date(2026, 6, 1)

    services: tuple[str, ...] = SERVICES
    off_domain: tuple[str, ...] = OFF_DOMAIN
    nlp_ir: tuple[str, ...] = NLP_IR
    required: tuple[str, ...] = REQUIRED
    hype: tuple[str, ...] = HYPE
    research_titles: tuple[str, ...] = RESEARCH_TITLES
    academic: tuple[str, ...] = ACADEMIC
    ai_titles: tuple[str, ...] = AI_TITLES
    non_tech: tuple[str, ...] = NON_TECH
    preferred: tuple[str, ...] = PREFERRED
    home: tuple[str, ...] = HOME

    # Screening thresholds.
    min_yoe: float = 4.0
    ghost_idle_days: int = 180
    ghost_response_rate: float = 0.10
    min_off_domain_skills: int = 3
    unknown_idle_days: int = 999

    # Rank-time gate.
    hard_ghost_response_rate: float = 0.05

    # Honeypot flags and weights.
    honeypot_zero_duration_strong: int = 4
    honeypot_career_slack_years: float = 3.0
    honeypot_many_skills: int = 25
    honeypot_many_strong: int = 15
    honeypot_non_tech_relevant: int = 5
    honeypot_stale_idle_days: int = 730
    honeypot_weights: tuple[float, float, float, float, float] = (0.40, 0.35, 0.25, 0.30, 0.15)
    honeypot_penalty_weight: float = 0.80

    # Availability.
    recent_days: int = 30
    availability_recent_boost: float = 0.10
    availability_ghost_penalty: float = -0.35
    availability_decay: float = 0.20
    open_to_work_boost: float = 0.15
    ideal_notice_days: int = 30
    long_notice_days: int = 60
    hard_notice_days: int = 90
    short_notice_boost: float = 0.08
    notice_60_penalty: float = -0.10
    notice_90_penalty: float = -0.20
    low_response_rate: float = 0.10
    low_response_penalty: float = -0.20
    excellent_response_rate: float = 0.75
    strong_response_boost: float = 0.05
    verified_contact_boost: float = 0.05
    availability_range: tuple[float, float] = (0.30, 1.25)

    # Engagement.
    strong_github: float = 70.0
    good_github: float = 40.0
    github_strong_boost: float = 0.20
    github_good_boost: float = 0.12
    saved_by_recruiters: int = 3
    saved_boost: float = 0.08
    interview_rate: float = 0.80
    interview_boost: float = 0.05
    min_completeness: float = 50.0
    low_completeness_penalty: float = -0.10
    assessment_high: float = 75.0
    assessment_high_boost: float = 0.10
    assessment_good: float = 60.0
    assessment_good_boost: float = 0.05
    engagement_range: tuple[float, float] = (0.70, 1.30)

    # Fit.
    preferred_location_boost: float = 0.10
    relocation_factor: float = 0.5
    salary_low: float = 8.0
    salary_high: float = 80.0
    salary_penalty: float = -0.15
    hype_penalty: float = -0.20
    target_yoe: tuple[float, float] = (5.0, 9.0)
    target_yoe_boost: float = 0.05
    fit_range: tuple[float, float] = (0.50, 1.15)

    # Model-free relevance.
    lexical_base: float = 0.30
    lexical_per_skill: float = 0.05
    lexical_skill_cap: float = 0.40
    lexical_band_boost: float = 0.10
    lexical_cap: float = 0.95

    # Funnel sizes.
    retrieve_k: int = 300
    store_k: int = 500
    top_n: int = 100
    # Rank on the published 4-place score instead of the 6-place final score, so that equal
    # published neighbours are always in id order (the ranking shifts only among such ties).
    rank_on_published_score: bool = False
    vector_dim: int = 64
    # Least cosine of two vectors whose profiles count as near copies.
    clone_cosine: float = 0.98

    # Explanation tiers: ranks up to strong_tier are strong, up to moderate_tier moderate.
    strong_tier: int = 20
    moderate_tier: int = 60

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def relevant(self) -> tuple[str, ...]:
        """Skills that count as relevant: the union of language/retrieval and required skills."""
        return _union(self.nlp_ir, self.required)


DEFAULT_POLICY = Policy()
