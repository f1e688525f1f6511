"""Model hooks: text encoders and text generators, run inside Spark tasks.

A caller supplies a model as a zero-argument *factory*; each Python worker
calls it once and reuses the model for every Arrow batch it sees. Without a
model, :func:`hashing_embed` encodes text by feature hashing in Arrow
batches (tokenise, bucket each token by the first 8 hex digits of its MD5,
count, scale to unit length). Hashing measures word overlap, not
meaning: it keeps the funnel runnable and testable where no weights exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import hashlib

import numpy as np
import regex
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
TOKEN_RE = regex.compile(TOKEN_SPLIT)
DEFAULT_DIM = 384

Encoder = Callable[[list[str]], np.ndarray]
Generator = Callable[[list[str]], list[str]]


def _hashing_udf(dim: int):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        buckets: dict[str, int] = {}
        out = []
        for text in texts:
            tokens = [t for t in TOKEN_RE.split((text or "").lower()) if t]
            idx = []
            for t in tokens:
                b = buckets.get(t)
                if b is None:
                    b = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % dim
                    buckets[t] = b
                idx.append(b)
            counts = np.bincount(np.asarray(idx, dtype=np.int64), minlength=dim).astype(np.float64)
            norm = float(np.sqrt((counts * counts).sum()))
            out.append((counts / norm if norm > 0 else counts).astype(np.float32))
        return pd.Series(out)

    return encode


def hashing_embed(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Unit-length ``array<float>`` of hashed token counts; empty text gives a zero vector.

    Tokens are maximal runs of letters and digits of the lower-cased text. Runs
    in Arrow batches; each batch hashes every distinct token once.
    """
    return _hashing_udf(dim)(text)


def embed(df: DataFrame, text_col: str, out_col: str = "embedding", encoder_factory: Callable[[], Encoder] | None = None,
          dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``out_col``: the text encoded to a unit-length float vector.

    With ``encoder_factory``, each worker builds the encoder once; it maps a
    list of texts to an (n, d) array, whose rows are scaled to unit length
    here. Otherwise the built-in hashing encoder is used.
    """
    if encoder_factory is None:
        return df.withColumn(out_col, hashing_embed(F.col(text_col), dim))
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        model = encoder_factory()
        for pdf in batches:
            texts = pdf[text_col].fillna("").astype(str).tolist()
            vecs = np.asarray(model(texts), dtype=np.float64) if texts else np.zeros((0, dim))
            norms = np.linalg.norm(vecs, axis=1, keepdims=True) if len(texts) else np.zeros((0, 1))
            unit = np.divide(vecs, norms, out=np.zeros_like(vecs), where=norms > 0)
            pdf[out_col] = [row.astype(np.float32) for row in unit]
            yield pdf

    return df.mapInPandas(run, schema)


def generate(df: DataFrame, prompt_col: str, out_col: str, generator_factory: Callable[[], Generator],
             jd_col: str | None = None) -> DataFrame:
    """Add ``out_col``, the generator's stripped output for each prompt, and ``<out_col>_status``.

    The status is ``done``, ``no_job_text`` (blank job text; the model isn't
    called), ``blank`` (the model answered nothing) or ``failed``. The output is
    null unless done. One failed row never fails the job or its neighbours.
    """
    added = [T.StructField(out_col, T.StringType()), T.StructField(f"{out_col}_status", T.StringType())]

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        model = generator_factory()
        for pdf in batches:
            prompts = pdf[prompt_col].fillna("").astype(str).tolist()
            has_job = pdf[jd_col].fillna("").astype(str).str.strip().ne("").tolist() if jd_col else [True] * len(prompts)
            asked = [prompt for prompt, wanted in zip(prompts, has_job) if wanted]
            answers = iter(_answers(model, asked))
            results = [next(answers) if wanted else (None, "no_job_text") for wanted in has_job]
            pdf[out_col] = [text for text, _ in results]
            pdf[f"{out_col}_status"] = [status for _, status in results]
            yield pdf

    return df.mapInPandas(run, T.StructType(df.schema.fields + added))


def _answers(model: Generator, prompts: list[str]) -> list[tuple[str | None, str]]:
    """Text and status for each prompt. A batch that fails or comes back short is asked again prompt by prompt."""
    if not prompts:
        return []
    try:
        answers = list(model(prompts))
    except Exception:
        answers = []
    if len(answers) < len(prompts):
        return [(None, "failed")] if len(prompts) == 1 else [_answers(model, [prompt])[0] for prompt in prompts]
    texts = [str(answer or "").strip() for answer in answers[:len(prompts)]]
    return [(text, "done") if text else (None, "blank") for text in texts]


class OverlapExplainer:
    """A model-free stand-in generator: names the candidate skills that the job text mentions.

    It reads the ``Job Description:`` and ``Skills:`` parts of a prompt made by
    :func:`talentsieve.operators.text.prompt` and answers with one sentence.
    """

    def __call__(self, prompts: list[str]) -> list[str]:
        return [self._answer(p) for p in prompts]

    @staticmethod
    def _section(prompt: str, label: str, stop: str) -> str:
        start = prompt.find(label)
        if start < 0:
            return ""
        start += len(label)
        end = prompt.find(stop, start)
        return prompt[start:] if end < 0 else prompt[start:end]

    def _answer(self, prompt: str) -> str:
        jd = self._section(prompt, "Job Description:\n", "\n\nCandidate Profile:").lower()
        skills_line = self._section(prompt, "\nSkills: ", "\n")
        title = self._section(prompt, "Title: ", "\n").strip()
        skills = [s.strip() for s in skills_line.split(",") if s.strip()]
        matched = [s for s in skills if s.lower() in jd]
        if matched:
            return f"{title or 'The candidate'} brings {', '.join(matched[:4])}, which the role asks for."
        return f"{title or 'The candidate'} has adjacent experience but no skill the role names."


def overlap_explainer() -> Generator:
    """Factory of the built-in stand-in generator."""
    return OverlapExplainer()
