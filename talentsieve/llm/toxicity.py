"""Toxicity of whole texts with a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of

WORD = re.compile(r"[^\W_]+")
#: Letters of the pieces that words are cut into, so that inflected forms share a term; hash buckets of terms; and factors of each.
PIECE_LETTERS, BUCKETS, FACTORS = 4, 1 << 16, 4
#: Most labelled texts, about, that a model is fitted on.
SAMPLE_ROWS = 20_000
#: Passes over the sample, texts of a step, step size, penalty on weights, and weight of a toxic text.
PASSES, BATCH, STEP, PENALTY, TOXIC_WEIGHT = 10, 64, 2.0, 3e-3, 5.0


class FactorizationMachine(NamedTuple):
    """Score of a text: the weights of its terms, and for each pair of terms the product of their factors."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray
    rarity: np.ndarray

    def values(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The value of every term: its rarity, with each text scaled to length one."""
        rarity = self.rarity[buckets]
        return rarity / np.sqrt(np.bincount(text, rarity**2, texts) + 1e-9)[text]

    def raw(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, the values of its terms, and the sums of its factors. ``text`` numbers each term's text."""
        value = self.values(buckets, text, texts)
        own = self.factors[buckets] * value[:, None]
        sums = np.stack([np.bincount(text, column, texts) for column in own.T], axis=1)
        pairs = ((sums**2).sum(1) - np.bincount(text, (own**2).sum(1), texts)) / 2
        return self.offset + np.bincount(text, self.weights[buckets] * value, texts) + pairs, value, sums


def term_buckets(text: str) -> list[int]:
    """Hash buckets of the different terms of a text: the pieces of its words, where a word's first piece differs from later ones.

    Every letter is in a piece, so whole clauses count in scripts without spaces too.
    """
    terms = set()
    for word in set(WORD.findall(text.lower())):
        terms.add(word[:PIECE_LETTERS])
        terms.update("~" + word[k:k + PIECE_LETTERS] for k in range(PIECE_LETTERS, len(word), PIECE_LETTERS))
    return sorted({crc32(term.encode()) % BUCKETS for term in terms})


def flatten(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    return np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64), np.repeat(np.arange(len(rows)), [len(row) for row in rows]), len(rows)


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit to the term buckets and labels (0 or 1) of texts, by gradient steps that shrink for often-seen terms.

    A fifth of the texts is kept out of the fit and sets the offset, so that a
    probability of one half parts the labels best. With one label only, every
    score is that label's share.
    """
    random = np.random.default_rng(seed)
    seen = np.bincount(flatten(rows)[0], minlength=BUCKETS)
    rarity = np.where(seen > 1, np.log((len(rows) + 1) / (seen + 1)), 0.0)
    model = FactorizationMachine(0.0, np.zeros(BUCKETS), random.normal(0, 0.01, (BUCKETS, FACTORS)), rarity)
    share = labels.mean() if len(labels) else 0.0
    if share in (0.0, 1.0):
        return model._replace(offset=20.0 * share - 10.0, factors=np.zeros((BUCKETS, FACTORS)))
    order = random.permutation(len(rows))
    kept_out, used = order[: len(order) // 5], order[len(order) // 5:]
    offset, moved = 0.0, [1e-6, np.full(BUCKETS, 1e-6), np.full((BUCKETS, FACTORS), 1e-6)]
    for _ in range(PASSES):
        random.shuffle(used)
        for start in range(0, len(used), BATCH):
            batch = used[start:start + BATCH]
            buckets, text, texts = flatten([rows[k] for k in batch])
            raw, value, sums = model._replace(offset=offset).raw(buckets, text, texts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) * np.where(labels[batch] == 1, TOXIC_WEIGHT, 1)
            terms, at = np.unique(buckets, return_inverse=True)
            slope = error[text] * value
            own = slope[:, None] * (sums[text] - model.factors[buckets] * value[:, None])
            weight = np.bincount(at, slope, len(terms)) + PENALTY * model.weights[terms]
            factor = np.stack([np.bincount(at, column, len(terms)) for column in own.T], axis=1) + PENALTY * model.factors[terms]
            moved[0] += error.sum() ** 2
            moved[1][terms] += weight**2
            moved[2][terms] += factor**2
            offset -= STEP * error.sum() / np.sqrt(moved[0])
            model.weights[terms] -= STEP * weight / np.sqrt(moved[1][terms])
            model.factors[terms] -= 0.3 * STEP * factor / np.sqrt(moved[2][terms])
    model = model._replace(offset=offset)
    if 0 < labels[kept_out].sum() < len(kept_out):
        raw = model.raw(*flatten([rows[k] for k in kept_out]))[0]
        model = model._replace(offset=offset - best_threshold(raw, labels[kept_out]))
    return model


def best_threshold(raw: np.ndarray, labels: np.ndarray) -> float:
    """The value between two scores above which the F1 measure of label 1 is highest."""
    order = np.argsort(-raw)
    scores, hits = raw[order], np.cumsum(labels[order])
    best = np.argmax(2 * hits / (np.arange(1, len(raw) + 1) + labels.sum()))
    return (scores[best] + scores[min(best + 1, len(raw) - 1)]) / 2


def learning_fold(doc_id: Column) -> Column:
    """Whether a document's label may be learned: four of five, by a checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit the model to the texts that ``labels`` (``doc_id``, ``toxic``) marks in the learning fold.

    With more than ``most`` labels, about that many are chosen by a hash of the
    id. So what reaches the driver, the hashed terms of these texts, is bounded.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & learning_fold(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = documents.select("doc_id", text_of("text").alias("text")).join(F.broadcast(known), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.array([term_buckets(text.as_py()) for text in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), buckets], names=["doc_id", "toxic", "buckets"])

    kind = dict(documents.dtypes)["doc_id"]
    rows = chosen.select("doc_id", "text", F.col("toxic").cast("int")).mapInArrow(terms, f"doc_id {kind}, toxic int, buckets array<int>").toArrow()
    rows = rows.sort_by("doc_id")  # the same model whatever order the rows come in
    return fit([np.array(x.as_py(), dtype=np.int64) for x in rows["buckets"]], rows["toxic"].to_numpy().astype(float))


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, of every row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(term_buckets(text.as_py()), dtype=np.int64) for text in batch.column(1)]
            raw = np.concatenate([np.empty(0), *(model.raw(*flatten(rows[k:k + 256]))[0] for k in range(0, len(rows), 256))])
            scores = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", text_of("text")).mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(documents, fit_toxicity(documents, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
