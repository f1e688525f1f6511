"""The phrase finder against a plain search that keeps all positions."""

import random

from pyspark.sql import functions as F

from talentsieve.functions.phrases import named_phrases
from talentsieve.policy import DEFAULT_POLICY


def plain_named(text, phrases):
    text = (text or "").lower()
    spans = []
    for phrase in phrases:
        at = text.find(phrase)
        while at >= 0:
            end = at + len(phrase)
            if not (at and text[at - 1].isalnum()) and not (end < len(text) and text[end].isalnum()):
                spans.append((at, end, phrase))
            at = text.find(phrase, at + 1)
    return sorted({p for a, b, p in spans if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)})


def test_named_phrases_equal_a_plain_search(spark):
    phrases = DEFAULT_POLICY.relevant
    rng = random.Random(2)
    parts = [*phrases, "storage", "É", "2", "ranking evaluations", "augmented", "-", "search"]
    texts = [None, "", "dense retrieval", "storage", "RAG", "Information Retrieval augmented generation", "fine-tuning llms", "nlp.", "nlp2", "énlp"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", " ", "", ", ", "\n", "-"]) for _ in range(rng.randrange(1, 12))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.found for r in rows.select("id", named_phrases(F.col("text"), phrases).alias("found")).collect()}
    assert found == {k: plain_named(text, phrases) for k, text in enumerate(texts)}


def test_overlapping_phrases_are_both_found(spark):
    rows = spark.createDataFrame([("a b c d",), ("b c",), ("x b cd",)], "text string")
    found = [r.found for r in rows.select(named_phrases(F.col("text"), ["a b c", "b c d", "b c", "b"]).alias("found")).collect()]
    assert found == [["a b c", "b c d"], ["b c"], ["b"]]
