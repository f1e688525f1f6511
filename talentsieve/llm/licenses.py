"""License mentions in texts, found by matching word k-grams and voting on diagonals, in Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of

#: Phrases that name a license, with its label; all of their words must stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: The GNU licenses by their middle name, with the label's first part and their versions.
GNU_LICENSES = {
    "general": ("gpl", ["2", "3"]),
    "lesser general": ("lgpl", ["2 1", "3"]),
    "affero general": ("agpl", ["3"]),
}


def gnu_notices() -> dict[str, str]:
    """Titles, file headers and short names of the GNU licenses in each version."""
    notices = {}
    for name, (short, versions) in GNU_LICENSES.items():
        for version in versions:
            label = f"{short}-{version.replace(' ', '.')}"
            title, number = f"gnu {name} public license", version if " " in version else f"{version} 0"
            notices[f"{title} version {version}"] = label
            notices[f"{title} as published by the free software foundation either version {version} of the license"] = label
            notices[f"{title} as published by the free software foundation version {version} of the license"] = label
            notices[f"{title} v{version}"] = notices[f"gnu {short} v{version}"] = notices[f"gnu {short} version {version}"] = label
            notices[f"{short} {number}"] = label
    return notices


#: Passages of license texts and notices, with the license's label; most of their words must stand in order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license version 1 1": "mpl-1.1",
    "eclipse public license v 1 0": "epl-1",
    "eclipse public license v 2 0": "epl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial share alike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
    **gnu_notices(),
}
#: Words in a k-gram, the share of a notice's k-grams that a span must hold, and how far its diagonals may drift apart.
GRAM_WORDS, NOTICE_SHARE, DRIFT = 3, 0.8, 4
#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda word: word != "")


def grams_of(words: Column, k: int = GRAM_WORDS) -> Column:
    """Position and hash of every k words in a row."""
    def gram(start: Column) -> Column:
        return F.struct(start.alias("at"), F.xxhash64(*[F.get(words, start + n) for n in range(k)]).alias("gram"))

    starts = F.when(F.size(words) >= k, F.sequence(F.lit(0), F.size(words) - k)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, gram)


def telling_grams(notices: dict[str, str]) -> dict[str, int]:
    """For each notice, a bit mask of the k-grams that tell it from similar notices of other licenses, such as other versions."""
    grams = {}
    for text in notices:
        words = text.split()
        grams[text] = [tuple(words[k:k + GRAM_WORDS]) for k in range(len(words) - GRAM_WORDS + 1)]
        if not 0 < len(grams[text]) < 64:
            raise ValueError(f"a notice needs {GRAM_WORDS} to {62 + GRAM_WORDS} words: {text}")
    masks = dict.fromkeys(notices, 0)
    for text, own in grams.items():
        for other, others in grams.items():
            missing = [k for k, gram in enumerate(own) if gram not in others]
            if notices[other] != notices[text] and 2 * len(missing) <= len(own):
                masks[text] |= sum(1 << k for k in missing)
    return masks


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """K-gram positions of all phrases and notices, a table of fixed size."""
    telling = telling_grams(notices)
    rows = [(k, text, label, True, 0) for k, (text, label) in enumerate(phrases.items())]
    rows += [(len(phrases) + k, text, label, False, telling[text]) for k, (text, label) in enumerate(notices.items())]
    texts = spark.createDataFrame(rows, "template int, text string, label string, base boolean, telling long").withColumn("words", words_of(F.col("text")))
    texts = texts.withColumn("grams", grams_of(F.col("words"))).withColumn("all_grams", F.size("grams"))
    return texts.select("template", "label", "base", "telling", "all_grams", F.inline("grams")).withColumnRenamed("at", "template_at")


def license_spans(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every span of a document that matches a phrase or notice.

    All k-grams of all words are joined to the templates' k-grams. Matches that
    lie on one diagonal (position in the text less position in the template)
    belong to one occurrence. Neighbouring diagonals of a notice are merged, as
    inserted or missing words shift what follows. A span is kept if it holds
    every k-gram of a phrase, or ``NOTICE_SHARE`` of those of a notice and all
    that tell it from similar notices. Of notices that begin at the same word,
    the longest counts.

    Returns ``row``, ``doc_id``, ``label``, ``base``, ``first_at`` (the word
    where the template begins), ``share`` and ``n_words``; one more row for each
    document, without a label, carries its ``n_words``. ``row`` tells repeated
    rows apart. A null text counts as empty; other columns are not read.
    """
    spark = documents.sparkSession
    known = templates(spark, phrases, notices)
    # A closing entry in each document's k-grams lets every document through the join with its number of words.
    closing = spark.range(1).selectExpr("-1 as template", "cast(null as string) as label", "false as base", "0L as telling", "0 as all_grams", "0 as template_at", "-1L as gram")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(text_of("text")).alias("words"))
    end = F.array(F.struct(F.size("words").alias("at"), F.lit(-1).cast("long").alias("gram")))
    grams = texts.select("row", "doc_id", F.inline(F.concat(grams_of(F.col("words")), end)))
    matches = grams.join(F.broadcast(known.unionByName(closing)), "gram").withColumn("diagonal", F.col("at") - F.col("template_at"))
    template = ["row", "doc_id", "template", "label", "base", "telling", "all_grams"]
    votes = matches.groupBy(*template, "diagonal").agg(F.bit_or(F.expr("shiftleft(1L, template_at)")).alias("found"))
    before = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(before) > F.when(F.col("base"), 0).otherwise(DRIFT), F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(before))
    spans = spans.groupBy(*template, "span").agg(F.min("diagonal").alias("first_at"), F.bit_or("found").alias("found"))
    closes = F.col("template") < 0
    share = F.when(closes, 1.0).otherwise(F.bit_count("found") / F.col("all_grams"))
    spans = spans.withColumn("share", share).withColumn("n_words", F.when(closes, F.col("first_at").cast("long")))
    verified = (F.col("share") >= F.when(F.col("base"), 1.0).otherwise(NOTICE_SHARE)) & (F.col("found").bitwiseAND(F.col("telling")) == F.col("telling"))
    longest = F.max("all_grams").over(Window.partitionBy("row", "base", "first_at"))
    spans = spans.where(verified).withColumn("longest", longest).where(F.col("base") | (F.col("all_grams") == F.col("longest")))
    return spans.select("row", "doc_id", "label", "base", "first_at", "share", "n_words")


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of words, the phrases found in it, and the labels of phrases and notices.

    ``first_word`` and ``last_word`` are the smallest and largest start of a
    phrase, null without any. ``score`` is the largest share of a phrase or
    notice that was found, 0 without any.
    """
    base = F.col("base")

    def labels(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return license_spans(documents).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_at").cast("long"))).alias("first_word"),
        F.max(F.when(base, F.col("first_at").cast("long"))).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document."""
    return license_report(read_table(spark, tables_dir, "documents"))
