"""License mentions against a plain word-by-word search."""

import re

import pytest

from talentsieve.llm.licenses import NOTICES, PHRASES, license_report, telling_grams

MIT = next(iter(NOTICES))
TEXTS = [
    None, "", "...", "cc by nc", "CC BY-NC 4.0 and cc-by-nc, cc by nc", "Under the MIT License. éunder the mit license",
    "x " * 5000 + "Apache License, Version 2.0 under the mit license", "cc by", "under the mİt license", "by nc cc by nc cc by nc",
    "Permission is hereby granted, free of charge, to any OTHER person obtaining a copy of this software and associated documentation files",
    "All rights reserved.", "all rights are reserved", MIT.replace("granted", "given"), "permission is hereby granted",
]


def plain(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k:k + len(parts)] == parts]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_report_equals_a_plain_search(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)] + [(3, "cc by nc", "x")]
    found = license_report(spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain(TEXTS[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert (row.score > 0) == (row.labels != "") and 0 <= row.score <= 1
    labels = {row.doc_id: row.labels for row in found}
    assert labels[10] == "mit" and labels[11] == "all-rights-reserved" and labels[12] == "" and labels[14] == ""
    assert labels[13] == "mit"


def test_plan_runs_no_python_and_empty_tables_pass(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    report = license_report(table)
    assert report.count() == 0
    assert not re.search("Python|Pandas|Arrow", license_report(spark.range(3).selectExpr("id as doc_id", "'a' as text"))._jdf.queryExecution().toString())


GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
HEADERS = {
    GNU_HEADER.format("General", "3"): "gpl-3",
    GNU_HEADER.format("General", "2"): "gpl-2",
    GNU_HEADER.format("Lesser General", "3"): "lgpl-3",
    GNU_HEADER.format("Lesser General", "2.1"): "lgpl-2.1",
    GNU_HEADER.format("Affero General", "3"): "agpl-3",
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl-3",
    "licensed under the GNU General Public License version 2": "gpl-2",
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "lgpl-2.1",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed": "mpl-2",
    "Mozilla Public License Version 1.1": "mpl-1.1",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": "cc-by-nc-nd",
    "the general public may license version 3 of the map": "",
    "the GNU General Public License": "",
}


def test_headers_of_common_licenses_get_one_label(spark):
    rows = [(k, f"Some words before. {text} And some after.") for k, text in enumerate(HEADERS)]
    found = {row.doc_id: row.labels for row in license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {text: found[k] for k, text in enumerate(HEADERS)} == HEADERS


def test_two_licenses_in_one_text(spark):
    text = " ".join(list(HEADERS)[:2]) + " " + list(HEADERS)[3]
    assert license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == "gpl-2,gpl-3,lgpl-2.1"


def test_notices_have_a_length_that_can_be_matched():
    for text in ("two words", "word " * 70):
        with pytest.raises(ValueError):
            telling_grams({text: "x"})
