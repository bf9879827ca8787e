"""Standard notices and tags, and base phrases against a search of every place."""

import random
import re

from payscope.llm import licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels_of(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    return {row["doc_id"]: ({(place["start"], place["label"]) for place in row["places"]}, {place["label"] for place in row["notices"]}) for row in licenses.license_notices(docs).collect()}


def test_standard_headers_and_tags(spark):
    texts = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3.0",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0 */": "apache-2.0",
        "Released under the terms of the MIT License.": "mit",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.": "apache-2.0",
        "Licensed under the permissive Apache License, Version 2.0": "apache-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software": "mit",
        "the permission of the foundation is under one license": None,
        "he was released under the terms of the agreement": None,
    }
    found = labels_of(spark, list(texts))
    assert [found[i][1] for i in range(len(texts))] == [{label} if label else set() for label in texts.values()]


def test_phrases_equal_a_search_of_every_place(spark):
    pick = random.Random(5)
    parts = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "ALL Rights Reserved", "cc-by", "General Public License", "é", "x1"]
    texts = [None, "", "...", "all rights reserved " * 5000] + [pick.choice([" ", ", ", "\n"]).join(pick.choices(parts, k=pick.randrange(40))) for _ in range(80)]
    found = labels_of(spark, texts)
    for i, text in enumerate(texts):
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        expected = {(at, phrase.label) for phrase in licenses.PHRASES for at in range(len(words)) if words[at : at + len(phrase.words)] == phrase.words}
        assert found[i][0] == expected
    assert labels_of(spark, ["x"]).keys() == {0} and licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
