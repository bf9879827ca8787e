"""Licence notices in files, by a positional index of rare licence words.

Notices are short word sequences.  Each is indexed by its two rarest words, those
with the highest inverse document frequency among the notices, and their places
in it.  A file's words are looked up in the index; every hit puts the
notice at one place in the file, where its words are compared position by
position; an inserted or missing word may shift them by one.  A notice counts when
enough of them agree and its key phrase stands there whole.  Everything is column expressions over the file's own words, so no
row leaves its task.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARE = 0.8
INDEXED_WORDS = 2
SEPARATORS = "[\\x00-/:-`{-\\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A label, the notice's words, and the phrase that must stand in it."""

    label: str
    text: str
    phrase: str

    @cached_property
    def words(self) -> list[str]:
        return self.text.split()


# Phrases that are counted wherever they stand whole.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
# Opening or naming sentences and standard file headers of widely used licences.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("apache-2.0", "licensed to the apache software foundation asf under one or more contributor license agreements", "apache software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-2.0", "gnu general public license version 2", "license version 2"),
    Notice("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license", "version 2 of the license"),
    Notice("gpl-3.0", "gnu general public license version 3", "license version 3"),
    Notice("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", "version 3 of the license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "released under the terms of the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)
# Licence names in machine-readable tags, and their labels.
TAGS = {
    "agpl 3 0": "agpl", "apache 2 0": "apache-2.0", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "cc by nc 4 0": "cc-by-nc", "cc by sa 4 0": "cc-by-sa", "gpl 2 0": "gpl-2.0",
    "gpl 3 0": "gpl-3.0", "isc": "isc", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "mit": "mit", "mpl 2 0": "mpl-2.0", "unlicense": "unlicense",
}
NOTICES += tuple(Notice(label, f"spdx license identifier {name}", f"spdx license identifier {name}") for name, label in TAGS.items())


def rarest_words(notices: tuple[Notice, ...]) -> list[list[tuple[str, int]]]:
    """Each notice's words with the highest inverse document frequency, and their places."""
    held = Counter(word for notice in notices for word in set(notice.words))
    idf = {word: math.log(len(notices) / n) for word, n in held.items()}
    ranked = (sorted(((word, at) for at, word in enumerate(notice.words) if len(word) > 1), key=lambda w: (-idf[w[0]], -len(w[0]), w[1])) for notice in notices)
    return [words[:INDEXED_WORDS] for words in ranked]


def license_notices(docs: DataFrame) -> DataFrame:
    """Phrases and notices in every document.

    Returns ``doc_id``, ``n_words``, ``places`` (array of ``start, label`` of the
    phrases) and ``notices`` (array of ``start, label, share`` of the notices).
    Null and empty texts have no words and empty arrays; repeated rows are
    returned as they are.
    """
    index = list(zip(PHRASES + NOTICES, rarest_words(PHRASES + NOTICES), strict=True))
    rare = sorted({word for _, words in index for word, _ in words})

    def starts(word: str, at: int) -> Column:
        """Where a notice would begin, for each hit of its rarest word."""
        hits = F.filter("hits", lambda hit: (hit["word"] == word) & (hit["at"] >= at))
        return F.transform(hits, lambda hit: hit["at"] - at)

    def places(notice: Notice, word: str, at: int) -> Column:
        """The notice's label and share of agreeing words at each of these starts."""

        shifts = (0,) if notice in PHRASES else (0, 1, -1)

        def compared(start: Column) -> Column:
            stands = lambda word, at: reduce(or_, (F.coalesce(F.get("words", start + at + shift) == word, F.lit(False)) for shift in shifts))
            agreeing = F.filter(F.array(*map(F.lit, notice.words)), stands)
            here = F.slice("words", F.greatest(start + 1 + min(shifts), F.lit(1)), F.lit(len(notice.words) + len(shifts) - 1))
            whole = F.contains(F.concat(F.lit(" "), F.array_join(here, " "), F.lit(" ")), F.lit(f" {notice.phrase} "))
            share = F.size(agreeing) / len(notice.words)
            return F.struct(start.alias("start"), F.lit(notice.label).alias("label"), F.when(whole, share).otherwise(0.0).alias("share"))

        return F.transform(starts(word, at), compared)

    found = F.array_distinct(F.flatten(F.array(*(places(notice, word, at) for notice, words in index for word, at in words))))
    phrases = [notice.label for notice in PHRASES]
    text = F.btrim(F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL), F.lit("".join(chr(i) for i in range(128) if not chr(i).isalnum())))
    return (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split("text", SEPARATORS)).alias("words"))
        .withColumn(
            "hits",
            F.when(
                F.arrays_overlap("words", F.array(*map(F.lit, rare))),
                F.filter(F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word"))), lambda hit: hit["word"].isin(rare)),
            ),
        )
        .withColumn("found", F.when(F.size("hits") > 0, found))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _listed(F.filter("found", lambda place: place["label"].isin(phrases) & (place["share"] == 1))).alias("places"),
            _listed(F.filter("found", lambda place: ~place["label"].isin(phrases) & (place["share"] >= MIN_SHARE))).alias("notices"),
        )
    )


def _listed(places: Column) -> Column:
    return F.coalesce(places, F.array().cast("array<struct<start:int,label:string,share:double>>"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases, labels and a match score for every document of the corpus."""
    found = license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("places")["start"]).cast("long").alias("last_word"),
        labels(F.col("places")).alias("base_labels"),
        labels(F.concat("places", "notices")).alias("labels"),
        F.coalesce(F.array_max(F.concat("places", "notices")["share"]), F.lit(0.0)).alias("score"),
    )
