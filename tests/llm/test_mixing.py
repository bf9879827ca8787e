"""Mixing sources: targets against a step-by-step division, words taken against targets."""

import random

import pytest
from pyspark.sql import functions as F

from payscope.llm import mixing

DOCS = "doc_id long, text string, source string, size int, target string"


def made_docs(spark, counts, seed=1):
    """Texts made up for the test, ``counts`` documents of each source, and columns named like the results."""
    pick = random.Random(seed)
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [(i, " ".join(["w"] * int(pick.expovariate(1 / 40))), source, 7, "x") for i, source in enumerate(sources)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def divided(sizes, weights=(5, 2, 1), most=3):
    """Targets by giving out what is left, again and again, among the sources below their limits."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    full, left = {}, set(names)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {name: rest * weight[name] / sum(weight[other] for other in left) for name in left}
        over = {name for name in left if share[name] > most * sizes[name]}
        if not over:
            return full | share
        full |= {name: most * sizes[name] for name in over}
        left -= over


def test_targets_stop_at_their_limits(spark):
    for sizes in ({"a": 10, "b": 500, "c": 1, None: 90, "é": 0}, {"z": 5, "Z": 5}, {"only": 9}, {"a": 0, "b": 0}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {row["source"]: row["target"] for row in mixing.source_targets(table).collect()} == pytest.approx(divided(sizes))


def test_every_source_comes_near_its_target(spark):
    docs = made_docs(spark, {"a": 300, "b": 900, "c": 200, "d": 5, None: 60}).unionByName(
        spark.createDataFrame([(9000, None, "a", 1, "x"), (9001, "", None, 1, "x"), (9002, "w " * 20_000, "b", 1, "x")], DOCS)
    )
    found = mixing.with_copies(docs).select("document.doc_id", "document.source", "size", "source_size", F.col("target"), "copies").cache()
    assert found.count() == docs.count() and found.where("copies < 0 or copies > 3").isEmpty()
    per_source = found.groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("stated"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    expected = divided({row["source"]: row["size"] for row in per_source})
    for row in per_source:
        assert row["stated"] == row["size"] and row["target"] == pytest.approx(expected[row["source"]])
        assert row["target"] * 0.97 - 5 <= row["taken"] <= row["target"]
    again = mixing.with_copies(docs.repartition(7)).select("document.doc_id", "copies")
    assert sorted(again.collect()) == sorted(found.select("doc_id", "copies").collect())
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == found.agg(F.sum("copies")).first()[0]


def test_slices_change_nothing(spark, monkeypatch):
    docs = made_docs(spark, {"a": 400, "b": 300})
    whole = mixing.with_copies(docs).select("size", "target", "copies", "document.source").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.max("target"))
    for rows in (10, 10_000):
        monkeypatch.setattr(mixing, "SLICE_ROWS", rows)
        assert all(target * 0.95 - 40 <= taken <= target for _, taken, target in whole.collect())


def test_documents_are_taken_as_often_as_expected(spark):
    # Over many draws, each document's share of extra copies is its chance.
    docs = spark.createDataFrame([(i, f"w{i} " * 5, "ab"[i % 3 == 0]) for i in range(3000)], "doc_id long, text string, source string")
    found = mixing.with_copies(docs).groupBy("document.source", F.col("document.doc_id") % 5).agg(F.avg("copies"), F.max(F.col("target") / F.col("source_size")))
    assert all(copies == pytest.approx(expected, abs=0.12) for *_, copies, expected in found.collect())


def test_no_documents_and_repeated_rows(spark):
    assert mixing.with_copies(made_docs(spark, {"a": 1}).limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a b c", "s")] * 50 + [(2, None, None)] * 3, "doc_id long, text string, source string")
    assert {row["copies"] for row in mixing.with_copies(repeated).where("size > 0").collect()} == {1}
