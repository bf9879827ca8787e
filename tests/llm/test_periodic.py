"""Repeating stretches against a search over all periods, on words made up for the test."""

import random

import numpy as np

from payscope.llm import periodic


def all_runs(words):
    """``start, length, period`` of every run, trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for stop in range(len(words) - period + 1):
            if stop == len(words) - period or words[stop] != words[stop + period]:
                if stop + period - start >= max(6, 4 * period) and stop > start:
                    found.setdefault((start, stop + period - start), period)
                start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_text(pick):
    words = [f"w{pick.randrange(pick.choice([1, 2, 3, 40]))}" for _ in range(pick.randrange(70))]
    if words and pick.random() < 0.7:
        start, period = pick.randrange(len(words)), pick.randrange(1, 9)
        part = words[start : start + period]
        words = words[:start] + part * pick.randrange(1, 12) + part[: pick.randrange(period)] + words[: pick.randrange(9)]
    return words


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(1)
    for _ in range(150):
        texts = [made_text(pick) for _ in range(pick.randrange(1, 12))]
        number = {word: i for i, word in enumerate({word for text in texts for word in text})}
        sizes = np.array([len(text) for text in texts])
        starts, ends, periods = periodic.runs_in(np.array([number[word] for text in texts for word in text], np.int64), sizes)
        expected = [(first + start, length, period) for first, text in zip(np.cumsum(sizes) - sizes, texts, strict=True) for start, length, period in all_runs(text)]
        assert list(zip(starts.tolist(), (ends - starts).tolist(), periods.tolist(), strict=True)) == expected


def test_long_runs_are_one():
    for period in (1, 7, 5000):
        found = periodic.runs_in(np.arange(60_000) % period, np.array([60_000]))
        assert [column.tolist() for column in found] == [[0], [60_000], [period]]


def test_documents_lose_repetitions_and_nothing_else(spark):
    texts = [None, "", " \n ", "a b c", "so so so so so so it goes", "x " + "do re mi " * 5 + "do fa", " A a\x0bA a ", "é" * 9000, "la " * 9000]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)] + [(3, "a b c", 1, "x")], "doc_id long, text string, runs int, length string")
    found = sorted(periodic.periodic_runs(docs.repartition(3)).collect())
    assert [row["doc_id"] for row in found] == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    runs = {row["doc_id"]: [tuple(run) for run in row["runs"]] for row in found}
    assert {i: own for i, own in runs.items() if own} == {4: [(0, 6, 1)], 5: [(1, 16, 3)], 8: [(0, 9000, 1)]}
    collapsed = {row["doc_id"]: row["collapsed"] for row in found}
    assert collapsed == {0: "", 1: "", 2: "", 3: "a b c", 4: "so it goes", 5: "x do re mi fa", 6: "A a A a", 7: "é" * 9000, 8: "la"}
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
