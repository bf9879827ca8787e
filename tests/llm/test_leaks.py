"""Benchmark items found by an index in one or many parts, against scoring every passage with every item."""

import math
import random
from collections import Counter

import pytest

from payscope.llm import leaks


def made(pick, n, size=300):
    return " ".join(f"w{int(pick.paretovariate(0.6)) % size}" for _ in range(n))


def best_scores(text, items):
    """Highest share of each item's own BM25 score in any passage, for the items at the threshold."""
    words = {item: leaks.words_of(own.encode()) for item, own in items.items()}
    mean, holding = sum(map(len, words.values())) / len(words), Counter(word for own in words.values() for word in set(own))

    def score(own, passage):
        counts = Counter(own)
        weight = {w: n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean)) * math.log(1 + (len(words) - holding[w] + 0.5) / (holding[w] + 0.5)) for w, n in counts.items()}
        return sum(weight[w] for w in counts.keys() & set(passage)) / sum(weight.values())

    document, longest = leaks.words_of(text.encode()), max(map(len, words.values()))
    passages = [document[at : at + 5 * longest] for at in range(0, max(1, len(document) - longest), 4 * longest)]
    found = {}
    for item, own in words.items():
        question, answer = leaks.question_and_answer(items[item])
        if (top := max(score(own, passage) for passage in passages)) >= 0.6 and min(leaks.overlap(question, document), leaks.overlap(answer, document)) >= 0.8:
            found[item] = top
    return found


def test_parts_of_the_index_change_no_score(spark, monkeypatch):
    pick = random.Random(3)
    items = {i: f"{made(pick, pick.randrange(12, 60))}. {made(pick, pick.randrange(6, 9))}" for i in range(60)}
    texts = {i: " ".join([made(pick, 400), *(items[pick.randrange(60)] for _ in range(i % 3)), made(pick, 400)]) for i in range(30)}
    # One word of an item changed: still most of its shingles, near the thresholds.
    texts |= {100 + i: items[i].replace(items[i].split()[3], "other") + " " + made(pick, 50) for i in range(30)}
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items(), (5, items[5]), (77, " ... "), (None, "a b c")], "item_id long, text string")
    expected = {(doc, item): score for doc, text in texts.items() for item, score in best_scores(text, items).items()}
    assert len(expected) > 30
    for most in (20_000, 7):
        monkeypatch.setattr(leaks, "ITEMS_PER_INDEX", most)
        found = leaks.benchmark_leaks(docs, benchmark).collect()
        assert {(row["doc_id"], row["item_id"]): row["score"] for row in found} == pytest.approx(expected)
        assert {row["doc_id"] for row in leaks.without_leaks(docs, benchmark).select("doc_id").collect()} == texts.keys() - {doc for doc, _ in expected}
