"""Class-based scores against a model written out word by word; the texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.llm import brown


def test_scores_equal_a_model_written_out(spark, monkeypatch):
    pick, learnt = random.Random(8), []
    texts = [None, ""] + [" ".join(f"{'ab'[i % 2]}{int(pick.paretovariate(0.7)) % 90}" for i in range(pick.randrange(1, 60))) for _ in range(120)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    exchange = brown.exchange
    monkeypatch.setattr(brown, "exchange", lambda *given: learnt.append(exchange(*given)) or learnt[-1])
    monkeypatch.setattr(brown, "PARTS_AT_ONCE", 2)
    monkeypatch.setattr(brown, "FREQUENT_WORDS", 60)
    found = brown.scored(docs, F.col("doc_id") % 5 == 1).collect()
    classes, pairs = learnt[0]

    words = {i: (text or "").encode().split() for i, text in enumerate(texts)}
    train = [own for i, own in words.items() if i % 5 != 1]
    counts = Counter(word for own in train for word in own)
    frequent = sorted(counts, key=lambda word: (-counts[word], word))[: len(classes) - 1]
    assert 20 < len(frequent) <= 60 < len(counts)
    class_of = dict(zip(frequent, classes.tolist(), strict=False))
    path = lambda own: [brown.BORDER, *(class_of.get(word, brown.RARE) for word in own), brown.BORDER]

    steps = np.zeros_like(pairs)
    for own in train:
        if own:  # a text without words has no neighbours
            np.add.at(steps, (path(own)[:-1], path(own)[1:]), 1)
    assert (steps == pairs).all()
    members = [[counts[word] for word in counts if class_of.get(word, brown.RARE) == c] for c in range(brown.RARE + 1)]
    chance = brown.transition_probabilities(pairs)
    for row in found:
        own = words[row["doc_id"]]
        expected = sum(math.log10(chance[a, b]) for a, b in zip(path(own), path(own)[1:]))
        for word in own:
            held = members[class_of.get(word, brown.RARE)]
            expected += math.log10((counts[word] + 0.5) / (sum(held) + 0.5 * (len(held) + 1)))
        assert row["score"] == pytest.approx(expected)


def test_only_contexts_that_occur_are_counted(spark):
    words = np.array([0, 4000, 0], np.int32)
    classes = np.append(np.arange(5000) % brown.CLASSES, brown.RARE)
    counted = brown.contexts(spark.createDataFrame([(words.tobytes(),)], "words binary"), classes).collect()
    first, last = brown._unpacked(min(counted)), brown._unpacked(max(counted))
    assert [row["block"] for row in sorted(counted)] == [0, 4000 // brown.BLOCK_WORDS]
    assert (first.sum(), first[0, 0, classes[4000]], first[1, 0, classes[4000]], first[:, 0, brown.BORDER].tolist()) == (4, 1, 1, [1, 1])
    assert last[:, 4000 % brown.BLOCK_WORDS, classes[0]].tolist() == [1, 1] and last.sum() == 2
