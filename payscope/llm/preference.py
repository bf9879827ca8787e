"""Document quality from preference pairs: a Bradley-Terry model over text features.

Every document has a score, linear in features of its text, and a good document
beats a bad one with the logistic probability of their score difference.  The
weights maximise that likelihood over pairs of labelled documents.  The
threshold is a quantile of the labelled documents' scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_bytes, fold

MAX_LABELLED = 20_000
PAIRS = 100_000
ACCEPTED = 0.3
SEED = 4

# Kinds of bytes: lower case, capitals, digits, spaces, line breaks, sentence marks, other ASCII, non-ASCII.
KINDS = np.full(256, 7, np.int64)
KINDS[:128] = 6
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\r\n", b".,;:'\"()-")):
    KINDS[list(_bytes)] = _kind


def features(text: bytes) -> np.ndarray:
    """Shares of byte kinds, repetition of words and lines, and lengths; zeros for an empty text."""
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return np.zeros(16)
    kinds = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=8) / len(text)
    n = len(words)
    return np.array([
        *kinds,
        np.sqrt(kinds[1]),
        np.sqrt(kinds[6]),
        len(set(words)) / n,
        np.log(n),
        len(set(lines)) / len(lines),
        np.log(n / len(lines)),
        np.log(len(text) / n),
        text.count(b". ") / n,
    ])


@dataclass
class Ranking:
    """Feature weights of the score, and the score that the threshold quantile has."""

    weights: np.ndarray
    cut: float

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray) -> Ranking:
        """Fit on feature rows and their labels; without both labels every score is equal."""
        if good.all() or not good.any():
            return cls(np.zeros(rows.shape[1]), -1.0 if good.all() else 1.0)
        spread = rows.std(axis=0) + 1e-9
        random = np.random.default_rng(SEED)
        better, worse = (random.choice(np.flatnonzero(side), PAIRS) for side in (good, ~good))
        gaps = (rows[better] - rows[worse]) / spread
        weights = np.zeros(rows.shape[1])
        for _ in range(25):  # Newton steps on the penalised logistic loss
            lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
            slope = gaps.T @ lost / PAIRS - 1e-3 * weights
            curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / PAIRS + 1e-3 * np.eye(len(weights))
            weights += np.linalg.solve(curve, slope)
        weights /= spread
        scores = rows @ weights
        levels = np.unique(np.quantile(scores, np.linspace(0, 1, 1001)))
        right = [np.mean(scores[good] >= level) + np.mean(scores[~good] < level) for level in levels]
        return cls(weights, float(levels[int(np.argmax(right))]))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the threshold quantile maps to the accepted score."""
        odds = ACCEPTED / (1 - ACCEPTED)
        return np.clip(odds / (odds + np.exp(-np.clip(rows @ self.weights - self.cut, -50, 50))), 0, 1)


def learnt_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on at most ``MAX_LABELLED`` labelled documents, picked by a hash of their id.

    Rows without a label, and documents labelled both ways, teach nothing.
    """

    @F.arrow_udf("array<double>")
    def row(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([features(text) for text in as_bytes(batch)], pa.list_(pa.float64()))

    one = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high and doc_id is not null")
    picked = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select(F.col("doc_id").alias("id"), F.col("high").alias("label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select(row("text").alias("x"), "label", "id").collect()
    rows.sort(key=lambda found: (found["id"], found["x"]))
    return Ranking.fit(np.array([found["x"] for found in rows]).reshape(len(rows), 16), np.array([found["label"] == 1 for found in rows], bool))


def quality(ranking: Ranking):
    """A column function from text to the score; null and empty texts have features of zero."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(ranking.score(np.array([features(text) for text in as_bytes(batch)]).reshape(len(batch), 16)))

    return score


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document of the corpus, learnt from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    score = quality(learnt_ranking(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
