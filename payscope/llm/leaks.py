"""Benchmark items inside training documents: BM25 search with block-max bounds, then overlap checks.

The benchmark is the indexed side: an inverted index from words to items, with
each posting's BM25 weight as a share of the item's full score, and the largest
such weight per block of items.  Every passage of every document is a query.
A passage whose block bounds stay below the threshold is skipped; otherwise the
items of the blocks that can reach it are scored in full.  Items above the
threshold count as leaked when the document also holds their question and their
answer, by five-word shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_bytes, saved

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
PASSAGE_ITEMS = 4
ITEMS_PER_INDEX = 20_000
# ASCII punctuation separates words; capital letters count as small ones.
PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
LAST_SENTENCE = re.compile(r"(?<=[.?!:])\s+|\n+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item up to its last sentence, and of that sentence; no answer in a single sentence."""
    sentences = [words for part in LAST_SENTENCE.split(text) if (words := words_of(part.encode()))]
    if len(sentences) < 2:
        return [word for words in sentences for word in words], []
    return [word for words in sentences[:-1] for word in words], sentences[-1]


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    if len(words) < SHINGLE_WORDS:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def overlap(part: list[bytes], document: list[bytes]) -> float:
    """Share of a part's shingles that stand in the document; 1 for an empty part."""
    if not part:
        return 1.0
    wanted = shingles(part)
    size = min(len(part), SHINGLE_WORDS)
    return len(wanted.intersection(zip(*(document[i:] for i in range(size)), strict=False))) / len(wanted)


@dataclass
class Benchmark:
    """What word weights depend on: all items' number and mean length, and how many hold each word."""

    n_items: int
    mean_words: float
    holding: dict[bytes, int]


@dataclass
class ItemIndex:
    """Inverted index of benchmark items.

    ``postings`` holds the items of every word and their weights.  ``peaks``
    holds the blocks of every essential word and its largest weights there.
    Words found in the most items are not essential: all of them together
    bring no item to half of the threshold, and ``rest`` is that sum's largest
    value in each block.
    """

    item_ids: list[int]
    parts: list[tuple[list[bytes], list[bytes]]]
    postings: dict[bytes, tuple[np.ndarray, np.ndarray]]
    peaks: dict[bytes, tuple[np.ndarray, np.ndarray]]
    rest: np.ndarray
    longest: int

    @classmethod
    def build(cls, rows: list[tuple[int, str]], benchmark: Benchmark) -> ItemIndex:
        parts = [question_and_answer(text) for _, text in rows]
        texts = [question + answer for question, answer in parts]
        held: dict[bytes, list[tuple[int, float]]] = {}
        for item, words in enumerate(texts):
            for word, n in Counter(words).items():
                held.setdefault(word, []).append((item, n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / benchmark.mean_words))))
        full = np.zeros(len(rows))
        postings = {}
        for word, found in held.items():
            items, weights = np.array([i for i, _ in found]), np.array([w for _, w in found])
            holding = benchmark.holding[word]
            postings[word] = items, weights * np.log(1 + (benchmark.n_items - holding + 0.5) / (holding + 0.5))
            full[items] += postings[word][1]
        postings = {word: (items, weights / full[items]) for word, (items, weights) in postings.items()}
        common, peaks = np.zeros(len(rows)), {}
        for word, (items, weights) in sorted(postings.items(), key=lambda entry: -len(entry[1][0])):
            if not peaks and (common[items] + weights).max() < MIN_SCORE / 2:
                common[items] += weights
                continue
            blocks, first = np.unique(items // BLOCK_ITEMS, return_index=True)
            peaks[word] = blocks, np.maximum.reduceat(weights, first)
        rest = np.maximum.reduceat(common, np.arange(0, len(rows), BLOCK_ITEMS))
        return cls([item_id for item_id, _ in rows], parts, postings, peaks, rest, max(map(len, texts)))

    def reachable(self, words: list[bytes]) -> np.ndarray:
        """Blocks with an item that may reach the threshold for a passage."""
        essential = self.peaks.keys() & set(words)
        return np.flatnonzero(_summed([self.peaks[word] for word in essential], len(self.rest)) + self.rest >= MIN_SCORE) if essential else np.zeros(0, int)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, float]]:
        """Items whose score reaches the threshold for a passage."""
        if len(blocks := self.reachable(words)):
            scores = _summed([self.postings[word] for word in self.postings.keys() & set(words)], len(self.parts))
            for item in np.flatnonzero(scores >= MIN_SCORE):
                if item // BLOCK_ITEMS in blocks:
                    yield int(item), float(scores[item])

    def leaks(self, text: bytes) -> Iterator[tuple[int, float, float, float]]:
        """``item_id``, score, question and answer overlap of the items that a document holds."""
        words = words_of(text)
        best: dict[int, float] = {}
        step = PASSAGE_ITEMS * self.longest  # passages overlap by an item's length, so each item is whole in one
        for start in range(0, max(1, len(words) - self.longest), step):
            for item, score in self.search(words[start : start + step + self.longest]):
                best[item] = max(score, best.get(item, 0.0))
        for item, score in sorted(best.items()):
            question, answer = (overlap(part, words) for part in self.parts[item])
            if question >= MIN_OVERLAP and answer >= MIN_OVERLAP:
                yield self.item_ids[item], score, question, answer


def _summed(postings: list[tuple[np.ndarray, np.ndarray]], groups: int) -> np.ndarray:
    """Sum of posting weights per group."""
    if not postings:
        return np.zeros(groups)
    return np.bincount(np.concatenate([where for where, _ in postings]), np.concatenate([weights for _, weights in postings]), groups)


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items that hold words, one after the other, each of about ``ITEMS_PER_INDEX`` items.

    Word weights are counted once over all items, so scores do not depend on
    how many indexes there are.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(own)) for own in map(words_of, as_bytes(batch["text"]))]
            sizes = [len(words_of(text)) for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], batch["text"], batch["part"], pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.binary()))], ["item_id", "text", "part", "size", "words"])

    items = benchmark.select("item_id", "text").dropna().distinct()
    parts = -(-items.count() // ITEMS_PER_INDEX) or 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    items = saved(items.mapInArrow(held, "item_id long, text string, part long, size long, words array<binary>").where("size > 0"), "items")
    n_items, mean = items.agg(F.count("*"), F.avg("size")).first()
    words = items.select("part", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("holding"), F.collect_set("part").alias("parts"))
    words = saved(words, "item-words")
    for part in range(parts):
        rows = [tuple(row) for row in items.where(F.col("part") == part).select("item_id", "text").orderBy("item_id", "text").collect()]
        if rows:
            holding = {bytes(word): n for word, n in words.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "holding").collect()}
            yield ItemIndex.build(rows, Benchmark(n_items, mean, holding))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one
    row per document and item; documents without leaks give no row.  An item's
    last sentence is its answer.  Null and empty texts, in either table, match
    nothing; repeated documents are reported each time.  A large benchmark is
    searched in blocks of items, one pass over the documents for each; only one
    block's index exists at a time.
    """

    def search(index: ItemIndex) -> DataFrame:
        @F.arrow_udf("array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>")
        def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fields = [("item_id", pa.int64()), *((name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap"))]
            for batch in texts:
                rows = ([dict(zip((name for name, _ in fields), leak, strict=True)) for leak in index.leaks(text)] for text in as_bytes(batch))
                yield pa.array(list(rows), pa.list_(pa.struct(fields)))

        return docs.select("doc_id", found("text").alias("leaks")).select("doc_id", F.inline("leaks"))

    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return reduce(DataFrame.unionByName, (saved(search(index), "leaks") for index in item_indexes(benchmark)), none)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for at, index in enumerate(item_indexes(benchmark)):
        docs = (saved(docs, "unleaked") if at else docs).where(~_holds_leak(index)("text"))
    return docs


def _holds_leak(index: ItemIndex):
    """A column function from text to whether it holds an item of the index."""

    @F.arrow_udf("boolean")
    def leaked(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([next(index.leaks(text), None) is not None for text in as_bytes(batch)], pa.bool_())

    return leaked


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return benchmark_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
