"""Class-based bigram language model (Brown clustering by exchange) scoring documents.

Words belong to classes; a text's probability is the product of class
transitions and of each word's probability within its class.  The most frequent
words (at most ``FREQUENT_WORDS``) get their classes by exchange: every round
counts, over the whole training text, the classes before and after each word, and
moves each word to the class under which those contexts are likeliest.  All other
words form one class of their own, within which each keeps its own count.

Word counts cover all training documents.  The frequent words go to every task;
the others are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_bytes, fold, most_frequent, saved

CLASSES, ROUNDS = 64, 6
RARE, BORDER = CLASSES, CLASSES + 1  # the class of infrequent words, and a text's border
WIDTH = CLASSES + 2
FREQUENT_WORDS = 1 << 17
BLOCK_WORDS = 1 << 10
BLOCK_CELLS = 2 * BLOCK_WORDS * WIDTH
TEXTS_AT_ONCE = 2000
PARTS_AT_ONCE = 64
COUNTED_AT_ONCE = 500_000
END = b""  # closes every text; no word is empty
_BLOCK = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("cells", pa.binary()), ("counts", pa.binary())])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each text's end counts as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts[END] += batch.num_rows
            for text in as_bytes(batch["text"]):
                counts.update(text.lower().split())
                if len(counts) >= COUNTED_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def word_sequences(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Each text as the numbers of its words, four bytes a word; words without a number get the next one."""

    @F.arrow_udf("binary")
    def numbers(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_numbers(text.lower().split(), number).tobytes() for text in as_bytes(batch)], pa.binary())

    return docs.select(numbers("text").alias("words"))


def _numbers(words: list[bytes], number: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(number.get, words, repeat(len(number))), np.int32, len(words))


def contexts(sequences: DataFrame, classes: np.ndarray) -> DataFrame:
    """How often each class stands before and after each word, one row per block of words.

    ``classes`` holds the class of every numbered word and that of all others.
    A row's ``cells`` and ``counts`` hold the counts that are not zero of an
    array ``[2, BLOCK_WORDS, WIDTH]``.  The tasks' counts are added up in steps, a
    bounded number at once, so the table has the same size for any amount of
    text and no task reads more of it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only cells that occur are held, so a task's memory follows its text, not the vocabulary.
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = [text for text in batch["words"].slice(at, TEXTS_AT_ONCE).to_pylist() if text]
                if texts:
                    words, stops = np.frombuffer(b"".join(texts), np.int32).astype(np.int64), np.cumsum([len(text) // 4 for text in texts])
                    own, starts = classes[words], np.concatenate([[0], stops[:-1]])
                    for side, border in enumerate((starts, stops - 1)):
                        near = np.roll(own, 1 - 2 * side)
                        near[border] = BORDER
                        block, word = np.divmod(words, BLOCK_WORDS)
                        found.append(np.unique(((block * 2 + side) * BLOCK_WORDS + word) * WIDTH + near, return_counts=True))
                        waiting += len(found[-1][0])
                    if waiting > max(COUNTED_AT_ONCE, len(found[0][0])):
                        found, waiting = [_merged(found)], 0
        cells, counts = _merged(found)
        blocks, starts = np.unique(cells // BLOCK_CELLS, return_index=True)
        for block, start, stop in zip(blocks.tolist(), starts, [*starts[1:], len(cells)]):
            row = {"cells": (cells[start:stop] - block * BLOCK_CELLS).astype(np.int32).tobytes(), "counts": counts[start:stop].tobytes()}
            yield pa.RecordBatch.from_pylist([{"block": block, "part": TaskContext.get().partitionId(), **row}], _BLOCK)

    def total(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        counts = _unpacked(rows[0])
        for row in rows[1:]:
            _add(counts, row)
        return pa.Table.from_pylist([_packed(rows[0]["block"], rows[0]["part"] // PARTS_AT_ONCE, counts)], _BLOCK)

    schema = "block long, part long, cells binary, counts binary"
    counted, last = sequences.mapInArrow(count, schema), True
    while last:
        counted = saved(counted.groupBy("block", F.floor(F.col("part") / PARTS_AT_ONCE)).applyInArrow(total, schema), "contexts")
        last = counted.agg(F.max("part")).first()[0]
    return counted.drop("part")


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different cells in order, each with the sum of its counts."""
    cells, counts = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _packed(block: int, part: int, counts: np.ndarray) -> dict:
    counts = counts.ravel()
    cells = np.flatnonzero(counts)
    return {"block": block, "part": part, "cells": cells.astype(np.int32).tobytes(), "counts": counts[cells].tobytes()}


def _unpacked(row: dict) -> np.ndarray:
    counts = np.zeros((2, BLOCK_WORDS, WIDTH), np.int64)
    _add(counts, row)
    return counts


def _add(counts: np.ndarray, row: dict) -> None:
    counts.reshape(-1)[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(row["counts"], np.int64)


def _for_blocks(counted: DataFrame, compute: Callable[[np.ndarray, np.ndarray], np.ndarray], classes: np.ndarray) -> dict[int, np.ndarray]:
    """``compute(counts, classes)`` of every block of words, run where the blocks are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = classes[row["block"] * BLOCK_WORDS : (row["block"] + 1) * BLOCK_WORDS]
                result = compute(_unpacked(row)[:, : len(own)], own).astype(np.int64)
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "result": result.tobytes()}])

    return {row["block"]: np.frombuffer(row["result"], np.int64) for row in counted.mapInArrow(run, "block long, result binary").collect()}


def _pairs(counts: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Counts of class pairs whose first word is in the block, or which open a text with such a word."""
    pairs = np.zeros((WIDTH, WIDTH), np.int64)
    np.add.at(pairs, own, counts[1])
    np.add.at(pairs[BORDER], own, counts[0][:, BORDER])
    return pairs


def exchange(sequences: DataFrame, n_words: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the numbered words and of all others, and the counts of class pairs under them."""
    classes = np.append(np.arange(n_words) % CLASSES, RARE)
    for turn in range(rounds + 1):
        counted = contexts(sequences, classes)
        pairs = sum(_for_blocks(counted, _pairs, classes).values(), np.zeros(WIDTH * WIDTH, np.int64)).reshape(WIDTH, WIDTH)
        if turn == rounds:
            break
        smooth = pairs + 0.1
        likely = np.log(smooth / smooth.sum(axis=0) / smooth.sum(axis=1, keepdims=True))

        def best(counts: np.ndarray, own: np.ndarray, likely: np.ndarray = likely) -> np.ndarray:
            gain = counts[1] @ likely[:CLASSES].T + counts[0] @ likely[:, :CLASSES]
            return np.where(own == RARE, RARE, gain.argmax(axis=1))

        moved = _for_blocks(counted, best, classes)
        classes = np.concatenate([moved.get(at // BLOCK_WORDS, classes[at : at + BLOCK_WORDS]) for at in range(0, len(classes), BLOCK_WORDS)])
    return classes, pairs


def transition_probabilities(pairs: np.ndarray) -> np.ndarray:
    """Class probabilities after each class, backed off to those of single classes.

    The back-off weighs as much as the number of different classes seen after
    the class (Witten-Bell smoothing).
    """
    single = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * WIDTH)
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    return (pairs + kinds * single) / (pairs.sum(axis=1, keepdims=True) + kinds)


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: ``base_score`` is that of single words, ``score`` that of the class
    model, and ``perplexity`` the class model's per token.  A null or empty text
    is its end only; repeated rows count as often as they occur.  With nothing
    to learn from, every word is unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = docs.where("not held_out")
    vocabulary = saved(word_counts(train), "words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent, is_frequent = most_frequent(vocabulary.where(F.length("word") > 0), FREQUENT_WORDS)
    known = sorted((-n, bytes(word)) for word, n in frequent.collect())
    number, n_known = {word: i for i, (_, word) in enumerate(known)}, np.array([-n for n, _ in known], np.int64)
    classes, pairs = exchange(saved(word_sequences(train, number), "sequences"), len(number))

    ends = vocabulary.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    words, sizes = np.bincount(classes[:-1], minlength=RARE + 1), np.bincount(classes[:-1], n_known, RARE + 1)
    words[RARE], sizes[RARE] = distinct - len(number) - (ends > 0), total - n_known.sum() - ends
    step = np.log10(transition_probabilities(pairs))
    step[:, :BORDER] -= np.log10(sizes + 0.5 * (words + 1))
    counts_of, end_count = np.append(np.log10(n_known + 0.5), 0.0), float(np.log10(ends + 0.5))

    @F.arrow_udf("struct<n:long,known:long,counts:double,steps:double,rare:array<binary>>")
    def parts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in as_bytes(batch):
                tokens = text.lower().split()
                numbers = _numbers(tokens, number)
                path = np.concatenate([[BORDER], classes[numbers], [BORDER]])
                rare = [tokens[at] for at in np.flatnonzero(numbers == len(number))]
                rows.append((len(tokens) + 1, len(tokens) - len(rare) + (ends > 0), float(counts_of[numbers].sum()) + end_count, float(step[path[:-1], path[1:]].sum()), rare))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n", "known", "counts", "steps", "rare"])

    rows = saved(docs.select("doc_id", "held_out", parts("text").alias("part")).select("doc_id", "held_out", "part.*").withColumn("row", F.monotonically_increasing_id()), "parts")
    rare = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.where(~is_frequent), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"), F.count("n").alias("rare_known"))
    )
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    score = counts - end_count + F.col("steps")
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counts - F.col("n") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of the corpus, learnt from four fifths of it."""
    return scored(spark.read.parquet(f"{tables}/documents.parquet"), fold(F.col("doc_id")) == 1)
