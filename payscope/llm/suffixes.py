"""Passages that repeat across documents, by sparse suffix arrays.

A suffix is a document read from one word on.  Only suffixes that start at a
minimiser are kept: the 8-word sequence with the smallest hash of some window of
50 words.  Equal passages choose equal positions, so any two copies of a passage
of 50 words or more keep a common suffix.  The suffixes are sorted over the
whole corpus by the words that follow, and each is compared with its neighbours:
the match is extended right and left from the common position and reported when
it reaches 50 words.  Suffixes whose first 8 words also start another suffix are
then sorted by the words before them and compared again, which brings together
passages that end in a widespread line.  Passages that both begin and end in
widespread lines can be apart in both orders.  The two orders tell how many words
any other suffix shares on either side; where these are enough for 50 words that
no neighbour shares, the windows of 50 words are looked up by their hashes.  A kept suffix carries just enough words
on either side for the matches of one passage to join without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import as_bytes, flat, saved

MIN_WORDS = 50
GRAM_WORDS = 8
WINDOW_GRAMS = MIN_WORDS - GRAM_WORDS + 1
AFTER, BEFORE = MIN_WORDS, WINDOW_GRAMS - 1
NEIGHBOURS = 3
WORDS_AT_ONCE = 1 << 20
CODES = np.random.default_rng(50).integers(0, 1 << 63, AFTER + BEFORE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WINDOW_FACTORS = np.random.default_rng(51).integers(0, 1 << 63, AFTER + BEFORE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
SUFFIX = "doc_id long, places array<int>, following binary, preceding binary"
MATCH = "doc_id long, first_word int, end_word int, other_id long"
REACH = ("before", "after", "longest")  # words shared with neighbours on either side, and the most that follow in any other document


def _smallest(values: np.ndarray, width: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """Smallest (or, by ``pick``, largest) value of every window, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


def suffix_starts(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Minimiser positions in joined documents; ``ends`` holds each word's document end."""
    n = len(hashes) - GRAM_WORDS + 1
    if n < WINDOW_GRAMS:
        return np.zeros(0, np.int64)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n + i]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    last = np.uint64(2**64 - 1)
    grams[np.arange(n) + GRAM_WORDS > ends[:n]] = last
    least = _smallest(grams, WINDOW_GRAMS)
    edge = np.zeros(WINDOW_GRAMS - 1, np.uint64)
    chosen = _smallest(np.concatenate([edge, least, edge]), WINDOW_GRAMS, np.maximum)
    return np.flatnonzero((chosen == grams) & (grams != last))


def distinct_contexts(hashes: np.ndarray, starts: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered so that those of one document with equal words around them stand together, and where each such group begins.

    ``first`` and ``stop`` bound each suffix's document.
    """
    powers, inverses = (np.cumprod(np.full(len(hashes) + 1, base % (1 << 64), np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    begin, end = np.maximum(starts - BEFORE, first), np.minimum(starts + AFTER, stop)
    content = (sums[end] - sums[begin]) * inverses[begin]
    order = np.lexsort((content, (starts - begin) * (AFTER + 1) + end - starts, first))
    same = [column[order][1:] == column[order][:-1] for column in (content, starts - begin, end - starts, first)]
    return order, np.flatnonzero(np.concatenate([[True], ~np.logical_and.reduce(same)]))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def part(ids: list[int], documents: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(words) for words in documents])
        hashes = np.fromiter((h for words in documents for h in map(xxhash.xxh3_64_intdigest, words)), np.uint64, sizes.sum())
        stops = np.cumsum(sizes)
        document = np.repeat(np.arange(len(sizes)), sizes)
        starts = suffix_starts(hashes, stops[document])
        if not len(starts):
            return
        document = document[starts]
        first, stop = (stops - sizes)[document], stops[document]
        order, groups = distinct_contexts(hashes, starts, first, stop)
        places = pa.ListArray.from_arrays(np.append(groups, len(order)).astype(np.int32), (starts - first)[order].astype(np.int32))
        one = order[groups]
        document, starts, first, stop = document[one], starts[one, None], first[one, None], stop[one, None]

        def codes(at: np.ndarray, factors: np.ndarray) -> pa.Array:
            """Two bytes a word, from another view of its hash at every distance; zero stands outside the document."""
            inside = (at >= first) & (at < stop)
            views = (hashes[np.where(inside, at, 0)] * factors) >> np.uint64(48)
            return _binary(np.where(inside, np.maximum(views, np.uint64(1)), np.uint64(0)).astype(">u2"))

        following, preceding = codes(starts + np.arange(AFTER), CODES[:AFTER]), codes(starts - 1 - np.arange(BEFORE), CODES[AFTER:])
        yield pa.RecordBatch.from_arrays([pa.array(np.array(ids)[document]), places, following, preceding], ["doc_id", "places", "following", "preceding"])

    for batch in batches:
        ids, documents, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True):
            words = text.lower().split()
            if doc_id is not None and len(words) >= MIN_WORDS:
                ids.append(doc_id)
                documents.append(words)
                size += len(words)
            if size >= WORDS_AT_ONCE:
                yield from part(ids, documents)
                ids, documents, size = [], [], 0
        if ids:
            yield from part(ids, documents)


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of equal length as a binary column."""
    offsets = (np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _words(rows: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), ">u2").reshape(rows.num_rows, AFTER if column == "following" else BEFORE)


def _other_documents(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rows of another document before and after each row; -1 or the number of rows without one."""
    starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    sizes = np.diff(starts, append=len(ids))
    return np.repeat(starts - 1, sizes), np.repeat(starts + sizes, sizes)


def shared_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words before and after each sorted suffix's start that neighbours from other documents share, and the smallest of these."""
    ids = rows["doc_id"].to_numpy()
    following, preceding = _words(rows, "following"), _words(rows, "preceding")
    before, after, partner = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.full(len(ids), np.iinfo(np.int64).max)

    def extend(*pair: slice | np.ndarray, both: bool) -> None:
        a, b = pair
        right, left = _common(following[a], following[b]), _common(preceding[a], preceding[b])
        shared = (ids[a] != ids[b]) & (left + right >= MIN_WORDS)
        for own, other in (pair, pair[::-1]) if both else (pair,):
            before[own] = np.maximum(before[own], left * shared)
            after[own] = np.maximum(after[own], right * shared)
            partner[own] = np.where(shared, np.minimum(partner[own], ids[other]), partner[own])

    for apart in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
        extend(slice(None, -apart), slice(apart, None), both=True)
    # Within a long row of suffixes of one document, the nearest other documents are further away.
    own = np.arange(len(ids))
    for other in _other_documents(ids):
        far = (np.abs(other - own) > NEIGHBOURS) & (other >= 0) & (other < len(ids))
        extend(own[far], other[far], both=False)
    return before, after, partner


def neighbour_matches(rows: pa.Table, before: np.ndarray, after: np.ndarray, partner: np.ndarray) -> pa.RecordBatch:
    """The passages that sorted suffixes share with their neighbours, as ``shared_words`` gives them.

    All matches of a suffix hold its first word, so together they are one
    passage; it is returned for each place of the suffix in its document.
    """
    ids, (places, offsets) = rows["doc_id"].to_numpy(), flat(rows["places"])
    suffix = np.repeat(np.arange(len(ids)), np.diff(offsets))
    found = (before + after)[suffix] > 0
    suffix, at = suffix[found], places[found]
    columns = ids[suffix], (at - before[suffix]).astype(np.int32), (at + after[suffix]).astype(np.int32), partner[suffix]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["doc_id", "first_word", "end_word", "other_id"])


def widespread(rows: pa.Table) -> np.ndarray:
    """Which sorted suffixes start like a neighbour, without the third and later ones of equal words all around."""
    following, preceding = _words(rows, "following"), _words(rows, "preceding")
    alike = np.concatenate([[True], (following[1:, :GRAM_WORDS] == following[:-1, :GRAM_WORDS]).all(axis=1), [True]])
    equal = np.concatenate([[False], (following[1:] == following[:-1]).all(axis=1) & (preceding[1:] == preceding[:-1]).all(axis=1)])
    third = equal & np.concatenate([[False], equal[:-1]])
    return (alike[:-1] | alike[1:]) & ~third


def longest_shared(rows: pa.Table, column: str, own: np.ndarray) -> np.ndarray:
    """The most words of ``column``, by which the rows are sorted, that any other document shares with the rows ``own``.

    The nearest other documents share the most.  Where one of them is not among
    the rows, all words count as shared.
    """
    codes, longest = _words(rows, column), np.zeros(len(own), np.int64)
    for others in _other_documents(rows["doc_id"].to_numpy()):
        other = others[own]
        there = (other >= 0) & (other < len(codes))
        longest[there] = np.maximum(longest[there], _common(codes[own[there]], codes[other[there]]))
        longest[~there] = codes.shape[1]
    return longest


def open_windows(rows: pa.Table, before: np.ndarray, after: np.ndarray, new: int) -> pa.Table:
    """Windows of 50 words around the suffixes from ``new`` on that another document may share though no neighbour does.

    The rows are sorted by the words before them.  Equal windows have equal
    ``window`` hashes, as their suffixes start at the same word of them.
    """
    own = np.arange(new, rows.num_rows)
    back = np.arange(BEFORE + 1)
    reach = {c: rows[c].to_numpy()[own, None] for c in REACH}
    left, right = np.maximum(before[own, None], reach["before"]), np.maximum(after[own, None], reach["after"])
    possible = (back <= longest_shared(rows, "preceding", own)[:, None]) & (MIN_WORDS - back <= reach["longest"])
    suffix, back = np.nonzero(possible & ((back > left) | (MIN_WORDS - back > right)))
    used, suffix = np.unique(suffix, return_inverse=True)
    around = rows.take(pa.array(own[used]))
    codes = np.hstack([_words(around, "preceding")[:, ::-1], _words(around, "following")]).astype(np.uint64)
    sums = np.hstack([np.zeros((len(codes), 1), np.uint64), np.cumsum(codes * WINDOW_FACTORS, axis=1)])
    outside = np.hstack([np.zeros((len(codes), 1), np.int64), np.cumsum(codes == 0, axis=1)])
    start, stop = BEFORE - back, BEFORE - back + MIN_WORDS
    whole = outside[suffix, start] == outside[suffix, stop]
    suffix, back, start, stop = (column[whole] for column in (suffix, back, start, stop))
    hashes = (sums[suffix, stop] - sums[suffix, start]).view(np.int64)

    places, offsets = flat(around["places"])
    counts = np.diff(offsets)[suffix]
    window = np.repeat(np.arange(len(suffix)), counts)
    at = places[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[suffix[window]]]
    first = (at - back[window]).astype(np.int32)
    return pa.table({"doc_id": around["doc_id"].to_numpy()[suffix[window]], "first_word": first, "end_word": first + np.int32(MIN_WORDS), "window": hashes[window]})


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition, its first and last suffixes, and what is to be compared again.

    The suffixes at the borders have a ``border`` number and are compared across
    partitions.  Of suffixes sorted by the words that follow, the widespread ones
    are returned with their ``REACH``; of those sorted again, the open windows.
    """
    partition, kept = TaskContext.get().partitionId(), None
    kinds = {
        "doc_id": pa.int64(), "first_word": pa.int32(), "end_word": pa.int32(), "other_id": pa.int64(),
        "border": pa.int64(), "places": pa.list_(pa.int32()), "following": pa.binary(), "preceding": pa.binary(),
        **dict.fromkeys(REACH, pa.int32()), "window": pa.int64(),
    }

    def row(found: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
        given = found.schema.names
        table = pa.table({c: found[c].cast(kind) if c in given else pa.nulls(found.num_rows, kind) for c, kind in kinds.items()})
        yield from table.combine_chunks().to_batches()

    def border(edge: pa.Table, side: int) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(np.arange(edge.num_rows) + ((partition * 2 + side) << 32))
        return row(edge.append_column("border", numbers))

    for batch in batches:
        if batch.num_rows:
            rows, new = pa.Table.from_batches([batch]), 0
            if kept is None:
                yield from border(rows.slice(0, max(NEIGHBOURS, _other_documents(rows["doc_id"].to_numpy())[1][0] + 1)), 0)
            else:
                rows, new = pa.concat_tables([kept, rows]), kept.num_rows
            shared = shared_words(rows)
            yield from row(neighbour_matches(rows, *shared))
            if REACH[0] in rows.column_names:
                yield from row(open_windows(rows, *shared[:2], new))
            else:
                again = np.flatnonzero(widespread(rows)[new:]) + new
                reach = zip(REACH, (shared[0][again], shared[1][again], longest_shared(rows, "following", again)), strict=True)
                yield from row(pa.table({**{c: rows[c].take(pa.array(again)) for c in rows.column_names}, **dict(reach)}))
            kept = rows.slice(max(0, min(rows.num_rows - NEIGHBOURS, _other_documents(rows["doc_id"].to_numpy())[0][-1])))
    if kept is not None:
        yield from border(kept, 1)


def _border_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if rows := [batch for batch in batches if batch.num_rows]:
        table = pa.Table.from_batches(rows)
        yield neighbour_matches(table, *shared_words(table))


def _compared(suffixes: DataFrame, *order: str | Column) -> tuple[DataFrame, DataFrame]:
    """Matches of neighbours in the given order, and what is to be compared again."""
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = f"{MATCH}, border long, places array<int>, following binary, preceding binary, {', '.join(f'{c} int' for c in REACH)}, window long"
    found = saved(ordered.mapInArrow(_matches, columns), "matches")
    # Neighbours on the two sides of a partition border: those of one or two documents for each partition.
    borders = found.where("border is not null").repartition(1).sortWithinPartitions("border").select("doc_id", "places", "following", "preceding")
    matches = found.where("first_word is not null and window is null").select("doc_id", "first_word", "end_word", "other_id")
    again = found.where("border is null and (first_word is null or window is not null)")
    return matches.unionByName(borders.mapInArrow(_border_matches, MATCH)), again


def _window_matches(windows: DataFrame) -> DataFrame:
    """The windows that stand in two or more documents, each with the smallest other one."""
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most")
    shared = saved(windows.join(least, "window"), "windows")
    second = shared.where("doc_id > least").groupBy("window").agg(F.min("doc_id").alias("other_id"))
    later = shared.where("doc_id > least").withColumn("other_id", F.col("least"))
    return shared.where("doc_id = least").join(second, "window").select(later.drop("window", "least").columns).unionByName(later.drop("window", "least"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that also stand in another document.

    Returns ``doc_id, first_word, end_word, n_words, other_id``: word positions
    of the whole passage (white space separates words, case of A-Z is ignored)
    and the smallest document seen to share part of it.  Every document that
    holds the passage has a row, the first one too.  Documents without such a
    passage, null and empty texts, and rows without ``doc_id`` give no rows; a
    repeated ``doc_id`` counts as one document.
    """
    suffixes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_suffixes, SUFFIX)
    by_following, again = _compared(suffixes, "following", "preceding", "doc_id")
    again = again.select("doc_id", "places", "following", "preceding", *REACH)
    by_preceding, windows = _compared(again, F.substring("following", 1, 2 * GRAM_WORDS), "preceding", "following", "doc_id")
    by_window = _window_matches(windows.select("doc_id", "first_word", "end_word", "window"))
    matches = by_following.unionByName(by_preceding).unionByName(by_window)

    # Join overlapping matches of a document.
    by_start = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("opens", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    return (
        opened.withColumn("passage", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
        .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_id")
    )


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that repeat across documents of the corpus."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
