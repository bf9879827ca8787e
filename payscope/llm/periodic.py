"""Stretches of text that repeat themselves, found in a grammar of the text.

The word ids of many documents are compressed together by Re-Pair: the most
frequent pair of neighbouring symbols becomes a new symbol, until no pair occurs
twice.  Pairs that overlap no more frequent one are replaced in the same round, so
there are few rounds.  What is left of each document is then joined two by two.

A run that lies within a symbol's words but within neither of its two parts crosses
the boundary between them.  It is looked for once, when the symbol is made, and
translated to all places where the symbol stands.  Symbols can cut runs short; of
runs with equal periods the longest around each place stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payscope.llm.common import as_bytes

MIN_WORDS, MIN_PERIODS = 6, 4
WORDS_AT_ONCE = 1 << 20
COMPARED_AT_ONCE = 1 << 21
BASE = 0x9E3779B97F4A7C15
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # starts, ends, periods


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers, each as often as ``counts`` says, and numbers from 0 within each row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Words:
    """Joined documents whose stretches can be compared in one step, by 64-bit hashes of their beginnings."""

    values: np.ndarray
    sums: np.ndarray
    powers: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Words:
        powers = np.cumprod(np.where(np.arange(len(ids) + 1) > 0, np.uint64(BASE), np.uint64(1)))
        values = _mixed(ids.astype(np.uint64) + np.uint64(BASE))
        return cls(values, np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])]), powers)

    def same(self, at: np.ndarray, later: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.powers[later - at] == self.sums[later + size] - self.sums[later]

    def common(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        """How many words from (``way`` 1) or before (-1) ``at`` equal those a period later, at most ``limit``."""
        known, step = np.zeros_like(limit), 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            tried = known + step
            fits = np.flatnonzero(tried <= limit)
            first = at[fits] if way > 0 else at[fits] - tried[fits]
            known[fits] += step * self.same(first, first + period[fits], tried[fits])
        return known

    def crossing(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, Runs]:
        """Row numbers and runs within ``low:high`` that cross ``middle``.

        One side of the boundary holds two periods at least, so there the words
        next to the boundary stand twice.  Of such squares only the few that no
        smaller period explains are extended.
        """
        longest = (high - low) // MIN_PERIODS
        found: list[tuple[np.ndarray, ...]] = []
        for way, side in ((1, high - middle), (-1, middle - low)):
            row, period = self._squares(middle, np.minimum(longest, side // 2), way)
            while len(row):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                at, q = row[first], period[first]
                inner = middle[at] - (q if way < 0 else 0)
                start = inner - self.common(inner, q, inner - low[at], -1)
                end = inner + q + self.common(inner, q, high[at] - q - inner, 1)
                kept = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * q)) & (start < middle[at]) & (end > middle[at])
                found.append((at[kept], start[kept], end[kept], q[kept]))
                reach = np.repeat(end - middle[at] if way > 0 else middle[at] - start, np.diff(first, append=len(row)))
                left = 2 * period > reach
                left[first] = False
                row, period = row[left], period[left]
        if not found:
            none = np.zeros(0, np.int64)
            return none, (none, none, none)
        row, *runs = (np.concatenate(column) for column in zip(*found, strict=True))
        return row, tuple(runs)

    def _squares(self, middle: np.ndarray, longest: np.ndarray, way: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and periods, at most ``longest``, of words that stand twice from (1) or before (-1) ``middle``."""
        rows, periods = [], []
        part = np.cumsum(longest) // COMPARED_AT_ONCE
        for bound in np.split(np.arange(len(longest)), np.flatnonzero(np.diff(part)) + 1):
            row, period = _spread(longest[bound])
            row, period = bound[row], period + 1
            edge = middle[row] - (way < 0)
            alike = np.flatnonzero(self.values[edge] == self.values[edge + way * period])
            row, period = row[alike], period[alike]
            first = middle[row] - (2 * period if way < 0 else 0)
            square = self.same(first, first + period, period)
            rows.append(row[square])
            periods.append(period[square])
        return np.concatenate(rows), np.concatenate(periods)


def _frequent_pairs(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs that begin at ``at``, those to replace now, their codes, and all that occur twice.

    A pair is replaced where it occurs more often than the pairs it overlaps; of
    equal ones in a row every second.
    """
    pairs = _mixed(symbols[at] * np.uint64(3) + _mixed(symbols[at + 1]))
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    at, pairs, weight = at[twice], pairs[twice], (counts[which[twice]].astype(np.uint64) << np.uint64(40)) | (pairs[twice] >> np.uint64(24))
    if not len(at):
        return at, pairs, at
    beside = at[1:] == at[:-1] + 1
    first = np.flatnonzero(np.concatenate([[True], ~beside | (weight[1:] != weight[:-1])]))
    level, touches = weight[first], beside[first[1:] - 1]
    top = np.ones(len(first), bool)
    top[1:] &= ~touches | (level[1:] > level[:-1])
    top[:-1] &= ~touches | (level[:-1] > level[1:])
    row, offset = _spread(((np.diff(first, append=len(at)) + 1) // 2)[top])
    chosen = first[top][row] + 2 * offset
    return at[chosen], pairs[chosen], at


def runs_in(ids: np.ndarray, sizes: np.ndarray) -> Runs:
    """Runs in joined documents of the given sizes, by start and then period.

    A run is a longest stretch in which every word equals the one a period
    later, of 6 words and 4 periods at least, under its smallest period.
    """
    words = Words.of(ids)
    symbols, starts, document = words.values.copy(), np.arange(len(ids)), np.repeat(np.arange(len(sizes)), sizes)
    counted = np.ones(len(ids), bool)  # whether the pair that a symbol opens may occur twice
    found: list[Runs] = []
    while (inside := document[1:] == document[:-1]).any():
        left, codes, twice = _frequent_pairs(symbols, np.flatnonzero(counted[:-1] & inside))
        if not len(left):
            place = np.arange(len(inside)) - np.searchsorted(document, document[:-1])
            left = np.flatnonzero(inside & (place % 2 == 0))
            codes = np.arange(len(left)).astype(np.uint64)
        ends = np.append(starts[1:], len(ids))
        low, middle, high = starts[left], starts[left + 1], ends[left + 1]
        if len(long := np.flatnonzero(high - low >= MIN_WORDS)):
            found += _runs_of_symbols(words, codes[long], low[long], middle[long], high[long])
        # A pair that occurs once stays the only one, and a new symbol's pairs are all new.
        symbols[left] = _mixed(codes + np.uint64(len(symbols)))
        counted[:] = False
        counted[twice] = counted[left] = counted[left[left > 0] - 1] = len(twice) > 0
        stay = np.ones(len(symbols), bool)
        stay[left + 1] = False
        symbols, starts, document, counted = symbols[stay], starts[stay], document[stay], counted[stay]
    return _longest(found, len(ids))


def _runs_of_symbols(words: Words, codes: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> Iterator[Runs]:
    """Runs that cross the middle of new symbols, looked for at one place of each and translated to all."""
    _, one, which = np.unique(codes, return_index=True, return_inverse=True)
    symbol, (start, end, period) = words.crossing(low[one], middle[one], high[one])
    if len(symbol):
        order, held = np.argsort(which, kind="stable"), np.bincount(which)
        row, nth = _spread(held[symbol])
        symbol = symbol[row]
        moved = low[order[(np.cumsum(held) - held)[symbol] + nth]] - low[one[symbol]]
        yield start[row] + moved, end[row] + moved, period[row]


def _longest(found: list[Runs], n: int) -> Runs:
    """The runs that no other of their period contains."""
    if not found:
        return (np.zeros(0, np.int64),) * 3
    starts, ends, periods = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((-ends, starts, periods))
    starts, ends, periods = starts[order], ends[order], periods[order]
    reached = np.maximum.accumulate(periods * (n + 1) + ends)
    whole = np.concatenate([[True], reached[1:] > reached[:-1]])
    starts, ends, periods = starts[whole], ends[whole], periods[whole]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _found_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def part(rows: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(words) for words in texts])
        number = {word: i for i, word in enumerate(set().union(*texts))}
        ids = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        starts, ends, periods = runs_in(ids, sizes)
        first = np.cumsum(sizes) - sizes
        # How many runs repeat each word.
        repeats = np.zeros(len(ids) + 1, np.int64)
        np.add.at(repeats, starts + periods, 1)
        np.add.at(repeats, ends, -1)
        dropped = np.cumsum(repeats[:-1]) > 0
        bounds = np.searchsorted(starts, np.append(first, len(ids)))
        collapsed = [
            b" ".join(words if low == high else [words[i] for i in np.flatnonzero(~dropped[at : at + len(words)])])
            for words, at, low, high in zip(texts, first, bounds[:-1], bounds[1:], strict=True)
        ]
        own = first[np.repeat(np.arange(len(sizes)), np.diff(bounds))]
        runs = pa.StructArray.from_arrays([pa.array(column) for column in (starts - own, ends - starts, periods)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(bounds.astype(np.int32), runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    for batch in batches:
        texts, held, done = [], 0, 0
        for at, text in enumerate(as_bytes(batch["text"])):
            texts.append(text.split())
            held += len(texts[-1])
            if held >= WORDS_AT_ONCE or at == batch.num_rows - 1:
                yield part(batch.slice(done, len(texts)), texts)
                texts, held, done = [], 0, at + 1


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document, and its text without their repetitions.

    Words are separated by ASCII white space.  Returns ``doc_id``, ``runs``
    (array of ``start, length, period`` in words, by start and then period) and
    ``collapsed``: the words joined by one space, without those that a run holds
    after its first period.  Null and empty texts have no runs and an empty
    ``collapsed``; repeated rows are returned as often as they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_found_runs, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
