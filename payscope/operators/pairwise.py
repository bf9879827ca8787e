"""The order-dependent halving "average" of the classic ranking output, computed exactly.

The reducer folds a key's wages in file order, replacing the running value r by
(r + v) / 2, in 32-bit float.  The result depends on the order, so it cannot be
combined map-side like a mean, and one task cannot hold a key with a large share
of all rows.  So the fold is split:

1. Records are range-partitioned and sorted by (group, source_file, line_no).
   A large group spans many partitions, each with a *segment* of it.
2. Every task turns its segments into small functions of the value that enters
   them.  A short segment is just its values.  In a long one the entering value
   is halved away: whatever it was, only a few neighbouring floats are possible
   after ``PIECE`` values.  The segment is then its first values, and a table
   from those floats to the segment's result -- mostly a single result.
3. A group's segments, one a partition, are applied in order.

Every step is exact: the same float32 operations as in the sequential fold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.session import ship_by_value

ORDER = ("source_file", "line_no")
PIECE = 256  # halvings that bring any two floats within a few neighbours
SHORT = 1024  # values that a segment may carry as they are
NEIGHBOURS = 16
LARGE = np.float32(1e30)  # smaller values cannot push a running value out of range
LIMITS = np.finfo(np.float32).min, np.finfo(np.float32).max

# The fold functions run inside Python tasks; ship their code with them so
# executors need no installed copy of this package.
ship_by_value(sys.modules[__name__])


def _steps(states: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fold ``values`` into all ``states`` at once, one row of values after the other."""
    with np.errstate(over="ignore", invalid="ignore"):
        for row in values:
            states = (states + row) * np.float32(0.5)
    return states


def _floats_between(low: np.ndarray, high: np.ndarray) -> np.ndarray | None:
    """Rows of all floats from ``low`` to ``high``, ascending; None if they are many."""
    rows = [low]
    while (rows[-1] != high).any():
        if len(rows) == NEIGHBOURS:
            return None
        rows.append(np.minimum(np.nextafter(rows[-1], np.float32(np.inf)), high))
    return np.stack(rows)


def _reached(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest running value after each piece (a column), whatever entered it."""
    low, high = _steps(np.repeat(np.array(LIMITS, np.float32)[:, None], pieces.shape[1], axis=1), pieces[:, None, :])
    return low, high


def fold(states: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The running values ``states`` after ``values``, in float32.

    Values are cut into pieces that are folded side by side.  What stands before
    a piece with only one possible result does not matter.  Where the last
    pieces have several, as with one wage repeated, each is folded from all
    floats that its predecessor can leave.
    """
    if not (np.abs(values) < LARGE).all():
        return _steps(states, values)
    cut = len(values) % PIECE
    states, pieces = _steps(states, values[:cut]), values[cut:].reshape(-1, PIECE).T
    if not pieces.size:
        return states
    low, high = _reached(pieces)
    if len(settled := np.flatnonzero(low == high)):
        last = settled[-1]
        states = np.where(np.isfinite(states), low[last], states)
        low, high, pieces = (part[..., last + 1 :] for part in (low, high, pieces))
        if not pieces.size:
            return states
    entering = _floats_between(low[:-1], high[:-1])
    if entering is None or not np.isfinite(states).all():
        return _steps(states, pieces.T.ravel())
    leaving = _steps(entering, pieces[:, None, 1:])
    states = _steps(states, pieces[:, 0])
    for before, after in zip(entering.T, leaving.T, strict=True):
        states = after[np.searchsorted(before, states)]
    return states


@dataclass
class Segment:
    """A group's values in one partition, as a function of the running value that enters them."""

    key: tuple
    first: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    entering: np.ndarray | None = None
    leaving: np.ndarray | None = None

    def add(self, values: np.ndarray) -> None:
        if self.entering is None:
            self.first = np.concatenate([self.first, values])
            if len(self.first) <= SHORT or not (np.abs(self.first[:PIECE]) < LARGE).all():
                return
            between = _floats_between(*_reached(self.first[:PIECE, None]))
            if between is None:
                return
            self.entering = self.leaving = between[:, 0]
            self.first, values = self.first[:PIECE], self.first[PIECE:]
        self.leaving = fold(self.leaving, values)

    def row(self) -> tuple:
        if self.entering is None:
            return *self.key, self.first, [], []
        if (self.leaving == self.leaving[0]).all():
            return *self.key, [], [], self.leaving[:1]
        return *self.key, self.first, self.entering, self.leaving


def _segments(group: Sequence[str]):
    """Per sorted partition: one row per group, with the partition's number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(done: list[Segment]) -> pd.DataFrame:
            rows = pd.DataFrame([segment.row() for segment in done], columns=[*group, "first", "entering", "leaving"])
            return rows.assign(part=TaskContext.get().partitionId())

        segment = None
        for pdf in batches:
            if pdf.empty:
                continue
            values, done = pdf["v"].to_numpy(np.float32), []
            keys = pdf[list(group)]
            starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy() | (np.arange(len(pdf)) == 0))
            for key, start, end in zip(keys.iloc[starts].itertuples(index=False, name=None), starts, [*starts[1:], len(pdf)], strict=True):
                if segment is None or segment.key != key:
                    done += [segment] if segment else []
                    segment = Segment(key)
                segment.add(values[start:end])
            if done:
                yield frame(done)
        if segment:
            yield frame([segment])

    return run


def _applied(running: Column, segment: Column) -> Column:
    """The running value after a segment; null stands for a group's start."""
    half = F.lit(0.5).cast("float")
    after_first = F.aggregate(segment["first"], running, lambda r, v: F.coalesce((r + v) * half, v))
    found = F.get(segment["leaving"], F.array_position(segment["entering"], after_first).cast("int") - 1)
    in_range = running.isNull() | (F.abs(running) < F.lit(float("inf")))
    return (
        F.when(F.size(segment["leaving"]) == 0, after_first)
        .when((F.size(segment["entering"]) == 0) & in_range, F.get(segment["leaving"], F.lit(0)))
        .otherwise(F.coalesce(found, after_first))
    )


def pairwise_fold(records: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Order-dependent float32 halving fold of ``value`` per group, in (source_file, line_no) order.

    ``group`` columns and ``value`` hold no nulls.  A running value that leaves
    the 32-bit range stays infinite.  Columns: *group, wage float.
    """
    group = list(group)
    types = dict(records.dtypes)
    ordered = (
        records.select(*group, *ORDER, F.col(value).cast("float").alias("v"))
        .repartitionByRange(*group, *ORDER)
        .sortWithinPartitions(*group, *ORDER)
        .select(*group, "v")
    )
    schema = ", ".join([f"`{g}` {types[g]}" for g in group] + ["first array<float>, entering array<float>, leaving array<float>, part int"])
    segments = ordered.mapInPandas(_segments(group), schema)
    listed = segments.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("part", "first", "entering", "leaving"))).alias("segments")
    )
    return listed.select(*group, F.aggregate("segments", F.lit(None).cast("float"), _applied).alias("wage"))
