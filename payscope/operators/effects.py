"""Least squares with two groups of effects, such as an occupation's and a workplace's.

A value is fitted as the sum of its item's and its place's effect.  There are few
items and many places, so places are eliminated: each place adds to a system of
equations over its items only.  Tasks add up the places' parts, and the system of
each group is solved in one task; its size is bounded by the number of items.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import ship_by_value

ship_by_value(sys.modules[__name__])

# Partial systems of each group; one task holds them all when it solves the group.
PARTS = 16


class Equations:
    """The system over items that remains when places are eliminated.

    ``matrix`` and ``right`` cover the items in the order of ``index``, and spare room.
    """

    def __init__(self):
        self.index: dict[str, int] = {}
        self.matrix, self.right = np.zeros((0, 0)), np.zeros(0)

    def positions(self, items: list[str]) -> np.ndarray:
        at = np.array([self.index.setdefault(item, len(self.index)) for item in items])
        missing = len(self.index) - len(self.right)
        if missing > 0:
            room = missing + len(self.right)
            self.matrix = np.pad(self.matrix, (0, room))
            self.right = np.pad(self.right, (0, room))
        return at

    def add_place(self, items: list[str], n: np.ndarray, total: np.ndarray) -> None:
        """Add a place whose items have ``n`` values each, summing to ``total``."""
        at = self.positions(items)
        self.matrix[np.ix_(at, at)] += np.diag(n) - np.outer(n, n) / n.sum()
        self.right[at] += total - n * (total.sum() / n.sum())

    def add(self, items: list[str], matrix: np.ndarray, right: np.ndarray) -> None:
        at = self.positions(items)
        self.matrix[np.ix_(at, at)] += matrix
        self.right[at] += right

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item's effect, and the position of the first item linked with it.

        Items are linked by common places, also through other items.  Effects are
        relative to the first item of those linked.
        """
        size = len(self.index)
        effect, first = np.zeros(size), np.full(size, -1)
        for start in range(size):
            if first[start] >= 0:
                continue
            linked = np.arange(size) == start
            reached = linked
            while reached.any():
                reached = (self.matrix[:size, :size][reached] < 0).any(axis=0) & ~linked
                linked = linked | reached
            first[linked] = start
            others = np.flatnonzero(linked)[1:]
            effect[others] = np.linalg.solve(self.matrix[np.ix_(others, others)], self.right[others])
        return effect, first


def item_effects(cells: DataFrame, group: str, item: str, place: list[str]) -> DataFrame:
    """Effects of the items of each group: ``group, item, effect, link``.

    ``cells`` has one row for each group, item and place, with the number ``n`` of
    its values and their sum ``total``.  Items with the same ``link`` are linked;
    only their effects can be compared.
    """
    part = F.pmod(F.xxhash64(*place), F.lit(PARTS))
    places = cells.groupBy(group, *place).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item).alias("item"), F.col("n").cast("double").alias("n"), "total"))).alias("cells")
    )
    places = places.repartition(group, part).select(F.col(group).alias("key"), "cells.item", "cells.n", "cells.total")

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, Equations] = {}
        for frame in frames:
            for key, items, n, total in frame.itertuples(index=False):
                sums.setdefault(key, Equations()).add_place(list(items), np.asarray(n), np.asarray(total))
        for key, found in sums.items():
            size = len(found.index)
            yield pd.DataFrame({"key": [key], "items": [list(found.index)], "matrix": [found.matrix[:size, :size].tobytes()], "right_side": [found.right[:size].tobytes()]})

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        whole = Equations()
        for items, matrix, right in zip(frame["items"], frame["matrix"], frame["right_side"]):
            whole.add(list(items), np.frombuffer(matrix).reshape(len(items), -1), np.frombuffer(right))
        effect, first = whole.solve()
        items = np.array(list(whole.index), object)
        return pd.DataFrame({group: frame["key"].iloc[0], item: items, "effect": effect, "link": items[first]})

    kind = cells.schema[group].dataType.simpleString()
    sums = places.mapInPandas(add_up, f"key {kind}, items array<string>, matrix binary, right_side binary")
    return sums.groupBy("key").applyInPandas(solve, f"{group} {kind}, {item} string, effect double, link string")
