"""Ranking of averaged wages and the quartile-midpoint picks.

Ranks are computed per group (year, key type, measure) with window
functions.  A group holds one row per distinct key of one year -- keys come
from the fixed occupation and industry code lists plus their title variants
-- so each group is a bounded, already aggregated set that one task can sort.
For key counts too large to sort, ``approx_midpoints`` gives the same picks
from mergeable quantile sketches without any per-group sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_GROUP = ("year", "key_type", "measure")


def rank_index(measures: DataFrame, group: Sequence[str] = RANK_GROUP) -> DataFrame:
    """Number each group's keys from 0 by wage ascending, ties by key (binary order).

    Adds idx (0-based position) and n (keys in the group).  Equal wages get
    different numbers.
    """
    ordered = Window.partitionBy(*group).orderBy(F.col("wage").asc(), F.col("key").asc())
    whole = Window.partitionBy(*group)
    return measures.withColumn("idx", (F.row_number().over(ordered) - 1).cast("long")).withColumn(
        "n", F.count(F.lit(1)).over(whole)
    )


def rank_positions(measures: DataFrame, group: Sequence[str] = RANK_GROUP, by: str = "key") -> DataFrame:
    """Add a 1-based ``position`` per group by wage ascending, ties by ``by``."""
    ordered = Window.partitionBy(*group).orderBy(F.col("wage").asc(), F.col(by).asc())
    return measures.withColumn("position", F.row_number().over(ordered))


def midpoint_index(n: str, j: str, k: int | str) -> str:
    """SQL for the 0-based index floor(n * (2j + 1) / 2k) of band j's seed, exact in integers."""
    return f"(({n}) * (2 * ({j}) + 1)) div (2 * ({k}))"


def midpoint_picks(ranked: DataFrame, k: int = 4, group: Sequence[str] = RANK_GROUP) -> DataFrame:
    """The wage at index floor(n * (2j + 1) / 2k) of each ranked group, j = 0..k-1.

    For k = 4 this is p = 0.125, 0.375, 0.625, 0.875.  It is not the
    discrete percentile (which is one position lower whenever n*p is whole).
    With fewer than k keys, picks repeat.  Columns: *group, cluster, idx, wage.
    """
    bands = F.expr(f"filter(sequence(0, {k} - 1), j -> {midpoint_index('n', 'j', k)} = idx)")
    return ranked.where(F.size(bands) > 0).select(
        *group, F.explode(bands).alias("cluster"), "idx", "wage"
    )


def approx_midpoints(
    measures: DataFrame, k: int = 4, group: Sequence[str] = RANK_GROUP, accuracy: int = 10000
) -> DataFrame:
    """Approximate band-seed wages per group from ``percentile_approx`` sketches.

    Each returned wage is one of the group's values whose rank lies within
    about n / accuracy of the target index.  The sketches merge map-side, so
    no group is ever sorted in one task.  Columns: *group, cluster, wage.
    """
    fractions = [(2 * j + 1) / (2 * k) for j in range(k)]
    picks = measures.groupBy(*group).agg(
        F.percentile_approx("wage", fractions, accuracy).alias("_picks")
    )
    return picks.select(*group, F.posexplode("_picks").alias("cluster", "wage")).withColumn(
        "cluster", F.col("cluster").cast("int")
    )


def spread_positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """1-based ``name`` per ``group`` by ``order`` (ascending), with no task holding a whole group.

    The window form sorts each group in one task; this form is for groups
    too large for that.  Rows are range-partitioned on (group, order), so a
    large group spreads over many partitions, and checkpointed so the
    partitioning is fixed.  Each row's index within its partition comes
    from ``monotonically_increasing_id``; a small table of per-partition,
    per-group counts gives every (partition, group) its offset, and the
    position is offset + index.  ``order`` must make rows unique within a
    group (add the key as the last column).
    """
    group, order = list(group), list(order)
    sorted_rows = (
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Row index within the partition: the id's low 33 bits.
    indexed = sorted_rows.withColumn("_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = indexed.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        indexed.join(offsets.select("_part", *group, "_before", "_first"), ["_part", *group])
        .withColumn(name, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_id", "_idx", "_before", "_first")
    )
