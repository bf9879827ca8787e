"""Per-key wage averages, key counts and wage profiles.

The average is the plain arithmetic mean over kept records, each
record weighing one regardless of employment.  All aggregations here are
built-in ``avg``/``count`` aggregates, so Spark combines them map-side before
the shuffle; a key that holds a large share of all rows (such as the
all-industries total) costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.records import keyed_records


def key_average(
    records: DataFrame,
    key: str,
    wage: str,
    group: Sequence[str] = ("year",),
    method: str = "mean",
) -> DataFrame:
    """Average of ``wage`` per ``group`` + ``key``.

    ``method='mean'`` (the default) is the arithmetic mean, with the number
    of records averaged: columns *group, <key>, wage double, records bigint.
    ``method='pairwise'`` is the order-dependent halving reducer in 32-bit
    float, folded in (source_file, line_no) order: columns *group, <key>,
    wage float.
    """
    if method == "pairwise":
        from payscope.operators.pairwise import pairwise_fold

        return pairwise_fold(records, [*group, key], wage)
    if method != "mean":
        raise ValueError(f"unknown averaging method: {method}")
    return records.groupBy(*group, key).agg(
        F.avg(wage).alias("wage"), F.count(F.lit(1)).alias("records")
    )


def wage_profiles(records: DataFrame, by_year: bool = True) -> DataFrame:
    """Each key's two-dimensional wage point.

    One row per (year, key_type, key) -- or per (key_type, key) when
    ``by_year`` is false and years are pooled -- with mean_wage = mean of the
    records' mean wages, median_wage = mean of their median wages, and the
    record count.  Occupations and industries share one aggregation.
    """
    group = ["year", "key_type", "key"] if by_year else ["key_type", "key"]
    return keyed_records(records).groupBy(*group).agg(
        F.avg("mean_wage").alias("mean_wage"),
        F.avg("median_wage").alias("median_wage"),
        F.count(F.lit(1)).alias("records"),
    )


def profile_measures(profiles: DataFrame) -> DataFrame:
    """Profiles in long form: one row per key and measure ('mean' | 'median')."""
    group = [c for c in ("year", "key_type") if c in profiles.columns]
    return profiles.select(
        *group,
        "key",
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("measure"), F.col("mean_wage").alias("wage")),
                F.struct(F.lit("median").alias("measure"), F.col("median_wage").alias("wage")),
            )
        ),
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Exact number of distinct occupations and industries per year.

    Columns: year, key_type, keys.  Distinct keys are first reduced per
    (year, key_type, key), which Spark does map-side, then counted.
    """
    return (
        keyed_records(records)
        .select("year", "key_type", "key")
        .distinct()
        .groupBy("year", "key_type")
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def approx_key_counts(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct occupations and industries per year, from HLL sketches.

    Each task builds a small fixed-size sketch per (year, key_type); only the
    sketches are shuffled and merged, so the cost does not depend on the
    number of distinct keys.  Small cardinalities are held exactly (as
    coupon lists), large ones have a relative standard error of about
    1.04 / sqrt(2 ** lg_config_k) (0.8 % at the default).
    """
    return (
        keyed_records(records)
        .groupBy("year", "key_type")
        # The sketch ignores empty strings; a fixed prefix keeps '' (a missing title) a key.
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.concat(F.lit("k"), F.col("key")), lg_config_k)
            ).alias("keys")
        )
    )
