"""Kept wage records: one row per extract record whose wages are numbers.

Every wage job starts here.  A record is kept when both its annual mean wage
(field 10) and its annual median wage (field 19) are plain finite numbers --
both must pass even when a job uses only one, which also drops header lines
and rows cut short before field 19.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.functions.tokens import plain_number
from payscope.sources.extract import RECORD_KEY, first_landing

KEY_TYPES = ("occupation", "industry")
MEASURES = ("mean", "median")


# Key columns a record can carry, and how each is formed from the raw fields.
RECORD_KEYS = {
    "occupation": lambda: F.coalesce(F.col("occ_title"), F.lit("")),
    "industry": lambda: F.coalesce(F.col("naics_title"), F.lit("")),
    "occ_code": lambda: F.col("occ_code"),
}


def parsed_records(extract: DataFrame, keys: Sequence[str] = tuple(RECORD_KEYS)) -> DataFrame:
    """Every record once, with its wages parsed (null when not a number).

    Columns: source_file, line_no, landed_at, year, the requested ``keys``
    (occupation, industry, occ_code), mean_wage, median_wage.  Titles are
    kept exactly as given; a missing title becomes '' so that it still forms
    a key.  Only the requested keys travel through the de-duplicating
    shuffle, so a report over occupations does not move industry titles.
    """
    unknown = set(keys) - set(RECORD_KEYS)
    if unknown:
        raise ValueError(f"unknown record keys: {sorted(unknown)}")
    records = first_landing(
        extract,
        [RECORD_KEYS[k]().alias(k) for k in keys]
        + [
            plain_number("a_mean").alias("mean_wage"),
            plain_number("a_median").alias("median_wage"),
        ],
    )
    return records.select(
        *RECORD_KEY,
        "landed_at",
        release_year("source_file").alias("year"),
        *keys,
        "mean_wage",
        "median_wage",
    )


def kept_records(extract: DataFrame, keys: Sequence[str] = tuple(RECORD_KEYS)) -> DataFrame:
    """Records whose mean and median wage are both numbers (see ``parsed_records``)."""
    return parsed_records(extract, keys).where(
        F.col("mean_wage").isNotNull() & F.col("median_wage").isNotNull()
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Each record twice: once keyed by occupation and once by industry.

    Columns: year, key_type, key, mean_wage, median_wage (plus source_file,
    line_no).  Aggregating this long form computes occupation and industry
    averages in a single shuffle.
    """
    pairs = F.array(
        F.struct(F.lit("occupation").alias("key_type"), F.col("occupation").alias("key")),
        F.struct(F.lit("industry").alias("key_type"), F.col("industry").alias("key")),
    )
    return records.select(
        *RECORD_KEY, "year", F.inline(pairs), "mean_wage", "median_wage"
    )


def key_measure_pairs(records: DataFrame) -> DataFrame:
    """Each kept record as four rows: (occupation | industry) x (mean | median)."""
    keyed = keyed_records(records)
    return keyed.select(
        *RECORD_KEY,
        "year",
        "key_type",
        "key",
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("measure"), F.col("mean_wage").alias("wage")),
                F.struct(F.lit("median").alias("measure"), F.col("median_wage").alias("wage")),
            )
        ),
    )
