"""Checks of extract records: why a record is dropped, and code-list conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.functions.text import normalized_title
from payscope.functions.tokens import plain_number
from payscope.sources.extract import RECORD_KEY, first_landing

HEADER_MARK = "NAICS"


def drop_reasons(extract: DataFrame) -> DataFrame:
    """Every record that the wage jobs drop, with the first reason that applies.

    'header' (naics is 'NAICS'), 'short' (the line was cut before the median:
    a_median, a_pct75, a_pct90, annual and hourly all null), 'mean' (the mean
    wage is not a number), 'median' (the median wage is not a number).
    Columns: source_file, line_no, reason, raw_mean, raw_median.
    """
    rec = first_landing(
        extract, ["naics", "a_mean", "a_median", "a_pct75", "a_pct90", "annual", "hourly"]
    )
    mean_ok = plain_number("a_mean").isNotNull()
    median_ok = plain_number("a_median").isNotNull()
    short = (
        F.col("a_median").isNull() & F.col("a_pct75").isNull() & F.col("a_pct90").isNull()
        & F.col("annual").isNull() & F.col("hourly").isNull()
    )
    # Records with two numeric wages are kept, whatever else they hold.
    reason = (
        F.when(mean_ok & median_ok, None)
        .when(F.coalesce(F.col("naics") == HEADER_MARK, F.lit(False)), "header")
        .when(short, "short")
        .when(~mean_ok, "mean")
        .when(~median_ok, "median")
    )
    return rec.select(
        *RECORD_KEY, reason.alias("reason"),
        F.col("a_mean").alias("raw_mean"), F.col("a_median").alias("raw_median"),
    ).where(F.col("reason").isNotNull())


def code_flags(extract: DataFrame, occupation_codes: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Records (headers excluded) with unknown codes, codes invalid that year, or differing titles.

    Spark picks the join from the measured size of the code lists.  A record
    without a code gets a key of its own that matches nothing, so such
    records cannot pile up in one task of a shuffled join.
    """
    rec = first_landing(extract, ["naics", "occ_code", "occ_title"]).where(
        F.coalesce(F.col("naics") != HEADER_MARK, F.lit(True))
    ).withColumn("year", release_year("source_file"))
    occ = occupation_codes.where("occ_code is not null").select(
        F.col("occ_code").alias("_code"), normalized_title("occ_title").alias("_title"), "first_year", "last_year"
    )
    ind = industry_codes.where("naics is not null").select(F.col("naics").alias("_naics")).distinct()
    own_key = F.concat(F.lit("no code "), "source_file", F.lit(" "), "line_no")
    joined = rec.join(occ, F.coalesce(rec["occ_code"], own_key) == occ["_code"], "left").join(
        ind, F.coalesce(rec["naics"], own_key) == ind["_naics"], "left"
    )
    known = F.col("_code").isNotNull()
    out_of_years = known & (
        (F.col("year") < F.col("first_year"))
        | (F.col("last_year").isNotNull() & (F.col("year") > F.col("last_year")))
    )
    differs = known & F.coalesce(
        normalized_title("occ_title") != F.col("_title"), F.lit(True)
    )
    flagged = joined.select(
        *RECORD_KEY,
        "year",
        (~known).alias("unknown_occ"),
        out_of_years.alias("out_of_years"),
        differs.alias("title_differs"),
        F.col("_naics").isNull().alias("unknown_industry"),
    )
    return flagged.where(
        F.col("unknown_occ") | F.col("out_of_years") | F.col("title_differs") | F.col("unknown_industry")
    )
