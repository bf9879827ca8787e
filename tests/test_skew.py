"""Heavily skewed inputs: one line copied a third of all rows, one occupation dominating."""

from pyspark.sql import functions as F

from payscope.operators.aggregates import key_average
from payscope.operators.pairwise import pairwise_fold
from payscope.operators.records import kept_records
from payscope.sources.extract import EXTRACT_FIELDS, EXTRACT_SCHEMA
from tests.sequential import sequential_fold


def _skewed_extract(spark, copies: int = 200_000, lines: int = 400_000):
    fields = {name: F.lit(None).cast("string") for name in EXTRACT_FIELDS}
    base = spark.range(0, lines, 1, 16)
    wage = (F.col("id") * 7919 % 90000 + 10000).cast("string")
    normal = base.select(
        *[
            {
                "naics_title": F.lit("Retail"),
                "occ_title": F.when(F.col("id") % 10 < 7, F.lit("Hot Occupation")).otherwise(
                    F.concat(F.lit("Occ "), (F.col("id") % 97).cast("string"))
                ),
                "a_mean": wage,
                "a_median": wage,
            }.get(name, fields[name]).alias(name)
            for name in EXTRACT_FIELDS
        ],
        F.lit("0000000").alias("area_code"),
        F.lit("U.S.").alias("area_title"),
        F.concat(F.lit("/land/2014/nat4d_M2014_dl_"), (F.col("id") % 50).cast("string"), F.lit(".csv")).alias("source_file"),
        (F.col("id") + 2).alias("line_no"),
        F.lit("2015-05-01 00:00:00").cast("timestamp_ntz").alias("landed_at"),
    )
    # One line delivered over and over; the later landings carry another wage.
    copied = spark.range(0, copies, 1, 16).select(
        *[
            {
                "naics_title": F.lit("Retail"),
                "occ_title": F.lit("Hot Occupation"),
                "a_mean": F.when(F.col("id") % 4 == 0, F.lit("11111")).otherwise(F.lit("99999")),
                "a_median": F.lit("50000"),
            }.get(name, fields[name]).alias(name)
            for name in EXTRACT_FIELDS
        ],
        F.lit("0000000").alias("area_code"),
        F.lit("U.S.").alias("area_title"),
        F.lit("/land/2014/nat4d_M2014_dl_0.csv").alias("source_file"),
        F.lit(1).cast("long").alias("line_no"),
        F.when(F.col("id") % 4 == 0, F.lit("2015-04-01 00:00:00"))
        .otherwise(F.lit("2016-04-01 00:00:00"))
        .cast("timestamp_ntz")
        .alias("landed_at"),
    )
    return normal.unionByName(copied).select(*EXTRACT_SCHEMA.fieldNames())


def test_copied_line_counts_once_from_its_first_landing(spark):
    extract = _skewed_extract(spark)
    kept = kept_records(extract, ("occupation",))
    assert kept.count() == 400_001
    line = kept.where((F.col("line_no") == 1)).collect()
    assert len(line) == 1 and line[0]["mean_wage"] == 11111.0
    avg = {r["occupation"]: (r["wage"], r["records"]) for r in key_average(kept, "occupation", "mean_wage").collect()}
    assert avg["Hot Occupation"][1] == 280_001


def test_halving_fold_on_a_dominant_group_is_exact(spark):
    kept = kept_records(_skewed_extract(spark), ("occupation",)).where(F.col("occupation") == "Hot Occupation")
    got = pairwise_fold(kept, ["year", "occupation"], "mean_wage").collect()
    rows = sorted((r["source_file"], r["line_no"], r["mean_wage"]) for r in kept.collect())
    assert len(got) == 1
    assert got[0]["wage"] == sequential_fold([w for _, _, w in rows])
