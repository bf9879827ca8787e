"""Rankings and salary bands kept current as extract files land.

Each micro-batch is merged into the record store; then the yearly outputs
of exactly the years the batch touches are recomputed from the store
(reading only those year partitions) and added as a new version of those
years.  Late files for old years therefore revise those years, other years
keep their last version, and no output file is ever replaced or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payscope.operators import bands, ranking
from payscope.operators.aggregates import wage_profiles
from payscope.sources.extract import RECORD_KEY, path_exists
from payscope.streaming.ingest import RecordStore, read_landings, run_stream

PUBLISHED_SCHEMA = "version long, attempt string, year int"


def ranking_for_years(store: RecordStore, years: list[int]) -> DataFrame:
    """Occupation ranking of the given years from the stored records.

    Columns: year, occupation, mean_wage, position, last_landed (the latest
    first-landing time among the records counted).
    """
    records = store.valid(years, ["year", "occ_title", "a_mean", "landed_at"])
    averaged = records.groupBy("year", F.coalesce("occ_title", F.lit("")).alias("occupation")).agg(
        F.avg("a_mean").alias("wage"), F.max("landed_at").alias("last_landed")
    )
    ranked = ranking.rank_positions(averaged, ("year",), by="occupation")
    return ranked.select(
        "year", "occupation", F.col("wage").alias("mean_wage"),
        F.col("position").cast("int"), "last_landed",
    )


def bands_for_years(store: RecordStore, years: list[int]) -> DataFrame:
    """One-pass four-band labels of occupations and industries for the given years."""
    records = store.valid(years, [*RECORD_KEY, "year", "occ_title", "naics_title", "a_mean", "a_median"]).select(
        *RECORD_KEY,
        "year",
        F.coalesce("occ_title", F.lit("")).alias("occupation"),
        F.coalesce("naics_title", F.lit("")).alias("industry"),
        F.col("a_mean").alias("mean_wage"),
        F.col("a_median").alias("median_wage"),
    )
    points = wage_profiles(records).select("year", "key_type", "key", "mean_wage", "median_wage")
    return bands.one_pass_bands(points).select(
        "year", "key_type", "key", F.col("cluster").cast("int")
    )


def publish(df: DataFrame, output_dir: str, years: list[int]) -> None:
    """Make ``df`` the current output of ``years``.

    Each attempt is written to a fresh folder and becomes visible only when a
    one-row-per-year record of it is added to ``published``.  An attempt that
    stops halfway is never read; a batch that runs again publishes again, and
    the latest publication of a year counts.  Versions are numbered from what
    is published, so a stream with a new checkpoint continues the numbering.
    """
    spark, output_dir, attempt = df.sparkSession, output_dir.rstrip("/"), f"attempt-{uuid.uuid4().hex}"
    df.write.partitionBy("year").parquet(f"{output_dir}/data/attempt={attempt}")
    version = 1 + (_published(spark, output_dir).agg(F.max("version")).first()[0] or 0)
    rows = spark.createDataFrame([(version, attempt, year) for year in years], PUBLISHED_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{output_dir}/published")


def _published(spark: SparkSession, output_dir: str) -> DataFrame:
    if not path_exists(spark, f"{output_dir}/published"):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{output_dir}/published")


def current_outputs(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """The latest published output of every year."""
    output_dir = output_dir.rstrip("/")
    if not path_exists(spark, f"{output_dir}/published"):
        return spark.createDataFrame([], schema)
    latest = _published(spark, output_dir).groupBy("year").agg(F.max_by("attempt", "version").alias("attempt"))
    data = spark.read.schema(StructType([*schema.fields, StructField("attempt", StringType())])).parquet(f"{output_dir}/data")
    return data.join(latest, ["attempt", "year"]).select(schema.names)


def _refresh(
    spark: SparkSession,
    landing_dir: str,
    store: RecordStore,
    output_dir: str,
    checkpoint_dir: str,
    compute,
    name: str,
    files_per_batch: int | None,
) -> DataFrame:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = store.ingest(batch)
        if touched:
            publish(compute(store, touched), output_dir, touched)

    run_stream(read_landings(spark, landing_dir, files_per_batch), on_batch, checkpoint_dir, name)
    return current_outputs(spark, output_dir, compute(store, []).schema)


def incremental_ranking_refresh(
    spark: SparkSession,
    landing_dir: str,
    store: RecordStore,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep yearly occupation rankings current; returns the ranking output after all landings."""
    out = _refresh(spark, landing_dir, store, output_dir, checkpoint_dir, ranking_for_years,
                   "ranking_refresh", files_per_batch)
    return out.select(F.col("year").cast("int"), "occupation", "mean_wage", "position", "last_landed")


def streaming_band_refresh(
    spark: SparkSession,
    landing_dir: str,
    store: RecordStore,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep yearly occupation and industry bands current; returns the labels after all landings."""
    out = _refresh(spark, landing_dir, store, output_dir, checkpoint_dir, bands_for_years,
                   "band_refresh", files_per_batch)
    return out.select(F.col("year").cast("int"), "key_type", "key", "cluster")
