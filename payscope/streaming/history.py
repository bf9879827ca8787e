"""Every version of every extract line, kept as corrections land.

A line starts a new version when a landing differs from the line's landing just
before it in any field.  Versions are only ever added, each with all its fields,
so changed lines can be read as they land and the extract can be seen as of any
date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.sources.extract import EXTRACT_FIELDS, RECORD_KEY, path_exists
from payscope.streaming.ingest import read_landings, run_stream

LINE_FIELDS = [*EXTRACT_FIELDS, "area_code", "area_title"]
VERSION_SCHEMA = (
    "source_file string, line_no bigint, version int, valid_from timestamp_ntz, changed array<string>, "
    + ", ".join(f"{name} string" for name in LINE_FIELDS)
    + ", year int"
)


class LineHistory:
    """The table of versions, partitioned by release year.

    Landings are added in the order in which they landed.  A landing that is not
    later than its line's newest version was seen before and adds nothing, so a
    batch that stopped halfway can be added again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.path)

    def add(self, batch: DataFrame) -> None:
        """Add the versions that a batch of landed rows starts.

        Only the stored versions of the batch's own files are read, and a line's
        landings meet in one task: those of the batch and its newest version.
        """
        files = batch.select("source_file").distinct().withColumn("year", release_year("source_file")).persist()
        try:
            years = [row["year"] for row in files.select("year").distinct().collect()]
            if not years:
                return
            known = self._stored().where(F.col("year").isin(years)).join(files.select("source_file"), "source_file", "left_semi")
            newest = known.groupBy("year", *RECORD_KEY).agg(F.max(F.struct("valid_from", "version", F.struct(*LINE_FIELDS).alias("fields"))).alias("newest"))
            landed = batch.select(
                release_year("source_file").alias("year"), *RECORD_KEY, F.col("landed_at").alias("valid_from"), F.struct(*LINE_FIELDS).alias("fields")
            )
            landings = landed.unionByName(newest.select("year", *RECORD_KEY, "newest.*"), allowMissingColumns=True)

            # All steps use this order, so each row is moved and sorted once; it is also the order of the written years.
            line = Window.partitionBy("year", *RECORD_KEY)
            in_order = line.orderBy("valid_from", F.col("version").desc_nulls_last(), "fields")
            # Of a repeated landing the stored version stays.
            landings = landings.withColumn("last_from", F.lag("valid_from").over(in_order)).where("last_from is null or last_from < valid_from")
            landings = landings.withColumn("before", F.lag("fields").over(in_order))
            landings = landings.withColumn("stored", F.max(F.when(F.col("version").isNotNull(), F.struct("valid_from", "version"))).over(line))
            changes = [F.when(~F.col(f"fields.{name}").eqNullSafe(F.col(f"before.{name}")), name) for name in LINE_FIELDS]
            started = landings.where(
                (F.col("stored").isNull() | (F.col("valid_from") > F.col("stored.valid_from")))
                & (F.col("before").isNull() | ~F.col("fields").eqNullSafe(F.col("before")))
            )
            version = F.coalesce("stored.version", F.lit(0)) + F.row_number().over(in_order)
            started = started.select(
                *RECORD_KEY, version.alias("version"), "valid_from",
                F.when(F.col("before").isNotNull(), F.array_compact(F.array(*changes))).alias("changed"),
                "fields.*", "year",
            )
            started.write.mode("append").partitionBy("year").parquet(self.path)
        finally:
            files.unpersist()

    def versions(self) -> DataFrame:
        """All versions with all fields; ``valid_to`` is when the next one landed, null for the newest."""
        following = F.lead("valid_from").over(Window.partitionBy(*RECORD_KEY).orderBy("version"))
        return self._stored().withColumn("valid_to", following)

    def changes(self, since: datetime | None = None) -> DataFrame:
        """Changed lines, optionally only those landed after ``since``; ``changed`` names their changed fields."""
        found = self._stored().where("version > 1")
        return found if since is None else found.where(F.col("valid_from") > F.lit(since).cast("timestamp_ntz"))

    def as_of(self, moment: datetime) -> DataFrame:
        """The extract as it was known at a moment: each line's newest version by then, with extract columns.

        Reports that take an extract can be run on it as they are.
        """
        known = self._stored().where(F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz"))
        newest = known.groupBy(*RECORD_KEY).agg(F.max(F.struct("valid_from", *LINE_FIELDS)).alias("newest"))
        return newest.select(*(f"newest.{name}" for name in LINE_FIELDS), *RECORD_KEY, F.col("newest.valid_from").alias("landed_at"))


def keep_history(spark: SparkSession, landing: str, history: LineHistory, checkpoint_dir: str, files_per_batch: int | None = None) -> LineHistory:
    """Add every landed file not yet processed to the history."""
    run_stream(read_landings(spark, landing, files_per_batch), lambda batch, _id: history.add(batch), checkpoint_dir, "line_history")
    return history
