"""Ordered, headerless text outputs, one per partition value (e.g. per year).

Rows are hash-partitioned on the output columns so that each output is
written by one task, sorted within that task, and written with
``partitionBy`` -- all outputs are written in parallel.  Writing fails when
the target already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_ordered_text(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    text: str = "text",
) -> None:
    """Write ``text`` lines under ``path/<col>=<value>/``, one file per value, in ``order_by`` order."""
    parts = list(partition_by)
    (
        df.repartition(*parts)
        .sortWithinPartitions(*parts, *order_by)
        .select(*parts, F.col(text).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(*parts)
        .text(path)
    )


def read_ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back outputs of ``write_ordered_text`` with 1-based line numbers per output file.

    Partition columns come back from the folder names.  Each output file is
    read whole (it holds one bounded output, e.g. one year's ranking), so
    line order is exact.
    """
    files = spark.read.text(path, wholetext=True)
    parts = [c for c in files.columns if c != "value"]
    return files.select(
        *parts,
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "text"),
    ).select(*parts, (F.col("pos") + 1).cast("int").alias("line_number"), "text")
