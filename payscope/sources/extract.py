"""Wage extract records.

An extract row is one CSV record of an industry-by-occupation file, split into
24 positional string fields.  Files land more than once: a line can repeat in
a file and a whole file can be delivered again later.  A record is identified
by ``(source_file, line_no)``; its content is taken from its earliest landing,
so a later re-delivery never changes a result that was already published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 24 positional fields of an extract record, in file order 0-23.
EXTRACT_FIELDS = [
    "naics", "naics_title", "occ_code", "occ_title", "occ_group", "tot_emp",
    "emp_prse", "pct_total", "pct_rpt", "h_mean", "a_mean", "mean_prse",
    "h_pct10", "h_pct25", "h_median", "h_pct75", "h_pct90", "a_pct10",
    "a_pct25", "a_median", "a_pct75", "a_pct90", "annual", "hourly",
]

# Positions the wage jobs use (0-based): industry, occupation, mean and median wage.
INDUSTRY_FIELD = 1
OCCUPATION_FIELD = 3
MEAN_FIELD = 10
MEDIAN_FIELD = 19

RECORD_KEY = ["source_file", "line_no"]

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EXTRACT_FIELDS]
    + [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_title", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


def file_system(spark: SparkSession, path: str):
    """The path as Hadoop sees it, and its file system (works on any store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hadoop_path, files = file_system(spark, path)
    return files.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of a file or folder; 0 where there is none."""
    hadoop_path, files = file_system(spark, path)
    return files.getContentSummary(hadoop_path).getLength() if files.exists(hadoop_path) else 0


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Stored size of one table."""
    hadoop_path, files = file_system(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return files.getContentSummary(hadoop_path).getLength()


def read_wage_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract records with the fixed positional string schema."""
    return read_table(spark, tables_dir, "wage_extract")


def first_landing(extract: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """One row per ``(source_file, line_no)``, with ``columns`` from its earliest landing.

    ``columns`` may be names or named expressions over the raw row; computing
    them before the shuffle means only the needed (often already parsed)
    values travel.  ``landed_at`` of that landing is kept.  The aggregation
    is a ``min`` over a struct led by ``landed_at``, so repeated lines are
    merged map-side before the shuffle and the choice is deterministic.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    picked = extract.groupBy(*RECORD_KEY).agg(
        F.min(F.struct(F.col("landed_at"), *cols)).alias("_first")
    )
    return picked.select(*RECORD_KEY, "_first.*")


def positional_fields(extract: DataFrame) -> DataFrame:
    """The first 22 positional fields of each record, with the wage-job names.

    Fields 22 and later are not part of the record the wage jobs read.
    """
    used = [EXTRACT_FIELDS[i] for i in (INDUSTRY_FIELD, OCCUPATION_FIELD, MEAN_FIELD, MEDIAN_FIELD)]
    return first_landing(extract, used).select(
        *RECORD_KEY,
        F.col(EXTRACT_FIELDS[INDUSTRY_FIELD]).alias("industry"),
        F.col(EXTRACT_FIELDS[OCCUPATION_FIELD]).alias("occupation"),
        F.col(EXTRACT_FIELDS[MEAN_FIELD]).alias("mean_token"),
        F.col(EXTRACT_FIELDS[MEDIAN_FIELD]).alias("median_token"),
    )
