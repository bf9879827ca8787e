"""Shared inputs of the wage reports and the SQL that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.functions.paths import DIRECTORY_YEAR_PATTERN, NAME_YEAR_PATTERN
from payscope.functions.tokens import PLAIN_NUMBER_PATTERN
from payscope.operators.aggregates import wage_profiles
from payscope.operators.records import kept_records, parsed_records
from payscope.sources.extract import RECORD_KEY, path_exists, read_table, read_wage_extract

KEPT_TABLE = "kept_records"

ALL_KEYS = ("occupation", "industry", "occ_code")
TITLES = ("occupation", "industry")
OCCUPATION = ("occupation",)


def records(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ALL_KEYS) -> DataFrame:
    """Every extract record once (earliest landing), wages parsed."""
    return parsed_records(read_wage_extract(spark, tables_dir), keys)


def kept(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ALL_KEYS) -> DataFrame:
    """Records whose mean and median wages are both plain finite numbers, with ``keys``.

    Read from the folder's table of kept records if it has one (see
    ``jobs.settle_records``), else worked out from the extract.
    """
    if path_exists(spark, f"{tables_dir.rstrip('/')}/{KEPT_TABLE}.parquet"):
        return read_table(spark, tables_dir, KEPT_TABLE).select(*RECORD_KEY, "landed_at", "year", *keys, "mean_wage", "median_wage")
    return kept_records(read_wage_extract(spark, tables_dir), keys)


def profiles(spark: SparkSession, tables_dir: str, by_year: bool = True) -> DataFrame:
    """Wage points per (year,) key_type and key."""
    return wage_profiles(kept(spark, tables_dir, TITLES), by_year)


def year_sql(path: str) -> str:
    name = f"regexp_extract({path}, '[^/]*$')"
    return (
        f"CAST(coalesce(nullif(regexp_extract({name}, '{NAME_YEAR_PATTERN}', 1), ''), "
        f"nullif(regexp_extract({path}, '{DIRECTORY_YEAR_PATTERN}', 1), '')) AS INTEGER)"
    )


def number_sql(token: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({token}), '{PLAIN_NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST(trim({token}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({token}) AS DOUBLE) END"
    )


# Records (earliest landing of each source_file, line_no) with parsed wages,
# then the kept ones; shared by the SQL statements of the wage reports.
RECORDS_SQL = f"""
first_landing AS (
  SELECT * FROM wage_extract
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) = 1
),
records AS (
  SELECT source_file, line_no, landed_at, naics, naics_title, occ_code, occ_title,
         a_mean, a_median, a_pct75, a_pct90, annual, hourly,
         {year_sql('source_file')} AS year,
         coalesce(occ_title, '') AS occupation,
         coalesce(naics_title, '') AS industry,
         {number_sql('a_mean')} AS mean_wage,
         {number_sql('a_median')} AS median_wage
  FROM first_landing
),
kept AS (
  SELECT * FROM records WHERE mean_wage IS NOT NULL AND median_wage IS NOT NULL
),
keyed AS (
  SELECT year, 'occupation' AS key_type, occupation AS key, mean_wage, median_wage FROM kept
  UNION ALL
  SELECT year, 'industry' AS key_type, industry AS key, mean_wage, median_wage FROM kept
),
profiles AS (
  SELECT year, key_type, key, avg(mean_wage) AS mean_wage, avg(median_wage) AS median_wage,
         count(*) AS records
  FROM keyed GROUP BY year, key_type, key
),
measures AS (
  SELECT year, key_type, 'mean' AS measure, key, mean_wage AS wage FROM profiles
  UNION ALL
  SELECT year, key_type, 'median' AS measure, key, median_wage AS wage FROM profiles
)"""


def with_records(select: str) -> str:
    """A full statement: the shared record CTEs followed by ``select``."""
    return f"WITH {RECORDS_SQL}\n{select}"
