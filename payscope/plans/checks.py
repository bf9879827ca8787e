"""Data-quality reports: dropped records, code-list conformance, parsed CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.validation import code_flags, drop_reasons
from payscope.plans.common import with_records
from payscope.sources.extract import read_table, read_wage_extract
from payscope.sources.lines import parse_extract_lines


def extract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the wage jobs drop, with the first reason (the quarantine side output)."""
    return drop_reasons(read_wage_extract(spark, tables_dir))


EXTRACT_VALIDATION_SQL = with_records("""
SELECT source_file, line_no,
       CASE WHEN naics = 'NAICS' THEN 'header'
            WHEN a_median IS NULL AND a_pct75 IS NULL AND a_pct90 IS NULL AND annual IS NULL AND hourly IS NULL THEN 'short'
            WHEN mean_wage IS NULL THEN 'mean'
            ELSE 'median' END AS reason,
       a_mean AS raw_mean, a_median AS raw_median
FROM records WHERE mean_wage IS NULL OR median_wage IS NULL""")


def code_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose occupation or industry code is unknown, out of its years, or titled differently."""
    return code_flags(
        read_wage_extract(spark, tables_dir),
        read_table(spark, tables_dir, "occupation_codes"),
        read_table(spark, tables_dir, "industry_codes"),
    )


def _norm_sql(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


CODE_VALIDATION_SQL = with_records(f"""
, flags AS (
  SELECT r.source_file, r.line_no, r.year,
         o.occ_code IS NULL AS unknown_occ,
         coalesce(o.occ_code IS NOT NULL AND (r.year < o.first_year OR (o.last_year IS NOT NULL AND r.year > o.last_year)), false) AS out_of_years,
         coalesce(o.occ_code IS NOT NULL AND {_norm_sql('r.occ_title')} <> {_norm_sql('o.occ_title')}, o.occ_code IS NOT NULL) AS title_differs,
         i.naics IS NULL AS unknown_industry
  FROM records r
  LEFT JOIN occupation_codes o ON r.occ_code = o.occ_code
  LEFT JOIN (SELECT DISTINCT naics FROM industry_codes) i ON r.naics = i.naics
  WHERE r.naics IS DISTINCT FROM 'NAICS')
SELECT * FROM flags WHERE unknown_occ OR out_of_years OR title_differs OR unknown_industry""")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract text lines parsed into 24 positional string fields."""
    return parse_extract_lines(read_table(spark, tables_dir, "extract_lines"))
