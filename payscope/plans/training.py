"""Reports over the raw regression training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.tokens import PLAIN_NUMBER_PATTERN
from payscope.operators import sgd
from payscope.sources.extract import read_table
from payscope.sources.training import consistent_rows, labeled_text_rows, libsvm_rows


def _lines(spark: SparkSession, tables_dir: str, suffix: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_lines").where(F.col("source_file").endswith(suffix))


def labeled_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``label,f1 f2 ...`` lines of the ``.data`` files as label and features."""
    return labeled_text_rows(_lines(spark, tables_dir, ".data"))


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the ``.libsvm`` files as label and a dense feature array."""
    return libsvm_rows(_lines(spark, tables_dir, ".libsvm"))


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows of consistent width, checkpointed: the fit reads them several times."""
    return consistent_rows(labeled_text_rows(_lines(spark, tables_dir, ".data"))).checkpoint()


def sgd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``.data`` file: weights after 100 decaying gradient steps (no intercept)."""
    return sgd.fit(_training_rows(spark, tables_dir)).select(
        "source_file", "weights", F.lit(sgd.ITERATIONS).alias("iterations")
    )


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid training row scored by its file's gradient-descent model."""
    rows = _training_rows(spark, tables_dir)
    return sgd.predict(rows, sgd.fit(rows)).select("source_file", "line_no", "label", "prediction")


def prediction_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: training mean squared error of its gradient-descent model."""
    rows = _training_rows(spark, tables_dir)
    return sgd.mse(sgd.predict(rows, sgd.fit(rows)))


def dropped_lines(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Per ``.data`` file: lines read, lines used as training ``rows``, lines dropped as unparseable or inconsistent."""
    lines = _lines(spark, tables_dir, ".data")
    total = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    used = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("used"))
    return total.join(used, "source_file", "left").select(
        "source_file", "lines", F.coalesce("used", F.lit(0)).alias("used"),
        (F.col("lines") - F.coalesce("used", F.lit(0))).alias("dropped"),
    )


def number_sql(token: str) -> str:
    return (
        f"CASE WHEN regexp_matches({token}, '{PLAIN_NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({token} AS DOUBLE)) THEN TRY_CAST({token} AS DOUBLE) END"
    )


LABELED_TEXT_SCAN_SQL = f"""
WITH lines AS (
  SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM training_lines WHERE suffix(source_file, '.data')),
split AS (
  SELECT source_file, line_no,
         CASE WHEN strpos(t, ',') > 0 THEN t[1:strpos(t, ',') - 1] END AS head,
         CASE WHEN strpos(t, ',') > 0 THEN string_split(t[strpos(t, ',') + 1:], ' ') END AS toks
  FROM lines),
parsed AS (
  SELECT source_file, line_no, {number_sql('head')} AS label,
         list_transform(toks, lambda x: {number_sql('x')}) AS features
  FROM split)
SELECT source_file, line_no, label, features FROM parsed
WHERE label IS NOT NULL AND features IS NOT NULL
  AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL))"""


LIBSVM_SCAN_SQL = f"""
WITH lines AS (
  SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM training_lines WHERE suffix(source_file, '.libsvm')),
tok AS (
  SELECT source_file, line_no, string_split(t, ' ') AS toks FROM lines
  WHERE t <> '' AND NOT starts_with(t, '#')),
parsed AS (
  SELECT source_file, line_no, {number_sql('toks[1]')} AS label,
         list_transform(toks[2:], lambda x: {{
           'i': CASE WHEN regexp_matches(x, '^[0-9]+:[^:]*$') THEN TRY_CAST(split_part(x, ':', 1) AS BIGINT) END,
           'v': {number_sql("split_part(x, ':', 2)")}}}) AS pairs
  FROM tok),
valid AS (
  SELECT * FROM parsed
  WHERE label IS NOT NULL
    AND coalesce(list_bool_and(list_transform(pairs, lambda p: p.i IS NOT NULL AND p.i >= 1 AND p.v IS NOT NULL)), true)
    AND (len(pairs) <= 1 OR list_bool_and(list_transform(range(2, len(pairs) + 1), lambda k: pairs[k].i > pairs[k - 1].i)))),
sized AS (
  SELECT *, max(coalesce(pairs[-1].i, 0)) OVER (PARTITION BY source_file) AS d FROM valid)
SELECT source_file, line_no, label,
       CAST(list_transform(range(1, d + 1), lambda i: coalesce(list_filter(pairs, lambda p: p.i = i)[1].v, 0.0)) AS DOUBLE[]) AS features
FROM sized"""
