"""The batch jobs: read, compute, write outputs, and return what was written.

Each job takes ``(spark, tables_dir)`` and an optional output folder; by
default it writes under a fresh folder in the cluster's shared checkpoint
folder.  Outputs are never overwritten: a job fails if its target exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.functions.text import double_text
from payscope.functions.tokens import plain_number
from payscope.operators import bands, ranking, sgd, trends
from payscope.operators.aggregates import wage_profiles
from payscope.operators.models import TrendLineModel, objective_history, spark_elastic_net, with_fields
from payscope.plans.bands import _bands_sql
from payscope.plans.common import ALL_KEYS, KEPT_TABLE, OCCUPATION, TITLES, kept, with_records
from payscope.plans.trends import FORECAST_YEARS
from payscope.session import work_dir
from payscope.sinks.text import read_ordered_text, write_ordered_text
from payscope.sources.extract import read_table
from payscope.sources.lines import parse_extract_lines


def _target(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def _materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table (failing if it exists) and return the table as read back.

    A job's later steps -- text outputs, reports, the returned result -- read
    the written table, so the heavy computation runs once and the lineage is
    cut at shared storage (a lost executor does not send work back to the
    raw extract).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    table = df.sparkSession.read.parquet(path)
    return table.select(*df.columns)


def settle_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the kept records once, so that reports needn't remove re-deliveries and parse wages again.

    The table lands in ``out``, by default beside the extract.  Reports on a
    folder that holds it read it instead of the extract; write a new one when
    more files have landed.  Each year's records lie together by occupation.
    """
    target = f"{(out or tables_dir).rstrip('/')}/{KEPT_TABLE}.parquet"
    records = kept(spark, tables_dir, ALL_KEYS)
    return _materialize(records.repartitionByRange("year", "occupation"), target, ("year",))


def occupation_ranking(records: DataFrame) -> DataFrame:
    """Occupations per year by mean annual wage ascending, ties by title; with the output line.

    Columns: year, occupation, mean_wage, position, line.
    """
    averaged = records.groupBy("year", "occupation").agg(F.avg("mean_wage").alias("wage"))
    ranked = ranking.rank_positions(averaged, ("year",), by="occupation")
    return ranked.select(
        "year",
        "occupation",
        F.col("wage").alias("mean_wage"),
        F.col("position").cast("int"),
        F.concat_ws("\t", "occupation", double_text("wage")).alias("line"),
    )


def _write_ranking(ranked: DataFrame, path: str) -> None:
    write_ordered_text(ranked, path, ["year"], ["position"], "line")


def wage_ranking_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rank occupations by mean wage in every release year and write one text output per year.

    All years are read in one scan; each record's year comes from its path
    (a path without a year fails the job); rows whose mean or median wage is
    not a number are dropped; a repeated record counts once.
    """
    target = _target(spark, out, "wage-ranking")
    ranked = _materialize(occupation_ranking(kept(spark, tables_dir, OCCUPATION)), f"{target}/table")
    _write_ranking(ranked, f"{target}/text")
    return ranked


WAGE_RANKING_JOB_SQL = with_records("""
, avgd AS (SELECT year, occupation, avg(mean_wage) AS mean_wage FROM kept GROUP BY year, occupation)
SELECT year, occupation, mean_wage,
       CAST(row_number() OVER (PARTITION BY year ORDER BY mean_wage, occupation) AS INTEGER) AS position,
       occupation || chr(9) || CAST(mean_wage AS VARCHAR) AS line
FROM avgd""")


def ranking_tsv_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each year's occupation ranking as 'occupation<TAB>wage' lines and read them back.

    Returns year, line_number, text as found in the written files.
    """
    target = _target(spark, out, "ranking-tsv")
    _write_ranking(occupation_ranking(kept(spark, tables_dir, OCCUPATION)), target)
    return read_ordered_text(spark, target).select(
        F.col("year").cast("int"), "line_number", "text"
    )


RANKING_TSV_SINK_SQL = with_records("""
, avgd AS (SELECT year, occupation, avg(mean_wage) AS mean_wage FROM kept GROUP BY year, occupation)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY mean_wage, occupation) AS INTEGER) AS line_number,
       occupation || chr(9) || CAST(mean_wage AS VARCHAR) AS text
FROM avgd""")


def csv_records(lines: DataFrame) -> DataFrame:
    """Kept records of raw CSV extract lines: year, occupation, industry, mean_wage, median_wage."""
    parsed = parse_extract_lines(lines)
    rec = parsed.select(
        "source_file",
        "line_no",
        release_year("source_file").alias("year"),
        F.coalesce("occ_title", F.lit("")).alias("occupation"),
        F.coalesce("naics_title", F.lit("")).alias("industry"),
        plain_number("a_mean").alias("mean_wage"),
        plain_number("a_median").alias("median_wage"),
    )
    return rec.where(F.col("mean_wage").isNotNull() & F.col("median_wage").isNotNull())


def csv_wage_ranking_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The ranking job over raw CSV text lines: parse, clean, average, rank, write per year."""
    target = _target(spark, out, "csv-wage-ranking")
    lines = read_table(spark, tables_dir, "extract_lines")
    ranked = _materialize(occupation_ranking(csv_records(lines)), f"{target}/table")
    _write_ranking(ranked, f"{target}/text")
    return ranked


def _band_lines(points: DataFrame) -> DataFrame:
    labels = bands.one_pass_bands(points)
    return labels.withColumn(
        "line", F.concat_ws("\t", F.col("cluster").cast("string"), F.col("key"))
    ).withColumn("cluster", F.col("cluster").cast("int"))


def salary_band_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Four salary bands per year for occupations and industries; one listing per year and key type."""
    points = wage_profiles(kept(spark, tables_dir, TITLES)).select(
        "year", "key_type", "key", "mean_wage", "median_wage"
    )
    target = _target(spark, out, "salary-bands")
    labelled = _materialize(
        _band_lines(points).select("year", "key_type", "key", "cluster", "line"), f"{target}/table"
    )
    write_ordered_text(labelled, f"{target}/text", ["year", "key_type"], ["cluster", "key"], "line")
    return labelled


SALARY_BAND_JOB_SQL = with_records(
    _bands_sql() + "SELECT year, key_type, key, cluster, CAST(cluster AS VARCHAR) || chr(9) || key AS line FROM labels"
)


def cluster_tsv_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write 'cluster<TAB>key' listings per year and key type and read them back."""
    target = _target(spark, out, "cluster-tsv")
    points = wage_profiles(kept(spark, tables_dir, TITLES)).select(
        "year", "key_type", "key", "mean_wage", "median_wage"
    )
    write_ordered_text(_band_lines(points), target, ["year", "key_type"], ["cluster", "key"], "line")
    return read_ordered_text(spark, target).select(
        F.col("year").cast("int"), "key_type", "line_number", "text"
    )


CLUSTER_TSV_SINK_SQL = with_records(_bands_sql() + """
SELECT year, key_type,
       CAST(row_number() OVER (PARTITION BY year, key_type ORDER BY cluster, key) AS INTEGER) AS line_number,
       CAST(cluster AS VARCHAR) || chr(9) || key AS text
FROM labels""")


def all_years_band_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bands over all years pooled; the pooled profiles are kept for reuse; one listing per key type."""
    target = _target(spark, out, "all-years-bands")
    pooled = _materialize(
        wage_profiles(kept(spark, tables_dir, TITLES), by_year=False).select(
            "key_type", "key", "mean_wage", "median_wage"
        ),
        f"{target}/profiles",
    )
    labelled = _materialize(
        _band_lines(pooled).select("key_type", "key", "mean_wage", "median_wage", "cluster", "line"),
        f"{target}/bands",
    )
    write_ordered_text(labelled, f"{target}/text", ["key_type"], ["cluster", "key"], "line")
    return labelled.drop("line")


ALL_YEARS_BAND_JOB_SQL = with_records(
    _bands_sql(pooled=True) + "SELECT key_type, key, mean_wage, median_wage, cluster FROM labels"
)


def trend_regression_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit one elastic-net trend line over all occupations' yearly averages; write report and model.

    The line itself is the closed-form optimum (one aggregation); Spark ML's
    optimiser is run on the same points for its iteration report.
    """
    target = _target(spark, out, "trend-regression")
    points = _materialize(trends.trend_points(kept(spark, tables_dir, OCCUPATION)), f"{target}/points")
    lines = _materialize(trends.training_metrics(trends.fit_lines(points, [])), f"{target}/line")
    model = spark_elastic_net(points, trends.MAX_ITER, trends.REG_PARAM, trends.ELASTIC_NET_PARAM)
    iterations, history = objective_history(model)
    report = with_fields(lines.select("rmse", "r2"), num_iterations=iterations, objective_history=history)
    report.select(F.col("num_iterations").cast("int"), "objective_history", "rmse", "r2").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{target}/report")
    TrendLineModel(lines).save(f"{target}/model")
    return lines.select("slope", "intercept", "rmse", "r2", "points")


TREND_REGRESSION_JOB_SQL = with_records("""
, pts AS (SELECT occupation, year, avg(mean_wage) AS y, CAST(year AS DOUBLE) AS x FROM kept GROUP BY occupation, year)
, fit AS (
  SELECT count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y,
         CASE WHEN stddev_samp(y) = 0 THEN 0.0
              ELSE sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) - 0.24 * stddev_samp(x), 0)
                   / (var_pop(x) + 0.06 * stddev_samp(x) * stddev_samp(x) / stddev_samp(y)) END AS slope
  FROM pts)
, res AS (SELECT p.y, f.mean_y + f.slope * (p.x - f.mean_x) AS pred, f.mean_y FROM pts p, fit f)
SELECT f.slope, f.mean_y - f.slope * f.mean_x AS intercept,
       (SELECT sqrt(avg((y - pred) * (y - pred))) FROM res) AS rmse,
       (SELECT CASE WHEN sum((y - mean_y) * (y - mean_y)) = 0 THEN NULL
                    ELSE 1 - sum((y - pred) * (y - pred)) / sum((y - mean_y) * (y - mean_y)) END FROM res) AS r2,
       f.points
FROM fit f""")


def _forecast_job(spark: SparkSession, tables_dir: str, key: str, target: str) -> DataFrame:
    points = trends.trend_points(kept(spark, tables_dir, (key,)), key)
    lines = _materialize(
        trends.fit_lines(points, [key]).where(F.col("slope").isNotNull()).select(
            key, "points", "mean_x", "mean_y", "slope", "intercept"
        ),
        f"{target}/lines",
    )
    forecast = trends.forecast_years(lines, [key], FORECAST_YEARS[0], FORECAST_YEARS[-1]).select(
        key, "year", "slope", "wage"
    )
    forecast.write.mode("errorifexists").parquet(f"{target}/forecast")
    return spark.read.parquet(f"{target}/forecast")


def occupation_forecast_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-occupation trend lines and their forecasts for the three years after the data; both written."""
    return _forecast_job(spark, tables_dir, "occupation", _target(spark, out, "occupation-forecast"))


def industry_forecast_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-industry trend lines and their forecasts for the three years after the data; both written."""
    return _forecast_job(spark, tables_dir, "industry", _target(spark, out, "industry-forecast"))


OCCUPATION_FORECAST_JOB_SQL = with_records(f"""
, pts AS (SELECT occupation, year, avg(mean_wage) AS y, CAST(year AS DOUBLE) AS x FROM kept GROUP BY occupation, year)
, fit AS (
  SELECT occupation, avg(x) AS mean_x, avg(y) AS mean_y,
         CASE WHEN stddev_samp(y) = 0 THEN 0.0
              ELSE sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) - 0.24 * stddev_samp(x), 0)
                   / (var_pop(x) + 0.06 * stddev_samp(x) * stddev_samp(x) / stddev_samp(y)) END AS slope
  FROM pts GROUP BY occupation HAVING count(*) >= 2)
SELECT f.occupation, CAST(g.year AS INTEGER) AS year, f.slope, f.mean_y + f.slope * (g.year - f.mean_x) AS wage
FROM fit f, range({FORECAST_YEARS[0]}, {FORECAST_YEARS[-1] + 1}) g(year)""")

INDUSTRY_FORECAST_JOB_SQL = OCCUPATION_FORECAST_JOB_SQL.replace("f.occupation", "f.industry").replace(
    "SELECT occupation", "SELECT industry"
).replace("GROUP BY occupation", "GROUP BY industry")


def libsvm_lines(records: DataFrame) -> DataFrame:
    """Yearly average wage per occupation as LIBSVM lines '<avg> 1:<year>'."""
    points = trends.trend_points(records)
    return points.select(
        "occupation",
        "year",
        "label",
        F.concat(double_text("label"), F.lit(" 1:"), double_text("feature")).alias("line"),
    )


def libsvm_export_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the per-occupation yearly training set as LIBSVM text (year is the only feature)."""
    target = _target(spark, out, "libsvm-export")
    lines = _materialize(libsvm_lines(kept(spark, tables_dir, OCCUPATION)), f"{target}/table")
    lines.select("line").write.mode("errorifexists").text(f"{target}/libsvm")
    return lines


LIBSVM_EXPORT_JOB_SQL = with_records("""
SELECT occupation, year, avg(mean_wage) AS label,
       CAST(avg(mean_wage) AS VARCHAR) || ' 1:' || CAST(CAST(year AS DOUBLE) AS VARCHAR) AS line
FROM kept GROUP BY occupation, year""")


def libsvm_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Same training set as ``libsvm_export_job``, with the label named avg_sal."""
    return libsvm_export_job(spark, tables_dir, out).withColumnRenamed("label", "avg_sal")


LIBSVM_SINK_SQL = LIBSVM_EXPORT_JOB_SQL.replace("AS label", "AS avg_sal")


def sgd_trend_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gradient-descent model per labelled-text file with its training MSE; reports dropped lines."""
    from payscope.plans.training import _training_rows, dropped_lines

    target = _target(spark, out, "sgd-trend")
    rows = _materialize(_training_rows(spark, tables_dir), f"{target}/rows")
    models = _materialize(sgd.fit(rows), f"{target}/weights")
    errors = sgd.mse(sgd.predict(rows, models))
    report = _materialize(
        models.join(errors.select("source_file", "mse"), "source_file").select(
            "source_file", "weights", "mse", F.col("n").alias("rows")
        ),
        f"{target}/report",
    )
    dropped_lines(spark, tables_dir, rows).write.mode("errorifexists").parquet(f"{target}/dropped")
    return report
