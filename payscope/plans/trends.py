"""Trend-line reports: training set, global and per-key fits, forecasts, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.text import normalized_title
from payscope.operators import trends
from payscope.operators.models import (
    TrendLineModel,
    history_frame,
    objective_history,
    spark_elastic_net,
    with_fields,
)
from payscope.plans.common import OCCUPATION, kept, with_records
from payscope.session import work_dir
from payscope.sources.extract import read_table

# Years of the forecast reports.
FIRST_DATA_YEAR = 2007
LAST_FITTED_YEAR = 2016
FORECAST_YEARS = (2017, 2018, 2019)
BACKTEST_YEAR = 2016
HOURS_PER_YEAR = 2080


def _points(spark: SparkSession, tables_dir: str, key: str = "occupation") -> DataFrame:
    return trends.trend_points(kept(spark, tables_dir, (key,)), key)


def _lines(points: DataFrame, group: list[str]) -> DataFrame:
    return trends.fit_lines(points, group)


# SQL for the closed-form fit over a points CTE with columns (g..., x, y).
def _fit_sql(points: str, group: str = "") -> str:
    by = f"GROUP BY {group}" if group else ""
    sel = f"{group}," if group else ""
    return f"""
  SELECT {sel} count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN stddev_samp(y) = 0 THEN 0.0
              ELSE sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) - 0.24 * stddev_samp(x), 0)
                   / (var_pop(x) + 0.06 * stddev_samp(x) * stddev_samp(x) / stddev_samp(y)) END AS slope
  FROM {points} {by}"""


TREND_POINTS_SQL = """
, pts AS (SELECT occupation, year, avg(mean_wage) AS y, CAST(year AS DOUBLE) AS x FROM kept GROUP BY occupation, year)
"""


def trend_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per occupation and year: label = average annual mean wage, feature = year."""
    return _points(spark, tables_dir).select("occupation", "year", "label", "feature")


TREND_TRAINING_SET_SQL = with_records(TREND_POINTS_SQL + "SELECT occupation, year, y AS label, x AS feature FROM pts")


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elastic-net line of average wage on year over all occupations' points."""
    return _lines(_points(spark, tables_dir), []).select("slope", "intercept")


ELASTIC_NET_FIT_SQL = with_records(
    TREND_POINTS_SQL + f", fit AS ({_fit_sql('pts')})\nSELECT slope, mean_y - slope * mean_x AS intercept FROM fit"
)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE and r2 of the global trend line, and the number of points."""
    lines = trends.training_metrics(_lines(_points(spark, tables_dir), []))
    return lines.select("rmse", "r2", F.col("points").alias("n"))


_RESIDUALS_SQL = TREND_POINTS_SQL + f""", fit AS ({_fit_sql('pts')})
, res AS (SELECT p.*, f.mean_y + f.slope * (p.x - f.mean_x) AS prediction, f.mean_y AS my
          FROM pts p, fit f)
"""

REGRESSION_METRICS_SQL = with_records(_RESIDUALS_SQL + """
SELECT sqrt(avg((y - prediction) * (y - prediction))) AS rmse,
       CASE WHEN sum((y - my) * (y - my)) = 0 THEN NULL
            ELSE 1 - sum((y - prediction) * (y - prediction)) / sum((y - my) * (y - my)) END AS r2,
       count(*) AS n
FROM res""")


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training point's prediction by the global line and its residual.

    The points (one per occupation and year) are checkpointed because the
    global line is fitted on them and then applied to them.
    """
    points = _points(spark, tables_dir).checkpoint()
    scored = trends.score(points, _lines(points, []), [])
    return scored.select(
        "occupation", "year", "label", "prediction",
        (F.col("label") - F.col("prediction")).alias("residual"),
    )


REGRESSION_RESIDUALS_SQL = with_records(
    _RESIDUALS_SQL + "SELECT occupation, year, y AS label, prediction, y - prediction AS residual FROM res"
)


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteration count and objective value per iteration of Spark ML's elastic-net fit."""
    model = spark_elastic_net(
        _points(spark, tables_dir), trends.MAX_ITER, trends.REG_PARAM, trends.ELASTIC_NET_PARAM
    )
    return history_frame(spark, model)


def _key_trend(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    lines = _lines(_points(spark, tables_dir, key), [key])
    return lines.select(key, "slope", "intercept", F.col("points").alias("years"))


def occupation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net line per occupation; the slope is its yearly salary change."""
    return _key_trend(spark, tables_dir, "occupation")


def industry_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net line per industry."""
    return _key_trend(spark, tables_dir, "industry")


def _key_trend_sql(key: str) -> str:
    return with_records(f"""
, pts AS (SELECT {key}, year, avg(mean_wage) AS y, CAST(year AS DOUBLE) AS x FROM kept GROUP BY {key}, year)
, fit AS ({_fit_sql('pts', key)})
SELECT {key}, slope, mean_y - slope * mean_x AS intercept, points AS years FROM fit""")


OCCUPATION_TREND_SQL = _key_trend_sql("occupation")
INDUSTRY_TREND_SQL = _key_trend_sql("industry")


def wage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each occupation's line value for 2007-2019: 'fitted' through 2016, 'forecast' after."""
    lines = _lines(_points(spark, tables_dir), ["occupation"])
    out = trends.forecast_years(lines, ["occupation"], FIRST_DATA_YEAR, FORECAST_YEARS[-1])
    return out.select(
        "occupation", "year", "wage",
        F.when(F.col("year") <= LAST_FITTED_YEAR, "fitted").otherwise("forecast").alias("kind"),
    )


WAGE_FORECAST_SQL = with_records(TREND_POINTS_SQL + f"""
, fit AS ({_fit_sql('pts', 'occupation')})
SELECT f.occupation, CAST(g.year AS INTEGER) AS year, f.mean_y + f.slope * (g.year - f.mean_x) AS wage,
       CASE WHEN g.year <= {LAST_FITTED_YEAR} THEN 'fitted' ELSE 'forecast' END AS kind
FROM fit f, range({FIRST_DATA_YEAR}, {FORECAST_YEARS[-1] + 1}) g(year)
WHERE f.slope IS NOT NULL""")


def forecast_backtest(spark: SparkSession, tables_dir: str, year: int = BACKTEST_YEAR) -> DataFrame:
    """Fit each occupation on years before ``year``, forecast ``year`` and compare with the actual."""
    points = _points(spark, tables_dir).checkpoint()
    lines = _lines(points.where(F.col("year") < year), ["occupation"]).where(F.col("slope").isNotNull())
    actual = points.where(F.col("year") == year).select("occupation", F.col("label").alias("actual"))
    out = lines.join(actual, "occupation").withColumn(
        "forecast", trends.line_value(F.lit(float(year)))
    )
    return out.select(
        "occupation", "forecast", "actual", (F.col("actual") - F.col("forecast")).alias("error")
    )


FORECAST_BACKTEST_SQL = with_records(TREND_POINTS_SQL + f"""
, fit AS ({_fit_sql('(SELECT * FROM pts WHERE year < ' + str(BACKTEST_YEAR) + ')', 'occupation')})
, fc AS (SELECT occupation, mean_y + slope * ({BACKTEST_YEAR} - mean_x) AS forecast FROM fit WHERE slope IS NOT NULL)
SELECT fc.occupation, fc.forecast, p.y AS actual, p.y - fc.forecast AS error
FROM fc JOIN pts p ON p.occupation = fc.occupation AND p.year = {BACKTEST_YEAR}""")


def wage_growth_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupations by fitted yearly salary change, fastest-growing first.

    The ranking runs over one row per occupation (a bounded, aggregated set).
    """
    lines = _lines(_points(spark, tables_dir), ["occupation"]).where(F.col("slope").isNotNull())
    order = Window.orderBy(F.col("slope").desc(), F.col("occupation").asc())
    return lines.select(
        "occupation",
        "slope",
        (F.col("slope") / F.col("mean_y") * 100).alias("pct_change"),
        F.row_number().over(order).cast("int").alias("growth_rank"),
    )


WAGE_GROWTH_RANKING_SQL = with_records(TREND_POINTS_SQL + f"""
, fit AS ({_fit_sql('pts', 'occupation')})
SELECT occupation, slope, slope / mean_y * 100 AS pct_change,
       CAST(row_number() OVER (ORDER BY slope DESC, occupation) AS INTEGER) AS growth_rank
FROM fit WHERE slope IS NOT NULL""")


def forecast_vs_outside_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend-line wages against national salary figures quoted by outside sites.

    Titles are matched in normalised form (trimmed, white space collapsed,
    lower case).  Hourly quotes are turned into annual pay at 2080 hours.
    """
    # Few titles are left to normalise once equal ones are summed.
    sums = kept(spark, tables_dir, OCCUPATION).groupBy("occupation", "year").agg(F.sum("mean_wage").alias("total"), F.count("*").alias("n"))
    average = (F.sum("total") / F.sum("n")).alias("label")
    points = sums.groupBy(normalized_title("occupation").alias("title"), "year").agg(average).withColumn("feature", F.col("year").cast("double"))
    lines = _lines(points, ["title"]).where(F.col("slope").isNotNull())
    quotes = read_table(spark, tables_dir, "outside_quotes").where(
        F.col("area_title").isNull() & F.col("quoted_wage").isNotNull()
    )
    annual = F.when(F.col("pay_basis") == "hourly", F.col("quoted_wage") * HOURS_PER_YEAR).otherwise(
        F.col("quoted_wage")
    )
    quoted = quotes.groupBy(normalized_title("occ_title").alias("title"), "year").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg(annual).alias("quoted")
    )
    out = quoted.join(lines, "title").withColumn(
        "model", trends.line_value(F.col("year").cast("double"))
    )
    return out.select(
        "title", F.col("year").cast("int"), "quotes", "quoted", "model",
        (F.col("quoted") - F.col("model")).alias("gap"),
    )


def _title_sql(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


FORECAST_VS_OUTSIDE_QUOTES_SQL = with_records(f"""
, pts AS (SELECT {_title_sql('occupation')} AS title, year, avg(mean_wage) AS y, CAST(year AS DOUBLE) AS x
          FROM kept GROUP BY 1, 2)
, fit AS ({_fit_sql('pts', 'title')})
, quoted AS (
  SELECT {_title_sql('occ_title')} AS title, year, count(*) AS quotes,
         avg(CASE WHEN pay_basis = 'hourly' THEN quoted_wage * {HOURS_PER_YEAR} ELSE quoted_wage END) AS quoted
  FROM outside_quotes WHERE area_title IS NULL AND quoted_wage IS NOT NULL GROUP BY 1, 2)
SELECT q.title, CAST(q.year AS INTEGER) AS year, q.quotes, q.quoted,
       f.mean_y + f.slope * (q.year - f.mean_x) AS model,
       q.quoted - (f.mean_y + f.slope * (q.year - f.mean_x)) AS gap
FROM quoted q JOIN fit f ON q.title = f.title WHERE f.slope IS NOT NULL""")


def model_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the global trend line to a fresh folder, load it back and score the training points."""
    points = _points(spark, tables_dir).checkpoint()
    model = TrendLineModel(_lines(points, []))
    target = path or work_dir(spark, "trend-model")
    model.save(target)
    loaded = TrendLineModel.load(spark, target)
    return loaded.transform(points).select("occupation", "year", "label", "prediction")


MODEL_ROUNDTRIP_SQL = with_records(
    _RESIDUALS_SQL + "SELECT occupation, year, y AS label, prediction FROM res"
)


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training report of the global trend: ML iterations and objective history, RMSE and r2."""
    # Read by the optimiser's iterations and by the closed form: checkpointed once.
    points = _points(spark, tables_dir).checkpoint()
    model = spark_elastic_net(points, trends.MAX_ITER, trends.REG_PARAM, trends.ELASTIC_NET_PARAM)
    iterations, history = objective_history(model)
    metrics = trends.training_metrics(_lines(points, [])).select("rmse", "r2")
    report = with_fields(metrics, num_iterations=iterations, objective_history=history)
    return report.select(
        F.col("num_iterations").cast("int"), "objective_history", "rmse", "r2"
    )


def regression_report_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the training report as JSON to a fresh folder and return it as read back."""
    target = path or work_dir(spark, "regression-report")
    regression_report(spark, tables_dir).coalesce(1).write.mode("errorifexists").json(target)
    return spark.read.schema(
        "num_iterations int, objective_history array<double>, rmse double, r2 double"
    ).json(target)
