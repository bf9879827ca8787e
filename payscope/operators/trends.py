"""Wage trend lines: elastic-net regression of average wage on year.

With one feature the elastic-net problem that Spark's ``LinearRegression``
solves (squared error plus regParam * (alpha * |w| + (1 - alpha) / 2 * w^2)
on the standardised feature, the penalty scaled by the label's sample
standard deviation) has a closed form:

    c      = covar_pop(x, y)
    slope  = sign(c) * max(|c| - l1 * sx, 0) / (var_pop(x) + l2 * sx^2 / sy)
    l1     = regParam * alpha,   l2 = regParam * (1 - alpha)

with sx, sy sample standard deviations, slope 0 when sy = 0, and the line
through (mean x, mean y).  So one grouped aggregation fits a line for every
occupation at once -- no per-occupation ``fit`` calls, no data on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
MAX_ITER = 10


def trend_points(records: DataFrame, key: str = "occupation") -> DataFrame:
    """One point per (key, year): y = mean of the kept records' annual mean wage.

    Columns: <key>, year, label (the average wage), feature (the year as a double).
    """
    return records.groupBy(key, "year").agg(F.avg("mean_wage").alias("label")).withColumn(
        "feature", F.col("year").cast("double")
    )


def _penalties(reg_param: float, alpha: float) -> tuple[float, float]:
    return round(reg_param * alpha, 12), round(reg_param * (1.0 - alpha), 12)


def line_slope(c: Column, vx: Column, sx: Column, sy: Column, reg_param: float = REG_PARAM, alpha: float = ELASTIC_NET_PARAM) -> Column:
    """Closed-form elastic-net slope from the moments named in the module's description."""
    l1, l2 = _penalties(reg_param, alpha)
    shrunk = F.signum(c) * F.greatest(F.abs(c) - l1 * sx, F.lit(0.0)) / (vx + l2 * sx * sx / sy)
    return F.when(sy == 0, F.lit(0.0)).otherwise(shrunk)


def fit_lines(
    points: DataFrame,
    group: Sequence[str],
    x: str = "feature",
    y: str = "label",
    reg_param: float = REG_PARAM,
    alpha: float = ELASTIC_NET_PARAM,
    min_points: int = 2,
) -> DataFrame:
    """Closed-form elastic-net line per group (one global line when ``group`` is empty).

    Columns: *group, points, mean_x, mean_y, slope, intercept, plus the
    moments sxx, sxy, syy (sums of centred squares and products) used for
    training metrics.  Groups with fewer than ``min_points`` points get
    null slope and intercept.
    """
    aggs = [
        F.count(F.lit(1)).alias("points"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.covar_pop(x, y).alias("_c"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    ]
    moments = points.groupBy(*group).agg(*aggs) if group else points.agg(*aggs)
    c, vx, sx, sy = F.col("_c"), F.col("_vx"), F.col("_sx"), F.col("_sy")
    slope = F.when(F.col("points") >= min_points, line_slope(c, vx, sx, sy, reg_param, alpha))
    n = F.col("points")
    return moments.select(
        *group,
        "points",
        "mean_x",
        "mean_y",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (vx * n).alias("sxx"),
        (c * n).alias("sxy"),
        (F.col("_vy") * n).alias("syy"),
    )


def line_value(x: Column) -> Column:
    """Value of a fitted line at x, written around the means for precision."""
    return F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))


def training_metrics(lines: DataFrame) -> DataFrame:
    """RMSE and r2 of fitted lines on their own points, from the fit's moments.

    The residual sum of squares of the line y = mean_y + b (x - mean_x) is
    syy - 2 b sxy + b^2 sxx, so no second pass over the points is needed.
    r2 is null when the labels do not vary.
    """
    b = F.col("slope")
    ssr = F.greatest(F.col("syy") - 2 * b * F.col("sxy") + b * b * F.col("sxx"), F.lit(0.0))
    return lines.withColumn("rmse", F.sqrt(ssr / F.col("points"))).withColumn(
        "r2", F.when(F.col("syy") > 0, 1 - ssr / F.col("syy"))
    )


def score(points: DataFrame, lines: DataFrame, group: Sequence[str], x: str = "feature") -> DataFrame:
    """Points with ``prediction`` from their group's line (one global line when ``group`` is empty).

    A global fit is one row; it enters as a scalar subquery that Spark
    evaluates once and hands to every task.  Per-group lines are joined on
    the group columns.
    """
    if not group:
        line = lines.select(F.struct("mean_x", "mean_y", "slope").alias("line")).scalar()
        return points.withColumn(
            "prediction", line["mean_y"] + line["slope"] * (F.col(x) - line["mean_x"])
        )
    fitted = lines.select(*group, "mean_x", "mean_y", "slope")
    return points.join(fitted, list(group)).withColumn("prediction", line_value(F.col(x)))


def forecast_years(lines: DataFrame, group: Sequence[str], first: int, last: int) -> DataFrame:
    """Each group's line value for every year first..last (groups with a line only)."""
    return lines.where(F.col("slope").isNotNull()).select(
        *group,
        "slope",
        "mean_x",
        "mean_y",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"),
    ).withColumn("wage", line_value(F.col("year").cast("double")))
