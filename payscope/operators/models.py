"""Saving and loading fitted trend lines."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.trends import score

_LINE_COLUMNS = ["points", "mean_x", "mean_y", "slope", "intercept"]


class TrendLineModel:
    """Fitted trend lines (one global line, or one per group) that can be saved and reloaded.

    The lines are stored as a Parquet table next to a one-line JSON metadata
    file, both written through Spark so the model can live on any shared
    file system.  Loading gives back exactly the stored doubles.
    """

    def __init__(self, lines: DataFrame, group: Sequence[str] = ()):
        self.group = list(group)
        self.lines = lines.select(*self.group, *_LINE_COLUMNS)

    def transform(self, points: DataFrame, x: str = "feature") -> DataFrame:
        """Points with a ``prediction`` column from their line."""
        return score(points, self.lines, self.group, x)

    def save(self, path: str) -> None:
        """Write the model to ``path``; fails if anything is already there."""
        spark = self.lines.sparkSession
        meta = json.dumps({"kind": "trend_lines", "group": self.group, "columns": _LINE_COLUMNS})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/metadata")
        self.lines.write.mode("errorifexists").parquet(f"{path}/lines")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrendLineModel":
        """Read a model written by ``save``."""
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        if meta.get("kind") != "trend_lines":
            raise ValueError(f"{path} does not hold trend lines")
        return cls(spark.read.parquet(f"{path}/lines"), meta["group"])


def spark_elastic_net(points: DataFrame, max_iter: int, reg_param: float, alpha: float):
    """Fit Spark ML's LinearRegression (L-BFGS / OWL-QN) on (feature, label) points.

    Used where the optimiser's own report -- iteration count and objective
    history -- is wanted; the coefficients agree with the closed form to the
    optimiser's tolerance.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=["feature"], outputCol="features").transform(
        points.select("feature", "label")
    ).persist()
    try:
        lr = LinearRegression(
            maxIter=max_iter,
            regParam=reg_param,
            elasticNetParam=alpha,
            solver="l-bfgs",
            featuresCol="features",
            labelCol="label",
        )
        return lr.fit(data)
    finally:
        data.unpersist()


def objective_history(model) -> tuple[int, list[float]]:
    """Iteration count and per-iteration objective of a fitted ML regression."""
    summary = model.summary
    return int(summary.totalIterations), [float(v) for v in summary.objectiveHistory]


def history_frame(spark: SparkSession, model) -> DataFrame:
    """One row per optimiser iteration: iteration (0 = starting point), objective."""
    iterations, history = objective_history(model)
    rows = [(i, v, iterations) for i, v in enumerate(history)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


def with_fields(df: DataFrame, **values) -> DataFrame:
    """Add literal columns (used for small driver-side results such as an iteration count)."""
    for name, value in values.items():
        if isinstance(value, list):
            df = df.withColumn(name, F.array(*[F.lit(float(v)) for v in value]).cast("array<double>"))
        else:
            df = df.withColumn(name, F.lit(value))
    return df
