"""No-intercept least squares by full-batch gradient descent, one model per file.

For a file with n rows the update is

    w <- w - (step / sqrt(t)) * (sum over rows of (w.x - y) x) / n,   t = 1..T

from w = 0.  The sum equals (X'X) w - X'y, so one distributed aggregation
collects the file's moments X'X (d x d) and X'y (d), after which all T steps
run as one array expression per file -- the rows are read once however many
steps are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITERATIONS = 100
STEP = 1e-8


def moments(rows: DataFrame, group: str = "source_file") -> DataFrame:
    """Per group: n, d, X'X flattened row-major (xtx) and X'y (xty).

    Every Arrow batch sends one partial sum per group; Spark adds them up.
    Rows of a group must have equally many features.
    """
    types = dict(rows.dtypes)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[group].dictionary_encode() if batch.num_rows else None
            for code, key in enumerate(keys.dictionary if keys else []):
                part = batch.filter(pc.equal(keys.indices, code))
                x = np.array(part["features"].to_pylist(), np.float64).reshape(part.num_rows, -1)
                sums = np.concatenate([(x.T @ x).ravel(), x.T @ part["label"].to_numpy()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()], batch[group].type), pa.array([part.num_rows]), pa.array([x.shape[1]], pa.int32()), pa.array([sums], pa.list_(pa.float64()))],
                    [group, "n", "d", "sums"],
                )

    parts = rows.select(group, F.col("label").cast("double").alias("label"), "features").mapInArrow(
        partial, f"{group} {types[group]}, n long, d int, sums array<double>"
    )
    counts = parts.groupBy(group).agg(F.sum("n").alias("n"), F.max("d").alias("d"))
    cells = parts.select(group, F.posexplode("sums").alias("at", "part")).groupBy(group, "at").agg(F.sum("part").alias("s"))
    sums = cells.groupBy(group).agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "s"))), lambda e: e["s"]).alias("sums"))
    square = F.col("d") * F.col("d")
    return counts.join(sums, group, "left").select(
        group, "n", "d", F.slice("sums", F.lit(1), square).alias("xtx"), F.slice("sums", square + 1, F.col("d")).alias("xty")
    )


def descend(
    m: DataFrame, iterations: int = ITERATIONS, step: float = STEP, tolerance: float | None = None
) -> DataFrame:
    """Add ``weights`` after ``iterations`` decaying gradient steps from zero.

    With ``tolerance`` the steps stop early once an update moves the weights
    by less than ``tolerance * max(|w|, 1)`` (Euclidean norms), the
    convergence rule of MLlib's gradient descent; without it every step runs.
    Adds ``steps``, the number of updates applied.
    """
    update = (
        f"transform(sequence(0, d - 1), i -> s.w[i] - ({float(step)!r} / sqrt(t)) * "
        "(aggregate(sequence(0, d - 1), 0D, (acc, j) -> acc + xtx[i * d + j] * s.w[j]) - xty[i]) / n)"
    )
    if tolerance is None:
        moved = "false"
    else:
        moved = (
            "sqrt(aggregate(zip_with(nw, s.w, (a, b) -> (a - b) * (a - b)), 0D, (x, y) -> x + y)) < "
            f"{float(tolerance)!r} * greatest(sqrt(aggregate(nw, 0D, (x, y) -> x + y * y)), 1D)"
        )
    loop = (
        f"aggregate(sequence(1, {int(iterations)}), "
        "named_struct('w', array_repeat(0D, d), 'done', false, 'steps', 0), "
        "(s, t) -> IF(s.done, s, "
        f"element_at(transform(array({update}), "
        f"nw -> named_struct('w', nw, 'done', {moved}, 'steps', s.steps + 1)), 1)))"
    )
    return m.withColumn(
        "_gd",
        F.when(F.col("d") > 0, F.expr(loop)),
    ).withColumn(
        "weights", F.coalesce(F.col("_gd.w"), F.array().cast("array<double>"))
    ).withColumn("steps", F.coalesce(F.col("_gd.steps"), F.lit(0))).drop("_gd")


def fit(
    rows: DataFrame,
    iterations: int = ITERATIONS,
    step: float = STEP,
    group: str = "source_file",
    tolerance: float | None = None,
) -> DataFrame:
    """Per group: weights, the number of steps applied, n and d."""
    return descend(moments(rows, group), iterations, step, tolerance).select(
        group, "weights", "steps", "n", "d"
    )


def dot(a: F.Column, b: F.Column) -> F.Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(rows: DataFrame, models: DataFrame, group: str = "source_file") -> DataFrame:
    """Rows with ``prediction`` = w.x from their group's model."""
    return rows.join(models.select(group, "weights"), group).withColumn(
        "prediction", dot(F.col("weights"), F.col("features"))
    )


def mse(scored: DataFrame, group: str = "source_file") -> DataFrame:
    """Per group: mean squared error of the predictions and row count."""
    err = F.col("label") - F.col("prediction")
    return scored.groupBy(group).agg(F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("n"))
