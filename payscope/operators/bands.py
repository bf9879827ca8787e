"""Salary bands: quartile-midpoint seeds, nearest-centre labels and k-means.

A key's wage point is (mean of mean wages, mean of median wages).  Band j's
seed takes, on each axis separately, the value at 0-based index
floor(n * (2j + 1) / 2k) of the group's n keys sorted on that axis, so a
seed need not be any key's point.  Each key joins the seed nearest in plain
(unscaled) Euclidean distance, the lowest band id winning ties.

Seeds are computed with window functions over each group's points and
attached to every point as one small array, so labelling needs no join and
the extract is scanned once.  The distance to every seed and the arg-min
are then plain array expressions on each point's row: no candidate rows
are emitted and no second aggregation is needed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.ranking import midpoint_index
from payscope.session import ship_by_value

# The grouped k-means function runs in Python tasks; ship it by value.
ship_by_value(sys.modules[__name__])

POINT_X = "mean_wage"
POINT_Y = "median_wage"


def point_groups(points: DataFrame) -> list[str]:
    """Group columns of a points frame: (year, key_type) or (key_type,) when pooled."""
    return [c for c in ("year", "key_type") if c in points.columns]


def with_seed_centres(points: DataFrame, k: int = 4) -> DataFrame:
    """Points with their group's k seeds attached as the array column ``centres``.

    Everything is computed with window functions over the points' own
    partition (year, key type): the 0-based rank of each point on each axis,
    the group size n, and, gathered over the group, the values at the pick
    indexes.  So the points are never joined back to a seed table computed
    from themselves -- the extract is scanned and aggregated once.  A group
    holds one row per distinct key of one year, a bounded set.
    """
    group = point_groups(points)
    whole = Window.partitionBy(*group)
    by_x = Window.partitionBy(*group).orderBy(F.col(POINT_X), F.col("key"))
    by_y = Window.partitionBy(*group).orderBy(F.col(POINT_Y), F.col("key"))
    ranked = (
        points.withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_ix", F.row_number().over(by_x) - 1)
        .withColumn("_iy", F.row_number().over(by_y) - 1)
    )

    def picks(idx: str, value: str) -> F.Column:
        bands_here = F.expr(f"filter(sequence(0, {k} - 1), j -> {midpoint_index('_n', 'j', k)} = {idx})")
        return F.when(F.size(bands_here) > 0, F.struct(bands_here.alias("js"), F.col(value).alias("v")))

    gathered = ranked.withColumn("_lx", F.collect_list(picks("_ix", POINT_X)).over(whole)).withColumn(
        "_ly", F.collect_list(picks("_iy", POINT_Y)).over(whole)
    )
    centres = F.expr(
        f"transform(sequence(0, {k} - 1), j -> named_struct("
        "'cluster', j, "
        "'centre_mean', try_element_at(filter(_lx, e -> array_contains(e.js, j)), 1).v, "
        "'centre_median', try_element_at(filter(_ly, e -> array_contains(e.js, j)), 1).v))"
    )
    return gathered.withColumn("centres", centres).drop("_n", "_ix", "_iy", "_lx", "_ly")


def seed_centres(points: DataFrame, k: int = 4) -> DataFrame:
    """k seeds per group from the midpoint picks of each axis, ranked separately.

    Columns: *group, cluster, centre_mean, centre_median.
    """
    group = point_groups(points)
    seeded = with_seed_centres(points, k)
    return seeded.groupBy(*group).agg(F.first("centres").alias("centres")).select(
        *group, F.inline("centres")
    )


def _distance(x: F.Column, y: F.Column, c: F.Column) -> F.Column:
    dx = x - c["centre_mean"]
    dy = y - c["centre_median"]
    return F.sqrt(dx * dx + dy * dy)


def centre_sets(centres: DataFrame) -> DataFrame:
    """Centres packed as one array per group, ordered by cluster id."""
    group = [c for c in ("year", "key_type") if c in centres.columns]
    return centres.groupBy(*group).agg(
        F.array_sort(
            F.collect_list(F.struct("cluster", "centre_mean", "centre_median"))
        ).alias("centres")
    )


def with_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Points joined to an external centre table, packed per group (column ``centres``).

    The packed side has one row per group; adaptive execution broadcasts it
    once its measured size is small, else it is a shuffle join.
    """
    return points.join(centre_sets(centres), point_groups(points))


def nearest_label(x: F.Column, y: F.Column, centres: F.Column) -> F.Column:
    """Struct (distance, cluster) of the nearest centre; equal distances go to the lowest id."""
    return F.array_min(
        F.transform(
            centres,
            lambda c: F.struct(
                _distance(x, y, c).alias("distance"), c["cluster"].alias("cluster")
            ),
        )
    )


def label_nearest(seeded: DataFrame) -> DataFrame:
    """Points carrying a ``centres`` array labelled with the nearest one (cluster, distance)."""
    best = nearest_label(F.col(POINT_X), F.col(POINT_Y), F.col("centres"))
    return seeded.withColumn("_best", best).withColumn(
        "cluster", F.col("_best.cluster")
    ).withColumn("distance", F.col("_best.distance")).drop("_best")


def assign_nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point labelled with the nearest centre of an external centre table."""
    return label_nearest(with_centres(points, centres)).drop("centres")


def candidate_distances(points: DataFrame, k: int = 4) -> DataFrame:
    """Distance from every point to each seed of its group, one row per pair.

    Columns: *group, key, cluster, distance.
    """
    group = point_groups(points)
    dists = F.transform(
        "centres",
        lambda c: F.struct(
            c["cluster"].alias("cluster"),
            _distance(F.col(POINT_X), F.col(POINT_Y), c).alias("distance"),
        ),
    )
    return with_seed_centres(points, k).select(*group, "key", F.inline(dists))


def one_pass_bands(points: DataFrame, k: int = 4) -> DataFrame:
    """Quartile-midpoint seeds and one nearest-centre pass; centres never move.

    Keeps the point columns and ``centres``; adds cluster and distance.
    """
    return label_nearest(with_seed_centres(points, k))


def band_summary(labelled: DataFrame) -> DataFrame:
    """Per band: seed coordinates, member count and mean member point (empty bands kept).

    ``labelled`` is the output of ``one_pass_bands``.  Both steps aggregate
    already-small data: one row per band, then one per group.
    """
    group = point_groups(labelled)
    per_band = labelled.groupBy(*group, "cluster").agg(
        F.count(F.lit(1)).alias("keys"),
        F.avg(POINT_X).alias("member_mean"),
        F.avg(POINT_Y).alias("member_median"),
        F.first("centres").alias("centres"),
    )
    per_group = per_band.groupBy(*group).agg(
        F.first("centres").alias("centres"),
        F.collect_list(F.struct("cluster", "keys", "member_mean", "member_median")).alias("members"),
    )
    rows = F.expr(
        "transform(centres, c -> named_struct("
        "'cluster', c.cluster, 'seed_mean', c.centre_mean, 'seed_median', c.centre_median, "
        "'m', try_element_at(filter(members, m -> m.cluster = c.cluster), 1)))"
    )
    return per_group.select(*group, F.inline(rows)).select(
        *group,
        "cluster",
        "seed_mean",
        "seed_median",
        F.coalesce(F.col("m.keys"), F.lit(0)).cast("long").alias("keys"),
        F.col("m.member_mean").alias("member_mean"),
        F.col("m.member_median").alias("member_median"),
    )


def _lloyd(pts: np.ndarray, centres: np.ndarray, k: int):
    """Lloyd's iterations from ``centres``; yields (labels, centres, cost, moved) per assignment.

    ``centres`` in each yielded tuple are the ones the labels were assigned
    to; the last tuple is the converged state.  Equal distances go to the
    lowest id (``argmin`` keeps the first minimum); an empty band keeps its
    centre.
    """
    labels = None
    while True:
        diff = pts[:, None, :] - centres[None, :, :]
        dist = np.sqrt(diff[:, :, 0] * diff[:, :, 0] + diff[:, :, 1] * diff[:, :, 1])
        new = dist.argmin(axis=1)
        cost = float((dist[np.arange(len(pts)), new] ** 2).sum())
        moved = None if labels is None else int((new != labels).sum())
        yield new, centres.copy(), cost, moved
        if labels is not None and moved == 0:
            return
        labels = new
        for j in range(k):
            members = pts[labels == j]
            if len(members):
                centres[j] = members.mean(axis=0)


def _seed_array(pdf: pd.DataFrame) -> np.ndarray:
    seeds = pdf["centres"].iloc[0]
    return np.array([[c["centre_mean"], c["centre_median"]] for c in seeds], dtype=np.float64)


def _lloyd_per_group(group: list[str], k: int):
    """Grouped-map function: final band and centre of each point of one group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pts = pdf[[POINT_X, POINT_Y]].to_numpy(dtype=np.float64)
        # The last step repeats the previous labels, so its centres are the
        # means of the final members (an empty band keeps its centre).
        *_, (labels, centres, _, _) = _lloyd(pts, _seed_array(pdf), k)
        out = pdf[[*group, "key"]].copy()
        out["cluster"] = labels.astype("int32")
        out["centre_mean"] = centres[labels, 0]
        out["centre_median"] = centres[labels, 1]
        return out

    return run


def _lloyd_history(group: list[str], k: int):
    """Grouped-map function: cost and moved keys after each assignment of one group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pts = pdf[[POINT_X, POINT_Y]].to_numpy(dtype=np.float64)
        rows = [
            (*[pdf[g].iloc[0] for g in group], i, cost, moved)
            for i, (_, _, cost, moved) in enumerate(_lloyd(pts, _seed_array(pdf), k))
        ]
        out = pd.DataFrame(rows, columns=[*group, "iteration", "cost", "moved"])
        return out.astype({"iteration": "int32", "moved": "Int64"})

    return run


def kmeans_refine(points: DataFrame, k: int = 4) -> DataFrame:
    """Lloyd's k-means per group, started from the quartile-midpoint seeds.

    Repeat: assign each point to the nearest centre (ties to the lowest id);
    move each centre to the mean of its members, an empty band keeping its
    centre; stop when no assignment changes.

    The seeds come from the window computation shared with the one-pass
    bands.  Iterating to convergence is not a single relational expression,
    so each group -- one (year, key type), i.e. one row per distinct key of
    that year, a bounded and already aggregated set -- is refined in one
    grouped-map task with vectorised NumPy; groups run in parallel and all
    iterations of all groups take a single Spark job.  Returns the points
    with cluster, centre_mean and centre_median.
    """
    group = point_groups(points)
    types = dict(points.dtypes)
    seeded = with_seed_centres(points.select(*group, "key", POINT_X, POINT_Y), k)
    schema = ", ".join(
        [f"{g} {types[g]}" for g in group]
        + ["key string", "cluster int", "centre_mean double", "centre_median double"]
    )
    return seeded.groupBy(*group).applyInPandas(_lloyd_per_group(group, k), schema)


def kmeans_history(points: DataFrame, k: int = 4) -> DataFrame:
    """Convergence of the per-group k-means: one row per assignment step.

    Columns: *group, iteration (0 = assignment to the seeds), cost (sum of
    squared distances of the points to their assigned centres), moved (keys
    whose band changed from the previous step; null at step 0).  The cost
    never rises from one step to the next.
    """
    group = point_groups(points)
    types = dict(points.dtypes)
    seeded = with_seed_centres(points.select(*group, "key", POINT_X, POINT_Y), k)
    schema = ", ".join(
        [f"{g} {types[g]}" for g in group] + ["iteration int", "cost double", "moved bigint"]
    )
    return seeded.groupBy(*group).applyInPandas(_lloyd_history(group, k), schema)
