import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.operators import bands

# Made-up wage points of the band fixture: key, mean, median.
POINTS = [("A", 2.0, 20.0), ("B", 20.0, 2.0), ("C", 30.0, 30.0), ("D", 40.0, 40.0),
          ("E", 42.0, 42.0), ("F", 60.0, 70.0), ("G", 70.0, 60.0), ("H", 200.0, 190.0)]


def _points(spark, rows=POINTS, year=2012):
    return spark.createDataFrame(
        [(year, "occupation", k, x, y) for k, x, y in rows],
        "year int, key_type string, key string, mean_wage double, median_wage double",
    )


def test_seeds_are_midpoints_of_each_axis(spark):
    seeds = {r["cluster"]: (r["centre_mean"], r["centre_median"]) for r in bands.seed_centres(_points(spark)).collect()}
    assert seeds == {0: (20.0, 20.0), 1: (40.0, 40.0), 2: (60.0, 60.0), 3: (200.0, 190.0)}


def test_one_pass_labels_and_lowest_id_wins_ties(spark):
    labels = {r["key"]: r["cluster"] for r in bands.one_pass_bands(_points(spark)).collect()}
    assert labels == {"A": 0, "B": 0, "C": 0, "D": 1, "E": 1, "F": 2, "G": 2, "H": 3}


def test_kmeans_converges_to_fixture_centres(spark):
    out = {r["key"]: (r["cluster"], r["centre_mean"], r["centre_median"])
           for r in bands.kmeans_refine(_points(spark)).collect()}
    assert {k: v[0] for k, v in out.items()} == {"A": 0, "B": 0, "C": 1, "D": 1, "E": 1, "F": 2, "G": 2, "H": 3}
    assert out["A"][1:] == pytest.approx((11.0, 11.0))
    assert out["C"][1:] == pytest.approx((112 / 3, 112 / 3))
    assert out["F"][1:] == pytest.approx((65.0, 65.0))
    assert out["H"][1:] == pytest.approx((200.0, 190.0))


def test_single_key_and_empty_input(spark):
    one = bands.one_pass_bands(_points(spark, [("Z", 5.0, 6.0)])).collect()
    assert [(r["key"], r["cluster"]) for r in one] == [("Z", 0)]
    empty = _points(spark, [])
    assert bands.one_pass_bands(empty).count() == 0


def _lloyd(points: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centres = seeds.copy()
    labels = None
    while True:
        d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        if labels is not None and (new == labels).all():
            return labels, centres
        labels = new
        for j in range(len(centres)):
            if (labels == j).any():
                centres[j] = points[labels == j].mean(axis=0)


def test_kmeans_matches_brute_force_on_real_points(spark, data_root):
    from payscope.plans.common import profiles

    pts = profiles(spark, f"{data_root}/sf0.01").where(F.col("year").isin(2009, 2014)).select(
        "year", "key_type", "key", "mean_wage", "median_wage"
    )
    got = {(r["year"], r["key_type"], r["key"]): r["cluster"] for r in bands.kmeans_refine(pts).collect()}
    seeds = bands.seed_centres(pts).collect()
    for (year, key_type) in {(k[0], k[1]) for k in got}:
        rows = sorted((r for r in pts.collect() if r["year"] == year and r["key_type"] == key_type), key=lambda r: r["key"])
        arr = np.array([[r["mean_wage"], r["median_wage"]] for r in rows])
        s = sorted((r for r in seeds if r["year"] == year and r["key_type"] == key_type), key=lambda r: r["cluster"])
        labels, _ = _lloyd(arr, np.array([[r["centre_mean"], r["centre_median"]] for r in s]))
        assert [got[(year, key_type, r["key"])] for r in rows] == labels.tolist()


def test_kmeans_cost_history_matches_fixture_and_never_rises(spark, data_root):
    hist = bands.kmeans_history(_points(spark)).orderBy("iteration").collect()
    assert [r["iteration"] for r in hist] == [0, 1, 2]
    assert [r["cost"] for r in hist] == pytest.approx([1056.0, 830.4444, 589.3333], abs=1e-3)
    assert [r["moved"] for r in hist] == [None, 1, 0]
    from payscope.plans.bands import kmeans_cost_history

    by = {}
    for r in kmeans_cost_history(spark, f"{data_root}/sf0.01").collect():
        by.setdefault((r["year"], r["key_type"]), []).append((r["iteration"], r["cost"], r["moved"]))
    for steps in by.values():
        steps.sort()
        costs = [c for _, c, _ in steps]
        assert all(b <= a + 1e-6 * max(1.0, a) for a, b in zip(costs, costs[1:]))
        assert steps[-1][2] == 0 or len(steps) == 1


def test_pooled_kmeans_matches_brute_force(spark, data_root):
    from payscope.plans.common import profiles

    pts = profiles(spark, f"{data_root}/sf0.001", by_year=False).select("key_type", "key", "mean_wage", "median_wage")
    got = {(r["key_type"], r["key"]): r["cluster"] for r in bands.kmeans_refine(pts).collect()}
    seeds = bands.seed_centres(pts).collect()
    rows_all = pts.collect()
    for key_type in ("occupation", "industry"):
        rows = sorted((r for r in rows_all if r["key_type"] == key_type), key=lambda r: r["key"])
        arr = np.array([[r["mean_wage"], r["median_wage"]] for r in rows])
        s = sorted((r for r in seeds if r["key_type"] == key_type), key=lambda r: r["cluster"])
        labels, _ = _lloyd(arr, np.array([[r["centre_mean"], r["centre_median"]] for r in s]))
        assert [got[(key_type, r["key"])] for r in rows] == labels.tolist()
