import collections

import numpy as np
import pytest

from payscope.operators import sgd
from payscope.plans import jobs
from payscope.sources.training import consistent_rows, labeled_text_rows, libsvm_rows

LINES = "source_file string, line_no long, line string"


def test_libsvm_lines(spark):
    # Made-up training lines, some deliberately invalid.
    lines = spark.createDataFrame(
        [("a.libsvm", 1, "40000.0 1:2007.0"), ("a.libsvm", 2, "41000.0 1:2008.0\r"), ("a.libsvm", 3, ""),
         ("a.libsvm", 4, "# comment"), ("a.libsvm", 5, "5 0:2014.0"), ("a.libsvm", 6, "* 1:2009.0"),
         ("a.libsvm", 7, "7 1:1 3:2"), ("a.libsvm", 8, "8 3:1 2:2"), ("b.libsvm", 1, "1.5")],
        LINES,
    )
    got = {(r["source_file"], r["line_no"]): (r["label"], r["features"]) for r in libsvm_rows(lines).collect()}
    assert got == {
        ("a.libsvm", 1): (40000.0, [2007.0, 0.0, 0.0]),
        ("a.libsvm", 2): (41000.0, [2008.0, 0.0, 0.0]),
        ("a.libsvm", 7): (7.0, [1.0, 0.0, 2.0]),
        ("b.libsvm", 1): (1.5, []),
    }


def test_labeled_text_and_modal_width(spark):
    # Made-up training lines, some deliberately invalid.
    lines = spark.createDataFrame(
        [("f.data", 1, "2,1 0"), ("f.data", 2, "3,0 1\r"), ("f.data", 3, "5,1 1"), ("f.data", 4, "7,2 1"),
         ("f.data", 5, ""), ("f.data", 6, "-3.0,"), ("f.data", 7, "1,2 x"), ("f.data", 8, "4,1")],
        LINES,
    )
    rows = labeled_text_rows(lines)
    assert {r["line_no"] for r in rows.collect()} == {1, 2, 3, 4, 8}
    kept = consistent_rows(rows)
    assert {r["line_no"] for r in kept.collect()} == {1, 2, 3, 4}
    one = sgd.fit(kept, iterations=1, step=0.1).first()
    assert one["weights"] == pytest.approx([0.525, 0.375])
    three = sgd.fit(kept, iterations=3, step=0.1).first()
    assert three["weights"] == pytest.approx([1.027044, 0.747753], abs=1e-6)
    mse = sgd.mse(sgd.predict(kept, sgd.fit(kept, iterations=3, step=0.1))).first()
    assert mse["mse"] == pytest.approx(8.511437, abs=1e-6)


def test_gradient_descent_matches_numpy(spark, data_root):
    from payscope.plans.training import _training_rows

    rows = _training_rows(spark, f"{data_root}/sf0.1")
    got = {r["source_file"]: r["weights"] for r in sgd.fit(rows).collect()}
    by = collections.defaultdict(list)
    for r in rows.collect():
        by[r["source_file"]].append((r["label"], r["features"]))
    assert set(got) == set(by) and got
    for f, data in by.items():
        x = np.array([v for _, v in data])
        y = np.array([l for l, _ in data])
        w = np.zeros(x.shape[1])
        for t in range(1, 101):
            w = w - (1e-8 / np.sqrt(t)) * ((x @ w - y) @ x) / len(y)
        assert got[f] == pytest.approx(w.tolist(), rel=1e-9)


def test_optional_early_stop(spark):
    rows = spark.createDataFrame(
        [("f", 1, 2.0, [1.0, 0.0]), ("f", 2, 3.0, [0.0, 1.0]), ("f", 3, 5.0, [1.0, 1.0]), ("f", 4, 7.0, [2.0, 1.0])],
        "source_file string, line_no long, label double, features array<double>",
    )
    full = sgd.fit(rows, iterations=200, step=0.1).first()
    early = sgd.fit(rows, iterations=200, step=0.1, tolerance=1e-3).first()
    assert full["steps"] == 200
    assert early["steps"] < 200
    w = np.zeros(2)
    x = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [2.0, 1.0]])
    y = np.array([2.0, 3.0, 5.0, 7.0])
    for t in range(1, early["steps"] + 1):
        w = w - (0.1 / np.sqrt(t)) * ((x @ w - y) @ x) / 4
    assert early["weights"] == pytest.approx(w.tolist())


def test_dropped_lines_are_reported(spark, tmp_path):
    # Made-up files: one with a blank, a comment and a short line, one without any usable line.
    lines = {"a.data": ["1,1 2", "2,2 3", "", "# note", "3,1", "3,3 4"], "b.data": ["x,1"], "c.libsvm": ["1 1:2"]}
    rows = [(name, at, line) for name, found in lines.items() for at, line in enumerate(found, 1)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(f"{tmp_path}/training_lines.parquet")
    (model,) = jobs.sgd_trend_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert (model["source_file"], model["rows"]) == ("a.data", 3)
    dropped = spark.read.parquet(f"{tmp_path}/out/dropped").collect()
    assert sorted((r["source_file"], r["lines"], r["used"], r["dropped"]) for r in dropped) == [("a.data", 6, 3, 3), ("b.data", 1, 0, 1)]
