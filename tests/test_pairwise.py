import collections

import numpy as np
from pyspark.sql import functions as F

from payscope.operators.pairwise import fold, pairwise_fold
from tests.sequential import sequential_fold

SCHEMA = "year int, occupation string, source_file string, line_no long, mean_wage double"


def _fold(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = pairwise_fold(df, ["year", "occupation"], "mean_wage").collect()
    keys = [(r["year"], r["occupation"]) for r in out]
    assert len(keys) == len(set(keys)), "one result per group"
    return {(r["year"], r["occupation"]): r["wage"] for r in out}


def _expected(rows):
    by = collections.defaultdict(list)
    for y, o, f, n, w in rows:
        by[(y, o)].append((f, n, w))
    return {k: sequential_fold([np.float32(w) for _, _, w in sorted(v)]) for k, v in by.items()}


def test_order_dependent_halving(spark):
    # Made-up records.
    rows = [(2012, "Cooks", "a", 1, 10.0), (2012, "Cooks", "a", 2, 20.0), (2012, "Cooks", "b", 1, 60.0),
            (2012, "Clerks", "b", 9, 35000.0)]
    got = _fold(spark, rows)
    assert got[(2012, "Cooks")] == 37.5
    assert got[(2012, "Clerks")] == 35000.0
    reverse = [(2012, "Cooks", "a", 1, 60.0), (2012, "Cooks", "a", 2, 20.0), (2012, "Cooks", "b", 1, 10.0)]
    assert _fold(spark, reverse)[(2012, "Cooks")] == 25.0


def test_hot_group_split_across_tasks_is_exact(spark):
    # One group holds most rows; another repeats two values (its folds never settle).
    rows = [(2010, "hot", f"f{i // 1000:03d}", i % 1000, float(40000 + (i * 7919) % 5000)) for i in range(40000)]
    rows += [(2010, "flat", "g", i, 50000.0 + (i % 2)) for i in range(3000)]
    rows += [(2011, "tiny", "h", 1, 10.0)]
    assert _fold(spark, rows) == _expected(rows)


def test_matches_sequential_fold_on_tables(spark, data_root):
    from payscope.plans.common import kept

    recs = kept(spark, f"{data_root}/odd").select("year", "occupation", "source_file", "line_no", "mean_wage")
    rows = [tuple(r) for r in recs.collect()]
    got = {(r["year"], r["occupation"]): r["wage"]
           for r in pairwise_fold(recs, ["year", "occupation"], "mean_wage").collect()}
    assert got == _expected(rows)


def test_ranking_lines_use_shortest_float_text(spark, data_root):
    from payscope.plans.wages import pairwise_wage_ranking

    rows = pairwise_wage_ranking(spark, f"{data_root}/sf0.01").collect()
    for r in rows:
        text = str(np.float32(r["wage"]))
        if "e" not in text and "." not in text:
            text += ".0"
        assert r["line"] == f"{r['occupation']}\t{text}"
    by_year = collections.defaultdict(list)
    for r in rows:
        by_year[r["year"]].append((r["position"], r["wage"], r["occupation"]))
    for ranked in by_year.values():
        ranked.sort()
        assert [p for p, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [(w, o) for _, w, o in ranked] == sorted((w, o) for _, w, o in ranked)


def test_long_runs_of_one_wage_are_exact(spark):
    # Made-up wages whose folds never forget which side they came from.
    rows = [(2010, f"flat {w}", "g", i, w if i else first)
            for w, first in ((50001.0, 9.0), (49999.0, 90000.0), (0.1, 7.0), (65536.0, 1.0)) for i in range(9000)]
    rows += [(2011, "huge", "g", i, 1e39 if i == 5 else 40000.0) for i in range(3000)]
    rows += [(2011, "below zero", "g", i, (-1.0) ** i * (i % 97)) for i in range(5000)]
    assert _fold(spark, rows) == _expected(rows)


def test_side_by_side_fold_equals_float32_arithmetic():
    rng = np.random.default_rng(7)
    flat = np.full(5000, 50001.0)
    cases = [
        rng.uniform(0, 1e5, 5000), rng.normal(0, 1e-3, 3000), 10.0 ** rng.uniform(-40, 38, 3000), rng.choice([3.0e38, -3.0e38], 2000),
        flat, flat + np.arange(5000) % 2, np.zeros(3000), np.full(700, 1e-45), np.array([60.0]), np.array([16777217.0, 1.0]),
    ]
    for values in cases:
        for start in (0.0, 1e-45, 37.5, 50001.004, 1e6, -3e38, 3e38):
            got = fold(np.array([start, start + 1], np.float32), values.astype(np.float32))
            for r, first in zip(got, (start, start + 1), strict=True):
                assert r == sequential_fold([first, *values.astype(np.float32)])
