"""Expected wages against least squares over all effects at once; every row is made up for the tests."""

import math
import random

import numpy as np
import pytest

from payscope.operators.effects import item_effects
from payscope.plans import estimates
from tests.extract_rows import FILE_2012, FILE_2013, T1, extract_frame, extract_row


def _row(line, naics, occ_code, mean, file=FILE_2012, median="1", group="detailed", area="0000001", **other):
    values = list(extract_row(file, line, "x", "y", mean, median, occ_code=occ_code, naics=naics, **other))
    values[4], values[24] = group, area
    return tuple(values)


def _expected(spark, tmp_path, rows):
    extract_frame(spark, rows).write.parquet(f"{tmp_path}/wage_extract.parquet")
    return {(r["year"], r["line_no"]): (r["wage"], r["expected"], r["ratio"]) for r in estimates.expected_wage(spark, str(tmp_path)).collect()}


def test_products_of_two_effects_are_found_again(spark, tmp_path):
    found = _expected(spark, tmp_path, [
        _row(1, "A", "cook", "100"), _row(2, "A", "baker", "200"), _row(3, "B", "cook", "300"),
        _row(4, "B", "baker", "*"),  # linked through the others: 200 * 300 / 100
        _row(5, "C", "pilot", "900"), _row(6, "C", "cook", None), _row(7, "D", "cook", "#"),  # not linked
        _row(8, "000000", "cook", "5"), _row(9, "A", "cook", "5", group="major"), _row(10, None, "cook", "5"),
        _row(11, "B", "baker", "7", median="*"), _row(12, "A", "cook", "0"),
        _row(1, "A", "cook", "999", landed_at=T1), _row(1, "B", "baker", "50", FILE_2013),
    ])
    assert set(found) == {(2012, line) for line in (1, 2, 3, 4, 5, 11, 12)} | {(2013, 1)}
    for line, wage, expected in ((1, 100, 100), (2, 200, 200), (3, 300, 300), (4, None, 600), (5, 900, 900), (11, None, 600), (12, None, 100)):
        assert found[2012, line][0] == wage and found[2012, line][1] == pytest.approx(expected)
        assert found[2012, line][2] == (None if wage is None else pytest.approx(1))
    assert found[2013, 1] == pytest.approx((50, 50, 1))


def test_equals_least_squares_over_all_effects(spark, tmp_path):
    dice = random.Random(3)
    # Two separate worlds of occupations and workplaces, unevenly filled.
    picks = [(world, f"{world}{dice.randrange(12) * dice.randrange(3)}", f"{world}{min(dice.randrange(9), dice.randrange(9))}", dice.uniform(1e4, 2e5)) for world in "ab" for _ in range(90)]
    found = _expected(spark, tmp_path, [_row(i, place, job, repr(wage)) for i, (_, place, job, wage) in enumerate(picks)])
    names = sorted({("p", place) for _, place, _, _ in picks} | {("j", job) for _, _, job, _ in picks})
    design = np.array([[name in (("p", place), ("j", job)) for name in names] for _, place, job, _ in picks], float)
    logs = np.log([wage for *_, wage in picks])
    want = np.exp(design @ np.linalg.lstsq(design, logs, rcond=None)[0])
    assert len(found) == len(picks)
    assert [found[2012, i][1] for i in range(len(picks))] == pytest.approx(list(want), rel=1e-9)


def test_no_cells(spark):
    cells = spark.createDataFrame([], "year int, job string, place string, n long, total double")
    assert item_effects(cells, "year", "job", ["place"]).collect() == []


def test_given_tables(spark, data_root):
    found = estimates.expected_wage(spark, f"{data_root}/odd")
    row = found.selectExpr("count(*) n", "count(distinct source_file, line_no) keys", "count(wage) known", "avg(ln(ratio)) bias").first()
    assert row["n"] == row["keys"] > row["known"] > 0 and math.isclose(row["bias"], 0, abs_tol=1e-9)
