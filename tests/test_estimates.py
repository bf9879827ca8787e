"""Pooled percentiles, steadied cells, breaks and pay growth by hand-worked values; every row is made up."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from payscope.plans import estimates
from payscope.sources.extract import EXTRACT_FIELDS, table_bytes
from tests.extract_rows import extract_frame, extract_row

FILE = "/landing/nat4d_M{}_dl.csv".format


def _tables(spark, tmp_path, cells):
    """One record for each (year, fields); the other fields are those of the usual test row."""
    rows = []
    for line, (year, fields) in enumerate(cells):
        row = dict(zip([*EXTRACT_FIELDS, "area_code"], extract_row(FILE(year), line, "Mining", "Cooks", "1", "1")[:25], strict=True)) | fields
        rows.append((*row.values(), "U.S.", *extract_row(FILE(year), line, None, None, None, None)[-3:]))
    extract_frame(spark, rows).write.parquet(f"{tmp_path}/wage_extract.parquet")
    return str(tmp_path)


def _spread(workers, *wages):
    return {"tot_emp": workers, **dict(zip(("a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90"), wages, strict=True))}


def test_percentiles_of_pooled_workers(spark, tmp_path):
    tables = _tables(spark, tmp_path, [
        (2012, _spread("100", "10", "25", "50", "75", "90")),  # one cell keeps its own percentiles
        (2013, _spread("100", "10", "10", "10", "10", "10")), (2013, _spread(" 300 ", "20", "20", "20", "20", "40")),
        (2014, _spread("100", "10", "25", "50", "75", "#")), (2014, _spread("100", "30", "20", "50", "75", "90")),
        (2015, _spread("*", "1", "2", "3", "4", "5")), (2015, _spread("9", "1", "2", "3", "4", "5") | {"naics": "000000"}),
        (2016, _spread("50", "10", "10", "10", "10", "10")), (2016, _spread("50", "99", "99", "99", "99", "99")),
    ])
    found = {row["year"]: tuple(row)[2:] for row in estimates.national_percentiles(spark, tables).collect()}
    assert found == {
        2012: pytest.approx((100, 10, 25, 50, 75, 90)),
        # 100 of 400 earn 10; the next 225 earn 20, 45 between 20 and 40, 30 earn 40.
        2013: pytest.approx((400, 10, 10, 20, 20, 20 + 35 / 45 * 20)),
        2014: pytest.approx((100, 10, 25, 50, 75, 208_000)),
        2016: pytest.approx((100, 10, 10, 10, 99, 99)),  # half is met exactly at the lower wage
    }


def test_percentile_tasks_follow_the_size_of_the_table(spark, tmp_path, monkeypatch):
    tables = _tables(spark, tmp_path, [(2012, _spread("100", "10", "25", "50", "75", "90"))])
    monkeypatch.setattr(estimates, "BYTES_PER_TASK", table_bytes(spark, tables, "wage_extract") // 70)
    plan = estimates.national_percentiles(spark, tables)._jdf.queryExecution().executedPlan().toString()
    (tasks,) = re.findall(r"hashpartitioning\(source_file#\d+, line_no#\d+L, (\d+)\)", plan)
    assert int(tasks) >= 70


def test_percentiles_shuffle_records_and_not_each_of_their_wages_twice(spark, tmp_path):
    # One occupation over many parts: equal wages, and a step between two lots of workers.
    lots = [(2012, _spread("1", *["10"] * 5))] * 60 + [(2012, _spread("1", *["20"] * 5))] * 40
    found = estimates.national_percentiles(spark, _tables(spark, tmp_path, lots))
    assert [tuple(row)[2:] for row in found.collect()] == [pytest.approx((100, 10, 10, 10, 20, 20))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?", "", columns) for columns in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    assert dealt == {"source_file, line_no", "year, occ_code, part", "year, occ_code"}


def test_small_cells_are_drawn_to_their_occupation(spark, tmp_path):
    cell = lambda wage, error, **more: (2012, {"a_mean": wage, "mean_prse": error, **more})
    tables = _tables(spark, tmp_path, [
        cell("100", "10"), cell("400", "10"), cell("200", "50"), cell("7", "3", occ_code="22-2222"), cell("9", "0"), cell("9", None), cell("-9", "1"), cell("9", "1", naics="000000"),
    ])
    found = {row["wage"]: row for row in estimates.steadied_averages(spark, tables).collect()}
    assert sorted(found) == [7.0, 100.0, 200.0, 400.0]
    assert (found[7.0]["centre"], found[7.0]["steadied"]) == pytest.approx((7, 7))
    # Logarithms ln 200 - d, ln 200 + d and ln 200 have the middle one as their centre.
    d, v = math.log(2), 0.01
    spread = (2 * d**2 / v - 2) / (204 - (2 * 100**2 + 4**2) / 204)
    assert all(found[wage]["centre"] == pytest.approx(200) for wage in (100.0, 200.0, 400.0))
    assert found[400.0]["steadied"] == pytest.approx(200 * math.exp(d * spread / (spread + v)))


def _cheapest_split(years, values):
    """All splits into runs of three points or more, compared one by one."""
    n, best = len(years), None
    for breaks in range(n):
        for cuts in itertools.combinations(range(1, n), breaks):
            runs = list(itertools.pairwise([0, *cuts, n]))
            if all(end - start >= 3 for start, end in runs):
                lines = [np.polyfit(years[s:e] - 2000, values[s:e], 1) for s, e in runs]
                cost = 0.05 * breaks + sum(((np.polyval(line, years[s:e] - 2000) - values[s:e]) ** 2).sum() for line, (s, e) in zip(lines, runs))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, [(years[s], math.exp(np.polyval(new, years[s] - 2000) - np.polyval(old, years[s] - 2000))) for old, new, (s, _) in zip(lines, lines[1:], runs[1:])]
    return best[1] if best else []


def test_breaks_equal_a_search_over_all_splits():
    pick = random.Random(4)
    for _ in range(60):
        years = np.array(sorted(pick.sample(range(2000, 2014), pick.randrange(1, 12))), float)
        values = np.cumsum([pick.choice([0.02, 0.02, 0.02, 0.6, -0.4]) + pick.gauss(0, 0.01) for _ in years])
        found, expected = estimates.break_points(years, values), _cheapest_split(years, values)
        assert [year for year, _ in found] == [year for year, _ in expected]
        assert [jump for _, jump in found] == pytest.approx([jump for _, jump in expected])


def test_a_doubled_wage_is_one_break(spark, tmp_path):
    wages = {2007 + i: 1000 * 1.02**i * (2 if i >= 4 else 1) for i in range(8)}
    tables = _tables(spark, tmp_path, [(year, {"a_mean": str(wage)}) for year, wage in wages.items()] + [(2010, {"occ_title": None, "a_mean": "0"})])
    assert [tuple(row) for row in estimates.wage_breaks(spark, tables).collect()] == [("Cooks", 2011, pytest.approx(2.0))]


def test_growth_is_told_from_moving_workers(spark, tmp_path):
    cell = lambda year, area, workers, wage: (year, {"area_code": area, "tot_emp": workers, "a_mean": wage})
    tables = _tables(spark, tmp_path, [
        cell(2012, "1", "100", "10"), cell(2012, "2", "100", "20"),
        cell(2013, "1", "50", "11"), cell(2013, "2", "150", "22"), cell(2013, "3", "200", "50"), cell(2015, "1", "9", "9"), cell(2013, None, "9", "9"),
    ])
    (found,) = estimates.pay_growth(spark, tables).collect()
    average = (50 * 11 + 150 * 22 + 200 * 50) / 400 / 15
    assert tuple(found) == ("11-1011", 2013, 2, pytest.approx(average), pytest.approx(1.1), pytest.approx(average / 1.1))
