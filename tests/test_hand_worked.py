"""Reports otherwise checked by their statements only, on a few rows made up for the tests."""

import math

import pytest

from payscope.plans import bands, trends, wages
from tests.extract_rows import FILE_2012, T1, extract_frame, extract_row


def _tables(spark, tmp_path, rows):
    extract_frame(spark, rows).write.parquet(f"{tmp_path}/wage_extract.parquet")
    return str(tmp_path)


def _occupations(wages_of):
    return [extract_row(FILE_2012, line, "Mining", name, wage, wage) for line, (name, wage) in enumerate(wages_of)]


def test_distances_of_one_occupation(spark, tmp_path):
    # Four occupations are their own centres: 10, 20, 40 and 80 on both axes.
    tables = _tables(spark, tmp_path, _occupations([("A", "10"), ("B", "20"), ("C", "40"), ("D", "80")]))
    found = {row["cluster"]: row["distance"] for row in bands.centre_distances(spark, tables).where("key = 'B'").collect()}
    assert found == pytest.approx({0: 10 * math.sqrt(2), 1: 0.0, 2: 20 * math.sqrt(2), 3: 60 * math.sqrt(2)})


def test_listing_is_by_band_and_then_by_name(spark, tmp_path):
    tables = _tables(spark, tmp_path, _occupations([("Z", "10"), ("Y", "11"), ("B", "40"), ("C", "60"), ("A", "80"), ("a", "80")]))
    found = bands.cluster_listing(spark, tables).where("key_type = 'occupation'").orderBy("position").collect()
    labels = [row["cluster"] for row in found]
    assert labels == sorted(labels) and [row["position"] for row in found] == list(range(found[0]["position"], found[0]["position"] + 6))
    assert [row["key"] for row in found] == [key for _, key in sorted((row["cluster"], row["key"]) for row in found)]
    assert {row["key"]: row["cluster"] for row in found}["A"] == {row["key"]: row["cluster"] for row in found}["a"]


def test_backtest_of_one_line(spark, tmp_path):
    file = "/landing/nat4d_M{}_dl.csv".format
    rows = [extract_row(file(year), line, "Mining", name, wage, "1") for line, (name, year, wage) in enumerate([("Cooks", 2014, "1000"), ("Cooks", 2015, "3000"), ("Cooks", 2016, "5000"), ("Bakers", 2015, "1"), ("Bakers", 2016, "2")])]
    (found,) = trends.forecast_backtest(spark, _tables(spark, tmp_path, rows)).collect()
    # Covariance 500, less 0.24 times the years' deviation, over their variance and its penalty.
    slope = (500 - 0.24 * math.sqrt(0.5)) / (0.25 + 0.06 * 0.5 / (1000 * math.sqrt(2)))
    assert found["occupation"] == "Cooks" and found["actual"] == 5000
    assert (found["forecast"], found["error"]) == pytest.approx((2000 + 1.5 * slope, 3000 - 1.5 * slope))


def test_fields_by_position(spark, tmp_path):
    rows = [
        extract_row(FILE_2012, 1, "NAICS_TITLE", "OCC_TITLE", "A_MEAN", "A_MEDIAN"),
        extract_row(FILE_2012, 2, "Mining", "Cooks", None, None, short=True),
        extract_row(FILE_2012, 3, "Mining", " Cooks", "45,230", "*"), extract_row(FILE_2012, 3, "Mining", "Bakers", "1", "2", T1),
    ]
    found = sorted(tuple(row)[1:] for row in wages.positional_project(spark, _tables(spark, tmp_path, rows)).collect())
    assert found == [(1, "NAICS_TITLE", "OCC_TITLE", "A_MEAN", "A_MEDIAN"), (2, "Mining", "Cooks", None, None), (3, "Mining", " Cooks", "45,230", "*")]
