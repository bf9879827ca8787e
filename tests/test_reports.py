"""Hand-worked reports and the files that jobs write; every row is made up for the tests.

Eight occupations A to H earn 10 to 80 in 2012, and 80 to 10 in 2013, all in one industry.
"""

import pytest
from pyspark.errors import AnalysisException

from payscope.operators.validation import code_flags
from payscope.plans import bands, jobs, trends, wages
from tests.extract_rows import FILE_2012, FILE_2013, T0, T1, extract_frame, extract_row

NAMES = "ABCDEFGH"
BANDS_2012 = {"A": 0, "B": 0, "C": 0, "D": 1, "E": 1, "F": 2, "G": 2, "H": 3}
BANDS_2013 = {name: BANDS_2012[NAMES[7 - i]] for i, name in enumerate(NAMES)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [extract_row(FILE_2012, i + 2, "Mining", name, str(10 * (i + 1)), str(10 * (i + 1)), T1) for i, name in enumerate(NAMES)]
    rows += [extract_row(FILE_2013, i + 2, "Mining", name, str(10 * (8 - i)), str(10 * (8 - i)), T0) for i, name in enumerate(NAMES)]
    extract_frame(spark, rows).write.parquet(f"{folder}/wage_extract.parquet")
    return folder


def _bands(labels, year):
    return {r["key"]: r["cluster"] for r in labels.collect() if r["year"] == year and r["key_type"] == "occupation"}


def test_bands_of_any_number(spark, tables):
    assert _bands(bands.salary_bands_any_k(spark, tables), 2012) == BANDS_2012
    assert _bands(bands.salary_bands_any_k(spark, tables, 1), 2012) == dict.fromkeys(NAMES, 0)
    # Seven seeds leave out the fourth wage, which lies between two seeds and goes to the lower.
    assert _bands(bands.salary_bands_any_k(spark, tables, 7), 2012) == dict(zip(NAMES, (0, 1, 2, 2, 3, 4, 5, 6), strict=True))
    with pytest.raises(ValueError):
        bands.salary_bands_any_k(spark, tables, 0)


def test_band_sizes_and_transitions(spark, tables):
    sizes = bands.band_sizes(spark, tables).where("year = 2012 and key_type = 'occupation'").orderBy("cluster").collect()
    assert [tuple(r)[2:] for r in sizes] == [(0, 20, 20, 3, 20, 20), (1, 40, 40, 2, 45, 45), (2, 60, 60, 2, 65, 65), (3, 80, 80, 1, 80, 80)]
    moves = {r["occupation"]: tuple(r)[1:] for r in bands.band_transitions(spark, tables).collect()}
    assert moves == {n: (2012, BANDS_2012[n], BANDS_2013[n], BANDS_2013[n] - BANDS_2012[n]) for n in NAMES}


def test_ranks_pairs_and_growth(spark, tables):
    ranks = wages.wage_rank_index(spark, tables).where("year = 2013 and key_type = 'occupation' and measure = 'median'").collect()
    assert {(r["key"], r["wage"], r["idx"], r["n"]) for r in ranks} == {(n, 80.0 - 10 * i, 7 - i, 8) for i, n in enumerate(NAMES)}
    pairs = wages.key_measure_pairs(spark, tables).where("line_no = 2 and year = 2012").collect()
    assert {(r["key_type"], r["key"], r["measure"], r["wage"]) for r in pairs} == {(t, k, m, 10.0) for t, k in (("occupation", "A"), ("industry", "Mining")) for m in ("mean", "median")}
    growth = trends.wage_growth_ranking(spark, tables).orderBy("growth_rank").collect()
    assert [r["occupation"] for r in growth] == list(NAMES)


def test_late_files(spark, tables):
    found = {r["source_file"]: r.asDict() for r in wages.file_arrivals(spark, tables).collect()}
    assert (found[FILE_2012]["first_landed"], found[FILE_2012]["lines"]) == (T1, 8)
    late = next(c for c in found[FILE_2012] if "late" in c)
    assert found[FILE_2012][late] and not found[FILE_2013][late]


def _lines(spark, path):
    return [line for row in spark.read.text(path, wholetext=True).select("value").collect() for line in row["value"].splitlines()]


def test_written_rankings_and_bands(spark, tables, tmp_path):
    ranked = jobs.wage_ranking_job(spark, tables, f"{tmp_path}/ranking")
    assert ranked.count() == 16
    assert _lines(spark, f"{tmp_path}/ranking/text/year=2013") == [f"{n}\t{10.0 * (i + 1)}" for i, n in enumerate(reversed(NAMES))]
    with pytest.raises(AnalysisException):
        jobs.wage_ranking_job(spark, tables, f"{tmp_path}/ranking")

    jobs.salary_band_job(spark, tables, f"{tmp_path}/bands")
    assert _lines(spark, f"{tmp_path}/bands/text/year=2012/key_type=occupation") == [f"{band}\t{n}" for n, band in BANDS_2012.items()]

    # Pooled over both years every occupation earns 45, so all fall into the first of four equal bands.
    jobs.all_years_band_job(spark, tables, f"{tmp_path}/pooled")
    assert _lines(spark, f"{tmp_path}/pooled/text/key_type=occupation") == [f"0\t{n}" for n in NAMES]
    assert {r["mean_wage"] for r in spark.read.parquet(f"{tmp_path}/pooled/profiles").collect()} == {45.0}


def test_written_trends_and_forecasts(spark, tables, tmp_path):
    line = jobs.trend_regression_job(spark, tables, f"{tmp_path}/trend").first()
    report = spark.read.json(f"{tmp_path}/trend/report").first()
    assert line["points"] == 16 and line["slope"] == pytest.approx(0) and line["intercept"] == pytest.approx(45)
    assert report["rmse"] == pytest.approx(line["rmse"]) and report["num_iterations"] >= 0

    forecast = jobs.occupation_forecast_job(spark, tables, f"{tmp_path}/forecast")
    lines = {r["occupation"]: r for r in spark.read.parquet(f"{tmp_path}/forecast/lines").collect()}
    assert set(lines) == set(NAMES) and forecast.count() == 24
    for row in forecast.collect():
        own = lines[row["occupation"]]
        assert row["wage"] == pytest.approx(own["mean_y"] + own["slope"] * (row["year"] - own["mean_x"]))


def test_ranking_of_csv_lines_is_written(spark, tmp_path):
    def line(industry, occupation, mean, median):
        return ",".join(["111000", industry, "11-1011", occupation, *[""] * 6, mean, *[""] * 8, median, *[""] * 4])

    lines = ["NAICS,NAICS_TITLE", line("Mining", '"Cooks, all"', "300", "1"), line("Retail", '"Cooks, all"', "100", "1"), line("Mining", "Actors", "50.5", "1"), line("Mining", "Clerks", "*", "1"), ""]
    schema = "source_file string, line_no long, line string, landed_at timestamp_ntz"
    spark.createDataFrame([(FILE_2013, i + 1, text, T0) for i, text in enumerate(lines)], schema).write.parquet(f"{tmp_path}/extract_lines.parquet")
    assert jobs.csv_wage_ranking_job(spark, str(tmp_path), f"{tmp_path}/out").count() == 2
    assert _lines(spark, f"{tmp_path}/out/text/year=2013") == ["Actors\t50.5", "Cooks, all\t200.0"]


def test_code_flags(spark):
    occupations = spark.createDataFrame(
        [("11-1011", "Chief  Cooks", 2007, None), ("22-2022", "Actors", 2013, None), ("33-3033", "Clerks", 2007, 2011)],
        "occ_code string, occ_title string, first_year int, last_year int",
    )
    industries = spark.createDataFrame([("111000",)], "naics string")
    row = lambda line, code, title, naics="111000": extract_row(FILE_2012, line, "Mining", title, "1", "1", occ_code=code, naics=naics)
    extract = extract_frame(spark, [
        row(1, "OCC_CODE", "OCC_TITLE", "NAICS"), row(2, "11-1011", " chief cooks "), row(3, "11-1011", "Cooks"), row(4, "22-2022", "Actors"),
        row(5, "33-3033", "Clerks"), row(6, None, "Clerks"), row(7, "11-1011", "Chief Cooks", "999999"), row(8, "11-1011", None, None),
    ])
    # unknown occupation, out of its years, title differs, unknown industry
    assert {r["line_no"]: tuple(r)[3:] for r in code_flags(extract, occupations, industries).collect()} == {
        3: (False, False, True, False), 4: (False, True, False, False), 5: (False, True, False, False),
        6: (True, False, False, False), 7: (False, False, False, True), 8: (False, False, True, True),
    }
