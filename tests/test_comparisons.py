"""Hand-worked comparisons; every row is made up for the tests."""

from datetime import timedelta

from payscope.plans import comparisons
from tests.extract_rows import FILE_2012, FILE_2013, T0, T1, extract_frame, extract_row


def _tables(spark, tmp_path, rows):
    extract_frame(spark, rows).write.parquet(f"{tmp_path}/wage_extract.parquet")
    return str(tmp_path)


def test_redelivery_counts_and_changed_lines(spark, tmp_path):
    row = lambda line, wage, landed, industry="Mining": extract_row(FILE_2012, line, industry, "Cooks", wage, "9000", landed)
    last = T1 + timedelta(days=1)
    tables = _tables(spark, tmp_path, [
        row(1, "10", T0), row(1, "10", T0), row(2, "20", T0), row(3, None, T0),
        row(1, "10", T1), row(2, "21", T1), row(4, "40", T1),
        row(1, "10", last, "mining"), row(3, "", last), row(4, "40", last),
    ])
    got = comparisons.redelivery_audit(spark, tables, f"{tmp_path}/out").orderBy("landed_at").collect()
    # landed_at, lines, unchanged, changed, wage_changed, added, missing
    assert [tuple(r)[1:] for r in got] == [(T0, 3, 0, 0, 0, 3, 0), (T1, 3, 1, 1, 1, 1, 1), (last, 3, 1, 2, 1, 0, 1)]
    changed = spark.read.parquet(f"{tmp_path}/out/changed_lines").orderBy("landed_at", "line_no").collect()
    assert [(r["line_no"], r["first"]["a_mean"], r["later"]["a_mean"]) for r in changed] == [(2, "20", "21"), (1, "10", "10"), (3, None, "")]


def test_forecast_errors(spark, tmp_path):
    file = "/landing/nat4d_M{}_dl.csv".format
    tables = _tables(spark, tmp_path, [
        extract_row(file(year), 1, "Mining", "Cooks", wage, "1") for year, wage in ((2010, "100"), (2011, "100"), (2012, "130"), (2014, "90"))
    ])
    got = {(r["origin"], r["horizon"]): tuple(r)[2:] for r in comparisons.forecast_accuracy(spark, tables).collect()}
    assert set(got) == {(2011, 1), (2011, 3), (2012, 2)}
    assert got[2011, 1] == (1, 30.0, 30.0)
    assert got[2011, 3] == (1, 10.0, 10.0)
    assert got[2012, 2][2] == 40.0 and got[2012, 2][1] > 40.0


def test_industry_pay_relative_to_the_total(spark, tmp_path):
    def row(line, naics, wage, file=FILE_2013, group="detailed"):
        values = list(extract_row(file, line, "x", "Cooks", wage, "1", naics=naics))
        values[4] = group
        return tuple(values)

    tables = _tables(spark, tmp_path, [
        row(1, "000000", "100"), row(2, "000000", "300"), row(3, "111000", "100"), row(4, "111000", "250"),
        row(5, "111000", "900", group="major"), row(6, None, "900"), row(7, "222000", "#"), row(1, "111000", "50", FILE_2012),
    ])
    assert [tuple(r) for r in comparisons.industry_premium(spark, tables).collect()] == [(2013, "111000", 0.875, 2, 1)]
