"""Outside quotes against codes and against what had landed; every row is made up."""

from datetime import timedelta

import pytest

from payscope.plans import quotes
from tests.extract_rows import FILE_2012, FILE_2013, T0, T1, extract_frame, extract_row

QUOTES = "quote_id long, occ_title string, area_title string, year int, quoted_wage double, pay_basis string, site string, fetched_at timestamp_ntz"


def _quotes(spark, tmp_path, rows):
    table = [(i, title, area, 2012, wage, basis, "a.example", at) for i, (title, area, wage, basis, at) in enumerate(rows)]
    spark.createDataFrame(table, QUOTES).write.parquet(f"{tmp_path}/outside_quotes.parquet")
    return str(tmp_path)


def test_titles_in_other_words_find_their_code(spark, tmp_path):
    codes = [("11-1", "Chief Executives"), ("22-2", "Cooks, Restaurant"), ("22-1", "Restaurant Cooks"), ("33-3", "Écrivains"), ("44-4", "!")]
    spark.createDataFrame(codes, "occ_code string, occ_title string").write.parquet(f"{tmp_path}/occupation_codes.parquet")
    titles = ["chief   EXECUTIVE", "restaurant cooks cooks", "Cook", "ÉCRIVAINS!", "ecrivains", "", None, "chief executives"]
    found = quotes.quote_title_matching(spark, _quotes(spark, tmp_path, [(title, None, 1.0, "annual", T0) for title in titles])).collect()
    found = {row["quote_id"]: tuple(row)[1:] for row in found}
    # "executive " and "executives " share 9 of their pieces; each has its own last ones.
    assert found[0] == ("11-1", pytest.approx(15 / 18), 0)
    assert found[1] == ("22-1", 1.0, 1) and found[3] == ("33-3", 1.0, 0) and found[7] == ("11-1", 1.0, 0)
    assert found[4][0] == "33-3" and found[2] == found[5] == found[6] == (None, None, 0)


def test_quotes_know_only_what_had_landed(spark, tmp_path):
    wage = lambda file, line, mean, landed, title="Cooks": extract_row(file, line, "Mining", title, mean, "1", landed)
    later = T1 + timedelta(days=9)
    extract_frame(spark, [
        wage(FILE_2012, 1, "100", T0), wage(FILE_2012, 2, "300", T1, " COOKS "), wage(FILE_2013, 1, "500", T1), wage(FILE_2013, 2, "900", later), wage(FILE_2013, 1, "7", later), wage(FILE_2013, 3, "1", T0, None),
    ]).write.parquet(f"{tmp_path}/wage_extract.parquet")
    before, between = T0 - timedelta(days=1), T0 + timedelta(days=1)
    tables = _quotes(spark, tmp_path, [
        ("cooks", None, 150.0, "annual", T0), ("Cooks", None, 1.0, "hourly", between), ("cooks", None, 600.0, "annual", T1), ("cooks", None, 600.0, "annual", later),
        ("cooks", None, 9.0, "annual", before), ("cooks", "Ohio", 9.0, "annual", later), ("cooks", None, None, "annual", later), ("bakers", None, 9.0, "annual", later),
    ])
    found = sorted(tuple(row) for row in quotes.quotes_as_of(spark, tables).collect())
    assert found == [(0, 150.0, 2012, 100.0, 50.0), (1, 2080.0, 2012, 100.0, 1980.0), (2, 600.0, 2013, 500.0, 100.0), (3, 600.0, 2013, 700.0, -100.0)]
