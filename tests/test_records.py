from pyspark.sql import functions as F

from payscope.operators.aggregates import key_average, key_counts, wage_profiles
from payscope.operators.records import kept_records
from payscope.operators.validation import drop_reasons
from tests.extract_rows import FILE_2012, extract_frame, wage_rows


def test_kept_records_follow_first_landing_and_drop_bad_tokens(spark):
    kept = kept_records(extract_frame(spark, wage_rows()))
    got = {r["line_no"]: (r["occupation"], r["mean_wage"], r["median_wage"], r["year"]) for r in kept.collect()}
    assert set(got) == {2, 3, 4, 5, 6, 10, 12}
    assert got[3] == ("Cooks", 20000.0, 18000.0, 2012)
    assert got[12] == ("", 1000.0, 5.0, 2012)


def test_averages_are_unweighted_means(spark):
    kept = kept_records(extract_frame(spark, wage_rows()))
    occ = {r["occupation"]: (r["wage"], r["records"]) for r in key_average(kept, "occupation", "mean_wage").collect()}
    assert occ["Cooks"] == (30000.0, 3)
    assert occ["Clerks"] == (35000.0, 1)
    assert occ["Managers, All Other"] == (90000.0, 2)
    ind = {r["industry"]: r["wage"] for r in key_average(kept, "industry", "median_wage").collect()}
    assert ind["Logging"] == 39500.0
    assert ind["Retail"] == 43500.0
    assert ind["Mining"] == 54000.0


def test_profiles_and_counts_cover_both_key_types(spark):
    kept = kept_records(extract_frame(spark, wage_rows()))
    prof = {(r["key_type"], r["key"]): (r["mean_wage"], r["median_wage"]) for r in wage_profiles(kept).collect()}
    assert prof[("occupation", "Cooks")] == (30000.0, 27000.0)
    assert prof[("industry", "Retail")] == (47500.0, 43500.0)
    counts = {r["key_type"]: r["keys"] for r in key_counts(kept).collect()}
    assert counts == {"occupation": 4, "industry": 4}


def test_drop_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in drop_reasons(extract_frame(spark, wage_rows())).collect()}
    assert got == {1: "header", 7: "median", 8: "mean", 9: "mean", 11: "short", 13: "mean"}


def test_year_from_directory(spark):
    kept = kept_records(extract_frame(spark, wage_rows()))
    assert {r["year"] for r in kept.select("year").distinct().collect()} == {2012}
    assert FILE_2012.split("/")[2] == "2012"


def test_pairwise_method_follows_file_order(spark):
    kept = kept_records(extract_frame(spark, wage_rows()))
    occ = {r["occupation"]: r["wage"] for r in key_average(kept, "occupation", "mean_wage", method="pairwise").collect()}
    assert occ["Cooks"] == 37500.0
    assert occ["Managers, All Other"] == 90000.0
    assert occ["Clerks"] == 35000.0
