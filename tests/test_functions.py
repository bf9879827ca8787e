import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payscope.functions import dataset_tag, normalized_title, plain_number, release_year


KEEP = ["41000", "  12  ", "+5", "-5", ".5", "5.", "1e3", "1E-2", "16777217", "1e40"]
DROP = ["*", "**", "#", "", "1,234", "$5", "a_mean", "NaN", "Infinity", "-Infinity", "nan",
        "inf", "infinity", "12f", "12d", "0x1p3", "1e400", ".", "1e", None]


def test_plain_number_keeps_plain_decimals(spark):
    df = spark.createDataFrame([(t,) for t in KEEP], "token string")
    got = dict(df.select("token", plain_number("token").alias("v")).collect())
    assert got["41000"] == 41000.0
    assert got["  12  "] == 12.0
    assert got["+5"] == 5.0 and got["-5"] == -5.0
    assert got[".5"] == 0.5 and got["5."] == 5.0
    assert got["1e3"] == 1000.0 and got["1E-2"] == 0.01
    assert got["16777217"] == 16777217.0
    assert got["1e40"] == 1e40


def test_plain_number_drops_markers_and_non_finite(spark):
    df = spark.createDataFrame([(t,) for t in DROP], "token string")
    got = df.select("token", plain_number("token").alias("v")).collect()
    assert all(r["v"] is None for r in got), [r for r in got if r["v"] is not None]


PATHS = [
    ("/u1234/2007/in/nat4d_May2007_dl.xls.csv", "nat4d_May2007_dl", 2007),
    ("/u1234/2009/in/nat4d_dl.xls.csv", "nat4d_dl", 2009),
    ("/u1234/nat4d_M2011_dl.xls.csv", "nat4d_M2011_dl", 2011),
    ("/u1234/2012/in/nat4d_M2012_dl_1_113300_517100.xls.csv", "nat4d_M2012_dl", 2012),
    ("/national/2014/nat4d_M2014_dl.xlsx.csv", "nat4d_M2014_dl", 2014),
    ("/a/2009/x/nat4d_dl_3_1_2.xls.csv", "nat4d_dl", 2009),
    ("/a/nat4d_M2011_dl_3_1_2.xls.csv", "nat4d_M2011_dl", 2011),
    ("/nat/2010/nat4d_M2008_dl.csv", "nat4d_M2008_dl", 2008),
    ("2015/nat4d_dl.csv", "nat4d_dl", 2015),
    ("/x/other.csv", None, None),
]


def test_dataset_tag_and_year(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PATHS], "path string")
    got = {
        r["path"]: (r["dataset"], r["year"])
        for r in df.select(
            "path", dataset_tag("path").alias("dataset"), release_year("path", strict=False).alias("year")
        ).collect()
    }
    assert got == {p: (d, y) for p, d, y in PATHS}


def test_path_without_year_fails(spark):
    df = spark.createDataFrame([("/x/other.csv",)], "path string")
    with pytest.raises(PySparkException, match="no release year"):
        df.select(release_year("path")).collect()


def test_normalized_title(spark):
    df = spark.createDataFrame(
        [("  Chief  Executives ",), ("CHIEF\tEXECUTIVES",), ("Ébéniste  Wood",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(normalized_title("t")).collect()]
    assert got == ["chief executives", "chief executives", "ébéniste wood", None]
