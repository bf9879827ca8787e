import pytest
from pyspark.sql import functions as F

from payscope.sinks.text import read_ordered_text, write_ordered_text


def test_ordered_text_round_trip_and_no_overwrite(spark, tmp_path):
    rows = [(y, p, f"k{p}\t{1000 - p}.0") for y in (2007, 2008, 2009) for p in range(1, 300)]
    df = spark.createDataFrame(rows, "year int, position int, text string").repartition(5)
    target = str(tmp_path / "out")
    write_ordered_text(df, target, ["year"], ["position"])
    back = read_ordered_text(spark, target)
    got = sorted((r["year"], r["line_number"], r["text"]) for r in back.collect())
    assert got == sorted(rows)
    with pytest.raises(Exception):
        write_ordered_text(df, target, ["year"], ["position"])


def test_libsvm_lines_read_back_as_libsvm(spark, data_root, tmp_path):
    from payscope.plans.jobs import libsvm_export_job

    target = str(tmp_path / "svm")
    lines = libsvm_export_job(spark, f"{data_root}/sf0.001", target)
    back = spark.read.format("libsvm").option("numFeatures", 1).load(f"{target}/libsvm")
    got = sorted((r["label"], float(r["features"][0])) for r in back.collect())
    want = sorted((r["label"], float(r["year"])) for r in lines.collect())
    assert got == want
