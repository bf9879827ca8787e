"""Streaming jobs over landings that the tests write themselves, one Parquet file each."""

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from payscope.functions.tokens import plain_number
from payscope.operators.validation import drop_reasons
from payscope.session import work_dir
from payscope.sources.extract import EXTRACT_FIELDS, EXTRACT_SCHEMA
from payscope.streaming.refresh import current_outputs, publish

FILE = "/oes/nat_M2012_dl.xls.csv"


def landing(spark, day, records):
    """Rows of one landing; a record is (line number, occupation, mean wage, median wage)."""
    rows = []
    for line, title, mean, median in records:
        fields = dict.fromkeys(EXTRACT_FIELDS) | {"occ_title": title, "naics_title": "All", "a_mean": mean, "a_median": median}
        rows.append((*fields.values(), None, None, FILE, line, dt.datetime(2013, 1, day)))
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


FIRST = [(1, "Baker", "10", "9"), (2, "Cook", "*", "9"), (3, "Miner", "30", "29")]
SECOND = [(1, "Baker", "11", "9"), (2, "Cook", "20", "19"), (3, "Miner", "#", "29"), (4, "Nurse", "40", "39")]
EXPECTED = ([(1, 10.0, 1), (3, 30.0, 1), (4, 40.0, 2)], [(2, "*", 1)])


def test_an_attempt_that_stopped_before_publication_is_not_read(spark):
    folder = work_dir(spark, "published")
    result = spark.createDataFrame([("a", 2012), ("b", 2013)], "name string, year int")
    publish(result, folder, [2012, 2013])
    result.write.partitionBy("year").parquet(f"{folder}/data/attempt=attempt-{uuid.uuid4().hex}")
    publish(result.where("year = 2013").selectExpr("'c' AS name", "year"), folder, [2013])
    assert sorted(map(tuple, current_outputs(spark, folder, result.schema).collect())) == [("a", 2012), ("c", 2013)]


def test_line_breaks_are_not_numbers_and_kept_records_have_no_reason(spark):
    rows = landing(spark, 1, [(1, "A", "41000\n", "1"), (2, "B", "41000\r", "1"), (3, "C", " 41000 ", "1")])
    assert [r[0] for r in rows.orderBy("line_no").select(plain_number("a_mean")).collect()] == [None, None, 41000.0]
    headers = landing(spark, 1, [(1, "A", "5", "4"), (2, "B", "A_MEAN", "A_MEDIAN")]).withColumn("naics", F.lit("NAICS"))
    assert [(r["line_no"], r["reason"]) for r in drop_reasons(headers).collect()] == [(2, "header")]


def _three_files(spark):
    folder = work_dir(spark, "landed")
    for day in (1, 2, 3):
        landing(spark, day, FIRST).coalesce(1).write.mode("append").parquet(folder)
    return folder
