"""Versions of extract lines over landings that the tests make up."""

from datetime import timedelta

import pytest

from payscope.operators.records import kept_records
from payscope.session import work_dir
from payscope.streaming.history import LineHistory, keep_history
from tests.extract_rows import FILE_2012, FILE_2013, T0, extract_frame, extract_row

DAYS = [T0 + timedelta(days=day) for day in range(5)]


def _row(line, wage, day, title="Cooks", file=FILE_2012):
    return extract_row(file, line, "Mining", title, wage, "1", DAYS[day])


LANDINGS = [
    [_row(1, "10", 0), _row(1, "10", 0), _row(2, "20", 0), _row(3, None, 0)],
    [_row(1, "10", 1), _row(2, "21", 1), _row(3, "", 1), _row(4, "40", 1)],
    [_row(1, "10", 2, "cooks"), _row(2, "20", 2), _row(9, "90", 2, file=FILE_2013)],
    [_row(2, "20", 3), _row(3, "", 3)],
]
# Line, version, wage, first and last day.
EXPECTED = [(1, 1, "10", 0, 2), (1, 2, "10", 2, None), (2, 1, "20", 0, 1), (2, 2, "21", 1, 2), (2, 3, "20", 2, None),
            (3, 1, None, 0, 1), (3, 2, "", 1, None), (4, 1, "40", 1, None), (9, 1, "90", 2, None)]


def _versions(history):
    day = lambda moment: None if moment is None else DAYS.index(moment)
    return sorted((r["line_no"], r["version"], r["a_mean"], day(r["valid_from"]), day(r["valid_to"])) for r in history.versions().collect())


@pytest.mark.parametrize("batches", [[[0], [1], [2], [3]], [[0, 1, 2, 3]], [[0, 1], [0, 1], [1, 2], [2, 3]]], ids=["one by one", "at once", "again"])
def test_versions_in_any_batches(spark, batches):
    history = LineHistory(spark, work_dir(spark, "history"))
    for batch in batches:
        history.add(extract_frame(spark, sum((LANDINGS[i] for i in batch), [])))
    assert _versions(history) == EXPECTED
    assert {(r["line_no"], r["version"]): r["changed"] for r in history.changes().collect()} == {
        (1, 2): ["occ_title"], (2, 2): ["a_mean"], (2, 3): ["a_mean"], (3, 2): ["a_mean"]}
    assert {r["line_no"] for r in history.changes(DAYS[1]).collect()} == {1, 2}
    wages = {r["line_no"]: r["mean_wage"] for r in kept_records(history.as_of(DAYS[1])).collect()}
    assert wages == {1: 10.0, 2: 21.0, 4: 40.0}


def test_stream_resumes(spark):
    folder = work_dir(spark, "landed")
    history = LineHistory(spark, f"{folder}-history")
    history.add(extract_frame(spark, []))
    assert _versions(history) == []
    for landing in LANDINGS:
        extract_frame(spark, landing).coalesce(1).write.mode("append").parquet(folder)
        keep_history(spark, folder, history, f"{folder}-checkpoint")
    keep_history(spark, folder, history, f"{folder}-new-checkpoint")
    assert _versions(history) == EXPECTED


def test_a_backlog_is_one_batch_in_order_of_landing(spark):
    folder = work_dir(spark, "landed")
    for landing in reversed(LANDINGS):
        extract_frame(spark, landing).coalesce(1).write.mode("append").parquet(folder)
    assert _versions(keep_history(spark, folder, LineHistory(spark, f"{folder}-history"), f"{folder}-checkpoint")) == EXPECTED
