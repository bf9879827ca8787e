from payscope.streaming.refresh import current_outputs, publish


def test_latest_publication_per_year_counts_and_a_recomputed_year_is_never_skipped(spark, tmp_path):
    out = str(tmp_path / "ranking")
    schema = "year int, occupation string, position int"
    first = spark.createDataFrame([(2007, "a", 1), (2008, "b", 1)], schema)
    publish(first, out, [2007, 2008])
    publish(spark.createDataFrame([(2008, "c", 1), (2008, "b", 2)], schema), out, [2008])
    current = lambda: sorted(tuple(r) for r in current_outputs(spark, out, first.schema).collect())
    assert current() == [(2007, "a", 1), (2008, "b", 2), (2008, "c", 1)]
    publish(spark.createDataFrame([(2008, "d", 1)], schema), out, [2008])
    assert current() == [(2007, "a", 1), (2008, "d", 1)]
    # A year whose records are all gone has no rows any more.
    publish(spark.createDataFrame([], schema), out, [2007])
    assert current() == [(2008, "d", 1)]
