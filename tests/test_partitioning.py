from payscope.plans import bands, wages
from tests.conftest import rows_of


def test_results_do_not_depend_on_partition_count(spark, data_root):
    tables = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (rows_of(wages.wage_ranking(spark, tables)), rows_of(bands.nearest_centre(spark, tables)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (rows_of(wages.wage_ranking(spark, tables)), rows_of(bands.nearest_centre(spark, tables)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_each_key_gets_one_label(spark, data_root):
    labels = bands.nearest_centre(spark, f"{data_root}/sf0.01")
    assert labels.count() == labels.select("year", "key_type", "key").distinct().count()


def test_spread_positions_equal_window_positions(spark, data_root):
    from pyspark.sql import functions as F

    from payscope.operators.ranking import rank_positions, spread_positions
    from payscope.operators.aggregates import profile_measures
    from payscope.plans.common import profiles

    measures = profile_measures(profiles(spark, f"{data_root}/sf0.01"))
    group = ("year", "key_type", "measure")
    window = rank_positions(measures, group).select(*group, "key", "position")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spread = spread_positions(measures, group, ("wage", "key")).select(*group, "key", "position")
        assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, window.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    # A single group over many partitions.
    one = spark.range(0, 5000, 1, 7).select(F.lit(1).alias("g"), ((F.col("id") * 7919) % 5000).alias("v"))
    ranked = spread_positions(one, ["g"], ["v"])
    assert sorted((r["v"], r["position"]) for r in ranked.collect()) == [(v, v + 1) for v in range(5000)]
