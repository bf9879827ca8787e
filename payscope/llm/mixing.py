"""Mixing sources to target weights, by Pareto order sampling.

Every source of documents gets a target number of words.  Divided by the words
the source has, the target says how many copies of each document the mix expects.
The whole part is certain.  The rest is the document's chance of one more copy:
documents are ranked by their random odds divided by the odds of that chance, and
the first ones are taken until the source has its words.  Where the next document
is too long for what is missing, later ones that fit take its place.

Everything is column expressions and aggregates.  A source's cut in the ranking is
found in two steps, first between slices of it and then within one slice, so no
task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICE_ROWS = 10_000
SEED = 12
WORD = "[^\\x20\\x09-\\x0D]++"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: the words that the mix should take from each source.

    Sources in code point order, null last, have the given weights, over and
    over, and share the words of all sources by them.  A target stops at
    ``most_copies`` times its source's size; what is left over goes to the
    other sources by weight.  Then every target is the same level times its
    weight, or its limit where that is less.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)).withColumn("limit", F.col("source_size") * float(most_copies))
    # Sources reach their limits in this order while the level rises.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def cuts(units: DataFrame) -> DataFrame:
    """Where each source's ranking is cut: ``source, slice, last, fillers``.

    Takes ``source, n_slices, wanted, slice, rank, size``.  The documents of
    earlier slices are taken, those of ``slice`` up to the rank ``last``, and those
    whose ranks are ``fillers``.
    """
    slices = units.groupBy("source", "n_slices", "wanted", "slice").agg(F.sum("size").alias("size"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    cut = slices.withColumn("reached", reached).where("reached > wanted").groupBy("source").agg(F.min_by(F.struct("slice", (F.col("wanted") - F.col("reached") + F.col("size")).alias("missing")), "slice").alias("cut"))
    cut = saved(cut.select("source", "cut.*"), "slices")
    # Repeated rows have equal ranks and are taken together.
    near = _with_source(units, cut, F.col("unit.slice") == F.col("found.slice"), "unit.source", "unit.slice", "missing", "rank", "size")
    near = near.groupBy("source", "slice", "missing", "rank").agg(F.sum("size").alias("size"))
    near = near.withColumn("reached", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    fits = F.col("reached") <= F.col("missing")
    ends = near.groupBy("source", "slice", "missing").agg(
        F.max(F.when(fits, F.col("rank"))).alias("last"),
        F.coalesce(F.max(F.when(fits, F.col("reached"))), F.lit(0)).alias("taken"),
        F.collect_list(F.when(~fits, F.struct("rank", "size"))).alias("later"),
    )
    # The long documents that don't fit are passed over for later ones that do.
    start = F.struct((F.col("missing") - F.col("taken")).alias("gap"), F.array().cast("array<double>").alias("ranks"))

    def filled(found: Column, unit: Column) -> Column:
        more = F.struct((found["gap"] - unit["size"]).alias("gap"), F.concat(found["ranks"], F.array(unit["rank"])).alias("ranks"))
        return F.when((unit["size"] > 0) & (unit["size"] <= found["gap"]), more).otherwise(found)

    return ends.select("source", "slice", "last", F.aggregate(F.array_sort("later"), start, filled)["ranks"].alias("fillers"))


def _with_source(units: DataFrame, found: DataFrame, also: Column, *columns: str) -> DataFrame:
    """Rows joined with what was found for their source, which may be null."""
    return units.alias("unit").join(found.alias("found"), F.col("unit.source").eqNullSafe(F.col("found.source")) & also).select(*columns)


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes every document.

    Takes ``doc_id, text, source`` and any other columns.  Returns ``document``
    with all of them, ``size`` (its words), ``source_size``, ``target`` and
    ``copies``.  A null or empty text has size 0, and whether it is taken
    changes nothing.  Documents without a source form a source of their own.
    Rows with equal ``doc_id`` and text are taken equally often.  Equal tables
    give equal mixes, in whatever order their rows come.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 12) + F.lit(0.5)) / float(1 << 52)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = docs.select(F.struct("*").alias("document"), F.col("source").cast("string").alias("source"), size.alias("size"), draw.alias("draw"))
    sizes = saved(units.drop("document"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SLICE_ROWS).alias("n_slices"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    targets = source_targets(totals, weights, most_copies).withColumn("certain", F.floor(expected)).withColumn("chance", expected - F.col("certain"))
    targets = saved(targets.withColumn("wanted", F.col("chance") * F.col("source_size")), "targets")

    # The odds of the draw divided by those of the chance are x / (1 - x) for this rank x.
    ahead, behind = F.col("draw") * (1 - F.col("chance")), F.col("chance") * (1 - F.col("draw"))
    rank = ahead / (ahead + behind)
    slice_ = F.floor(rank * F.col("n_slices"))

    def ranked(table: DataFrame, *columns: str) -> DataFrame:
        joined = _with_source(table, targets, F.lit(True), "unit.*", *(f"found.{c}" for c in targets.columns if c != "source"))
        return joined.withColumn("rank", rank).withColumn("slice", slice_).select(*columns)

    cut = saved(cuts(ranked(sizes, "source", "n_slices", "wanted", "slice", "rank", "size")), "cuts")
    unit = ranked(units, "document", "source", "size", "source_size", "target", "certain", "slice", "rank", "wanted").alias("unit")
    placed = unit.join(cut.alias("cut"), F.col("unit.source").eqNullSafe(F.col("cut.source")), "left")
    one_more = (F.col("unit.slice") < F.col("cut.slice")) | F.coalesce(F.col("rank") <= F.col("last"), F.lit(False)) | (F.col("unit.slice") == F.col("cut.slice")) & F.array_contains("fillers", F.col("rank"))
    # A source whose words are all wanted has no cut.
    one_more = F.coalesce(one_more, F.col("wanted") > 0)
    return placed.select("document", "size", "source_size", "target", (F.col("certain") + one_more.cast("int")).alias("copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mix itself: whole documents with their own columns, as many rows of each as it takes."""
    counted = with_copies(docs, weights, most_copies).where("copies > 0")
    return counted.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix of the corpus takes."""
    found = with_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
