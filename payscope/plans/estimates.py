"""What single published averages can't show: pooled percentiles, steadied small cells, breaks, growth without shifts, expected wages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.functions.tokens import plain_number
from payscope.operators.effects import item_effects
from payscope.plans.common import OCCUPATION, kept, number_sql, with_records, year_sql
from payscope.plans.comparisons import ALL_INDUSTRIES
from payscope.sources.extract import RECORD_KEY, first_landing, read_wage_extract, table_bytes

TOP_CODED = 208_000.0
PERCENTILES = {"a_pct10": 0.1, "a_pct25": 0.25, "a_median": 0.5, "a_pct75": 0.75, "a_pct90": 0.9}
ROUNDING = 1e-9  # of all workers; a share met but for rounding is met
BYTES_PER_TASK = 16 << 20  # of the stored extract

MIN_POINTS, BREAK_COST = 3, 0.05


def national_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wage percentiles of each occupation and year over the workers of all areas and industries.

    A record's workers are spread evenly between its published percentiles, with
    a tenth at each end.  So the number of workers up to a wage is a sum of
    straight lines and steps, which change at published wages only.  Equal
    wages are added up first; what a group holds is bounded by its different
    wages, not by its records.
    """
    wage = lambda name: F.when(F.trim(name) == "#", TOP_CODED).otherwise(plain_number(name)).alias(name)
    names = list(PERCENTILES)
    extract = read_wage_extract(spark, tables_dir).select(*RECORD_KEY, "landed_at", "occ_code", "naics", plain_number("tot_emp").alias("workers"), *map(wage, names))
    # A task holds its records and their wages at once, so the number of tasks follows the table's size.
    tasks = max(spark.sparkContext.defaultParallelism, table_bytes(spark, tables_dir, "wage_extract") // BYTES_PER_TASK)
    records = first_landing(extract.repartition(tasks, *RECORD_KEY), ["occ_code", "naics", "workers", *names])
    rising = [F.col(low) <= F.col(high) for low, high in zip(names, names[1:])]
    usable = (F.col("naics") != ALL_INDUSTRIES) & (F.col("workers") > 0) & F.col("occ_code").isNotNull()
    for condition in rising:
        usable &= condition

    # At each published wage: the workers who earn exactly that, and how much faster their number rises from there on.
    changes, last_rise = [], F.lit(0.0)
    for low, high in zip(names, [*names[1:], None]):
        step, rise = F.col("workers") * (0.1 if low == names[0] or high is None else 0.0), F.lit(0.0)
        if high is not None:
            between = F.col("workers") * round(PERCENTILES[high] - PERCENTILES[low], 2)
            step += F.when(F.col(high) == F.col(low), between).otherwise(0.0)
            rise = F.when(F.col(high) > F.col(low), between / F.nullif(F.col(high) - F.col(low), F.lit(0.0))).otherwise(0.0)
        changes.append(F.struct(F.col(low).alias("wage"), step.alias("step"), (rise - last_rise).alias("rise")))
        last_rise = rise

    group = ["year", "occ_code"]
    # Whole records travel, not their five wages each.  Equal wages of a group are added up where its records are, and once
    # more where the group meets.  A group is in parts, the more the larger the table, so a very large one is in no single task.
    tasks *= len(names)
    part = F.pmod(F.hash(*RECORD_KEY), F.lit(1 + tasks // 8)).alias("part")
    spread = records.where(usable).select(release_year("source_file").alias("year"), "occ_code", part, "workers", *names).repartition(tasks, *group, "part")
    sums = F.sum("step").alias("step"), F.sum("rise").alias("rise")
    parts = spread.select(*group, "part", F.inline(F.array(*changes))).groupBy(*group, "part", "wage").agg(*sums)
    knots = parts.repartition(tasks, *group).groupBy(*group, "wage").agg(*sums)
    upward = Window.partitionBy(*group).orderBy("wage")
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    lines = knots.select("*", F.lag("wage").over(upward).alias("last_wage"), F.sum("rise").over(before).alias("slope"))
    lines = lines.withColumn("filled", F.coalesce(F.col("slope") * (F.col("wage") - F.col("last_wage")), F.lit(0.0)))
    lines = lines.select("*", F.sum(F.col("filled") + F.col("step")).over(upward).alias("reached"), F.sum("step").over(Window.partitionBy(*group)).alias("steps"))
    lines = lines.withColumn("workers", F.max("reached").over(Window.partitionBy(*group)))
    last = F.col("reached") - F.col("step") - F.col("filled")

    def percentile(share: float):
        wanted, slack = F.col("workers") * share, F.col("workers") * ROUNDING
        within = F.col("last_wage") + F.try_divide(wanted - last, F.col("slope"))
        at = F.when(last + F.col("filled") >= wanted - slack, F.least("wage", within)).otherwise(F.col("wage"))
        return F.min(F.when((F.col("reached") >= wanted - slack) & ((last < wanted - slack) | F.col("last_wage").isNull()), at))

    columns = (percentile(share).alias(name.removeprefix("a_")) for name, share in PERCENTILES.items())
    return lines.groupBy(*group).agg(F.max("workers").alias("workers"), *columns)


_PERCENTILE_LIST = ", ".join(PERCENTILES)
_top_coded = lambda name: f"CASE WHEN trim({name}) = '#' THEN {TOP_CODED} ELSE {number_sql(name)} END AS {name}"
# Counts the workers at or below, and strictly below, every published wage.
_count_sql = lambda less: "+".join(
    [f"0.1 * (a_pct10 {less} x)::INT", f"0.1 * (a_pct90 {less} x)::INT"]
    + [
        f"{share} * CASE WHEN {high} {less} x THEN 1 WHEN {low} >= x THEN 0 ELSE (x - {low}) / ({high} - {low}) END"
        for low, high, share in (("a_pct10", "a_pct25", 0.15), ("a_pct25", "a_median", 0.25), ("a_median", "a_pct75", 0.25), ("a_pct75", "a_pct90", 0.15))
    ]
)
_pick_sql = lambda name, share: f"""min(CASE WHEN upto >= {share} * total - {ROUNDING} * total AND coalesce(last_upto < {share} * total - {ROUNDING} * total, true)
  THEN CASE WHEN below >= {share} * total - {ROUNDING} * total AND last_x IS NOT NULL
            THEN least(x, last_x + ({share} * total - last_upto) / nullif(below - last_upto, 0) * (x - last_x)) ELSE x END END) AS {name}"""
NATIONAL_PERCENTILES_SQL = with_records(f"""
, spread AS (
  SELECT {year_sql('source_file')} AS year, occ_code, {number_sql('tot_emp')} AS workers, {', '.join(map(_top_coded, PERCENTILES))}
  FROM first_landing WHERE naics <> '{ALL_INDUSTRIES}' AND occ_code IS NOT NULL)
, usable AS (
  SELECT * FROM spread WHERE workers > 0 AND a_pct10 <= a_pct25 AND a_pct25 <= a_median AND a_median <= a_pct75 AND a_pct75 <= a_pct90)
, points AS (SELECT DISTINCT year, occ_code, unnest([{_PERCENTILE_LIST}]) AS x FROM usable)
, counted AS (
  SELECT year, occ_code, x, sum(workers * ({_count_sql('<=')})) AS upto, sum(workers * ({_count_sql('<')})) AS below, sum(workers) AS total
  FROM points JOIN usable USING (year, occ_code) GROUP BY year, occ_code, x)
, steps AS (SELECT *, lag(x) OVER w AS last_x, lag(upto) OVER w AS last_upto FROM counted WINDOW w AS (PARTITION BY year, occ_code ORDER BY x))
SELECT year, occ_code, any_value(total) AS workers, {', '.join(_pick_sql(name.removeprefix('a_'), share) for name, share in PERCENTILES.items())}
FROM steps GROUP BY year, occ_code""")


def steadied_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's wage drawn towards its occupation's level, the more so the larger its published error.

    How far the cells of an occupation and year truly differ is what their
    spread exceeds their errors by.  Groups are summed and joined back, so a
    group with very many records is never in one task.
    """
    wage, error = plain_number("a_mean").alias("wage"), plain_number("mean_prse").alias("error")
    records = first_landing(read_wage_extract(spark, tables_dir), ["occ_code", "naics", wage, plain_number("a_median").alias("median_wage"), error])
    usable = (F.col("naics") != ALL_INDUSTRIES) & (F.col("wage") > 0) & (F.col("error") > 0) & F.col("median_wage").isNotNull() & F.col("occ_code").isNotNull()
    group = ["year", "occ_code"]
    cells = (
        records.where(usable)
        .select(*RECORD_KEY, release_year("source_file").alias("year"), "occ_code", "wage", F.ln("wage").alias("y"), F.pow(F.col("error") / 100, 2).alias("v"))
        .checkpoint()  # summed twice and returned
    )
    w = 1 / F.col("v")
    levels = cells.groupBy(*group).agg((F.sum(w * F.col("y")) / F.sum(w)).alias("m"))
    spread = F.sum(w * F.pow(F.col("y") - F.col("m"), 2)) - (F.count("*") - 1)
    weight = F.sum(w) - F.sum(w * w) / F.sum(w)
    true = F.when(F.count("*") > 1, F.greatest(F.lit(0.0), F.try_divide(spread, weight))).otherwise(0.0)
    varied = cells.join(levels, group).groupBy(*group).agg(true.alias("t"))
    both = F.col("v") + F.col("t")
    centres = cells.join(varied, group).groupBy(*group).agg(F.first("t").alias("t"), (F.sum(F.col("y") / both) / F.sum(1 / both)).alias("c"))
    steadied = F.exp((F.col("t") * F.col("y") + F.col("v") * F.col("c")) / both)
    return cells.join(centres, group).select(*RECORD_KEY, *group, "wage", F.exp("c").alias("centre"), steadied.alias("steadied"))


STEADIED_AVERAGES_SQL = with_records(f"""
, cells AS (
  SELECT r.source_file, r.line_no, r.year, r.occ_code, r.mean_wage AS wage, ln(r.mean_wage) AS y, pow({number_sql('f.mean_prse')} / 100, 2) AS v
  FROM kept r JOIN first_landing f USING (source_file, line_no)
  WHERE r.mean_wage > 0 AND {number_sql('f.mean_prse')} > 0 AND r.occ_code IS NOT NULL AND r.naics <> '{ALL_INDUSTRIES}')
, levels AS (SELECT *, sum(y / v) OVER g / sum(1 / v) OVER g AS m FROM cells WINDOW g AS (PARTITION BY year, occ_code))
, varied AS (
  SELECT year, occ_code, CASE WHEN count(*) = 1 THEN 0
         ELSE greatest(0, (sum(pow(y - m, 2) / v) - (count(*) - 1)) / (sum(1 / v) - sum(1 / v / v) / sum(1 / v))) END AS t
  FROM levels GROUP BY year, occ_code)
, centred AS (SELECT *, sum(y / (v + t)) OVER g / sum(1 / (v + t)) OVER g AS c FROM cells JOIN varied USING (year, occ_code) WINDOW g AS (PARTITION BY year, occ_code))
SELECT source_file, line_no, year, occ_code, wage, exp(c) AS centre, exp((t * y + v * c) / (t + v)) AS steadied FROM centred""")


def break_points(years: np.ndarray, values: np.ndarray) -> list[tuple[int, float]]:
    """First years of new runs and the jumps there, for the split that costs least.

    Every run has three points or more and its own line; a split costs the
    squared deviations and a fixed amount for each break.  Of equal splits the
    one with fewest, then earliest breaks is taken.
    """
    n = len(years)
    lines = {}
    for start in range(n):
        for end in range(start + MIN_POINTS, n + 1):
            x, y = years[start:end] - years[start:end].mean(), values[start:end]
            slope = x @ y / (x @ x)
            lines[start, end] = slope, y.mean() - slope * years[start:end].mean(), float(((y - y.mean() - slope * x) ** 2).sum())
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, -1, ())}
    for end in range(MIN_POINTS, n + 1):
        for start in [start for start in best if (start, end) in lines]:
            cost, breaks, where = best[start]
            tried = cost + lines[start, end][2] + (BREAK_COST if start else 0), breaks + 1, where + (start,)
            # Sums that differ by rounding only are equal.
            if end not in best or tried[0] < best[end][0] - 1e-12 or (tried[0] <= best[end][0] + 1e-12 and tried[1:] < best[end][1:]):
                best[end] = tried
    starts = [*best[n][2], n] if n in best else []
    found = []
    for before, start, end in zip(starts, starts[1:], starts[2:]):
        (old_slope, old, _), (new_slope, new, _) = lines[before, start], lines[start, end]
        found.append((int(years[start]), float(np.exp(new + new_slope * years[start] - old - old_slope * years[start]))))
    return found


def wage_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years in which an occupation's wage series jumps or bends, and by how much it jumps."""
    points = kept(spark, tables_dir, OCCUPATION).groupBy("occupation", "year").agg(F.avg("mean_wage").alias("wage")).where("wage > 0")
    series = points.groupBy("occupation").agg(F.array_sort(F.collect_list(F.struct("year", F.ln("wage").alias("y")))).alias("points"))

    @F.pandas_udf("array<struct<year:int,jump:double>>")
    def breaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = (break_points(np.array([point["year"] for point in points], float), np.array([point["y"] for point in points])) for points in batch)
            yield pd.Series([[{"year": year, "jump": jump} for year, jump in row] for row in rows], dtype=object)

    return series.where(F.size("points") >= 2 * MIN_POINTS).select("occupation", F.inline(breaks("points")))


def pay_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay growth of each occupation, and how much of its average's change comes from workers moving.

    Cells of an occupation, industry and area are compared with themselves a
    year before, weighted by the workers they had then.
    """
    codes = ["occ_code", "naics", "area_code"]
    numbers = [plain_number("a_mean").alias("wage"), plain_number("a_median").alias("median_wage"), plain_number("tot_emp").alias("workers")]
    records = first_landing(read_wage_extract(spark, tables_dir), [*codes, *numbers])
    usable = (F.col("naics") != ALL_INDUSTRIES) & (F.col("wage") > 0) & (F.col("workers") > 0)
    cells = (
        records.where(usable).dropna(subset=[*codes, "median_wage"])
        .groupBy(*codes, release_year("source_file").alias("year"))
        .agg(F.sum("workers").alias("n"), F.sum(F.col("wage") * F.col("workers")).alias("pay"))
    )
    year_before = Window.partitionBy(*codes).orderBy("year").rangeBetween(-1, -1)
    then = F.max(F.struct("n", "pay")).over(year_before)
    compared = cells.select("*", then.alias("then")).groupBy("occ_code", "year").agg(
        F.count("then").alias("cells"),
        (F.sum("pay") / F.sum("n")).alias("average"),
        F.sum(F.col("then.n") * F.col("pay") / F.col("n")).alias("now"),
        F.sum("then.pay").alias("before"),
    )
    last_average = F.max("average").over(Window.partitionBy("occ_code").orderBy("year").rangeBetween(-1, -1))
    ratios = compared.select("occ_code", "year", "cells", (F.col("average") / last_average).alias("average_ratio"), (F.col("now") / F.col("before")).alias("pay_ratio"))
    return ratios.where("cells > 0").withColumn("mix_ratio", F.col("average_ratio") / F.col("pay_ratio"))


PAY_GROWTH_SQL = with_records(f"""
, cells AS (
  SELECT f.occ_code, f.naics, f.area_code, r.year, sum({number_sql('tot_emp')}) AS n, sum(r.mean_wage * {number_sql('tot_emp')}) / sum({number_sql('tot_emp')}) AS w
  FROM kept r JOIN first_landing f USING (source_file, line_no)
  WHERE r.mean_wage > 0 AND {number_sql('tot_emp')} > 0 AND f.naics <> '{ALL_INDUSTRIES}' AND f.occ_code IS NOT NULL AND f.area_code IS NOT NULL
  GROUP BY ALL)
, averages AS (SELECT occ_code, year, sum(n * w) / sum(n) AS average FROM cells GROUP BY occ_code, year)
, shared AS (
  SELECT b.occ_code, b.year, count(*) AS cells, sum(a.n * b.w) / sum(a.n * a.w) AS pay_ratio
  FROM cells a JOIN cells b ON b.occ_code = a.occ_code AND b.naics = a.naics AND b.area_code = a.area_code AND b.year = a.year + 1
  GROUP BY b.occ_code, b.year)
SELECT s.occ_code, s.year, s.cells, n.average / l.average AS average_ratio, s.pay_ratio, n.average / l.average / s.pay_ratio AS mix_ratio
FROM shared s JOIN averages n ON n.occ_code = s.occ_code AND n.year = s.year JOIN averages l ON l.occ_code = s.occ_code AND l.year = s.year - 1""")


def expected_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wage that each record's occupation and workplace suggest, beside the published one.

    A workplace is an industry in an area.  In each year the logarithms of the
    known wages are fitted as the sum of an occupation's and a workplace's effect.
    Records without a known wage get an estimate where known ones link their
    occupation and workplace; ``wage`` and ``ratio`` are null there.
    """
    place = ["year", "naics", "area_code"]
    wage = F.when(plain_number("a_median").isNotNull() & (plain_number("a_mean") > 0), plain_number("a_mean")).alias("wage")
    records = (
        first_landing(read_wage_extract(spark, tables_dir), ["occ_group", "naics", "occ_code", "area_code", wage])
        .where((F.col("occ_group") == "detailed") & (F.col("naics") != ALL_INDUSTRIES))
        .dropna(subset=["occ_code", "area_code"])
        .select(*RECORD_KEY, release_year("source_file").alias("year"), "naics", "area_code", "occ_code", "wage")
        .checkpoint()  # summed and returned
    )
    cells = records.where("wage is not null").groupBy(*place, "occ_code").agg(F.count("*").alias("n"), F.sum(F.ln("wage")).alias("total")).checkpoint()
    occupations = item_effects(cells, "year", "occ_code", ["naics", "area_code"]).checkpoint()
    rest = F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.sum("n")
    places = cells.join(occupations, ["year", "occ_code"]).groupBy(*place).agg(rest.alias("place_effect"), F.first("link").alias("place_link"))
    linked = records.join(occupations, ["year", "occ_code"]).join(places, place).where("link = place_link")
    expected = F.exp(F.col("effect") + F.col("place_effect"))
    return linked.select(*RECORD_KEY, "year", "wage", expected.alias("expected"), (F.col("wage") / expected).alias("ratio"))
