"""Comparisons over all years: trend lines with what came, industries with the total, deliveries with earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.paths import release_year
from payscope.functions.tokens import plain_number
from payscope.operators import trends
from payscope.plans.common import OCCUPATION, kept, with_records
from payscope.session import work_dir
from payscope.sources.extract import EXTRACT_FIELDS, RECORD_KEY, first_landing, read_wage_extract

HORIZONS = (1, 2, 3)
ALL_INDUSTRIES = "000000"
CONTENT = [*EXTRACT_FIELDS, "area_code", "area_title"]


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the occupations' trend lines one to three years ahead, beside those of unchanged wages.

    Every year with a later point is an origin: the line is fitted on the
    occupation's years up to it.  Running moments over each occupation's few
    years give all these lines in one pass, without a join.
    """
    points = trends.trend_points(kept(spark, tables_dir, OCCUPATION))
    years = Window.partitionBy("occupation").orderBy("year")
    so_far = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = [F.covar_pop("feature", "label"), F.var_pop("feature"), F.stddev_samp("feature"), F.stddev_samp("label")]
    later = F.array(*(
        F.struct(F.lit(h).alias("horizon"), F.max("label").over(years.rangeBetween(h, h)).alias("actual")) for h in HORIZONS
    ))
    lines = points.select(
        F.col("year").alias("origin"), "label", "feature",
        F.count("*").over(so_far).alias("points"),
        F.avg("feature").over(so_far).alias("mean_x"),
        F.avg("label").over(so_far).alias("mean_y"),
        trends.line_slope(*(moment.over(so_far) for moment in moments)).alias("slope"),
        later.alias("later"),
    )
    ahead = lines.where("points > 1").select("*", F.inline("later")).where("actual is not null")
    return ahead.groupBy("origin", "horizon").agg(
        F.count("*").alias("occupations"),
        F.avg(F.abs(F.col("actual") - trends.line_value(F.col("feature") + F.col("horizon")))).alias("line_error"),
        F.avg(F.abs(F.col("actual") - F.col("label"))).alias("unchanged_error"),
    )


FORECAST_ACCURACY_SQL = with_records("""
, pts AS (SELECT occupation, year, avg(mean_wage) AS y FROM kept GROUP BY occupation, year)
, fit AS (
  SELECT o.occupation, o.year AS origin, any_value(o.y) AS now, avg(p.year) AS mx, avg(p.y) AS my,
         CASE WHEN stddev_samp(p.y) = 0 THEN 0
              ELSE sign(covar_pop(p.year, p.y)) * greatest(abs(covar_pop(p.year, p.y)) - 0.24 * stddev_samp(p.year), 0)
                   / (var_pop(p.year) + 0.06 * stddev_samp(p.year) * stddev_samp(p.year) / stddev_samp(p.y)) END AS slope
  FROM pts o JOIN pts p ON p.occupation = o.occupation AND p.year <= o.year
  GROUP BY o.occupation, o.year HAVING count(*) > 1)
SELECT f.origin, CAST(a.year - f.origin AS INTEGER) AS horizon, count(*) AS occupations,
       avg(abs(a.y - (f.my + f.slope * (a.year - f.mx)))) AS line_error, avg(abs(a.y - f.now)) AS unchanged_error
FROM fit f JOIN pts a ON a.occupation = f.occupation AND a.year BETWEEN f.origin + 1 AND f.origin + 3
GROUP BY 1, 2""")


def industry_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each industry's pay relative to the all-industries wage of the same occupation, area and year.

    Only detailed occupations count, as other groups are totals.  Records are
    summed per industry and occupation first, so what meets its all-industries
    wage is one small row per industry.
    """
    codes = ["naics", "area_code", "occ_code"]
    wages = [plain_number("a_mean").alias("mean_wage"), plain_number("a_median").alias("median_wage")]
    records = first_landing(read_wage_extract(spark, tables_dir), [*codes, "occ_group", *wages])
    cells = (
        records.where("occ_group = 'detailed'")
        .dropna(subset=[*codes, "mean_wage", "median_wage"])
        .groupBy(release_year("source_file").alias("year"), *codes)
        .agg(F.sum("mean_wage").alias("total"), F.count("*").alias("n"))
    )
    is_total = F.col("naics") == ALL_INDUSTRIES
    same_work = Window.partitionBy("year", "area_code", "occ_code")
    benchmark = F.max(F.when(is_total, F.col("total") / F.col("n"))).over(same_work)
    compared = cells.withColumn("benchmark", benchmark).where(~is_total & (F.col("benchmark") > 0))
    return compared.groupBy("year", "naics").agg(
        (F.sum(F.col("total") / F.col("benchmark")) / F.sum("n")).alias("relative_pay"),
        F.sum("n").alias("records"),
        F.count_distinct("occ_code").alias("occupations"),
    )


INDUSTRY_PREMIUM_SQL = with_records("""
, detailed AS (
  SELECT k.*, f.area_code FROM kept k JOIN first_landing f USING (source_file, line_no) WHERE f.occ_group = 'detailed')
, total AS (
  SELECT year, area_code, occ_code, avg(mean_wage) AS benchmark FROM detailed WHERE naics = '000000' GROUP BY ALL)
SELECT d.year, d.naics, avg(d.mean_wage / t.benchmark) AS relative_pay, count(*) AS records,
       count(DISTINCT d.occ_code) AS occupations
FROM detailed d JOIN total t USING (year, area_code, occ_code)
WHERE d.naics <> '000000' AND t.benchmark > 0 GROUP BY d.year, d.naics""")


def redelivery_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Lines of every delivery of a file that are new, unchanged, changed or missing against earlier ones.

    The wage reports take a line's earliest landing, so corrections delivered
    later don't reach them.  Each changed line is written to the folder
    ``changed_lines`` with its first and its later content.
    """
    target = out.rstrip("/") if out else work_dir(spark, "redelivery-audit")
    landings = Window.partitionBy(*RECORD_KEY).orderBy("landed_at", "later")
    lines = read_wage_extract(spark, tables_dir).select(*RECORD_KEY, "landed_at", F.struct(*CONTENT).alias("later"))
    # Contents are moved once, to their line's other landings; repeated rows of a landing stand next to each other there.
    lines = lines.withColumn("last_landed", F.lag("landed_at").over(landings)).where("last_landed is null or last_landed < landed_at")
    first, later = F.first("later").over(landings), F.col("later")
    same = lambda *names: F.forall(F.array(*(F.col(f"first.{name}").eqNullSafe(F.col(f"later.{name}")) for name in names)), lambda equal: equal)
    compared = (
        lines.withColumn("first", first)
        .withColumn("changed", ~same(*CONTENT))
        .select(
            *RECORD_KEY, "landed_at", F.col("last_landed").isNull().alias("added"), "changed", (~same("a_mean", "a_median")).alias("wage_changed"),
            F.when(F.col("changed"), F.col("first")).alias("first"), F.when(F.col("changed"), later).alias("later"),
        )
    )
    # Read for the changed lines and for the counts.
    lines_path = work_dir(spark, "compared-lines")
    compared.write.parquet(lines_path)
    compared = spark.read.schema(compared.schema).parquet(lines_path)
    compared.where("changed").select(*RECORD_KEY, "landed_at", "first", "later").write.parquet(f"{target}/changed_lines")
    counts = compared.groupBy("source_file", "landed_at").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("added") & ~F.col("changed")).alias("unchanged"),
        F.count_if("changed").alias("changed"),
        F.count_if("wage_changed").alias("wage_changed"),
        F.count_if("added").alias("added"),
    )
    earlier = Window.partitionBy("source_file").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("added").over(earlier), F.lit(0))
    return counts.withColumn("missing", known - F.col("unchanged") - F.col("changed"))


_SAME_CONTENT = " AND ".join(f"l.{name} IS NOT DISTINCT FROM f.{name}" for name in CONTENT)
REDELIVERY_AUDIT_SQL = with_records(f"""
, lines AS (SELECT DISTINCT * FROM wage_extract)
, compared AS (
  SELECT l.source_file, l.landed_at, l.landed_at = f.landed_at AS added, NOT ({_SAME_CONTENT}) AS changed,
         l.a_mean IS DISTINCT FROM f.a_mean OR l.a_median IS DISTINCT FROM f.a_median AS wage_changed
  FROM lines l JOIN first_landing f USING (source_file, line_no))
, counts AS (
  SELECT source_file, landed_at, count(*) AS lines, count(*) FILTER (NOT added AND NOT changed) AS unchanged,
         count(*) FILTER (changed) AS changed, count(*) FILTER (wage_changed) AS wage_changed, count(*) FILTER (added) AS added
  FROM compared GROUP BY source_file, landed_at)
SELECT c.*, (SELECT count(DISTINCT line_no) FROM lines l
             WHERE l.source_file = c.source_file AND l.landed_at < c.landed_at
               AND NOT EXISTS (SELECT 1 FROM lines n WHERE n.source_file = c.source_file
                               AND n.landed_at = c.landed_at AND n.line_no = l.line_no)) AS missing
FROM counts c""")
