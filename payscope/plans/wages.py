"""Wage averages, rankings and scan reports over the extract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.paths import dataset_tag as dataset_tag_of
from payscope.functions.paths import release_year
from payscope.operators import aggregates as agg
from payscope.operators import ranking
from payscope.operators.records import key_measure_pairs as measure_pairs
from payscope.plans.common import OCCUPATION, TITLES, kept, profiles, with_records
from payscope.sources.extract import RECORD_KEY, first_landing, positional_fields, read_wage_extract


# ---------------------------------------------------------------- scans

def positional_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record narrowed to its first 22 fields: industry, occupation and wage tokens."""
    return positional_fields(read_wage_extract(spark, tables_dir))


POSITIONAL_PROJECT_SQL = """
SELECT source_file, line_no, naics_title AS industry, occ_title AS occupation,
       a_mean AS mean_token, a_median AS median_token
FROM wage_extract
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) = 1
"""


def numeric_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose mean and median wage tokens both parse; the parsed values."""
    return kept(spark, tables_dir, ()).select(*RECORD_KEY, "mean_wage", "median_wage")


NUMERIC_FILTER_SQL = with_records("SELECT source_file, line_no, mean_wage, median_wage FROM kept")


def key_measure_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept record as four (key type, measure) rows."""
    return measure_pairs(kept(spark, tables_dir, TITLES))


KEY_MEASURE_PAIRS_SQL = with_records("""
SELECT source_file, line_no, year, key_type, key, measure, wage FROM (
  SELECT source_file, line_no, year, 'occupation' AS key_type, occupation AS key, 'mean' AS measure, mean_wage AS wage FROM kept
  UNION ALL SELECT source_file, line_no, year, 'occupation', occupation, 'median', median_wage FROM kept
  UNION ALL SELECT source_file, line_no, year, 'industry', industry, 'mean', mean_wage FROM kept
  UNION ALL SELECT source_file, line_no, year, 'industry', industry, 'median', median_wage FROM kept)
""")


def multi_year_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yearly files as one data set, each record tagged with year and dataset.

    Fails when a path yields no year.
    """
    extract = read_wage_extract(spark, tables_dir)
    rec = first_landing(extract, ["naics_title", "occ_title", "a_mean", "a_median"])
    return rec.select(
        *RECORD_KEY,
        release_year("source_file").alias("year"),
        dataset_tag_of("source_file").alias("dataset"),
        F.col("naics_title").alias("industry"),
        F.col("occ_title").alias("occupation"),
        "a_mean",
        "a_median",
    )


def dataset_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file with its dataset tag and release year (null when none)."""
    files = read_wage_extract(spark, tables_dir).select("source_file").distinct()
    return files.select(
        "source_file",
        dataset_tag_of("source_file").alias("dataset"),
        release_year("source_file", strict=False).alias("year"),
    )


def _dataset_sql(path: str) -> str:
    return f"nullif(regexp_extract(regexp_extract({path}, '[^/]*$'), 'nat.*_dl'), '')"


DATASET_TAG_SQL = with_records(f"""
SELECT DISTINCT source_file, {_dataset_sql('source_file')} AS dataset,
       CAST(coalesce(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_M(?:ay)?([0-9]{{4}})_dl', 1), ''),
                     nullif(regexp_extract(source_file, '^(?:.*/)?([0-9]{{4}})/', 1), '')) AS INTEGER) AS year
FROM wage_extract
""")

MULTI_YEAR_SCAN_SQL = with_records(f"""
SELECT source_file, line_no, year, {_dataset_sql('source_file')} AS dataset,
       naics_title AS industry, occ_title AS occupation, a_mean, a_median
FROM records
""")


# ---------------------------------------------------------------- averages

def _single_key_average(spark: SparkSession, tables_dir: str, key: str, wage: str) -> DataFrame:
    return agg.key_average(kept(spark, tables_dir, (key,)), key, wage).select(
        "year", key, "wage", "records"
    )


def occupation_mean_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the annual mean wage per occupation and year."""
    return _single_key_average(spark, tables_dir, "occupation", "mean_wage")


def industry_mean_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the annual mean wage per industry and year."""
    return _single_key_average(spark, tables_dir, "industry", "mean_wage")


def occupation_median_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the published median wages per occupation and year (not a median)."""
    return _single_key_average(spark, tables_dir, "occupation", "median_wage")


def industry_median_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the published median wages per industry and year."""
    return _single_key_average(spark, tables_dir, "industry", "median_wage")


def _average_sql(key: str, wage: str) -> str:
    return with_records(
        f"SELECT year, {key}, avg({wage}) AS wage, count(*) AS records FROM kept GROUP BY year, {key}"
    )


OCCUPATION_MEAN_WAGE_SQL = _average_sql("occupation", "mean_wage")
INDUSTRY_MEAN_WAGE_SQL = _average_sql("industry", "mean_wage")
OCCUPATION_MEDIAN_WAGE_SQL = _average_sql("occupation", "median_wage")
INDUSTRY_MEDIAN_WAGE_SQL = _average_sql("industry", "median_wage")


def wage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's (mean of mean wages, mean of median wages) point per year."""
    return profiles(spark, tables_dir).select("year", "key_type", "key", "mean_wage", "median_wage")


WAGE_PROFILE_SQL = with_records("SELECT year, key_type, key, mean_wage, median_wage FROM profiles")


def key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct occupations and industries with kept records, per year."""
    return agg.key_counts(kept(spark, tables_dir, TITLES))


KEY_COUNT_SQL = with_records(
    "SELECT year, key_type, count(DISTINCT key) AS keys FROM keyed GROUP BY year, key_type"
)


def approx_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct occupations and industries per year."""
    return agg.approx_key_counts(kept(spark, tables_dir, TITLES))


# ---------------------------------------------------------------- rankings

def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.profile_measures(profiles(spark, tables_dir))


def wage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys ranked per year, key type and measure by averaged wage ascending, ties by key."""
    return ranking.rank_positions(_measures(spark, tables_dir)).select(
        "year", "key_type", "measure", "key", "wage", F.col("position").cast("int")
    )


WAGE_RANKING_SQL = with_records("""
SELECT year, key_type, measure, key, wage,
       CAST(row_number() OVER (PARTITION BY year, key_type, measure ORDER BY wage, key) AS INTEGER) AS position
FROM measures
""")


def wage_rank_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based rank of each key's averaged wage, with the group size n."""
    return ranking.rank_index(_measures(spark, tables_dir)).select(
        "year", "key_type", "measure", "key", "wage", "idx", "n"
    )


WAGE_RANK_INDEX_SQL = with_records("""
SELECT year, key_type, measure, key, wage,
       row_number() OVER (PARTITION BY year, key_type, measure ORDER BY wage, key) - 1 AS idx,
       count(*) OVER (PARTITION BY year, key_type, measure) AS n
FROM measures
""")


def quartile_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wages at 0-based index floor(n*p), p = 1/8, 3/8, 5/8, 7/8, of each ranking."""
    ranked = ranking.rank_index(_measures(spark, tables_dir))
    return ranking.midpoint_picks(ranked, 4).select(
        "year", "key_type", "measure", F.col("cluster").cast("int"), "idx", "wage"
    )


QUARTILE_MIDPOINTS_SQL = with_records("""
, ranked AS (
  SELECT year, key_type, measure, wage,
         row_number() OVER (PARTITION BY year, key_type, measure ORDER BY wage, key) - 1 AS idx,
         count(*) OVER (PARTITION BY year, key_type, measure) AS n
  FROM measures)
SELECT r.year, r.key_type, r.measure, CAST(j.cluster AS INTEGER) AS cluster, r.idx, r.wage
FROM ranked r, (VALUES (0), (1), (2), (3)) j(cluster)
WHERE r.idx = (r.n * (2 * j.cluster + 1)) // 8
""")


def approx_quartile_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile-midpoint wages from mergeable sketches, within a small rank error."""
    return ranking.approx_midpoints(_measures(spark, tables_dir), 4).select(
        "year", "key_type", "measure", "cluster", "wage"
    )


def canonical_occupation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupations ranked per year by code, named by the code list's title.

    Title variants of one code count as one occupation.  Records whose code
    is not in the list are left out.  The code list has a fixed size (about
    1,200 codes), so the semi-join against it is broadcast when adaptive
    execution measures it small.
    """
    codes = spark.read.parquet(f"{tables_dir.rstrip('/')}/occupation_codes.parquet").select(
        "occ_code", "occ_title"
    )
    averaged = kept(spark, tables_dir, ("occ_code",)).groupBy("year", "occ_code").agg(
        F.avg("mean_wage").alias("wage")
    )
    named = averaged.join(codes, "occ_code")
    return ranking.rank_positions(named, ("year",), by="occ_code").select(
        "year", "occ_code", "occ_title", F.col("wage").alias("mean_wage"),
        F.col("position").cast("int"),
    )


CANONICAL_OCCUPATION_RANKING_SQL = with_records("""
, coded AS (
  SELECT k.year, k.occ_code, c.occ_title, avg(k.mean_wage) AS mean_wage
  FROM kept k JOIN occupation_codes c ON k.occ_code = c.occ_code
  GROUP BY k.year, k.occ_code, c.occ_title)
SELECT year, occ_code, occ_title, mean_wage,
       CAST(row_number() OVER (PARTITION BY year ORDER BY mean_wage, occ_code) AS INTEGER) AS position
FROM coded
""")


def file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file: release year, first landing, re-deliveries, distinct lines, lateness.

    A file is late when some file of a later release year first landed
    strictly before it.  The earliest first landing of each later year is
    found with a suffix minimum over the (few) years, then joined back on
    year, so no file is compared with every other file.  The per-file rows
    are checkpointed since both steps read them.
    """
    from pyspark.sql import Window

    extract = read_wage_extract(spark, tables_dir)
    files = extract.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed"),
        F.size(F.collect_set("landed_at")).cast("long").alias("landings"),  # a file lands a few times
        F.count_distinct("line_no").alias("lines"),
    ).withColumn("year", release_year("source_file")).checkpoint()
    by_year = files.groupBy("year").agg(F.min("first_landed").alias("year_first"))
    later = Window.orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_first = by_year.select("year", F.min("year_first").over(later).alias("later_first"))
    return files.join(later_first, "year").select(
        "source_file",
        "year",
        "first_landed",
        "landings",
        "lines",
        F.coalesce(F.col("later_first") < F.col("first_landed"), F.lit(False)).alias("late"),
    )


FILE_ARRIVALS_SQL = with_records("""
, files AS (
  SELECT source_file,
         CAST(coalesce(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '_M(?:ay)?([0-9]{4})_dl', 1), ''),
                       nullif(regexp_extract(source_file, '^(?:.*/)?([0-9]{4})/', 1), '')) AS INTEGER) AS year,
         min(landed_at) AS first_landed, count(DISTINCT landed_at) AS landings,
         count(DISTINCT line_no) AS lines
  FROM wage_extract GROUP BY source_file)
SELECT f.source_file, f.year, f.first_landed, f.landings, f.lines,
       EXISTS (SELECT 1 FROM files g WHERE g.year > f.year AND g.first_landed < f.first_landed) AS late
FROM files f
""")


# ---------------------------------------------------------------- halving reducer

def pairwise_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-dependent halving reducer per occupation and year, in file order, float32."""
    from payscope.operators.pairwise import pairwise_fold

    return pairwise_fold(kept(spark, tables_dir, OCCUPATION), ["year", "occupation"], "mean_wage").select(
        "year", "occupation", "wage"
    )


def pairwise_wage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupations ranked per year by the float32 halving average, with their text lines.

    line = occupation, a tab, the wage in the JVM's float text form.
    """
    from payscope.functions.text import float_text

    folded = pairwise_average(spark, tables_dir)
    ranked = ranking.rank_positions(folded, ("year",), by="occupation")
    return ranked.select(
        "year", "occupation", "wage", F.col("position").cast("int"),
        F.concat_ws("\t", F.col("occupation"), float_text("wage")).alias("line"),
    )


# The halving fold in SQL: a recursive walk over each group's records in file order.
PAIRWISE_AVERAGE_SQL = "WITH RECURSIVE" + with_records("""
, ordered AS (
  SELECT year, occupation, CAST(mean_wage AS FLOAT) AS v,
         row_number() OVER (PARTITION BY year, occupation ORDER BY source_file, line_no) AS i
  FROM kept)
, fold AS (
  SELECT year, occupation, i, v AS r FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.year, o.occupation, o.i, CAST(CAST(f.r + o.v AS FLOAT) / 2.0 AS FLOAT)
  FROM fold f JOIN ordered o ON o.year = f.year AND o.occupation = f.occupation AND o.i = f.i + 1)
, last AS (SELECT year, occupation, max(i) AS i FROM ordered GROUP BY year, occupation)
SELECT f.year, f.occupation, f.r AS wage
FROM fold f JOIN last l ON f.year = l.year AND f.occupation = l.occupation AND f.i = l.i""")[len("WITH"):]
