"""Salary-band reports: seeds, distances, labels, listings and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.operators import bands
from payscope.operators.ranking import approx_midpoints
from payscope.operators.aggregates import profile_measures
from payscope.plans.common import kept, profiles, with_records


def _points(spark: SparkSession, tables_dir: str, by_year: bool = True) -> DataFrame:
    return profiles(spark, tables_dir, by_year).select(
        *(["year"] if by_year else []), "key_type", "key", "mean_wage", "median_wage"
    )


def _labels(spark: SparkSession, tables_dir: str, k: int = 4, by_year: bool = True) -> DataFrame:
    return bands.one_pass_bands(_points(spark, tables_dir, by_year), k)


def _title_labels(spark: SparkSession, tables_dir: str, title: str) -> DataFrame:
    """Bands of occupations or of industries alone; the other titles are not read."""
    points = kept(spark, tables_dir, (title,)).groupBy("year", F.col(title).alias("key")).agg(
        F.avg("mean_wage").alias("mean_wage"), F.avg("median_wage").alias("median_wage")
    )
    return bands.one_pass_bands(points).select("year", F.col("key").alias(title), F.col("cluster").cast("int"))


def _bands_sql(k: int = 4, pooled: bool = False) -> str:
    """CTEs seeds, dists and labels of the one-pass bands, after the record CTEs."""
    g = "key_type" if pooled else "year, key_type"
    points = "pooled" if pooled else "profiles"
    values = ", ".join(f"({j})" for j in range(k))
    pooled_cte = (
        """
, pooled AS (
  SELECT key_type, key, avg(mean_wage) AS mean_wage, avg(median_wage) AS median_wage
  FROM keyed GROUP BY key_type, key)"""
        if pooled
        else ""
    )
    return f"""{pooled_cte}
, axis AS (
  SELECT {g}, 'mean' AS measure, key, mean_wage AS wage FROM {points}
  UNION ALL SELECT {g}, 'median', key, median_wage FROM {points})
, ranked AS (
  SELECT {g}, measure, wage,
         row_number() OVER (PARTITION BY {g}, measure ORDER BY wage, key) - 1 AS idx,
         count(*) OVER (PARTITION BY {g}, measure) AS n
  FROM axis)
, picks AS (
  SELECT r.*, j.cluster FROM ranked r, (VALUES {values}) j(cluster)
  WHERE r.idx = (r.n * (2 * j.cluster + 1)) // (2 * {k}))
, seeds AS (
  SELECT {g}, CAST(cluster AS INTEGER) AS cluster,
         max(CASE WHEN measure = 'mean' THEN wage END) AS centre_mean,
         max(CASE WHEN measure = 'median' THEN wage END) AS centre_median
  FROM picks GROUP BY {g}, cluster)
, dists AS (
  SELECT p.*, s.cluster, s.centre_mean, s.centre_median,
         sqrt((p.mean_wage - s.centre_mean) * (p.mean_wage - s.centre_mean)
              + (p.median_wage - s.centre_median) * (p.median_wage - s.centre_median)) AS distance
  FROM {points} p JOIN seeds s USING ({g}))
, labels AS (
  SELECT * FROM dists
  QUALIFY row_number() OVER (PARTITION BY {g}, key ORDER BY distance, cluster) = 1)
"""


def seed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four starting centres per year and key type from the quartile midpoints of each axis."""
    return bands.seed_centres(_points(spark, tables_dir)).select(
        "year", "key_type", F.col("cluster").cast("int"), "centre_mean", "centre_median"
    )


SEED_CENTRES_SQL = with_records(_bands_sql() + "SELECT year, key_type, cluster, centre_mean, centre_median FROM seeds")


def centre_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every key's point to each of its group's four seeds."""
    points = _points(spark, tables_dir)
    return bands.candidate_distances(points).select(
        "year", "key_type", "key", F.col("cluster").cast("int"), "distance"
    )


CENTRE_DISTANCES_SQL = with_records(_bands_sql() + "SELECT year, key_type, key, cluster, distance FROM dists")


def nearest_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key labelled with its nearest seed and the distance to it."""
    return _labels(spark, tables_dir).select(
        "year", "key_type", "key", F.col("cluster").cast("int"), "distance"
    )


NEAREST_CENTRE_SQL = with_records(_bands_sql() + "SELECT year, key_type, key, cluster, distance FROM labels")


def occupation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass salary band of each occupation per year."""
    return _title_labels(spark, tables_dir, "occupation")


OCCUPATION_CLUSTERS_SQL = with_records(
    _bands_sql() + "SELECT year, key AS occupation, cluster FROM labels WHERE key_type = 'occupation'"
)


def industry_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass salary band of each industry per year, from industry-only seeds."""
    return _title_labels(spark, tables_dir, "industry")


INDUSTRY_CLUSTERS_SQL = with_records(
    _bands_sql() + "SELECT year, key AS industry, cluster FROM labels WHERE key_type = 'industry'"
)


def cluster_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled keys per year and key type in band order, numbered by cluster then key."""
    labels = _labels(spark, tables_dir)
    order = Window.partitionBy("year", "key_type").orderBy("cluster", "key")
    return labels.select(
        "year", "key_type", F.col("cluster").cast("int"), "key",
        F.row_number().over(order).cast("int").alias("position"),
    )


CLUSTER_LISTING_SQL = with_records(_bands_sql() + """
SELECT year, key_type, cluster, key,
       CAST(row_number() OVER (PARTITION BY year, key_type ORDER BY cluster, key) AS INTEGER) AS position
FROM labels""")


def clusters_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass bands over all release years pooled (one point per key over all records)."""
    return _labels(spark, tables_dir, by_year=False).select(
        "key_type", "key", F.col("cluster").cast("int")
    )


CLUSTERS_ALL_YEARS_SQL = with_records(_bands_sql(pooled=True) + "SELECT key_type, key, cluster FROM labels")


def salary_bands_any_k(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """One-pass bands with k seeds at floor(n * (2j + 1) / 2k) on each axis."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return _labels(spark, tables_dir, k).select(
        "year", "key_type", "key", F.col("cluster").cast("int")
    )


SALARY_BANDS_ANY_K_SQL = with_records(_bands_sql(4) + "SELECT year, key_type, key, cluster FROM labels")


def band_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, key type and band: seed point, member count and mean member point."""
    labelled = bands.one_pass_bands(_points(spark, tables_dir))
    return bands.band_summary(labelled).select(
        "year", "key_type", F.col("cluster").cast("int"), "seed_mean", "seed_median",
        "keys", "member_mean", "member_median",
    )


BAND_SIZES_SQL = with_records(_bands_sql() + """
SELECT s.year, s.key_type, s.cluster, s.centre_mean AS seed_mean, s.centre_median AS seed_median,
       count(l.key) AS keys, avg(l.mean_wage) AS member_mean, avg(l.median_wage) AS member_median
FROM seeds s LEFT JOIN labels l USING (year, key_type, cluster)
GROUP BY s.year, s.key_type, s.cluster, s.centre_mean, s.centre_median""")


def band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each occupation's one-pass band changes from one year to the next calendar year.

    Each occupation's labelled years are read in order with ``lead``, so the
    labels are computed once and never joined with themselves; an
    occupation has one row per release year, a small window.
    """
    occ = _title_labels(spark, tables_dir, "occupation")
    ahead = Window.partitionBy("occupation").orderBy("year")
    steps = occ.withColumn("_next_year", F.lead("year").over(ahead)).withColumn(
        "band_to", F.lead("cluster").over(ahead)
    )
    return steps.where(F.col("_next_year") == F.col("year") + 1).select(
        "occupation", "year", F.col("cluster").cast("int").alias("band_from"),
        F.col("band_to").cast("int"),
        (F.col("band_to") - F.col("cluster")).cast("int").alias("moved"),
    )


BAND_TRANSITIONS_SQL = with_records(_bands_sql() + """
, occ AS (SELECT key AS occupation, year, cluster FROM labels WHERE key_type = 'occupation')
SELECT a.occupation, a.year, a.cluster AS band_from, b.cluster AS band_to,
       CAST(b.cluster - a.cluster AS INTEGER) AS moved
FROM occ a JOIN occ b ON a.occupation = b.occupation AND b.year = a.year + 1""")


def band_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of occupations that keep their band from one release year to the next, per year and band."""
    steps = band_transitions(spark, tables_dir)
    kept_band = F.count(F.when(F.col("moved") == 0, 1))
    return steps.groupBy("year", F.col("band_from").alias("band")).agg(
        F.count("*").alias("occupations"), kept_band.alias("kept"), (kept_band / F.count("*")).alias("share")
    )


BAND_STABILITY_SQL = f"""
SELECT year, band_from AS band, count(*) AS occupations, count(*) FILTER (moved = 0) AS kept,
       count(*) FILTER (moved = 0) / count(*) AS share
FROM ({BAND_TRANSITIONS_SQL}) GROUP BY year, band_from"""


def approx_salary_bands(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """One-pass bands whose seeds come from quantile sketches instead of exact ranks.

    For very many keys per year this avoids sorting each year's keys in one
    task: the quantile sketches are built per task and merged, and the
    resulting seeds (k per group) are joined back to the points, which are
    checkpointed (one row per key and year) so that they are computed once.  The seeds are within a rank
    error of about n / accuracy of the exact ones.
    """
    points = _points(spark, tables_dir).checkpoint()
    picks = approx_midpoints(profile_measures(points), 4, ("year", "key_type", "measure"), accuracy)
    seeds = picks.groupBy("year", "key_type", "cluster").agg(
        F.max(F.when(F.col("measure") == "mean", F.col("wage"))).alias("centre_mean"),
        F.max(F.when(F.col("measure") == "median", F.col("wage"))).alias("centre_median"),
    )
    return bands.assign_nearest(points, seeds).select(
        "year", "key_type", "key", F.col("cluster").cast("int")
    )


def kmeans_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-band k-means per year and key type from the quartile-midpoint seeds, to convergence."""
    return bands.kmeans_refine(_points(spark, tables_dir)).select(
        "year", "key_type", "key", F.col("cluster").cast("int"), "centre_mean", "centre_median"
    )


def pooled_kmeans_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-band k-means per key type over all years pooled, to convergence."""
    return bands.kmeans_refine(_points(spark, tables_dir, by_year=False)).select(
        "key_type", "key", F.col("cluster").cast("int"), "centre_mean", "centre_median"
    )


def kmeans_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and key type: the k-means cost and moved keys after each assignment step."""
    return bands.kmeans_history(_points(spark, tables_dir)).select(
        "year", "key_type", "iteration", "cost", "moved"
    )
