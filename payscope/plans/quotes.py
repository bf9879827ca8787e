"""Outside salary quotes: which occupation a title means, and what was known when a quote was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.text import normalized_title
from payscope.plans.trends import HOURS_PER_YEAR
from payscope.plans.common import OCCUPATION, kept, with_records
from payscope.sources.extract import read_table

MIN_SIMILARITY = 0.5


def title_parts(title: Column | str) -> Column:
    """All three-character pieces of a title's words, each word with two spaces before and one after it.

    Case, punctuation, word order and repeated words make no difference.
    """
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), 0)
    pieces = lambda word: F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda at: F.substring(F.concat(F.lit("  "), word, F.lit(" ")), at, F.lit(3)))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(words, pieces))))


def quote_title_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occupation code whose title is most like each quote's, with at least half of all pieces in both.

    A code that shares half of a title's pieces holds one of any larger part of
    them.  So only the rarest pieces of each different title are looked up in
    the code list, and the codes found there are compared in full.
    """
    quotes = read_table(spark, tables_dir, "outside_quotes").select("quote_id", title_parts("occ_title").alias("parts"))
    codes = read_table(spark, tables_dir, "occupation_codes").select("occ_code", title_parts("occ_title").alias("code_parts"))
    held = codes.select("occ_code", "code_parts", F.explode("code_parts").alias("part"))
    listed = held.groupBy("part").agg(F.count("*").alias("codes"))

    titles = quotes.select("parts").distinct()
    ranked = titles.select("parts", F.explode("parts").alias("part")).join(listed, "part", "left")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("codes", F.lit(0)).alias("codes"), "part")))
    n = F.size("parts")
    rarest = ranked.groupBy("parts").agg(by_rarity.alias("ranked")).select("parts", F.explode(F.slice("ranked", F.lit(1), n - F.ceil(n * MIN_SIMILARITY).cast("int") + 1)).alias("rare"))
    pairs = rarest.select("parts", F.col("rare.part").alias("part")).join(held, "part").select("parts", "occ_code", "code_parts").distinct()

    shared = F.size(F.array_intersect("parts", "code_parts"))
    alike = pairs.withColumn("similarity", shared / (n + F.size("code_parts") - shared)).where(F.col("similarity") >= MIN_SIMILARITY)
    equals = alike.groupBy("parts", "similarity").agg(F.min("occ_code").alias("occ_code"), F.count("*").alias("equals"))
    best = equals.groupBy("parts").agg(F.max(F.struct("similarity", "occ_code", "equals")).alias("best"))
    return quotes.join(best, "parts", "left").select("quote_id", "best.occ_code", "best.similarity", F.coalesce(F.col("best.equals") - 1, F.lit(0)).alias("rivals"))


def _parts_sql(title: str) -> str:
    word = r"regexp_extract_all(lower(" + title + r"), '[\p{L}\p{N}]+')"
    return f"list_distinct(flatten(list_transform({word}, lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))"


QUOTE_TITLE_MATCHING_SQL = f"""
WITH titles AS (SELECT DISTINCT occ_title FROM outside_quotes)
, t AS (SELECT occ_title, {_parts_sql('occ_title')} AS parts FROM titles)
, c AS (SELECT occ_code, {_parts_sql('occ_title')} AS parts FROM occupation_codes)
, pieces AS (SELECT occ_title, len(parts) AS n, unnest(parts) AS part FROM t)
, held AS (SELECT occ_code, len(parts) AS m, unnest(parts) AS part FROM c)
, alike AS (
  SELECT occ_title, occ_code, count(*) / (any_value(n) + any_value(m) - count(*)) AS similarity
  FROM pieces JOIN held USING (part) GROUP BY occ_title, occ_code HAVING similarity >= {MIN_SIMILARITY})
, best AS (
  SELECT occ_title, min(occ_code) AS occ_code, any_value(similarity) AS similarity, count(*) - 1 AS rivals
  FROM (SELECT *, max(similarity) OVER (PARTITION BY occ_title) AS top FROM alike) WHERE similarity = top GROUP BY occ_title)
SELECT quote_id, occ_code, similarity, coalesce(rivals, 0) AS rivals FROM outside_quotes LEFT JOIN best USING (occ_title)"""


def quotes_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each national quote beside the newest average wage that had landed when it was fetched.

    Records are summed per title, year and landing first.  A title's steps of
    knowledge, one for each landing at most, then stand in one row, so a title
    with very many quotes is joined like any other.
    """
    records = kept(spark, tables_dir, OCCUPATION).withColumn("title", normalized_title("occupation"))
    landed = records.groupBy("title", "year", "landed_at").agg(F.sum("mean_wage").alias("total"), F.count("*").alias("n"))
    so_far = Window.partitionBy("title", "year").orderBy("landed_at")
    known = landed.select("title", "year", "landed_at", F.sum("total").over(so_far).alias("total"), F.sum("n").over(so_far).alias("n"))
    steps = known.groupBy("title").agg(F.collect_list(F.struct("year", "landed_at", (F.col("total") / F.col("n")).alias("wage"))).alias("steps"))

    annual = F.when(F.col("pay_basis") == "hourly", F.col("quoted_wage") * HOURS_PER_YEAR).otherwise(F.col("quoted_wage"))
    quotes = (
        read_table(spark, tables_dir, "outside_quotes")
        .where(F.col("area_title").isNull() & F.col("quoted_wage").isNotNull())
        .select("quote_id", "fetched_at", annual.alias("quoted"), normalized_title("occ_title").alias("title"))
    )
    # The last landing of the latest year.
    newest = F.array_max(F.filter("steps", lambda step: step["landed_at"] <= F.col("fetched_at")))
    found = quotes.join(steps, "title").select("quote_id", "quoted", newest.alias("known")).where("known is not null")
    return found.select("quote_id", "quoted", F.col("known.year").alias("known_year"), F.col("known.wage").alias("known_wage"), (F.col("quoted") - F.col("known.wage")).alias("gap"))


QUOTES_AS_OF_SQL = with_records(f"""
, titled AS (SELECT lower(trim(regexp_replace(occ_title, '\\s+', ' ', 'g'))) AS title, year, landed_at, mean_wage FROM kept WHERE occ_title IS NOT NULL)
, quotes AS (
  SELECT quote_id, fetched_at, lower(trim(regexp_replace(occ_title, '\\s+', ' ', 'g'))) AS title,
         CASE WHEN pay_basis = 'hourly' THEN quoted_wage * {HOURS_PER_YEAR} ELSE quoted_wage END AS quoted
  FROM outside_quotes WHERE area_title IS NULL AND quoted_wage IS NOT NULL)
, known AS (
  SELECT q.quote_id, any_value(q.quoted) AS quoted, r.year, avg(r.mean_wage) AS wage
  FROM quotes q JOIN titled r ON r.title = q.title AND r.landed_at <= q.fetched_at GROUP BY q.quote_id, r.year)
SELECT quote_id, quoted, year AS known_year, wage AS known_wage, quoted - wage AS gap
FROM known QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY year DESC) = 1""")
