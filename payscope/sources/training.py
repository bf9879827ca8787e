"""Regression training files, one row per physical line.

Two formats are read:

* labelled text (``.data``): ``label,f1 f2 ...`` with a fixed feature count
  per file;
* LIBSVM (``.libsvm``): ``label index:value ...`` with 1-based, increasing
  indexes.

Lines are parsed with built-in string and array expressions, so the files
are split across tasks like any other table; invalid lines give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.tokens import plain_number


def _clean(line: str = "line") -> F.Column:
    return F.regexp_replace(F.col(line), "\r\\z", "")


def labeled_text_rows(lines: DataFrame) -> DataFrame:
    """Valid ``label,f1 f2 ...`` lines as (source_file, line_no, label, features).

    A line is valid when the text before its first comma is a finite number
    and the text after it is one or more single-space-separated finite
    numbers.  Rows of differing feature counts are all returned; see
    ``consistent_rows``.
    """
    text = _clean()
    has_comma = F.instr(text, ",") > 0
    head = F.substring_index(text, ",", 1)
    tail = F.substr(text, F.instr(text, ",") + 1)
    tokens = F.split(tail, " ")
    values = F.transform(tokens, lambda t: plain_number(t, trim_spaces=False))
    parsed = lines.select(
        "source_file",
        "line_no",
        F.when(has_comma, plain_number(head, trim_spaces=False)).alias("label"),
        F.when(has_comma, values).alias("features"),
    )
    return parsed.where(
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & F.forall("features", lambda v: v.isNotNull())
    )


def consistent_rows(rows: DataFrame) -> DataFrame:
    """Rows whose feature count is the most common count of their file.

    On a tie between counts the larger count is taken (a line missing
    features is the usual defect).  Adds column ``d``.
    """
    counts = rows.groupBy("source_file", F.size("features").alias("d")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    modal = counts.groupBy("source_file").agg(
        F.max(F.struct("lines", "d"))["d"].alias("d")
    )
    return rows.join(modal, "source_file").where(F.size("features") == F.col("d"))


def libsvm_rows(lines: DataFrame) -> DataFrame:
    """Valid LIBSVM lines as (source_file, line_no, label, features) with dense features.

    Blank lines and lines starting with '#' are skipped.  A line is valid
    when its first token is a finite number and every other token is
    ``index:value`` with an integer index of at least 1, strictly increasing
    along the line, and a finite value.  File index i is vector position
    i - 1; the vector length is the largest valid index in the file.
    """
    text = _clean()
    tokens = F.split(text, " ")
    pairs = F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t: F.struct(
            F.when(
                t.rlike("^[0-9]+:[^:]*$"),
                F.substring_index(t, ":", 1).try_cast("long"),
            ).alias("i"),
            plain_number(F.substring_index(t, ":", -1), trim_spaces=False).alias("v"),
        ),
    )
    parsed = lines.where(~text.startswith("#") & (text != "")).select(
        "source_file",
        "line_no",
        plain_number(F.element_at(tokens, 1), trim_spaces=False).alias("label"),
        pairs.alias("pairs"),
    )
    increasing = F.expr(
        "forall(sequence(1, size(pairs) - 1), k -> pairs[k].i > pairs[k - 1].i)"
    )
    valid = parsed.where(
        F.col("label").isNotNull()
        & F.forall("pairs", lambda p: p["i"].isNotNull() & (p["i"] >= 1) & p["v"].isNotNull())
        & ((F.size("pairs") <= 1) | increasing)
    )
    last = F.coalesce(F.try_element_at("pairs", F.lit(-1))["i"], F.lit(0))
    widths = valid.groupBy("source_file").agg(F.max(last).cast("int").alias("d"))
    with_d = valid.withColumn("entries", F.map_from_entries("pairs")).join(widths, "source_file")
    dense = F.expr("transform(sequence(1, d), i -> coalesce(try_element_at(entries, CAST(i AS BIGINT)), 0D))")
    return with_d.select(
        "source_file", "line_no", "label",
        F.when(F.col("d") > 0, dense).otherwise(F.array().cast("array<double>")).alias("features"),
    )
