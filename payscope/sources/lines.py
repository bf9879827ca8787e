"""Raw CSV text lines of extract files.

Each row of the lines table is one physical line with its file and line
number.  Records are parsed with Spark's own CSV parser (``from_csv``) over
the fixed 24-field positional schema, so parsing runs in the JVM next to the
scan and the file path and line number stay attached to every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.sources.extract import EXTRACT_FIELDS, RECORD_KEY, first_landing

CSV_SCHEMA = ", ".join(f"{name} string" for name in EXTRACT_FIELDS)
# Comma separated, '"' quotes, a doubled quote inside quotes is one quote,
# short lines padded with nulls, fields past the 24th dropped.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def clean_line(line: F.Column) -> F.Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """One record per distinct (source_file, line_no) with a non-empty line.

    Columns: source_file, line_no, then the 24 positional string fields.
    Empty and missing fields are null; values keep their spaces and case;
    header lines are returned like any other line.
    """
    firsts = first_landing(lines, [clean_line(F.col("line")).alias("text")])
    parsed = firsts.where(F.col("text") != "").select(
        *RECORD_KEY, F.from_csv("text", CSV_SCHEMA, CSV_OPTIONS).alias("r")
    )
    return parsed.select(*RECORD_KEY, *[F.col("r")[n].alias(n) for n in EXTRACT_FIELDS])
