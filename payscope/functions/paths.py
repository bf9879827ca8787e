"""Release year and dataset name from a delivered file's path.

Extract files are named like ``nat4d_M2012_dl_1_113300_517100.xls.csv`` or
``nat4d_May2007_dl.xls.csv``; some years carry the year only in a directory
(``/2009/oesm09in4/nat4d_dl.xls.csv``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year written into the file name: '_M<yyyy>_dl' or '_May<yyyy>_dl'.
NAME_YEAR_PATTERN = r"_M(?:ay)?([0-9]{4})_dl"
# Last directory of the path made of exactly four digits.
DIRECTORY_YEAR_PATTERN = r"^(?:.*/)?([0-9]{4})/"
# Dataset tag: from the first 'nat' of the file name to the last '_dl' after it.
DATASET_PATTERN = r"nat.*_dl"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def release_year(path: Column | str, strict: bool = True) -> Column:
    """Release year of an extract file, as an int.

    The year in the file name wins; otherwise the last four-digit directory of
    the path.  With ``strict`` a path without a year fails the query instead of
    silently giving null, so a misplaced file can never drop out of a ranking.
    """
    p = _col(path)
    # An empty extract casts to null, so each pattern runs once per row.
    from_name = F.regexp_extract(file_name(p), NAME_YEAR_PATTERN, 1).try_cast("int")
    from_dir = F.regexp_extract(p, DIRECTORY_YEAR_PATTERN, 1).try_cast("int")
    if not strict:
        return F.coalesce(from_name, from_dir)
    missing = F.raise_error(F.concat(F.lit("no release year in path: "), F.coalesce(p, F.lit("<null>"))))
    return F.coalesce(from_name, from_dir, missing.cast("int"))


def dataset_tag(path: Column | str) -> Column:
    """Dataset name of a file: 'nat', any text, then the last '_dl' in the file name.

    Only the file name is searched, so a parent directory containing 'nat'
    cannot leak into the tag.  Null when the name has no such part.
    """
    return _nonempty(F.regexp_extract(file_name(_col(path)), DATASET_PATTERN, 0))
