"""Text forms used in outputs and title matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(value: Column | str) -> Column:
    """A double in the JVM's own text form ('30000.0', '45230.333333333336', '1.0E7')."""
    return _col(value).cast("double").cast("string")


def float_text(value: Column | str) -> Column:
    """A 32-bit float in the JVM's own text form ('37.5', '30000.0')."""
    return _col(value).cast("float").cast("string")


def normalized_title(title: Column | str) -> Column:
    """Title form used to match titles across sources.

    Leading and trailing white space removed, inner runs of white space
    collapsed to one space, lower case.  Null stays null.
    """
    t = F.regexp_replace(_col(title), r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"^ | $", "")
    return F.lower(t)
