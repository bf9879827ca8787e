"""Parsing of wage tokens.

Extract files publish wages as text.  Besides plain numbers they carry
markers such as ``*`` (not published), ``#`` (top-coded), ``**``, ``NaN``,
thousands separators (``45,230``) and padding.  A token counts as a wage only
when, after trimming leading and trailing spaces, it is a plain decimal
number: an optional sign, digits with an optional decimal point (or a point
followed by digits), and an optional exponent -- and its value is finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional point or point with digits, optional exponent;
# the end of the text itself, not of its last line.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(token: Column | str, trim_spaces: bool = True) -> Column:
    """The token as a double when it is a finite plain decimal number, else null.

    Everything is a built-in expression, so it runs inside whole-stage code
    generation next to the scan.
    """
    t = _col(token)
    if trim_spaces:
        t = F.trim(t)
    value = t.try_cast("double")
    ok = t.rlike(PLAIN_NUMBER_PATTERN)
    # A long exponent overflows to infinity; such tokens are not finite numbers.
    return F.when(ok & (F.abs(value) < F.lit(float("inf"))), value)


def is_plain_number(token: Column | str, trim_spaces: bool = True) -> Column:
    """True when ``plain_number`` would give a value (never null)."""
    return plain_number(token, trim_spaces).isNotNull()
