"""Number syntax and whitespace rules for dataset lines.

A number is written in ASCII as an optional sign, then digits with an
optional fraction or a fraction alone, then an optional exponent, and its
double value must be finite.  Full-width digits, ``NaN``, ``inf`` and values
that overflow a double are not numbers.

Whitespace inside a line (spaces, tabs, carriage returns, line feeds) counts
as one separator; leading and trailing whitespace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII decimal number with optional sign, fraction and exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Characters that separate tokens.
WHITESPACE = r"[\t\r\n ]+"

INFINITY = float("inf")


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def normalise_ws(value) -> Column:
    """Turn tabs, CR and LF into spaces, collapse runs of spaces, then trim."""
    return F.trim(F.regexp_replace(col_of(value), WHITESPACE, " "))


def trim_ws(value) -> Column:
    """Strip spaces, tabs, CR and LF from both ends only."""
    return F.regexp_replace(col_of(value), r"^[\t\r\n ]+|[\t\r\n ]+$", "")


def is_finite(x) -> Column:
    """True for a double that is neither infinite nor NaN."""
    x = col_of(x)
    return (F.abs(x) < F.lit(INFINITY)) & ~F.isnan(x)


def all_finite(values) -> Column:
    """True when every element of an array of doubles is finite (or it is empty)."""
    values = col_of(values)
    return F.coalesce(
        (F.array_max(values) < F.lit(INFINITY)) & (F.array_min(values) > F.lit(-INFINITY)),
        F.lit(True))
