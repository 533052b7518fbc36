"""Lenient number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingscope.functions.text import strip_outer
from ratingscope.schema import DECIMAL_LITERAL_PATTERN


def parse_decimal(text: Column) -> Column:
    """Parse stripped text as a double when it is a plain decimal literal, else null.

    A bare ``try_cast`` would also accept forms such as ``20d``, ``0x1p3`` or ``NaN``;
    the regular-expression guard keeps only sign, digits, point and exponent.
    """
    # One reference to the stripped text: a non-matching value extracts as "", which
    # casts to null.
    return F.regexp_extract(strip_outer(text), DECIMAL_LITERAL_PATTERN, 0).try_cast("double")


def nan_to_null(col: Column) -> Column:
    """Treat a floating-point NaN as missing."""
    return F.when(~F.isnan(col), col)


def round_half_away(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, on the scaled double.

    The value times 10**places is rounded to an integer and divided back, as common
    SQL engines do; Spark's own ``round`` would instead round the shortest decimal
    text of the double, which differs on values such as 2.675.
    """
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled double (as NumPy does)."""
    scale = float(10**places)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale)
