"""Validation and cleaning of raw rating rows.

All steps are narrow, per-row column expressions, so cleaning fuses into the scan's
stage (one whole-stage-codegen span) and never shuffles.  Two input flavours are
handled by the same code:

* text tables (every field a string, delivered from delimited files), where a field
  equal to a missing-value token is missing and numbers are parsed leniently;
* typed feeds (numbers already typed), where only null and NaN are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.numeric import nan_to_null, parse_decimal
from ratingscope.functions.ratings import combined_mpg, efficiency_band, fuel_intensity
from ratingscope.functions.text import is_missing_token, missing_to_null, strip_outer
from ratingscope.schema import (
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    VALID_RANGES,
)

_FLOAT_TYPES = (T.FloatType, T.DoubleType)


def require_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[str]:
    """Fail before any job when a required column is absent; return the extra columns.

    The error lists the absent names in ascending order.  Extra columns are returned in
    ascending order; later steps keep them.  Only the schema is consulted.
    """
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return sorted(c for c in df.columns if c not in set(required))


def required_columns_report(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named input: its extra (pass-through) columns, after the required check."""
    rows = [(name, require_columns(df)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, extra_columns array<string>")


def _is_text_table(df: DataFrame) -> bool:
    """A rating table delivered as text has its number columns typed as strings."""
    types = dict(df.dtypes)
    return all(types.get(c) == "string" for c in NUMBER_COLUMNS)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOAT_TYPES)


def missing_cell(df: DataFrame, name: str, tokens: bool) -> Column:
    """True when the raw cell is missing: null, a missing token (text tables) or NaN."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if tokens and isinstance(dtype, T.StringType):
        return is_missing_token(c)
    if isinstance(dtype, _FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def stripped_text(df: DataFrame, name: str, tokens: bool) -> Column:
    """A text column with missing tokens nulled (text tables) and outer white space removed."""
    c = F.col(name).cast("string")
    if tokens:
        c = missing_to_null(c)
    return strip_outer(c)


def parsed_number(df: DataFrame, name: str, tokens: bool) -> Column:
    """A number column as a double: lenient parse of text, or a cast with NaN as null."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        if tokens:
            c = missing_to_null(c)
        return parse_decimal(c)
    return nan_to_null(c.cast("double"))


def normalized_columns(df: DataFrame, tokens: bool | None = None) -> list[Column]:
    """Every column of the raw table, text stripped and numbers parsed, in input order.

    This is the form in which duplicate rows are compared.  Extra columns pass through
    (floating-point NaN read as null, so that missing values compare equal).
    """
    if tokens is None:
        tokens = _is_text_table(df)
    cols = []
    for name in df.columns:
        if name in TEXT_COLUMNS:
            cols.append(stripped_text(df, name, tokens).alias(name))
        elif name in NUMBER_COLUMNS:
            cols.append(parsed_number(df, name, tokens).alias(name))
        elif _is_float(df, name):
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def trim_strings(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """The six text columns, missing values as null and outer white space stripped."""
    if tokens is None:
        tokens = _is_text_table(df)
    return df.select(*[stripped_text(df, c, tokens).alias(c) for c in TEXT_COLUMNS])


def coerce_numeric(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """The five number columns as doubles; anything that is not a decimal literal is null."""
    if tokens is None:
        tokens = _is_text_table(df)
    return df.select(*[parsed_number(df, c, tokens).alias(c) for c in NUMBER_COLUMNS])


def _range_checks(prefix: str = "") -> dict[str, Column]:
    """Per number column: a boolean that is true only for a present, in-range value."""
    checks = {}
    for name, (low, high) in VALID_RANGES.items():
        c = F.col(prefix + name)
        ok = c.between(F.lit(float(low)), F.lit(float(high)))
        if name == "year":
            ok = ok & (c == F.floor(c))
        checks[name] = F.coalesce(ok, F.lit(False))
    return checks


def valid_row(prefix: str = "") -> Column:
    """True when year is whole and every number is within its inclusive range; null fails."""
    out = None
    for ok in _range_checks(prefix).values():
        out = ok if out is None else out & ok
    return out


def failed_checks(prefix: str = "") -> Column:
    """Names of the failed checks, in the order year, displ, cyl, cty, hwy."""
    flags = [F.when(~ok, F.lit(name)) for name, ok in _range_checks(prefix).items()]
    return F.array_compact(F.array(*flags))


def normalize(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """Strip text and parse numbers of every row; no range check, every row kept."""
    return df.select(*normalized_columns(df, tokens))


def _parsed_once(df: DataFrame, tokens: bool | None) -> DataFrame:
    """Normalised rows, computed once per row before any range check.

    The one-element ``inline`` materialises the parsed values: a filter above it cannot
    be pushed down into the parsing projection, where it would repeat every parse
    expression inside one oversized generated method.
    """
    if tokens is None:
        tokens = _is_text_table(df)
    by_name = dict(zip(df.columns, normalized_columns(df, tokens)))
    # Only the five numbers (always needed by the range check) pass through the
    # barrier; every other column stays outside it, where unused ones are pruned.
    numbers = F.inline(F.array(F.struct(*[by_name[c] for c in NUMBER_COLUMNS])))
    others = [by_name[c] for c in df.columns if c not in NUMBER_COLUMNS]
    return df.select(*others, numbers).select(*df.columns)


def typed_clean(normalized: DataFrame) -> DataFrame:
    """Cast the validated number columns to their clean types and add derived measures."""
    cty, hwy = F.col("cty"), F.col("hwy")
    typed = normalized.withColumns(
        {
            "year": F.col("year").cast("int"),
            "displ": F.col("displ").cast("double"),
            "cyl": F.col("cyl").cast("double"),
            "cty": cty.cast("double"),
            "hwy": hwy.cast("double"),
        }
    )
    return typed.withColumns(
        {
            "combined_mpg": combined_mpg(F.col("cty"), F.col("hwy")),
            "fuel_intensity_gal_per_100mi": fuel_intensity(F.col("cty"), F.col("hwy")),
        }
    ).withColumn("efficiency_band", efficiency_band(F.col("combined_mpg")))


def range_filter(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """Rows whose parsed numbers pass every range, year as int and other numbers as doubles."""
    require_columns(df)
    normalized = _parsed_once(df, tokens).filter(valid_row())
    return normalized.withColumns(
        {
            "year": F.col("year").cast("int"),
            "cyl": F.col("cyl").cast("double"),
            "cty": F.col("cty").cast("double"),
            "hwy": F.col("hwy").cast("double"),
        }
    )


def clean_table(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """Validated rows with combined_mpg, fuel_intensity_gal_per_100mi and efficiency_band.

    Columns keep input order (extra columns included) with the three derived ones
    appended.  Repeated rows all stay.  The required-column check runs first.
    """
    require_columns(df)
    return typed_clean(_parsed_once(df, tokens).filter(valid_row()))


def invalid_rows(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """Every row the range check removes, raw values unchanged, with its failed checks."""
    require_columns(df)
    parsed = [parsed_number(df, c, tokens if tokens is not None else _is_text_table(df)).alias(
        f"_parsed_{c}") for c in NUMBER_COLUMNS]
    with_parsed = df.select("*", *parsed)
    return (
        with_parsed.filter(~valid_row("_parsed_"))
        .withColumn("failed_checks", failed_checks("_parsed_"))
        .drop(*[f"_parsed_{c}" for c in NUMBER_COLUMNS])
    )
