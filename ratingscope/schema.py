"""Column names, valid ranges and missing-value conventions of rating tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns every rating input must carry, in their natural order.
REQUIRED_COLUMNS = (
    "manufacturer",
    "model",
    "displ",
    "year",
    "cyl",
    "trans",
    "drv",
    "cty",
    "hwy",
    "fl",
    "class",
)

# Free-text columns: stripped of outer white space, case and inner text kept.
TEXT_COLUMNS = ("manufacturer", "model", "trans", "drv", "fl", "class")

# Numeric columns: parsed leniently from text, then range-checked.
NUMBER_COLUMNS = ("displ", "year", "cyl", "cty", "hwy")

# Inclusive valid ranges of the numeric columns, in the order checks are reported.
VALID_RANGES = {
    "year": (1980, 2030),
    "displ": (0.5, 10.0),
    "cyl": (2, 16),
    "cty": (5, 100),
    "hwy": (5, 100),
}

# Columns derived for every clean row.
DERIVED_COLUMNS = ("combined_mpg", "fuel_intensity_gal_per_100mi", "efficiency_band")

CLEAN_COLUMNS = REQUIRED_COLUMNS + DERIVED_COLUMNS

# Texts that delimited rating files use for a missing value; a field equal to one of
# them (exactly, no stripping) is read as null.  These are the standard tokens of
# common CSV readers: the empty field, then the 18 spelled-out forms.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters stripped from both ends of text: the Unicode White_Space characters plus
# the four information separators U+001C to U+001F (29 characters in all).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal literal: optional sign, digits with an optional point and fraction (or a
# point and digits), then an optional exponent.
DECIMAL_LITERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Efficiency bands of combined MPG: right-closed upper edges and their labels, in order.
BAND_EDGES = (18.0, 23.0, 28.0)
BAND_LABELS = ("Low", "Moderate", "Efficient", "High")

# Engine-size segments: left-closed upper edges (litres) and their labels, in order.
SEGMENT_EDGES = (2.0, 3.0)
SEGMENT_LABELS = ("<2.0L", "2.0-2.9L", "3.0L+")

# Weights of city and highway driving in the combined rating.
CITY_WEIGHT = 0.55
HIGHWAY_WEIGHT = 0.45

# A maker enters maker benchmarks only with at least this many distinct model names.
MIN_DISTINCT_MODELS = 3

# Keys of the model-year grain.
MODEL_KEYS = ("manufacturer", "model")
MODEL_YEAR_KEYS = ("manufacturer", "model", "year")

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("displ", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cyl", T.DoubleType()),
        T.StructField("trans", T.StringType()),
        T.StructField("drv", T.StringType()),
        T.StructField("cty", T.DoubleType()),
        T.StructField("hwy", T.DoubleType()),
        T.StructField("fl", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("combined_mpg", T.DoubleType()),
        T.StructField("fuel_intensity_gal_per_100mi", T.DoubleType()),
        T.StructField("efficiency_band", T.StringType()),
    ]
)

# Typed rating feed: delivery columns, then the eleven rating columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lab", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("displ", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cyl", T.IntegerType()),
        T.StructField("trans", T.StringType()),
        T.StructField("drv", T.StringType()),
        T.StructField("cty", T.IntegerType()),
        T.StructField("hwy", T.IntegerType()),
        T.StructField("fl", T.StringType()),
        T.StructField("class", T.StringType()),
    ]
)
