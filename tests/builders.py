"""Small rating tables built in tests (all values invented for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.schema import REQUIRED_COLUMNS

DEFAULT_ROW = {
    "manufacturer": "velda",
    "model": "mira",
    "displ": 1.8,
    "year": 2011,
    "cyl": 3,
    "trans": "auto(s5)",
    "drv": "r",
    "cty": 24,
    "hwy": 36,
    "fl": "d",
    "class": "minivan",
}

TYPED_DDL = (
    "manufacturer string, model string, displ double, year int, cyl int, trans string, drv string, "
    "cty int, hwy int, fl string, class string"
)
TEXT_DDL = ", ".join(f"`{c}` string" for c in REQUIRED_COLUMNS)


def typed_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows over the default row, with typed number columns."""
    full = [tuple({**DEFAULT_ROW, **r}[c] for c in REQUIRED_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TYPED_DDL)


def text_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows over the default row with every field as text, as delimited files deliver them."""
    out = []
    for r in rows:
        merged = {**{k: str(v) for k, v in DEFAULT_ROW.items()}, **r}
        out.append(tuple(merged[c] for c in REQUIRED_COLUMNS))
    return spark.createDataFrame(out, TEXT_DDL)


# Maker, model, class, displacement, then the rating in 2001 and in 2011.  City and highway
# ratings are equal, so the combined rating is the same number.
PANEL = [
    ("norrin", "alto", "wagon", 1.2, 30, 33),
    ("norrin", "brio", "wagon", 1.6, 28, 27),
    ("norrin", "corso", "van", 2.4, 20, 22),
    ("okta", "delta", "van", 2.4, 18, 18),
    ("okta", "echo", "truck", 3.6, 12, 16),
    ("okta", "fjord", "truck", 4.0, 14, 9),
    ("okta", "gamma", "wagon", 1.8, 25, 31),
]


def panel_rows() -> list[dict]:
    """Seven models in two years (14 rows)."""
    return [
        {"manufacturer": maker, "model": model, "class": kind, "displ": displ, "year": year, "cty": mpg, "hwy": mpg}
        for maker, model, kind, displ, *ratings in PANEL
        for year, mpg in zip((2001, 2011), ratings)
    ]


def panel(spark: SparkSession) -> DataFrame:
    return typed_rows(spark, panel_rows())
