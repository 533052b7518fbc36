"""The summary record: quality, coverage, medians, year benchmarks, paired comparison,
class extremes and top maker, as one flat row or as a nested document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.operators.benchmarks import (
    class_extremes,
    class_medians,
    drivetrain_medians,
    manufacturer_medians,
    model_year_groups,
    overall_stats,
    top_manufacturer,
    year_medians,
)
from ratingscope.operators.comparison import PAIRED_COMPARISON_COLUMNS, changes_from_groups, comparison_record
from ratingscope.operators.frames import side_by_side
from ratingscope.operators.inference import BOOTSTRAP_RESAMPLES, BOOTSTRAP_SEED
from ratingscope.operators.quality import QUALITY_COLUMNS
from ratingscope.session import materialize

YEAR_FIELDS = ("models", "median_city_mpg", "median_highway_mpg", "median_combined_mpg", "median_fuel_intensity")
OVERALL_FIELDS = ("manufacturer_count", "model_count", "median_highway_mpg", "median_city_mpg", "median_combined_mpg")
EXTREME_FIELDS = (
    "most_efficient_class",
    "most_efficient_class_median_mpg",
    "least_efficient_class",
    "least_efficient_class_median_mpg",
)
TOP_FIELDS = ("manufacturer_minimum_distinct_models", "top_manufacturer", "top_manufacturer_median_mpg")

SUMMARY_COLUMNS = (
    *QUALITY_COLUMNS,
    "years",
    "first_year_observations",
    "last_year_observations",
    *OVERALL_FIELDS,
    *[f"first_year_{f}" for f in YEAR_FIELDS],
    *[f"last_year_{f}" for f in YEAR_FIELDS],
    *PAIRED_COMPARISON_COLUMNS,
    *EXTREME_FIELDS,
    *TOP_FIELDS,
)


def _year_row(year_meds: DataFrame, year: int, prefix: str) -> DataFrame:
    row = year_meds.filter(F.col("year") == year)
    return row.select(*[F.col(f).alias(f"{prefix}_{f}") for f in YEAR_FIELDS])


def summary_parts(
    quality: DataFrame,
    clean: DataFrame,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> dict[str, DataFrame]:
    """The summary row and the benchmark frames it is built from.

    The model-year groups (null keys kept) are stored.  They serve the periods, the rows per
    year, the year and maker medians, the number of names and the paired comparison.  The
    other benchmarks have few groups, which each task folds before anything moves.
    Keys: ``summary`` (the flat row), ``model_years``, ``year_medians``,
    ``class_medians``, ``drivetrain_medians``, ``manufacturer_medians``.
    """
    groups = materialize(model_year_groups(clean))
    older, newer, changes = changes_from_groups(groups)
    model_years = groups.filter(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
    year_meds = year_medians(model_years)
    makers = manufacturer_medians(model_years)
    classes = class_medians(clean)
    overall = overall_stats(clean, groups)
    by_year = groups.filter(F.col("year").isin(older, newer)).agg(
        F.sum(F.when(F.col("year") == older, F.col("configurations")).otherwise(0)).cast("long").alias(
            "first_year_observations"
        ),
        F.sum(F.when(F.col("year") == newer, F.col("configurations")).otherwise(0)).cast("long").alias(
            "last_year_observations"
        ),
    )
    parts = [
        quality.select(*QUALITY_COLUMNS),
        overall.select(F.array("first_year", "last_year").alias("years"), *OVERALL_FIELDS),
        by_year,
        _year_row(year_meds, older, "first_year"),
        _year_row(year_meds, newer, "last_year"),
        comparison_record(older, newer, changes, resamples, seed),
        class_extremes(classes),
        top_manufacturer(makers),
    ]
    return {
        "summary": side_by_side(*parts).select(*SUMMARY_COLUMNS),
        "model_years": model_years,
        "year_medians": year_meds,
        "class_medians": classes,
        "drivetrain_medians": drivetrain_medians(clean),
        "manufacturer_medians": makers,
    }


def summary_metrics(
    quality: DataFrame,
    clean: DataFrame,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """The flat summary row.  Fails when the comparison or the maker benchmark fails."""
    return summary_parts(quality, clean, resamples, seed)["summary"]


# --- Nested document form --------------------------------------------------------------

_YEAR_STRUCT = T.StructType(
    [T.StructField("models", T.LongType())] + [T.StructField(f, T.DoubleType()) for f in YEAR_FIELDS[1:]]
)
_PAIRED_STRUCT = T.StructType(
    [
        T.StructField("older_year", T.IntegerType()),
        T.StructField("newer_year", T.IntegerType()),
        T.StructField("paired_models", T.LongType()),
        T.StructField("median_change_mpg", T.DoubleType()),
        T.StructField("bootstrap_95_ci_mpg", T.ArrayType(T.DoubleType())),
        T.StructField("models_improved", T.LongType()),
        T.StructField("models_unchanged", T.LongType()),
        T.StructField("models_declined", T.LongType()),
        T.StructField("wilcoxon_statistic", T.DoubleType()),
        T.StructField("wilcoxon_pvalue", T.DoubleType()),
    ]
)

# Fixed schema of the stored summary document (17 fields, in order).
SUMMARY_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("data_quality", T.StructType([T.StructField(c, T.LongType()) for c in QUALITY_COLUMNS])),
        T.StructField("years", T.ArrayType(T.IntegerType())),
        T.StructField("source_observations_by_year", T.MapType(T.StringType(), T.LongType())),
        T.StructField("manufacturer_count", T.LongType()),
        T.StructField("model_count", T.LongType()),
        T.StructField("median_highway_mpg", T.DoubleType()),
        T.StructField("median_city_mpg", T.DoubleType()),
        T.StructField("median_combined_mpg", T.DoubleType()),
        T.StructField("year_comparison", T.MapType(T.StringType(), _YEAR_STRUCT)),
        T.StructField("paired_comparison", _PAIRED_STRUCT),
        T.StructField("most_efficient_class", T.StringType()),
        T.StructField("most_efficient_class_median_mpg", T.DoubleType()),
        T.StructField("least_efficient_class", T.StringType()),
        T.StructField("least_efficient_class_median_mpg", T.DoubleType()),
        T.StructField("manufacturer_minimum_distinct_models", T.IntegerType()),
        T.StructField("top_manufacturer", T.StringType()),
        T.StructField("top_manufacturer_median_mpg", T.DoubleType()),
    ]
)


def nest_summary(flat: DataFrame) -> DataFrame:
    """The flat summary row as the nested 17-field document."""
    first = F.col("years")[0].cast("string")
    last = F.col("years")[1].cast("string")

    def year_struct(prefix: str):
        return F.struct(*[F.col(f"{prefix}_{f}").alias(f) for f in YEAR_FIELDS])

    return flat.select(
        F.struct(*QUALITY_COLUMNS).alias("data_quality"),
        "years",
        F.map_from_arrays(
            F.array(first, last), F.array("first_year_observations", "last_year_observations")
        ).alias("source_observations_by_year"),
        *OVERALL_FIELDS,
        F.map_from_arrays(F.array(first, last), F.array(year_struct("first_year"), year_struct("last_year"))).alias(
            "year_comparison"
        ),
        F.struct(*PAIRED_COMPARISON_COLUMNS).alias("paired_comparison"),
        *EXTREME_FIELDS,
        *TOP_FIELDS,
    )


def flatten_summary(doc: DataFrame) -> DataFrame:
    """The nested document back as the flat summary row."""
    first = F.col("years")[0].cast("string")
    last = F.col("years")[1].cast("string")
    by_year = F.col("source_observations_by_year")
    comp = F.col("year_comparison")
    return doc.select(
        *[F.col(f"data_quality.{c}").alias(c) for c in QUALITY_COLUMNS],
        "years",
        by_year[first].alias("first_year_observations"),
        by_year[last].alias("last_year_observations"),
        *OVERALL_FIELDS,
        *[comp[first][f].alias(f"first_year_{f}") for f in YEAR_FIELDS],
        *[comp[last][f].alias(f"last_year_{f}") for f in YEAR_FIELDS],
        *[F.col(f"paired_comparison.{c}").alias(c) for c in PAIRED_COMPARISON_COLUMNS],
        *EXTREME_FIELDS,
        *TOP_FIELDS,
    )
