"""Pairing of model-year medians across two periods, and summaries of the change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.numeric import round_half_even
from ratingscope.operators.frames import side_by_side
from ratingscope.operators.ordered import exact_quantiles
from ratingscope.schema import MODEL_KEYS


def two_periods(clean: DataFrame, period_col: str = "year") -> tuple[int, int]:
    """The two distinct periods of the clean rows, older first.

    A bounded action: at most three distinct values reach the driver.  Raises
    ``ValueError`` unless there are exactly two.
    """
    found = sorted(r[0] for r in clean.select(period_col).distinct().limit(3).collect())
    if len(found) != 2 or any(v is None for v in found):
        raise ValueError(f"Two periods are needed for a comparison; found {found} (at most three are listed)")
    return int(found[0]), int(found[1])


def two_periods_frame(clean: DataFrame, period_col: str = "year") -> DataFrame:
    """One row (older_year, newer_year); fails at execution unless there are two periods."""
    stats = clean.agg(
        F.count_distinct(period_col).alias("_n"),
        F.min(period_col).alias("_lo"),
        F.max(period_col).alias("_hi"),
        F.max(F.col(period_col).isNull().cast("int")).alias("_nulls"),
    )
    ok = (F.col("_n") == 2) & (F.coalesce(F.col("_nulls"), F.lit(0)) == 0)
    seen = F.concat_ws(" to ", F.col("_lo").cast("string"), F.col("_hi").cast("string"))
    fail = F.raise_error(F.format_string("Two periods are needed for a comparison; found %d (%s)", F.col("_n"), seen))
    return stats.select(
        F.when(ok, F.col("_lo")).otherwise(fail).cast("int").alias("older_year"),
        F.when(ok, F.col("_hi")).otherwise(fail).cast("int").alias("newer_year"),
    )


def pair_periods(
    model_years: DataFrame,
    older: int,
    newer: int,
    value_col: str = "median_combined_mpg",
    keys: tuple[str, ...] = MODEL_KEYS,
    check_nonempty: bool = True,
) -> DataFrame:
    """One row per entity present in both periods: older_value and newer_value.

    Equivalent to an inner self-join of the model-year table on the entity keys, done
    as a single group-by on the keys (one shuffle of model-year rows).
    """
    year = F.col("year")
    paired = (
        model_years.filter(year.isin(older, newer))
        .groupBy(*keys)
        .agg(
            F.max(F.when(year == older, F.col(value_col))).alias("older_value"),
            F.max(F.when(year == newer, F.col(value_col))).alias("newer_value"),
            F.count_if(year == older).alias("_n_old"),
            F.count_if(year == newer).alias("_n_new"),
        )
        .filter((F.col("_n_old") > 0) & (F.col("_n_new") > 0))
        .drop("_n_old", "_n_new")
    )
    if check_nonempty and paired.isEmpty():
        raise ValueError(f"Nothing to compare: no model occurs in both {older} and {newer}")
    return paired


def paired_change(pairs: DataFrame) -> DataFrame:
    """Add change = newer_value - older_value."""
    return pairs.withColumn("change", F.col("newer_value") - F.col("older_value"))


def unpaired_models(model_years: DataFrame, older: int, newer: int) -> DataFrame:
    """Entities rated in only one of the two periods, with that period's configurations."""
    year = F.col("year")
    return (
        model_years.filter(year.isin(older, newer))
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count(F.lit(1)).alias("_periods"),
            F.min("year").alias("year"),
            F.sum("configurations").alias("configurations"),
        )
        .filter(F.col("_periods") == 1)
        .select(*MODEL_KEYS, F.col("year").cast("int"), F.col("configurations").cast("long"))
    )


def change_summary(changes: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pairs, exact median change and counts of improved, unchanged and declined entities.

    The median is read off distributed sorted positions, so a large set of pairs is
    never gathered into one task.
    """
    change = F.col("change")
    counts = changes.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("paired_models"),
        F.count_if(change > 0).alias("models_improved"),
        F.count_if(change == 0).alias("models_unchanged"),
        F.count_if(change < 0).alias("models_declined"),
    )
    median = exact_quantiles(changes, "change", [0.5], group_cols, names=["median_change_mpg"])
    if group_cols:
        joined = counts.join(median, list(group_cols), "left")
    else:
        joined = side_by_side(counts, median.unionByName(_null_median(changes)).agg(
            F.max("median_change_mpg").alias("median_change_mpg")))
    return joined.select(
        *group_cols,
        F.col("paired_models").cast("long"),
        "median_change_mpg",
        F.col("models_improved").cast("long"),
        F.col("models_unchanged").cast("long"),
        F.col("models_declined").cast("long"),
    )


def _null_median(changes: DataFrame) -> DataFrame:
    """A single null median row, so an empty input still yields a one-row summary."""
    return changes.sparkSession.range(1).select(F.lit(None).cast("double").alias("median_change_mpg"))


PAIRED_COLUMNS = ("older_value", "newer_value", "change")
DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def paired_describe(changes: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of older, newer and change, to 2 places.

    The three columns are stacked into (column, value) so that one distributed
    quantile pass serves all of them.
    """
    stacked = changes.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in PAIRED_COLUMNS]
            )
        )
    )
    moments = stacked.groupBy("_column").agg(
        F.count("_value").cast("double").alias("count"),
        F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("std"),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
    )
    quartiles = exact_quantiles(stacked, "_value", [0.25, 0.5, 0.75], ["_column"], names=["25%", "50%", "75%"])
    wide = moments.join(quartiles, "_column", "left")
    long = wide.select(
        "_column",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("statistic"),
                        F.lit(i).alias("_order"),
                        round_half_even(F.col(f"`{s}`"), 2).alias("_stat"),
                    )
                    for i, s in enumerate(DESCRIBE_STATISTICS)
                ]
            )
        ),
    )
    return (
        long.groupBy("statistic", "_order")
        .pivot("_column", list(PAIRED_COLUMNS))
        .agg(F.first("_stat"))
        .orderBy("_order")
        .select("statistic", *PAIRED_COLUMNS)
    )
