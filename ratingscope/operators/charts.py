"""Small chart datasets derived from the benchmarks (the plotting itself is left to callers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chart_year_series(year_meds: DataFrame) -> DataFrame:
    """Two rows per year: the city and highway median of model-year medians."""
    return year_meds.select(
        "year",
        F.inline(
            F.array(
                F.struct(F.lit("city").alias("series"), F.col("median_city_mpg").alias("value")),
                F.struct(F.lit("highway").alias("series"), F.col("median_highway_mpg").alias("value")),
            )
        ),
    ).orderBy("year", "series")


def chart_displacement_points(clean: DataFrame) -> DataFrame:
    """Weighted scatter points: one row per (year, displ, hwy) with its row count."""
    return clean.groupBy("year", "displ", "hwy").agg(F.count(F.lit(1)).alias("points"))


def chart_ranked_bars(class_meds: DataFrame, drive_meds: DataFrame, maker_meds: DataFrame) -> DataFrame:
    """Bars of the class, drivetrain and maker charts, numbered from 1 in ascending value."""
    bars = (
        class_meds.select(F.lit("class").alias("chart"), F.col("class").alias("label"), F.col("median_combined_mpg").alias("value"))
        .unionByName(drive_meds.select(F.lit("drivetrain").alias("chart"), F.col("drv").alias("label"), F.col("median_combined_mpg").alias("value")))
        .unionByName(maker_meds.select(F.lit("manufacturer").alias("chart"), F.col("manufacturer").alias("label"), F.col("median_combined_mpg").alias("value")))
    )
    order = Window.partitionBy("chart").orderBy(F.asc("value"), F.asc("label"))
    return bars.withColumn("position", F.row_number().over(order).cast("int")).orderBy("chart", "position")
