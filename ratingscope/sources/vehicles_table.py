"""The queryable clean table ``vehicles``, stored as Parquet split by model year."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.schema import CLEAN_SCHEMA

VEHICLES = "vehicles"


def write_vehicles(clean: DataFrame, path: str) -> None:
    """Store clean rows under ``path`` partitioned by year, replacing earlier content.

    Rows are sorted by class and maker inside each task so Parquet statistics let
    filters on those columns skip row groups; a filter on year reads one folder.  No
    shuffle is added: each task writes its own file per year it holds, so a year with
    most of the rows is still written by every task.
    """
    (
        clean.select(*CLEAN_SCHEMA.fieldNames())
        .sortWithinPartitions("year", "class", "manufacturer")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def read_vehicles(spark: SparkSession, path: str, view: str = VEHICLES) -> DataFrame:
    """Read the stored table back in clean column order and register it as a view."""
    df = spark.read.parquet(path).select(*CLEAN_SCHEMA.fieldNames())
    df.createOrReplaceTempView(view)
    return df


def table_sink(clean: DataFrame, path: str, view: str = VEHICLES) -> DataFrame:
    """Write ``vehicles`` split by year, then return it as read back (and as a view)."""
    write_vehicles(clean, path)
    return read_vehicles(clean.sparkSession, path, view)


def replace_model_year(delivery: DataFrame, path: str, year: int, view: str = VEHICLES) -> DataFrame:
    """Put the delivery's rows of one model year in the place of those stored under ``path``.

    Only that year is written, so the other years' files stay as they are.  The new files
    are staged first and take the place of the old ones when all are written: a run stopped
    while writing leaves the old year readable.  An empty delivery empties the year.
    """
    rows = delivery.select(*CLEAN_SCHEMA.fieldNames()).filter(F.col("year") == year)
    if rows.isEmpty():
        # Without rows there is no partition to replace, and nothing that could stop half-way.
        rows.drop("year").write.mode("overwrite").parquet(os.path.join(path, f"year={year}"))
    else:
        ordered = rows.sortWithinPartitions("class", "manufacturer")
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return read_vehicles(delivery.sparkSession, path, view)
