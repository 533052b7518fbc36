"""Running the titled report statements over the ``vehicles`` view."""

from __future__ import annotations

import os
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.session import materialize
from ratingscope.sources.vehicles_table import VEHICLES

#: ``monotonically_increasing_id`` counts a partition's rows in its lower 33 bits.
PARTITION_BITS = 33

#: Column that keeps the order of a stored result; it is taken away on reading.
ROW_ORDER = "_row_order"


class Result(NamedTuple):
    """One statement's result; ``rows`` is lazy."""

    query_id: int
    position: int
    title: str
    rows: DataFrame


def run_statements(
    spark: SparkSession, vehicles: DataFrame, statements: DataFrame, view: str = VEHICLES
) -> list[Result]:
    """Register ``vehicles`` under ``view`` and plan each statement, in run order.

    A missing title is ``Query <position>``.  The statement table is a small fixed list
    (one row per report statement), so it is read on the driver.
    """
    vehicles.createOrReplaceTempView(view)
    rows = statements.select("query_id", "position", "title", "statement").orderBy("position", "query_id").collect()
    return [
        Result(r.query_id, r.position, f"Query {r.position}" if r.title is None else r.title, spark.sql(r.statement))
        for r in rows
    ]


def _json(rows: DataFrame) -> Column:
    names = [c.replace("`", "``") for c in rows.columns]
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in names]), {"ignoreNullFields": "false"})


def results_as_rows(spark: SparkSession, results: list[Result]) -> DataFrame:
    """All results in one table: each result row as JSON, numbered in its result's order.

    ``row_order`` starts at 1 and follows the statement's own ORDER BY.  A result without
    rows has one row with ``row_order`` 0 and no JSON; ``columns`` names its columns all
    the same.  Rows are numbered by partition, so a long result is never in one task.
    """
    titles = spark.createDataFrame(
        [(r.query_id, r.position, r.title, r.rows.columns) for r in results],
        "query_id long, position int, title string, columns array<string>",
    )
    if not results:
        return titles.withColumns({"row_order": F.lit(0).cast("long"), "row_json": F.lit(None).cast("string")})
    frames = [
        r.rows.select(F.lit(r.query_id).cast("long").alias("query_id"), F.monotonically_increasing_id().alias("id"), _json(r.rows).alias("row_json"))
        for r in results
    ]
    rows = materialize(reduce(DataFrame.union, frames)).withColumn("part", F.shiftright("id", PARTITION_BITS))
    earlier = Window.partitionBy("query_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("query_id", "part").count().select(
        "query_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    place = F.col("before") + F.col("id").bitwiseAND((1 << PARTITION_BITS) - 1) + 1
    numbered = rows.join(offsets, ["query_id", "part"]).select("query_id", place.alias("row_order"), "row_json")
    return titles.join(numbered, "query_id", "left").withColumn("row_order", F.coalesce("row_order", F.lit(0)))


def _storable(rows: DataFrame) -> DataFrame:
    """The rows with a name of its own for each column, and text for columns of nulls only."""
    seen: Counter = Counter()
    names = []
    for name in rows.columns:
        seen[name.lower()] += 1
        names.append(name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}")
    named = rows.toDF(*names)
    return named.select(*[F.col(f"`{n.replace('`', '``')}`").cast("string").alias(n) if t == "void" else named[f"`{n.replace('`', '``')}`"] for n, t in named.dtypes])


def _result_folder(path: str, position: int, query_id: int) -> str:
    return os.path.join(f"{path}_results", f"{position}-{query_id}")


def write_results(spark: SparkSession, results: list[Result], path: str) -> None:
    """Store each result as a dataset with its own columns and types, and a list of them.

    The list (``query_id``, ``position``, ``title``) is written under ``path`` after all
    results, so it never names one that is not complete.  A result without rows keeps its
    columns.  Earlier results of the same statements are replaced.
    """
    for result in results:
        rows = _storable(result.rows).withColumn(ROW_ORDER, F.monotonically_increasing_id())
        rows.write.mode("overwrite").parquet(_result_folder(path, result.position, result.query_id))
    listed = spark.createDataFrame([r[:3] for r in results], "query_id long, position int, title string")
    listed.coalesce(1).write.mode("overwrite").parquet(path)


def read_results(spark: SparkSession, path: str) -> list[Result]:
    """The results stored under ``path`` in run order, each with its rows in their order."""
    listed = spark.read.parquet(path).orderBy("position", "query_id").collect()
    return [
        Result(*r, spark.read.parquet(_result_folder(path, r.position, r.query_id)).orderBy(ROW_ORDER).drop(ROW_ORDER)) for r in listed
    ]
