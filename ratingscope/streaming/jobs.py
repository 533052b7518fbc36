"""Streaming jobs over the rating feed.

* ``start_clean_ingest``: clean each micro-batch and append it to a Parquet table
  through the exactly-once file sink.
* ``start_quality_counters``: running quality counters; duplicates are found across
  batches by a digest a distinct row in Spark's state store, whose first occurrences are
  unioned with the raw rows, so each micro-batch carries both.
* ``start_year_balance``: running per-year counts, distinct maker:model pairs and means.
* ``start_model_year_upsert``: a stored model-year median table, where every key a
  batch touches is replaced by its figures over all rows so far.  The exact median
  buffers live in Spark's state store, so a batch never re-reads earlier rows, and only
  the table's buckets with such keys are written again.

Every job checkpoints to a caller-given folder and resumes from it after a stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.functions.numeric import round_half_away
from ratingscope.operators.cleaning import (
    clean_table,
    missing_cell,
    normalized_columns,
    valid_row,
)
from ratingscope.operators.quality import QUALITY_COLUMNS, row_digest
from ratingscope.schema import MODEL_YEAR_KEYS
from ratingscope.streaming.buckets import BucketedTable
from ratingscope.streaming.versions import BatchVersions

COUNTERS = "counters"
YEARS = "years"
MODEL_YEARS = "model_years"


def _start(df: DataFrame, checkpoint: str, available_now: bool, name: str):
    writer = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def start_clean_ingest(
    feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the clean rows of every micro-batch to the Parquet table at ``table_path``."""
    clean = clean_table(feed, tokens=False)
    return _start(clean, checkpoint, available_now, "clean_ingest").format("parquet").outputMode(
        "append"
    ).start(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table; the sink's log lists only files of committed batches."""
    return spark.read.parquet(table_path)


def first_seen(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct combination of ``keys``, in the micro-batch in which it first occurs.

    An aggregation merges equal rows within each task before they are shuffled, which
    ``dropDuplicates`` does not: a row repeated by a third of a batch reaches the task that
    holds its state as one row from each task.  The query needs the update output mode.
    """
    # All rows of a micro-batch share its time, also when it is replayed.
    timed = rows.select(*keys, F.current_timestamp().alias("_batch"))
    seen = timed.groupBy(*keys).agg(F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch"))
    return seen.filter("_first_batch = _last_batch").select(*keys)


# --- Quality counters --------------------------------------------------------------------


def _tagged_rows(feed: DataFrame) -> DataFrame:
    """One row for each raw row and one for each distinct normalised row when it first occurs."""
    missing = reduce(
        lambda a, b: a + b, [F.when(missing_cell(feed, c, False), 1).otherwise(0) for c in feed.columns]
    )
    normalized = feed.select(*normalized_columns(feed, False), missing.alias("_missing"))
    rows = normalized.select(
        F.lit(1).alias("_row"), valid_row().cast("int").alias("_valid"), "_missing", F.lit(0).alias("_first")
    )
    digests = normalized.select(*[d.alias(f"_digest{i}") for i, d in enumerate(row_digest(feed.columns))])
    firsts = first_seen(digests, digests.columns).select(
        F.lit(0).alias("_row"), F.lit(0).alias("_valid"), F.lit(0).alias("_missing"), F.lit(1).alias("_first")
    )
    return rows.unionByName(firsts)


def _counter_delta(batch: DataFrame) -> DataFrame:
    return batch.agg(
        *[
            F.coalesce(F.sum(flag), F.lit(0)).alias(name)
            for flag, name in (("_row", "rows"), ("_valid", "clean"), ("_first", "distinct"), ("_missing", "missing"))
        ]
    )


def start_quality_counters(
    feed: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish the feed's quality counters over all rows read so far after each batch."""
    spark = feed.sparkSession
    versions = BatchVersions(spark, state_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = _counter_delta(batch)
        prev = versions.previous(COUNTERS, batch_id)
        if prev is None:
            totals = delta
        else:
            totals = (
                prev.select("_rows", "_clean", "_distinct", "_missing")
                .unionByName(delta.select(
                    F.col("rows").alias("_rows"), F.col("clean").alias("_clean"),
                    F.col("distinct").alias("_distinct"), F.col("missing").alias("_missing")))
                .agg(
                    F.sum("_rows").alias("rows"), F.sum("_clean").alias("clean"),
                    F.sum("_distinct").alias("distinct"), F.sum("_missing").alias("missing"),
                )
            )
        out = totals.select(
            F.col("rows").cast("long").alias("_rows"),
            F.col("clean").cast("long").alias("_clean"),
            F.col("distinct").cast("long").alias("_distinct"),
            F.col("missing").cast("long").alias("_missing"),
        )
        versions.write(COUNTERS, batch_id, out.coalesce(1))
        versions.commit(batch_id)

    tagged = _tagged_rows(feed)
    return (
        _start(tagged, checkpoint, available_now, "quality_counters").outputMode("update").foreachBatch(fold).start()
    )


def published_counters(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> DataFrame:
    """The counters row published after ``batch_id`` (default: the latest)."""
    versions = BatchVersions(spark, state_dir)
    df = versions.latest(COUNTERS) if batch_id is None else versions.read(COUNTERS, batch_id)
    if df is None:
        df = spark.createDataFrame([(0, 0, 0, 0)], "_rows long, _clean long, _distinct long, _missing long")
    return df.select(
        F.col("_rows").alias("rows_raw"),
        F.col("_clean").alias("rows_clean"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows_detected"),
        (F.col("_rows") - F.col("_clean")).alias("invalid_rows_removed"),
        F.col("_missing").alias("null_cells_raw"),
    ).select(*QUALITY_COLUMNS)


# --- Per-year balance ----------------------------------------------------------------------


def start_year_balance(
    feed: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish per-year rows, distinct maker:model pairs and rating sums after each batch."""
    spark = feed.sparkSession
    versions = BatchVersions(spark, state_dir)
    clean = clean_table(feed, tokens=False).withColumn(
        "_pair", F.concat("manufacturer", F.lit(":"), "model")
    )
    rows = clean.select(
        "year", "_pair", "cty", "hwy", "combined_mpg", F.lit(1).alias("_row"), F.lit(0).alias("_first")
    )
    firsts = (
        first_seen(clean.filter(F.col("_pair").isNotNull()), ["year", "_pair"])
        .select(
            "year", "_pair",
            F.lit(0.0).alias("cty"), F.lit(0.0).alias("hwy"), F.lit(0.0).alias("combined_mpg"),
            F.lit(0).alias("_row"), F.lit(1).alias("_first"),
        )
    )
    sums = ["_rows", "_pairs", "_cty", "_hwy", "_mpg"]

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("year").agg(
            F.sum("_row").cast("long").alias("_rows"),
            F.sum("_first").cast("long").alias("_pairs"),
            F.sum(F.col("cty") * F.col("_row")).alias("_cty"),
            F.sum(F.col("hwy") * F.col("_row")).alias("_hwy"),
            F.sum(F.col("combined_mpg") * F.col("_row")).alias("_mpg"),
        )
        prev = versions.previous(YEARS, batch_id)
        merged = delta if prev is None else prev.unionByName(delta)
        totals = merged.groupBy("year").agg(*[F.sum(c).alias(c) for c in sums])
        versions.write(YEARS, batch_id, totals.coalesce(1))
        versions.commit(batch_id)

    tagged = rows.unionByName(firsts)
    return _start(tagged, checkpoint, available_now, "year_balance").outputMode("update").foreachBatch(fold).start()


def published_year_balance(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> DataFrame:
    versions = BatchVersions(spark, state_dir)
    df = versions.latest(YEARS) if batch_id is None else versions.read(YEARS, batch_id)
    if df is None:
        df = spark.createDataFrame([], "year int, _rows long, _pairs long, _cty double, _hwy double, _mpg double")
    n = F.col("_rows")
    return df.select(
        "year",
        F.col("_rows").alias("source_observations"),
        F.col("_pairs").alias("distinct_models"),
        round_half_away(F.col("_cty") / n, 2).alias("avg_city_mpg"),
        round_half_away(F.col("_hwy") / n, 2).alias("avg_highway_mpg"),
        round_half_away(F.col("_mpg") / n, 2).alias("avg_combined_mpg"),
    ).orderBy("year")


# --- Model-year upsert ----------------------------------------------------------------------


def _model_years(spark: SparkSession, state_dir: str) -> BucketedTable:
    return BucketedTable(spark, state_dir, MODEL_YEARS, list(MODEL_YEAR_KEYS))


def start_model_year_upsert(
    feed: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a stored model-year median table current: touched keys are replaced per batch.

    A streaming aggregation in update mode holds, per model-year key, the exact median
    buffers (one count per distinct value) in Spark's checkpointed state store and emits
    each key a batch touched with its figures over all rows so far; the sink replaces
    those keys in the stored table.
    """
    table = _model_years(feed.sparkSession, state_dir)
    clean = clean_table(feed, tokens=False).filter(
        F.col("manufacturer").isNotNull() & F.col("model").isNotNull()
    )
    figures = clean.groupBy(*MODEL_YEAR_KEYS).agg(
        F.count(F.lit(1)).alias("configurations"),
        F.median("cty").alias("median_city_mpg"),
        F.median("hwy").alias("median_highway_mpg"),
        F.median("combined_mpg").alias("median_combined_mpg"),
        F.median("fuel_intensity_gal_per_100mi").alias("median_fuel_intensity"),
    )
    return (
        _start(figures, checkpoint, available_now, "model_year_upsert")
        .outputMode("update")
        .foreachBatch(table.upsert)
        .start()
    )


def stored_model_years(spark: SparkSession, state_dir: str) -> DataFrame:
    """The table after the last committed batch."""
    df = _model_years(spark, state_dir).read()
    if df is None:
        df = spark.createDataFrame(
            [],
            "manufacturer string, model string, year int, configurations long, median_city_mpg double, "
            "median_highway_mpg double, median_combined_mpg double, median_fuel_intensity double",
        )
    return df
