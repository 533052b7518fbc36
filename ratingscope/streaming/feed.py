"""Reading the rating feed as a stream of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratingscope.schema import FEED_SCHEMA

FEED_FILES = "rating_submissions*.parquet"


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
    schema: StructType = FEED_SCHEMA,
) -> DataFrame:
    """The feed files under ``source_dir`` matching ``pattern``, read as they arrive.

    What matches may be single files or folders of part files; new files are picked up in
    either.

    Files are taken in arrival (modification-time) order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(os.path.join(source_dir, pattern))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with the available-now trigger has read everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
