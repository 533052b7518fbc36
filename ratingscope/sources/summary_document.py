"""Storing the summary record as a JSON document and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators.summary import SUMMARY_DOCUMENT_SCHEMA, flatten_summary, nest_summary


def write_summary_document(flat: DataFrame, path: str) -> None:
    """Write the one-row summary as one nested JSON document, nulls kept, replacing any earlier one."""
    nest_summary(flat).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_summary_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the document back with its fixed types and flatten it."""
    return flatten_summary(spark.read.schema(SUMMARY_DOCUMENT_SCHEMA).json(path))


def metrics_json(flat: DataFrame, path: str) -> DataFrame:
    """Store the summary document and return it as read back, flattened."""
    write_summary_document(flat, path)
    return read_summary_document(flat.sparkSession, path)
