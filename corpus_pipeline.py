"""The corpus pipeline: from raw documents to a mixed training corpus.

Toxic documents go, one document of each near-duplicate group stays, documents that
contain benchmark items go, personal data is replaced, and the sources are mixed by
weight.  Every stage is written as Parquet and read again by the next one, so a stopped
run loses one stage at most and no stage is computed twice.

Every row is a document of its own: ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import decontaminate, mixing, personal_data, queries, simhash, toxicity
from ratingscope.llm.text import text_key
from ratingscope.session import materialize
from ratingscope.sources.tables import table_path


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a number that no two rows share, and stores it so that it stays."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = queries.toxicity_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the smallest id, or any if all lack one."""
    rows = with_row_key(docs)
    # Missing ids come last, and the row decides between equal ones.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = simhash.near_duplicates(rows.withColumn("place", place), "place", shingle=3, max_bits=3)
    first = found.filter("place._row = component_id._row").select("place._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    # Only the text decides, so documents are told apart by it.
    keyed = docs.withColumn("_text", text_key(F.col("text")))
    leaks = decontaminate.contaminated(keyed, benchmark, "_text").select("_text").distinct()
    return keyed.join(leaks, "_text", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return personal_data.replace_personal_data(docs, queries.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training corpus: documents in the amounts that the source weights ask for."""
    rows = with_row_key(docs)
    return mixing.take_mix(rows, mixing.mix_plan(rows, row_key="_row"), "_row").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
