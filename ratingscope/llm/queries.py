"""The corpus operations over the tables of a data folder.

Each function takes the session and the folder, which holds ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``, and covers every document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import (
    decontaminate,
    language_model,
    mixing,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from ratingscope.plans.outputs import fresh_output_dir
from ratingscope.sources.tables import table_path

TOXIC_FROM = 0.3

#: Keys the surrogates for personal data; set the session value of this name to choose it.
SURROGATE_KEY = "ratingscope.llm.surrogateKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_share(doc_id: Column, parts: int) -> Column:
    """The part, from 0, into which the CRC-32 of an id puts a document."""
    return F.crc32(doc_id.cast("string")) % parts


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents freed of passages of 50 words and more that an earlier document has."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its coverage."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with set source weights takes from each document."""
    return mixing.mix_plan(_table(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that has not seen the labels of the held-out quarter of documents."""
    return toxicity.train(docs, labels.filter(id_share(F.col("doc_id"), 4) != 2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        F.coalesce(id_share(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, "ratingscope")


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return personal_data.replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key(spark))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each line of every document."""
    return token_counts.section_tokens(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdict(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_stop_words",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the other four fifths."""
    held_out = F.coalesce(id_share(F.col("doc_id"), 5) == 1, F.lit(False))
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from files.

    The tokenizer is the byte-level one in the folder that TOKENIZER_DIR names; id 2 ends
    each document.
    """
    path = fresh_output_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, in steps of 1/256."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=4, scale=256).withColumn(
        "deviation", F.col("deviation").cast("long")
    )
