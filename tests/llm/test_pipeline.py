"""Pipeline stages on documents whose ids are missing or repeated."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"


def text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


#: Each text is in rows without an id, in exact copies, and under an id that others share.
ROWS = [
    (None, text("a"), "s"),
    (None, text("b"), "s"),
    (None, text("b"), "s"),
    (1, text("c"), "s"),
    (1, text("c"), "s"),
    (1, text("d"), "t"),
    (None, text("d"), "t"),
    (2, text("e"), None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, text("b")), (8, text("d"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.select("doc_id", "text", "source").collect()), key=str)


def test_one_document_of_each_group_stays(spark, docs, tables):
    expected = [ROWS[0], ROWS[1], ROWS[3], ROWS[5], ROWS[7]]
    assert rows(corpus_pipeline.drop_near_duplicates(spark, docs, tables)) == sorted(expected, key=str)


def test_only_documents_with_a_benchmark_item_go(spark, docs, tables):
    expected = [ROWS[0], ROWS[3], ROWS[4], ROWS[7]]
    assert rows(corpus_pipeline.drop_contaminated(spark, docs, tables)) == sorted(expected, key=str)


def test_clean_documents_pass_toxicity_and_personal_data(spark, docs, tables):
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.replace_private_data):
        assert rows(stage(spark, docs, tables)) == sorted(ROWS, key=str)


def test_mix_has_as_many_words_as_the_corpus(spark, docs, tables):
    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] == 40 * len(ROWS)
    assert mixed.columns == [*docs.columns, "pass"]
    assert rows(mixed) == rows(corpus_pipeline.mix_sources(spark, docs.repartition(5), tables))
