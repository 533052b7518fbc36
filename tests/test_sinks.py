"""Delimited text, the vehicles table, the summary document and the whole job."""

import os

import pytest
from pyspark.sql import functions as F

from builders import panel, text_rows
from frames import normalized_rows
from ratingscope.operators import cleaning, quality
from ratingscope.operators.summary import summary_metrics
from ratingscope.plans.full_run import full_run, output_paths
from ratingscope.sources import delimited, summary_document, vehicles_table
from ratingscope.schema import REQUIRED_COLUMNS


def test_delimited_round_trip_keeps_odd_text(spark, scratch):
    # Made-up awkward values: embedded delimiter, quotes, line breaks and outer spaces.
    odd = [
        {"model": 'say "hi", then\nleave'},
        {"model": "  padded  "},
        {"model": "NA"},
        {"model": ""},
        {"model": None},
        {"trans": "a,b\r\nc"},
    ]
    df = text_rows(spark, odd)
    path = os.path.join(scratch, "csv")
    delimited.write_delimited(df.repartition(3), path)
    back = delimited.csv_scan(spark, path)
    assert back.columns == list(REQUIRED_COLUMNS)
    expected = df.select(*[F.when(~F.col(c).isin("NA", ""), F.col(c)).alias(c) for c in df.columns])
    assert normalized_rows(back.collect()) == normalized_rows(expected.collect())


def test_csv_sink_splits_the_rows_of_a_large_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 4)
    clean = cleaning.clean_table(panel(spark), tokens=False)
    path = os.path.join(scratch, "clean")
    back = delimited.csv_sink(clean.coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert normalized_rows(back.collect()) == normalized_rows(clean.collect())


def test_one_task_writes_what_several_tasks_scan(spark, scratch, monkeypatch):
    """Made-up rows with line breaks, which keep a file from being split while it is read."""
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 2)
    df = text_rows(spark, [{"model": f"mira\n{i}"} for i in range(8)])
    delimited.write_delimited(df.coalesce(1), os.path.join(scratch, "csv"))
    back = delimited.csv_scan(spark, os.path.join(scratch, "csv"))
    assert back.rdd.getNumPartitions() > 1
    assert normalized_rows(back.collect()) == normalized_rows(df.collect())


def test_profile_of_rows_stored_in_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 4)
    clean = cleaning.clean_table(panel(spark), tokens=False)
    delimited.write_delimited(clean.union(clean).coalesce(1), scratch)
    stored = delimited.csv_scan(spark, scratch, columns=clean.columns)
    assert len(stored.inputFiles()) == 7
    profile = quality.clean_profile(stored).first()
    assert (profile.rows, profile.duplicate_source_rows, profile.models) == (28, 14, 7)


def test_csv_sink_replaces_earlier_content(spark, scratch):
    clean = cleaning.clean_table(panel(spark), tokens=False)
    path = os.path.join(scratch, "clean")
    delimited.csv_sink(clean, path)
    back = delimited.csv_sink(clean.limit(5), path)
    assert back.count() == 5
    again = delimited.csv_sink(clean, path)
    assert normalized_rows(again.collect()) == normalized_rows(clean.collect())


def test_vehicles_table_split_by_year(spark, scratch):
    clean = cleaning.clean_table(panel(spark), tokens=False)
    path = os.path.join(scratch, "vehicles")
    back = vehicles_table.table_sink(clean, path)
    assert sorted(f for f in os.listdir(path) if f.startswith("year=")) == ["year=2001", "year=2011"]
    only = spark.read.parquet(path).filter(F.col("year") == 2011)
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert only.count() == clean.filter(F.col("year") == 2011).count()
    assert spark.sql("SELECT count(*) AS n FROM vehicles").first().n == back.count() == 14


def test_summary_document_round_trip(spark, scratch):
    raw = panel(spark)
    flat = summary_metrics(quality.quality_report(raw, tokens=False), cleaning.clean_table(raw, tokens=False), resamples=300)
    flat = flat.cache()
    back = summary_document.metrics_json(flat, os.path.join(scratch, "metrics"))
    assert back.columns == flat.columns
    assert back.first() == flat.first()
    text = open([os.path.join(scratch, "metrics", f) for f in os.listdir(os.path.join(scratch, "metrics")) if f.endswith(".json")][0]).read()
    assert text.startswith('{"data_quality":')


def test_full_run_writes_everything_and_reruns_identically(spark, scratch):
    raw = panel(spark)
    statements = spark.createDataFrame(
        [(1, 1, "Rows per year", "SELECT year, COUNT(*) AS n FROM vehicles GROUP BY year ORDER BY year"),
         (2, 2, None, "-- comment line\nSELECT class, COUNT(*) AS n FROM vehicles GROUP BY class ORDER BY class"),
         (3, 3, "Nothing", "SELECT year FROM vehicles WHERE year = 1900")],
        "query_id long, position int, title string, statement string",
    )
    row = full_run(spark, raw, statements, scratch, resamples=300).first()
    assert row.paired_models == 7 and row.rows_raw == 14
    paths = output_paths(scratch)
    for p in paths.values():
        assert os.path.exists(os.path.join(p, "_SUCCESS")), p
    titles = {r.position: r.title for r in spark.read.parquet(paths["report"]).select("position", "title").distinct().collect()}
    assert titles == {1: "Rows per year", 2: "Query 2", 3: "Nothing"}
    again = full_run(spark, raw, statements, scratch, resamples=300).first()
    assert again == row


def test_full_run_fails_before_writing(spark, scratch):
    raw = panel(spark).withColumn("manufacturer", F.lit("solo"))
    raw = raw.withColumn("model", F.when(F.col("model") > "brio", "brio").otherwise(F.col("model")))
    statements = spark.createDataFrame([], "query_id long, position int, title string, statement string")
    out = os.path.join(scratch, "run")
    with pytest.raises(Exception, match="No maker"):
        full_run(spark, raw, statements, out, resamples=100)
    assert not os.path.exists(out)


def _deliver(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_files_keep_their_own_column_order(spark, scratch):
    folder = os.path.join(scratch, "a delivery")
    _deliver(folder, "one.csv", "model,cty,hwy\nalto,20,30\n")
    _deliver(folder, "two.csv", 'hwy,note,model,cty\n31,"x\ny",brio,21\n')
    _deliver(folder, "three.csv", "model,cty,hwy\ncorso,22,32\n")
    rows = delimited.csv_scan(spark, folder, required=("cty", "hwy", "model"))
    assert sorted(rows.select("model", "cty", "hwy", "note").collect()) == [
        ("alto", "20", "30", None), ("brio", "21", "31", "x\ny"), ("corso", "22", "32", None),
    ]


def test_a_file_without_a_required_column_is_named(spark, scratch):
    _deliver(scratch, "whole.csv", "model,cty,hwy\nalto,20,30\n")
    _deliver(scratch, "partial.csv", "model,hwy\nbrio,31\n")
    with pytest.raises(ValueError, match=r"partial\.csv: cty"):
        delimited.csv_scan(spark, scratch, required=("cty", "hwy"))
