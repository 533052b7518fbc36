"""Named periods, tests within classes, numbered report rows and ratings from files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import panel, text_rows, panel_rows
from ratingscope.operators import cleaning
from ratingscope.operators.comparison import class_signed_rank, paired_comparison
from ratingscope.plans.full_run import full_run, full_run_from_files, output_paths
from ratingscope.sources import delimited, vehicles_table
from ratingscope.sources.report_statements import read_results, results_as_rows, run_statements, write_results

STATEMENTS = "query_id long, position int, title string, statement string"


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_table(panel(spark), tokens=False).cache()


def test_named_periods_ignore_other_years(spark, clean):
    further = clean.withColumns({"year": F.lit(2006), "combined_mpg": F.lit(99.0)})
    named = paired_comparison(clean.union(further), resamples=200, periods=(2011, 2001)).first()
    assert named == paired_comparison(clean, resamples=200).first()
    with pytest.raises(ValueError, match="Two periods"):
        paired_comparison(clean.union(further), resamples=200)
    with pytest.raises(ValueError, match="no model"):
        paired_comparison(clean, resamples=200, periods=(2001, 2006))
    with pytest.raises(ValueError, match="two different"):
        paired_comparison(clean, resamples=200, periods=(2001, 2001))


def test_report_rows_are_numbered_in_statement_order(spark, clean):
    statements = spark.createDataFrame(
        [(7, 1, None, "SELECT model, year, nullif(cty, 30) AS cty FROM vehicles ORDER BY model DESC, year"),
         (5, 1, "Empty", "SELECT year AS y FROM vehicles WHERE year = 1")], STATEMENTS)
    rows = results_as_rows(spark, run_statements(spark, clean.repartition(5), statements)).collect()
    empty = [r for r in rows if r.query_id == 5]
    assert [(r.title, r["columns"], r.row_order, r.row_json) for r in empty] == [("Empty", ["y"], 0, None)]
    full = sorted((r for r in rows if r.query_id == 7), key=lambda r: r.row_order)
    assert [r.row_order for r in full] == list(range(1, 15)) and full[0].title == "Query 1"
    read = [json.loads(r.row_json) for r in full]
    assert read == sorted(sorted(read, key=lambda r: r["year"]), key=lambda r: r["model"], reverse=True)
    assert all(list(r) == ["model", "year", "cty"] for r in read) and any(r["cty"] is None for r in read)
    assert results_as_rows(spark, []).count() == 0


def test_replacing_a_year_leaves_the_others(spark, clean, scratch):
    path = os.path.join(scratch, "vehicles")
    vehicles_table.write_vehicles(clean, path)
    kept = sorted(os.listdir(os.path.join(path, "year=2001")))
    delivery = clean.withColumn("model", F.lit("new"))
    for _ in range(2):
        back = vehicles_table.replace_model_year(delivery, path, 2011)
        assert {(r.year, r.model == "new") for r in back.collect()} == {(2001, False), (2011, True)}
        assert back.count() == 14
    assert sorted(os.listdir(os.path.join(path, "year=2001"))) == kept
    assert vehicles_table.replace_model_year(delivery.limit(0), path, 2011).count() == 7


def test_whole_job_from_delimited_files(spark, scratch):
    raw = text_rows(spark, [{k: str(v) for k, v in row.items()} for row in panel_rows()])
    statements = spark.createDataFrame([], STATEMENTS)
    files = os.path.join(scratch, "delivered")
    delimited.write_delimited(raw.repartition(3), files)
    from_files = full_run_from_files(spark, files, statements, os.path.join(scratch, "a"), resamples=200).first()
    assert from_files == full_run(spark, raw, statements, os.path.join(scratch, "b"), resamples=200).first()
    short = os.path.join(scratch, "short")
    raw.drop("cty").write.option("header", "true").csv(short)
    for path, problem in ((short, "cty"), (os.path.join(scratch, "absent"), "absent")):
        with pytest.raises(Exception, match=problem):
            full_run_from_files(spark, path, statements, os.path.join(scratch, "c"), resamples=200)
    assert not os.path.exists(output_paths(os.path.join(scratch, "c"))["summary"])


def test_a_restart_keeps_only_finished_and_unchanged_outputs(spark, scratch, monkeypatch):
    raw = text_rows(spark, [{k: str(v) for k, v in row.items()} for row in panel_rows()])
    statements = spark.createDataFrame([], STATEMENTS)
    text = output_paths(scratch)["clean_csv"]

    def parts():
        return {name for name in os.listdir(text) if name.startswith("part-")}

    def stop(*_):
        raise InterruptedError

    def stopped_run(rows):
        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr("ratingscope.plans.full_run.write_vehicles", stop)
            full_run(spark, rows, statements, scratch, resamples=200)
        return parts()

    first = stopped_run(raw)
    assert full_run(spark, raw, statements, scratch, resamples=200).first().rows_raw == 14
    assert parts() == first
    # A run that ended is not gone on with, nor is one on other rows or with other files.
    second = stopped_run(raw)
    assert not second & first
    third = stopped_run(raw.union(raw))
    assert not third & second
    with open(os.path.join(text, "part-left-over.csv"), "w") as file:
        file.write("model\nleft over\n")
    assert full_run(spark, raw.union(raw), statements, scratch, resamples=200).first().rows_raw == 28
    assert not parts() & {*third, "part-left-over.csv"}


def test_stored_results_keep_types_order_and_empty_schemas(spark, scratch):
    clean = cleaning.clean_table(panel(spark), tokens=False)
    statements = spark.createDataFrame(
        [
            (1, 1, "typed", "SELECT model, DATE'2024-05-01' AS day, CAST(cty AS DECIMAL(6,2)) AS city, NULL AS none, 1 AS n, 2 AS n FROM vehicles ORDER BY cty DESC, model, year"),
            (2, 2, None, "SELECT year, manufacturer FROM vehicles WHERE year < 0"),
        ],
        STATEMENTS,
    )
    path = os.path.join(scratch, "report")
    results = run_statements(spark, clean.repartition(4), statements)
    for _ in range(2):
        write_results(spark, results, path)
    typed, empty = read_results(spark, path)
    assert typed.rows.dtypes == [("model", "string"), ("day", "date"), ("city", "decimal(6,2)"), ("none", "string"), ("n", "int"), ("n_2", "int")]
    assert [tuple(r) for r in typed.rows.collect()] == [tuple(r) for r in results[0].rows.collect()]
    assert (empty.title, empty.rows.dtypes, empty.rows.count()) == ("Query 2", [("year", "int"), ("manufacturer", "string")], 0)


def test_a_stopped_replacement_leaves_the_old_year(spark, scratch):
    clean = cleaning.clean_table(panel(spark), tokens=False)
    path = os.path.join(scratch, "vehicles")
    vehicles_table.write_vehicles(clean, path)
    before = sorted(map(repr, spark.read.parquet(path).collect()))
    # A delivery that breaks off at its last row.
    broken = clean.withColumn("model", F.when(F.col("model") == "gamma", F.raise_error(F.lit("cut off"))).otherwise(F.col("model")))
    with pytest.raises(Exception, match="cut off"):
        vehicles_table.replace_model_year(broken, path, 2011)
    assert sorted(map(repr, spark.read.parquet(path).collect())) == before
