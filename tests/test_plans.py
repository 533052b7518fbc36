"""Physical-plan checks: what runs where, and what reaches the scan."""

import numpy as np
from pyspark.sql import functions as F

from ratingscope.operators import benchmarks as bm
from ratingscope.operators import cleaning, quality
from ratingscope.operators.ordered import running_totals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def raw_odd(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")


def test_quality_report_shuffles_rows_once(spark, data_root):
    plan = plan_of(quality.quality_report(raw_odd(spark, data_root)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_quality_report_keeps_no_text_of_the_rows_it_compares(spark, data_root):
    plan = plan_of(quality.quality_report(raw_odd(spark, data_root)))
    assert "_digest0" in plan.split("Exchange hashpartitioning")[1].split("\n")[0]
    assert not any("trans" in line for line in plan.split("\n") if "HashAggregate" in line)


def test_duplicate_count_keeps_no_text_of_the_rows_it_compares(spark, data_root):
    plan = plan_of(quality.duplicate_count(raw_odd(spark, data_root)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any("trans" in line for line in plan.split("\n") if "HashAggregate" in line)


def test_model_year_medians_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = plan_of(bm.model_year_medians(cleaning.clean_table(raw_odd(spark, data_root))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_percentile" in plan or "partial_median" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(bm.rows_by_year(cleaning.clean_table(raw_odd(spark, data_root))))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "class" not in read_schema and "trans" not in read_schema


def test_distributed_running_totals_window_by_part(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(float(v), 1) for v in rng.normal(0, 1, 500)], "v double, w int")
    out = running_totals(df, "v", ["w"], parts=6)
    plan = plan_of(out)
    window_lines = [line for line in plan.split("\n") if "Window [" in line and "_loc_w" in line]
    assert window_lines and "_part" in window_lines[0]
    got = sorted((r.v, r._cum_w) for r in out.collect())
    assert [c for _, c in got] == list(range(1, 501))


def test_rank_windows_run_over_aggregated_groups_only(spark, data_root):
    clean = cleaning.clean_table(raw_odd(spark, data_root))
    plan = plan_of(bm.class_ranking(clean))
    before_window = plan.split("Window [")[1]
    assert "HashAggregate" in before_window


def test_vehicles_filter_on_class_reaches_parquet(spark, scratch, data_root):
    from ratingscope.sources.vehicles_table import write_vehicles

    clean = cleaning.clean_table(raw_odd(spark, data_root))
    write_vehicles(clean, scratch)
    plan = plan_of(spark.read.parquet(scratch).filter((F.col("year") == 2024) & (F.col("class") == "suv")))
    assert "PushedFilters: [IsNotNull(class), EqualTo(class,suv)]" in plan
    assert "PartitionFilters: [isnotnull(year" in plan
