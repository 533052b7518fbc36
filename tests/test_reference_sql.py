"""Every exactly defined query equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from frames import assert_same_rows
from ratingscope.operators import reference_sql as sql
from ratingscope.plans import jobs

CASES = {
    "clean_table": (jobs.clean_table, sql.CLEAN_TABLE_SQL),
    "trim_strings": (jobs.trim_strings, sql.TRIM_STRINGS_SQL),
    "coerce_numeric": (jobs.coerce_numeric, sql.COERCE_NUMERIC_SQL),
    "range_filter": (jobs.range_filter, sql.RANGE_FILTER_SQL),
    "combined_mpg": (jobs.combined_mpg, sql.COMBINED_MPG_SQL),
    "fuel_intensity": (jobs.fuel_intensity, sql.FUEL_INTENSITY_SQL),
    "efficiency_band": (jobs.efficiency_band, sql.EFFICIENCY_BAND_SQL),
    "displacement_segment": (jobs.displacement_segment, sql.DISPLACEMENT_SEGMENT_SQL),
    "duplicate_count": (jobs.duplicate_count, sql.DUPLICATE_COUNT_SQL),
    "duplicate_groups": (jobs.duplicate_groups, sql.DUPLICATE_GROUPS_SQL),
    "null_cell_count": (jobs.null_cell_count, sql.NULL_CELL_COUNT_SQL),
    "null_cells_by_column": (jobs.null_cells_by_column, sql.NULL_CELLS_BY_COLUMN_SQL),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT_SQL),
    "invalid_rows_quarantine": (jobs.invalid_rows_quarantine, sql.INVALID_ROWS_QUARANTINE_SQL),
    "clean_profile": (jobs.clean_profile, sql.CLEAN_PROFILE_SQL),
    "year_coverage": (jobs.year_coverage, sql.YEAR_COVERAGE_SQL),
    "rows_by_year": (jobs.rows_by_year, sql.ROWS_BY_YEAR_SQL),
    "overall_stats": (jobs.overall_stats, sql.OVERALL_STATS_SQL),
    "band_counts_by_year": (jobs.band_counts_by_year, sql.BAND_COUNTS_BY_YEAR_SQL),
    "model_year_medians": (jobs.model_year_medians, sql.MODEL_YEAR_MEDIANS_SQL),
    "year_medians": (jobs.year_medians, sql.YEAR_MEDIANS_SQL),
    "class_medians": (jobs.class_medians, sql.CLASS_MEDIANS_SQL),
    "class_year_medians": (jobs.class_year_medians, sql.CLASS_YEAR_MEDIANS_SQL),
    "drivetrain_medians": (jobs.drivetrain_medians, sql.DRIVETRAIN_MEDIANS_SQL),
    "manufacturer_medians": (jobs.manufacturer_medians, sql.MANUFACTURER_MEDIANS_SQL),
    "class_extremes": (jobs.class_extremes, sql.CLASS_EXTREMES_SQL),
    "top_manufacturer": (jobs.top_manufacturer, sql.TOP_MANUFACTURER_SQL),
    "year_balance": (jobs.year_balance, sql.YEAR_BALANCE_SQL),
    "class_ranking": (jobs.class_ranking, sql.CLASS_RANKING_SQL),
    "manufacturer_ranking": (jobs.manufacturer_ranking, sql.MANUFACTURER_RANKING_SQL),
    "segment_intensity": (jobs.segment_intensity, sql.SEGMENT_INTENSITY_SQL),
    "dense_rank_groups": (jobs.dense_rank_groups, sql.DENSE_RANK_GROUPS_SQL),
    "rank_groups": (jobs.rank_groups, sql.RANK_GROUPS_SQL),
    "ordered_groups": (jobs.ordered_groups, sql.ORDERED_GROUPS_SQL),
    "segment_intensity_by_year": (jobs.segment_intensity_by_year, sql.SEGMENT_INTENSITY_BY_YEAR_SQL),
    "class_benchmark_compare": (jobs.class_benchmark_compare, sql.CLASS_BENCHMARK_COMPARE_SQL),
    "manufacturer_benchmark_compare": (jobs.manufacturer_benchmark_compare, sql.MANUFACTURER_BENCHMARK_COMPARE_SQL),
    "two_periods": (jobs.two_periods, sql.TWO_PERIODS_SQL),
    "pair_periods": (jobs.pair_periods, sql.PAIR_PERIODS_SQL),
    "paired_change": (jobs.paired_change, sql.PAIRED_CHANGE_SQL),
    "unpaired_models": (jobs.unpaired_models, sql.UNPAIRED_MODELS_SQL),
    "change_summary": (jobs.change_summary, sql.CHANGE_SUMMARY_SQL),
    "manufacturer_change_summary": (jobs.manufacturer_change_summary, sql.MANUFACTURER_CHANGE_SUMMARY_SQL),
    "paired_describe": (jobs.paired_describe, sql.PAIRED_DESCRIBE_SQL),
    "bootstrap_ci_hashed": (jobs.bootstrap_ci_hashed, sql.BOOTSTRAP_CI_HASHED_SQL),
    "chart_year_series": (jobs.chart_year_series, sql.CHART_YEAR_SERIES_SQL),
    "chart_displacement_points": (jobs.chart_displacement_points, sql.CHART_DISPLACEMENT_POINTS_SQL),
    "chart_ranked_bars": (jobs.chart_ranked_bars, sql.CHART_RANKED_BARS_SQL),
    "csv_sink": (jobs.csv_sink, sql.CLEAN_TABLE_SQL),
    "table_sink": (jobs.table_sink, sql.CLEAN_TABLE_SQL),
    "submissions_clean": (jobs.submissions_clean, sql.SUBMISSIONS_CLEAN_SQL),
    "submissions_quality": (jobs.submissions_quality, sql.SUBMISSIONS_QUALITY_SQL),
    "lab_quality": (jobs.lab_quality, sql.LAB_QUALITY_SQL),
    "lab_drift": (jobs.lab_drift, sql.LAB_DRIFT_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "replayed_submissions": (jobs.replayed_submissions, sql.REPLAYED_SUBMISSIONS_SQL),
    "stream_clean_ingest": (jobs.stream_clean_ingest, sql.SUBMISSIONS_CLEAN_SQL),
    "stream_quality_counters": (jobs.stream_quality_counters, sql.SUBMISSIONS_QUALITY_SQL),
    "stream_model_year_upsert": (jobs.stream_model_year_upsert, sql.SUBMISSIONS_MODEL_YEAR_MEDIANS_SQL),
    "stream_year_balance": (jobs.stream_year_balance, sql.SUBMISSIONS_YEAR_BALANCE_SQL),
    "best_models_by_class": (jobs.best_models_by_class, sql.BEST_MODELS_BY_CLASS_SQL),
    "displacement_highway_fit": (jobs.displacement_highway_fit, sql.DISPLACEMENT_HIGHWAY_FIT_SQL),
    "intensity_change_by_class": (jobs.intensity_change_by_class, sql.INTENSITY_CHANGE_BY_CLASS_SQL),
    "spelling_variants": (jobs.spelling_variants, sql.SPELLING_VARIANTS_SQL),
    "source_reconciliation": (jobs.source_reconciliation, sql.SOURCE_RECONCILIATION_SQL),
    "replace_model_year": (jobs.replace_model_year, sql.REPLACE_MODEL_YEAR_SQL),
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, statement = CASES[name]
    assert_same_rows(job(spark, path), statement, path)
