"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the rating tables as Parquet files (``fuel_ratings``,
``rating_submissions``, ``report_queries``).  Jobs read what they need, compose the
operators and return the (lazy, unless stated) result.  Jobs that store results write
under the output folder of ``outputs.output_root``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.ratings import displacement_segment as segment_of
from ratingscope.operators import benchmarks as bm
from ratingscope.operators import charts, cleaning, comparison, inference, pairing, quality, ranking
from ratingscope.operators.comparison import paired_changes, paired_comparison as compare
from ratingscope.operators.summary import summary_metrics as summarize
from ratingscope.plans.full_run import full_run as run_everything
from ratingscope.plans.outputs import fresh_output_dir
from ratingscope.session import materialize
from ratingscope.sources import delimited, summary_document, vehicles_table
from ratingscope.sources.report_statements import results_as_rows, run_statements
from ratingscope.sources.tables import read_table
from ratingscope.streaming import feed as streaming_feed
from ratingscope.streaming import jobs as streaming_jobs

RATINGS = "fuel_ratings"
FEED = "rating_submissions"
STATEMENTS = "report_queries"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating rows, as delivered text."""
    return read_table(spark, data_dir, RATINGS)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_table(_raw(spark, data_dir))


def _histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows counted for the benchmarks, stored for several of them."""
    return materialize(bm.ratings_histogram(_clean(spark, data_dir)))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_table(_feed(spark, data_dir), tokens=False)


# --- Validation and cleaning ---------------------------------------------------------


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both rating inputs for the eleven required columns and list their pass-through extras."""
    tables = {RATINGS: _raw(spark, data_dir), FEED: _feed(spark, data_dir)}
    return cleaning.required_columns_report(spark, tables)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six text columns of the raw ratings, missing tokens as null and outer white space stripped."""
    return cleaning.trim_strings(_raw(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five number columns of the raw ratings parsed leniently as doubles."""
    return cleaning.coerce_numeric(_raw(spark, data_dir))


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings whose parsed numbers pass every valid range, with typed columns."""
    return cleaning.range_filter(_raw(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows; the five quality counters of the raw table go to the log."""
    clean, figures = quality.clean_with_quality(_raw(spark, data_dir))
    logging.getLogger(__name__).info("cleaned ratings: %s", figures)
    return clean


def combined_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, highway and the 55/45 weighted harmonic combined MPG of every clean row."""
    return _clean(spark, data_dir).select("cty", "hwy", "combined_mpg")


def fuel_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, highway and gallons per 100 miles of every clean row."""
    return _clean(spark, data_dir).select("cty", "hwy", "fuel_intensity_gal_per_100mi")


def efficiency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined MPG and its right-closed efficiency band for every clean row."""
    return _clean(spark, data_dir).select("combined_mpg", "efficiency_band")


def displacement_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displacement and its left-closed engine-size segment for every clean row."""
    return _clean(spark, data_dir).select("displ", segment_of(F.col("displ")).alias("displacement_segment"))


def invalid_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw row with its failed checks to a quarantine table; read it back."""
    rejected = cleaning.invalid_rows(_raw(spark, data_dir))
    path = fresh_output_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def submissions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rating feed validated and cleaned with the text table's rules."""
    return _feed_clean(spark, data_dir)


# --- Quality --------------------------------------------------------------------------


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean, duplicate and invalid rows and missing raw cells of the raw ratings."""
    return quality.quality_report(_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows that repeat an earlier row once normalised."""
    return quality.duplicate_count(_raw(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised raw rating row that occurs more than once, with its count."""
    return quality.duplicate_groups(_raw(spark, data_dir))


def null_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing raw cells over the whole raw rating table."""
    return quality.null_cell_count(_raw(spark, data_dir))


def null_cells_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing raw cells per column of the raw rating table."""
    return quality.null_cells_by_column(_raw(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: clean configurations and distinct model names."""
    return quality.year_coverage(_clean(spark, data_dir))


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean rows as stored in delimited text and read back."""
    path = fresh_output_dir(spark, "clean_csv")
    clean = _clean(spark, data_dir)
    delimited.write_delimited(clean, path)
    return quality.clean_profile(delimited.csv_scan(spark, path, columns=clean.columns))


def submissions_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counters of the typed rating feed."""
    return quality.quality_report(_feed(spark, data_dir), tokens=False)


def lab_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counters of the typed rating feed per sending lab."""
    return quality.quality_report(_feed(spark, data_dir), tokens=False, by=("lab",)).orderBy("lab")


def lab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab and model year: its median combined MPG against that of all labs."""
    return quality.lab_drift(_feed_clean(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed submissions that arrived after the next submission id, with the delay in seconds."""
    return quality.late_arrivals(_feed(spark, data_dir))


def replayed_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed submissions delivered more than once, with their number of copies."""
    return quality.replayed_submissions(_feed(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers, models and codes written in several letter cases, with the main spelling."""
    return quality.spelling_variants(_clean(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-year medians of the text files beside those of the lab feed."""
    return quality.source_reconciliation(_clean(spark, data_dir), _feed_clean(spark, data_dir))


# --- Benchmarks -----------------------------------------------------------------------


def model_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """One robust observation per maker, model and year: configurations and median ratings."""
    return bm.model_year_medians(_clean(spark, data_dir))


def approx_model_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-year medians from quantile sketches, for groups too large to hold exactly."""
    return bm.approx_model_year_medians(_clean(spark, data_dir))


def _model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-year table, computed once for the several passes that read it."""
    return materialize(bm.model_year_medians(_clean(spark, data_dir)))


def year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model year by the median of its model-year medians (every model weighs once)."""
    return bm.year_medians(_model_years(spark, data_dir)).orderBy("year")


def class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes by median combined MPG of their clean rows, best first."""
    return bm.class_medians(_clean(spark, data_dir))


def approx_class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class benchmark with sketch-based medians."""
    return bm.approx_class_medians(_clean(spark, data_dir))


def class_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median combined MPG per class and model year."""
    return bm.class_year_medians(_clean(spark, data_dir))


def drivetrain_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median combined MPG per drivetrain code, ascending."""
    return bm.drivetrain_medians(_clean(spark, data_dir))


def manufacturer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers with at least three models by medians of their model-year medians."""
    return bm.manufacturer_medians(_model_years(spark, data_dir))


def class_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least efficient class by median combined MPG."""
    return bm.class_extremes(bm.class_medians(_clean(spark, data_dir)))


def top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best maker by median of model-year medians; fails when none qualifies."""
    return bm.top_manufacturer(bm.manufacturer_medians(_model_years(spark, data_dir)))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year range, distinct makers and model names, and overall median ratings."""
    return bm.overall_stats(_histogram(spark, data_dir))


def rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per model year."""
    return bm.rows_by_year(_clean(spark, data_dir))


def band_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per model year and efficiency band."""
    return bm.band_counts_by_year(_clean(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct makers, model names and maker-model keys."""
    return bm.approx_distinct_counts(_clean(spark, data_dir))


def year_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: rows, distinct maker:model pairs and rounded mean ratings."""
    return bm.year_balance(_clean(spark, data_dir))


def class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes ranked densely by mean combined MPG, with mean fuel intensity."""
    return bm.class_ranking(_clean(spark, data_dir))


def manufacturer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying makers ranked by the unweighted mean of model-year means."""
    return bm.manufacturer_ranking(_clean(spark, data_dir))


def dense_rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes densely ranked by unrounded mean combined MPG."""
    return bm.class_mean_ranks(_clean(spark, data_dir))


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying makers ranked (with gaps) by unrounded mean of model-year means."""
    return bm.manufacturer_mean_ranks(_clean(spark, data_dir))


def ordered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-year medians sorted by median combined MPG (best first), then by their keys."""
    return ranking.ordered_groups(
        bm.model_year_medians(_clean(spark, data_dir)),
        [("median_combined_mpg", False), ("manufacturer", True), ("model", True), ("year", True)],
    )


def segment_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine-size segment: rows, mean highway MPG and mean gallons per 100 miles."""
    return bm.segment_intensity(_clean(spark, data_dir))


def segment_intensity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine-size segment figures split by model year."""
    return bm.segment_intensity(_clean(spark, data_dir), by_year=True)


def class_benchmark_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean class benchmarks side by side with both ranks."""
    return bm.class_benchmark_compare(_clean(spark, data_dir))


def manufacturer_benchmark_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-of-medians and mean-of-means maker benchmarks side by side."""
    clean = _clean(spark, data_dir)
    return bm.manufacturer_benchmark_compare(clean, materialize(bm.model_year_medians(clean)))


def best_models_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most efficient models of the newest year in each class, ties included."""
    return bm.best_models_by_class(_clean(spark, data_dir))


def displacement_highway_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares line of highway MPG over displacement, per year and overall."""
    return bm.displacement_highway_fit(_clean(spark, data_dir))


# --- Pairing and inference ---------------------------------------------------------------


def two_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two model years to compare; fails unless there are exactly two."""
    return pairing.two_periods_frame(_clean(spark, data_dir))


def pair_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each maker-model's median combined MPG in the older and the newer year."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return changes.select("manufacturer", "model", "older_value", "newer_value")


def paired_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each paired model's median combined MPG between the years."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return changes


def unpaired_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker-models rated in only one of the two years."""
    clean = _clean(spark, data_dir)
    older, newer = pairing.two_periods(clean)
    return pairing.unpaired_models(bm.model_year_medians(clean), older, newer)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, median change and counts of improved, unchanged and declined models."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return pairing.change_summary(changes)


def manufacturer_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired-change summary per maker."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return pairing.change_summary(changes, ("manufacturer",)).orderBy("manufacturer")


def paired_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of older values, newer values and changes."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return pairing.paired_describe(changes)


def signed_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Wilcoxon signed-rank test of the paired changes."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return inference.signed_rank_test(changes)


def manufacturer_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signed-rank test within each maker."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return (
        inference.signed_rank_test(changes, ("manufacturer",))
        .select("manufacturer", "paired_models", "nonzero_pairs", "wilcoxon_statistic", "z", "wilcoxon_pvalue")
        .orderBy("manufacturer")
    )


def bootstrap_median_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 95% bootstrap interval of the median paired change."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return inference.bootstrap_median_ci(changes)


def manufacturer_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 95% bootstrap interval of the median paired change per maker."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return inference.bootstrap_median_ci(changes, ("manufacturer",)).orderBy("manufacturer")


def bootstrap_ci_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval whose draws are fixed by MD5, reproducible on any engine."""
    _, _, changes = paired_changes(_clean(spark, data_dir))
    return inference.bootstrap_ci_hashed(changes)


def paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-year paired comparison as one record."""
    return compare(_clean(spark, data_dir))


def class_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signed-rank test within each vehicle class."""
    return comparison.class_signed_rank(_clean(spark, data_dir))


def intensity_change_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change in mean fuel intensity, split into class mix and changes within classes."""
    return comparison.intensity_change_by_class(_clean(spark, data_dir))


def submissions_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-year paired comparison run on the typed rating feed."""
    return compare(_feed_clean(spark, data_dir))


# --- Summary, charts, sinks --------------------------------------------------------------


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat summary record: quality, coverage, medians, comparison, extremes, top maker."""
    raw = _raw(spark, data_dir)
    return summarize(quality.quality_report(raw), cleaning.clean_table(raw))


def chart_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: city and highway median of medians per year."""
    return charts.chart_year_series(bm.year_medians(_model_years(spark, data_dir)))


def chart_displacement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: weighted points of displacement against highway MPG per year."""
    return charts.chart_displacement_points(_clean(spark, data_dir))


def chart_ranked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: class, drivetrain and maker medians, numbered in ascending value."""
    rows = _histogram(spark, data_dir)
    return charts.chart_ranked_bars(
        bm.class_medians(rows), bm.drivetrain_medians(rows), bm.manufacturer_medians(materialize(bm.model_year_medians(rows)))
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows as delimited text into a fresh folder and read them back."""
    return delimited.csv_sink(_clean(spark, data_dir), fresh_output_dir(spark, "clean_csv"))


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean rows as the year-partitioned vehicles table and read it back."""
    return vehicles_table.table_sink(_clean(spark, data_dir), fresh_output_dir(spark, "vehicles"))


def metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary as a nested JSON document and read it back flattened."""
    flat = summary_metrics(spark, data_dir)
    return summary_document.metrics_json(materialize(flat), os.path.join(fresh_output_dir(spark, "summary"), "metrics"))


def sql_query_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored report statements over ``vehicles``; one block of rows per title."""
    vehicles = vehicles_table.table_sink(_clean(spark, data_dir), fresh_output_dir(spark, "vehicles"))
    return results_as_rows(spark, run_statements(spark, vehicles, read_table(spark, data_dir, STATEMENTS)))


def sql_query_pack_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every report statement's result, numbered and as JSON."""
    clean = materialize(_clean(spark, data_dir))
    results = run_statements(spark, clean, read_table(spark, data_dir, STATEMENTS))
    return results_as_rows(spark, results).drop("columns")


def replace_model_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Store ``vehicles``, then replace one model year by the lab feed's rows of that year."""
    path = fresh_output_dir(spark, "vehicles")
    vehicles_table.write_vehicles(_clean(spark, data_dir), path)
    return vehicles_table.replace_model_year(_feed_clean(spark, data_dir).dropDuplicates(["submission_id"]), path, year)


# --- Streaming over the feed ---------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_output_dir(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed files of ``data_dir`` into a clean table; return the table."""
    output, checkpoint = _stream_dirs(spark, "stream_clean_ingest")
    feed = streaming_feed.read_feed_stream(spark, data_dir)
    streaming_feed.run_available(streaming_jobs.start_clean_ingest(feed, output, checkpoint))
    return streaming_jobs.read_ingested(spark, output)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the counters published after the last micro-batch."""
    state, checkpoint = _stream_dirs(spark, "stream_quality_counters")
    feed = streaming_feed.read_feed_stream(spark, data_dir)
    streaming_feed.run_available(streaming_jobs.start_quality_counters(feed, state, checkpoint))
    return streaming_jobs.published_counters(spark, state)


def stream_year_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the per-year rows published after the last micro-batch."""
    state, checkpoint = _stream_dirs(spark, "stream_year_balance")
    feed = streaming_feed.read_feed_stream(spark, data_dir)
    streaming_feed.run_available(streaming_jobs.start_year_balance(feed, state, checkpoint))
    return streaming_jobs.published_year_balance(spark, state)


def stream_model_year_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the stored model-year table after the last micro-batch."""
    state, checkpoint = _stream_dirs(spark, "stream_model_year_upsert")
    feed = streaming_feed.read_feed_stream(spark, data_dir)
    streaming_feed.run_available(streaming_jobs.start_model_year_upsert(feed, state, checkpoint))
    return streaming_jobs.stored_model_years(spark, state)


# --- Whole job ----------------------------------------------------------------------------------


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job over the tables of ``data_dir`` into a fresh output folder."""
    return run_everything(
        spark, _raw(spark, data_dir), read_table(spark, data_dir, STATEMENTS), fresh_output_dir(spark, "full_run")
    )
