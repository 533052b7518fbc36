"""The whole job: raw ratings to stored tables, report results, chart data and summary.

Order of work:

1. check the required columns (schema only);
2. clean, count quality figures, and compute every figure of the summary, failing
   before any write when the data hold other than two model years, no model is in
   both years, or no maker has enough distinct models;
3. write the outputs, each replacing its earlier content: the chart datasets and the
   summary document, the clean rows as delimited text, the ``vehicles`` table split by
   year, and the report statement results;
4. return the summary as read back from the stored document.

Every output is a deterministic function of the inputs and is written with Spark's
overwrite mode, whose commit protocol publishes files only when a write job
completes.  So a run stopped at any point and started again with the same inputs and
output folder leaves exactly what one uninterrupted run leaves.  The second run keeps the
figures and the delimited text if the first one had finished them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators import charts
from ratingscope.operators.cleaning import clean_table, require_columns
from ratingscope.operators.inference import BOOTSTRAP_RESAMPLES, BOOTSTRAP_SEED
from ratingscope.operators.quality import quality_report
from ratingscope.operators.summary import summary_parts
from ratingscope.plans.finished import FinishedOutputs, contents
from ratingscope.session import materialize
from ratingscope.sources.delimited import csv_scan, write_delimited
from ratingscope.sources.report_statements import run_statements, write_results
from ratingscope.sources.summary_document import read_summary_document, write_summary_document
from ratingscope.sources.vehicles_table import read_vehicles, write_vehicles

OUTPUTS = {
    "clean_csv": "clean_csv",
    "vehicles": "vehicles",
    "report": "report",
    "chart_year_series": "charts/year_series",
    "chart_displacement_points": "charts/displacement_points",
    "chart_ranked_bars": "charts/ranked_bars",
    "summary": "metrics",
}


def output_paths(out_dir: str) -> dict[str, str]:
    return {k: os.path.join(out_dir, v) for k, v in OUTPUTS.items()}


def full_run(
    spark: SparkSession,
    raw: DataFrame,
    statements: DataFrame,
    out_dir: str,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """Run the whole job into ``out_dir`` and return the stored summary row."""
    require_columns(raw)
    paths = output_paths(out_dir)

    job = repr((contents(raw), contents(statements), resamples, seed))
    finished = FinishedOutputs(spark, os.path.join(out_dir, "_finished"), job)
    figures = [paths[name] for name in ("chart_year_series", "chart_displacement_points", "chart_ranked_bars", "summary")]

    clean = clean_table(raw)
    if not (finished.has("figures", figures) and finished.has("clean_csv", [paths["clean_csv"]])):
        # The clean rows feed every output; they are computed once and kept in the shared
        # checkpoint folder (not an output).
        clean = materialize(clean)

    def write_figures() -> None:
        # Every check runs inside the summary (two periods, pairs, qualifying maker);
        # materialising it here raises before anything is written.
        parts = summary_parts(quality_report(raw), clean, resamples, seed)
        summary = materialize(parts["summary"])

        # A statement that cannot be planned fails here, before anything is written.
        run_statements(spark, clean, statements)

        charts.chart_year_series(parts["year_medians"]).write.mode("overwrite").parquet(paths["chart_year_series"])
        charts.chart_displacement_points(clean).write.mode("overwrite").parquet(paths["chart_displacement_points"])
        charts.chart_ranked_bars(
            parts["class_medians"], parts["drivetrain_medians"], parts["manufacturer_medians"]
        ).write.mode("overwrite").parquet(paths["chart_ranked_bars"])
        write_summary_document(summary, paths["summary"])

    finished.write("figures", figures, write_figures)
    finished.write("clean_csv", [paths["clean_csv"]], lambda: write_delimited(clean, paths["clean_csv"]))
    write_vehicles(clean, paths["vehicles"])
    vehicles = read_vehicles(spark, paths["vehicles"])
    write_results(spark, run_statements(spark, vehicles, statements), paths["report"])
    finished.end()
    return read_summary_document(spark, paths["summary"])


def full_run_from_files(
    spark: SparkSession,
    ratings_path: str,
    statements: DataFrame,
    out_dir: str,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """``full_run`` on ratings delivered as delimited text files with a header."""
    return full_run(spark, csv_scan(spark, ratings_path), statements, out_dir, resamples, seed)
