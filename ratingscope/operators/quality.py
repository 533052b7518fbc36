"""Data-quality counters of raw rating tables.

The counters share one plan: every raw row is normalised (text stripped, numbers
parsed), tagged with its validity and its number of missing raw cells, then grouped on a
digest of all normalised columns.  The group-by is the only shuffle; map-side partial
aggregation folds copies inside each partition before anything moves, and the final
global sums run over the group rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ratingscope.operators.frames import side_by_side
from ratingscope.operators.ordered import numbered
from ratingscope.operators.cleaning import (
    _is_text_table,
    _parsed_once,
    missing_cell,
    normalize,
    require_columns,
    typed_clean,
    valid_row,
)
from ratingscope.schema import MODEL_YEAR_KEYS, TEXT_COLUMNS
from ratingscope.session import materialize

QUALITY_COLUMNS = (
    "rows_raw",
    "rows_clean",
    "duplicate_rows_detected",
    "invalid_rows_removed",
    "null_cells_raw",
)


def _row_missing_cells(df: DataFrame, tokens: bool) -> Column:
    flags = [F.when(missing_cell(df, c, tokens), F.lit(1)).otherwise(F.lit(0)) for c in df.columns]
    return reduce(lambda a, b: a + b, flags).cast("long")


def row_digest(columns: list[str]) -> list[Column]:
    """Two hashes that together stand for a row: alike if all values and all nulls are."""
    # The hash skips nulls.
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(F.lit(seed), *columns, nulls).alias(f"d{seed}") for seed in (1, 2)]


def _grouped_rows(df: DataFrame, tokens: bool | None, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct normalised row: copies, validity and missing raw cells.

    Rows are told apart by their digest, so a task keeps few bytes for each of its rows.
    """
    if tokens is None:
        tokens = _is_text_table(df)
    counted = df.withColumn("_missing_cells", _row_missing_cells(df, tokens))
    digest = [d.alias(f"_digest{i}") for i, d in enumerate(row_digest(df.columns))]
    tagged = _parsed_once(counted, tokens).select(*by, *digest, valid_row().alias("_valid"), "_missing_cells")
    return tagged.groupBy(*by, "_digest0", "_digest1", "_valid").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum("_missing_cells").alias("_missing_cells"),
    )


def quality_report(df: DataFrame, tokens: bool | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """rows_raw, rows_clean, duplicate_rows_detected, invalid_rows_removed, null_cells_raw.

    Null cells are counted on the raw values; duplicates after normalisation and before
    the range check, over all columns with nulls equal.  ``by`` splits the counters by
    raw columns that are part of every row (such as the sending lab of a feed).
    """
    require_columns(df)
    grouped = _grouped_rows(df, tokens, by)
    copies = F.col("_copies")
    clean = F.sum(F.when(F.col("_valid"), copies).otherwise(F.lit(0))).cast("long")
    out = grouped.groupBy(*by).agg(
        F.sum(copies).cast("long").alias("rows_raw"),
        clean.alias("rows_clean"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("duplicate_rows_detected"),
        (F.sum(copies).cast("long") - clean).alias("invalid_rows_removed"),
        F.coalesce(F.sum("_missing_cells"), F.lit(0)).cast("long").alias("null_cells_raw"),
    )
    if not by:
        # A global aggregate over no rows yields nulls for the sums; counts start at 0.
        out = out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_COLUMNS])
    return out


def duplicate_count(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """duplicate_rows: rows minus distinct rows after normalisation, nulls equal."""
    grouped = _grouped_rows(df, tokens)
    return grouped.agg(
        F.coalesce(F.sum("_copies") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def duplicate_groups(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """Each normalised row that occurs more than once, with its number of occurrences."""
    normalized = normalize(df, tokens)
    return (
        normalized.groupBy(*normalized.columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def null_cells_by_column(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """One row per column: the number of raw cells that are missing."""
    if tokens is None:
        tokens = _is_text_table(df)
    sums = df.agg(
        *[
            F.coalesce(F.sum(F.when(missing_cell(df, c, tokens), 1).otherwise(0)), F.lit(0))
            .cast("long")
            .alias(f"_n{i}")
            for i, c in enumerate(df.columns)
        ]
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return sums.select(stacked)


def null_cell_count(df: DataFrame, tokens: bool | None = None) -> DataFrame:
    """null_cells: missing raw cells over every column and row."""
    if tokens is None:
        tokens = _is_text_table(df)
    return df.agg(
        F.coalesce(F.sum(_row_missing_cells(df, tokens)), F.lit(0)).cast("long").alias("null_cells")
    )


def year_coverage(clean: DataFrame) -> DataFrame:
    """Per year, ascending: configurations (rows) and distinct non-null model names."""
    return (
        clean.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("configurations"),
            F.count_distinct("model").alias("distinct_models"),
        )
        .orderBy("year")
    )


def clean_profile(stored: DataFrame) -> DataFrame:
    """Shape, repeated rows, null cells and distinct makers and model names of a stored table.

    ``stored`` is the clean table as read back from delimited text, every field as text
    with missing-value tokens already null; empty text counts as null too.
    """
    cols = stored.columns
    blank_as_null = [F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in cols]
    values = stored.select(*blank_as_null)
    missing = reduce(
        lambda a, b: a + b, [F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols]
    ).cast("long")
    grouped = values.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies"), F.sum(missing).alias("_missing")
    )
    counts = grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(cols)).cast("long").alias("columns"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("_copies") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicate_source_rows"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("null_cells"),
    )
    distincts = values.agg(
        F.count_distinct("manufacturer").alias("manufacturers"),
        F.count_distinct("model").alias("models"),
    )
    return side_by_side(counts, distincts)


def replayed_submissions(feed: DataFrame) -> DataFrame:
    """Submission ids delivered more than once, with the number of copies."""
    return (
        feed.groupBy("submission_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("received_at"),
            F.min("lab").alias("lab"),
        )
        .filter(F.col("copies") > 1)
    )


def lab_drift(feed_clean: DataFrame) -> DataFrame:
    """Per (lab, year): the lab's median combined MPG against the median of all labs.

    Replayed copies of a submission count once.  ``drift_mpg`` is the lab median minus
    the all-lab median of the same year; a lab that rates systematically high or low
    shows a drift of the same sign across years.
    """
    once = feed_clean.dropDuplicates(["submission_id"])
    per_lab = once.groupBy("lab", "year").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.median("combined_mpg").alias("median_combined_mpg"),
    )
    per_year = once.groupBy("year").agg(F.median("combined_mpg").alias("all_labs_median_combined_mpg"))
    return (
        per_lab.join(per_year, "year")
        .withColumn("drift_mpg", F.col("median_combined_mpg") - F.col("all_labs_median_combined_mpg"))
        .select(
            "lab", "year", "submissions", "median_combined_mpg", "all_labs_median_combined_mpg", "drift_mpg"
        )
        .orderBy("lab", "year")
    )


def clean_with_quality(raw: DataFrame, tokens: bool | None = None) -> tuple[DataFrame, dict[str, int]]:
    """The clean rows and the five counters of ``quality_report``, from one pass over ``raw``.

    The parsed rows are stored on the way, and Spark counts them as they are written; only
    the search for repeated rows reads anything again, and that is a digest a row.
    """
    if tokens is None:
        tokens = _is_text_table(raw)
    require_columns(raw)
    counted = raw.withColumn("_missing_cells", _row_missing_cells(raw, tokens))
    rows = _parsed_once(counted, tokens).withColumn("_valid", valid_row())
    seen = Observation("ratings")
    stored = materialize(
        rows.withColumn("_digest", F.struct(*row_digest(raw.columns))).observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_valid").alias("clean"),
            F.coalesce(F.sum("_missing_cells"), F.lit(0)).alias("missing"),
        )
    )
    counts = seen.get
    figures = (
        counts["rows"],
        counts["clean"],
        counts["rows"] - stored.select("_digest").distinct().count(),
        counts["rows"] - counts["clean"],
        counts["missing"],
    )
    return typed_clean(stored.filter("_valid").select(*raw.columns)), dict(zip(QUALITY_COLUMNS, figures))


def spelling_variants(clean: DataFrame) -> DataFrame:
    """Values of a text column that also occur in another letter case.

    One row per column and spelling, with the clean rows that use it and the most common
    of the alike spellings (on a tie the first by code point).
    """
    values = clean.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in TEXT_COLUMNS])))
    counts = values.filter("spelling is not null").groupBy("column_name", "spelling").agg(F.count("*").alias("observations"))
    alike = Window.partitionBy("column_name", F.lower("spelling"))
    return (
        counts.withColumns(
            {
                "_spellings": F.count("*").over(alike),
                "main_spelling": F.min(F.struct(-F.col("observations"), "spelling")).over(alike)["spelling"],
            }
        )
        .filter("_spellings > 1")
        .drop("_spellings")
    )


def source_reconciliation(text_clean: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Model-year medians of the text files beside those of the lab feed.

    One row per model-year of either source; a source without it has 0 configurations and
    a null median.  Replayed copies of a submission count once.
    """
    columns = [*MODEL_YEAR_KEYS, "combined_mpg"]
    once = feed_clean.select("submission_id", *columns).dropDuplicates(["submission_id"])
    both = text_clean.select(*columns, F.lit(True).alias("_text")).union(once.select(*columns, F.lit(False)))
    text, mpg = F.col("_text"), F.col("combined_mpg")
    return (
        both.filter("manufacturer is not null and model is not null")
        .groupBy(*MODEL_YEAR_KEYS)
        .agg(
            F.count_if(text).alias("text_configurations"),
            F.count_if(~text).alias("feed_configurations"),
            F.median(F.when(text, mpg)).alias("text_median_combined_mpg"),
            F.median(F.when(~text, mpg)).alias("feed_median_combined_mpg"),
        )
        .withColumn("difference_mpg", F.col("feed_median_combined_mpg") - F.col("text_median_combined_mpg"))
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Submissions that arrived after the next submission id did, with the delay.

    Replayed copies count once.  Ids are numbered range by range, and each submission
    meets its successor through an equi-join on the number after its own, so no global
    window orders the whole feed in one task.
    """
    once = feed.dropDuplicates(["submission_id"]).select("submission_id", "received_at", "lab")
    placed = materialize(numbered(once, "submission_id"))
    successor = placed.select(
        (F.col("ordinal") - 1).alias("ordinal"),
        F.col("submission_id").alias("next_submission_id"),
        F.col("received_at").alias("next_received_at"),
    )
    paired = placed.join(successor, "ordinal")
    delay = (F.unix_micros("received_at") - F.unix_micros("next_received_at")).cast("double") / 1e6
    return (
        paired.filter(F.col("received_at") > F.col("next_received_at"))
        .select(
            "submission_id",
            "lab",
            "received_at",
            "next_submission_id",
            "next_received_at",
            delay.alias("delay_seconds"),
        )
        .orderBy("submission_id")
    )
