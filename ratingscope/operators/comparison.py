"""The two-period paired comparison as one record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.benchmarks import model_year_groups
from ratingscope.operators.frames import side_by_side
from ratingscope.operators.inference import (
    BOOTSTRAP_RESAMPLES,
    BOOTSTRAP_SEED,
    bootstrap_median_ci,
    signed_rank_test,
)
from ratingscope.operators.pairing import change_summary, pair_periods, paired_change, two_periods
from ratingscope.session import materialize

PAIRED_COMPARISON_COLUMNS = (
    "older_year",
    "newer_year",
    "paired_models",
    "median_change_mpg",
    "bootstrap_95_ci_mpg",
    "models_improved",
    "models_unchanged",
    "models_declined",
    "wilcoxon_statistic",
    "wilcoxon_pvalue",
)


def paired_changes(clean: DataFrame, periods: tuple[int, int] | None = None) -> tuple[int, int, DataFrame]:
    """Find the two periods, pair model-year medians and materialise the changes.

    One pass over the clean rows builds the model-year groups with null keys kept; the
    period check reads those groups (every clean row is in one) and the pairing reads the
    groups with both keys present.  With ``periods`` named, only their rows are read and
    further periods are no error.
    """
    if periods is not None:
        clean = clean.filter(F.col("year").isin(*periods))
    return changes_from_groups(materialize(model_year_groups(clean)), periods)


def changes_from_groups(groups: DataFrame, periods: tuple[int, int] | None = None) -> tuple[int, int, DataFrame]:
    """Periods and materialised paired changes from model-year groups (null keys included)."""
    if periods is not None and len(set(periods)) != 2:
        raise ValueError(f"Name two different periods to compare, not {periods}")
    older, newer = sorted(periods) if periods else two_periods(groups)
    model_years = groups.filter(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
    return older, newer, _changes(model_years, older, newer)


def _changes(model_years: DataFrame, older: int, newer: int) -> DataFrame:
    """The change table (one row per paired model), computed once for several statistics."""
    pairs = materialize(paired_change(pair_periods(model_years, older, newer, check_nonempty=False)))
    if pairs.isEmpty():
        raise ValueError(f"Nothing to compare: no model occurs in both {older} and {newer}")
    return pairs


def comparison_record(
    older: int,
    newer: int,
    changes: DataFrame,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """Counts, median change, bootstrap interval and signed-rank test in one row."""
    spark = changes.sparkSession
    years = spark.range(1).select(
        F.lit(older).cast("int").alias("older_year"), F.lit(newer).cast("int").alias("newer_year")
    )
    summary = change_summary(changes)
    ci = bootstrap_median_ci(changes, resamples=resamples, seed=seed).select(
        F.array("ci_low", "ci_high").alias("bootstrap_95_ci_mpg")
    )
    test = signed_rank_test(changes).select("wilcoxon_statistic", "wilcoxon_pvalue")
    return side_by_side(years, summary, ci, test).select(*PAIRED_COMPARISON_COLUMNS)


def paired_comparison(
    clean: DataFrame,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
    periods: tuple[int, int] | None = None,
) -> DataFrame:
    """Compare each model's median combined MPG between two model years.

    The years are those of the data, which must hold exactly two, or the ``periods`` that
    the caller names.
    """
    older, newer, changes = paired_changes(clean, periods)
    return comparison_record(older, newer, changes, resamples, seed)


def class_signed_rank(clean: DataFrame) -> DataFrame:
    """Median change and signed-rank test of the paired models within each class.

    A model rated in two classes counts in each, with its rows there.
    """
    keys = ("class", "manufacturer", "model")
    groups = materialize(clean.groupBy(*keys, "year").agg(F.median("combined_mpg").alias("median_combined_mpg")))
    older, newer = two_periods(groups)
    named = groups.dropna(subset=list(keys))
    changes = materialize(paired_change(pair_periods(named, older, newer, keys=keys, check_nonempty=False)))
    medians = change_summary(changes, ("class",)).select("class", "median_change_mpg")
    sums = {c: F.coalesce(c, F.lit(0.0)) for c in ("w_plus", "w_minus")}
    return signed_rank_test(changes, ("class",)).withColumns(sums).join(medians, "class").select(
        "class", "paired_models", "median_change_mpg", "nonzero_pairs", "w_plus", "w_minus", "wilcoxon_statistic", "z", "wilcoxon_pvalue"
    )


def intensity_change_by_class(clean: DataFrame) -> DataFrame:
    """The change in mean fuel intensity between the two years, split by class.

    ``within_effect`` is the change inside a class at its average share of rows,
    ``mix_effect`` the shift of its share times its distance from the overall mean; over
    all classes they add up to the whole change.  A class with rows in one year only has
    that year's mean in both.
    """
    intensity = F.sum("fuel_intensity_gal_per_100mi")
    sums = materialize(clean.groupBy("class", "year").agg(F.count("*").alias("rows"), intensity.alias("total")))
    # One row a class from here on.
    everything = Window.partitionBy()
    aggregates, share, mean, overall = [], {}, {}, {}
    for name, year in zip(("older", "newer"), two_periods(sums)):
        for column in ("rows", "total"):
            aggregates.append(F.sum(F.when(F.col("year") == year, F.col(column))).alias(f"{name}_{column}"))
        rows, total = F.col(f"{name}_rows"), F.col(f"{name}_total")
        share[name] = F.coalesce(rows, F.lit(0)) / F.sum(rows).over(everything)
        mean[name] = total / rows
        overall[name] = F.sum(total).over(everything) / F.sum(rows).over(everything)
    table = sums.groupBy("class").agg(*aggregates).select(
        "class",
        *[share[n].alias(f"{n}_share") for n in share],
        *[mean[n].alias(f"{n}_mean") for n in mean],
        ((overall["older"] + overall["newer"]) / 2).alias("_overall"),
    )
    old = F.coalesce("older_mean", "newer_mean")
    new = F.coalesce("newer_mean", "older_mean")
    return table.withColumns(
        {
            "within_effect": (F.col("older_share") + F.col("newer_share")) / 2 * (new - old),
            "mix_effect": (F.col("newer_share") - F.col("older_share")) * ((old + new) / 2 - F.col("_overall")),
        }
    ).drop("_overall")
