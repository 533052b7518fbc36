"""Median and mean benchmarks of model years, classes, drivetrains and makers.

Two families that deliberately disagree:

* median benchmarks drop null group keys and use exact medians (middle value, or the
  mean of the two middle values);  year and maker figures are medians of the
  model-year medians, so every model weighs once;
* mean benchmarks follow SQL semantics: null keys form their own group, means are
  rounded to 2 places half away from zero after ranking on the unrounded value.

Exact medians use Spark's ``median`` aggregate: its partial aggregation keeps one
count per distinct value, so a hot group (one model may hold a tenth of all rows)
is folded map-side into a small value histogram before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.numeric import round_half_away
from ratingscope.functions.ratings import band_position, combined_mpg, displacement_segment, fuel_intensity
from ratingscope.operators.frames import side_by_side
from ratingscope.operators.ordered import grouped_medians
from ratingscope.operators.ranking import dense_rank_groups, rank_groups
from ratingscope.schema import MIN_DISTINCT_MODELS, MODEL_YEAR_KEYS

MODEL_YEAR_MEASURES = {
    "median_city_mpg": "cty",
    "median_highway_mpg": "hwy",
    "median_combined_mpg": "combined_mpg",
    "median_fuel_intensity": "fuel_intensity_gal_per_100mi",
}

#: Column of a histogram with the number of clean rows that a row stands for.
ALIKE = "alike"

# Relative accuracy parameter of approximate quantiles: rank error at most 1/10,000.
APPROX_QUANTILE_ACCURACY = 10_000

# Relative standard deviation of approximate distinct counts.
APPROX_DISTINCT_RSD = 0.01


def _round2(c: Column) -> Column:
    """Round to 2 places, halves away from zero."""
    return round_half_away(c, 2)


def ratings_histogram(clean: DataFrame) -> DataFrame:
    """The clean rows counted by what the benchmarks need, with ``alike`` for the count.

    Benchmarks that share one stored histogram scan the clean rows once between them.
    """
    keys = ["manufacturer", "model", "year", "class", "drv", "cty", "hwy"]
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias(ALIKE)).withColumns(
        {
            "combined_mpg": combined_mpg(F.col("cty"), F.col("hwy")),
            "fuel_intensity_gal_per_100mi": fuel_intensity(F.col("cty"), F.col("hwy")),
        }
    )


def _count(rows: DataFrame) -> Column:
    """Number of clean rows; ``rows`` may be their histogram."""
    return F.sum(ALIKE) if ALIKE in rows.columns else F.count(F.lit(1))


def _median(rows: DataFrame, column: str) -> Column:
    """Exact median over the clean rows; ``rows`` may be their histogram."""
    return F.percentile(column, 0.5, F.col(ALIKE)) if ALIKE in rows.columns else F.median(column)


def model_year_groups(clean: DataFrame) -> DataFrame:
    """Model-year figures for every (manufacturer, model, year) group, null keys included.

    Takes the clean rows or their histogram.
    """
    return clean.groupBy(*MODEL_YEAR_KEYS).agg(
        _count(clean).alias("configurations"),
        *[_median(clean, src).alias(name) for name, src in MODEL_YEAR_MEASURES.items()],
    )


def model_year_medians(clean: DataFrame) -> DataFrame:
    """Per (manufacturer, model, year): configurations and medians of the four measures."""
    keyed = clean.filter(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
    return model_year_groups(keyed)


def approx_model_year_medians(clean: DataFrame, accuracy: int = APPROX_QUANTILE_ACCURACY) -> DataFrame:
    """Model-year medians from bounded-memory quantile sketches (rank error <= 1/accuracy)."""
    keyed = clean.filter(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
    return keyed.groupBy(*MODEL_YEAR_KEYS).agg(
        F.count(F.lit(1)).alias("configurations"),
        *[
            F.percentile_approx(F.col(src), 0.5, accuracy).cast("double").alias(name)
            for name, src in MODEL_YEAR_MEASURES.items()
        ],
    )


def year_medians(model_years: DataFrame) -> DataFrame:
    """Per year: model-year rows and the median of each model-year median.

    The medians run over one value per model, so their number grows with the data;
    they are read off distributed sorted positions instead of one buffer per year.
    """
    counts = model_years.groupBy("year").agg(F.count(F.lit(1)).alias("models"))
    medians = grouped_medians(model_years, ["year"], list(MODEL_YEAR_MEASURES))
    return counts.join(medians, _null_safe_keys(counts, medians, ["year"]), "left").select(
        counts["year"], "models", *[medians[m] for m in MODEL_YEAR_MEASURES]
    )


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def class_medians(clean: DataFrame) -> DataFrame:
    """Per non-null class: observations and median combined MPG, best first.

    Takes the clean rows or their histogram.
    """
    return (
        clean.filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(
            _count(clean).alias("observations"),
            _median(clean, "combined_mpg").alias("median_combined_mpg"),
        )
        .orderBy(F.desc("median_combined_mpg"), F.asc("class"))
    )


def approx_class_medians(clean: DataFrame, accuracy: int = APPROX_QUANTILE_ACCURACY) -> DataFrame:
    """Class benchmark with sketch-based medians of combined MPG."""
    return (
        clean.filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.percentile_approx("combined_mpg", 0.5, accuracy).cast("double").alias("median_combined_mpg"),
        )
        .orderBy(F.desc("median_combined_mpg"), F.asc("class"))
    )


def class_year_medians(clean: DataFrame) -> DataFrame:
    """Per (class, year): observations and median combined MPG."""
    return (
        clean.filter(F.col("class").isNotNull())
        .groupBy("class", "year")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.median("combined_mpg").alias("median_combined_mpg"),
        )
        .orderBy("class", "year")
    )


def drivetrain_medians(clean: DataFrame) -> DataFrame:
    """Per non-null drivetrain code: median combined MPG, ascending.

    Takes the clean rows or their histogram.
    """
    return (
        clean.filter(F.col("drv").isNotNull())
        .groupBy("drv")
        .agg(_median(clean, "combined_mpg").alias("median_combined_mpg"))
        .orderBy(F.asc("median_combined_mpg"), F.asc("drv"))
    )


def manufacturer_medians(model_years: DataFrame, min_models: int = MIN_DISTINCT_MODELS) -> DataFrame:
    """Makers with at least ``min_models`` distinct models, by medians of model-year medians."""
    measures = ["median_city_mpg", "median_highway_mpg", "median_combined_mpg"]
    counts = (
        model_years.groupBy("manufacturer")
        .agg(
            F.count_distinct("model").alias("distinct_models"),
            F.count(F.lit(1)).alias("model_year_observations"),
        )
        .filter(F.col("distinct_models") >= min_models)
    )
    qualifying = model_years.join(counts.select("manufacturer"), "manufacturer", "left_semi")
    medians = grouped_medians(qualifying, ["manufacturer"], measures)
    return (
        counts.join(medians, "manufacturer", "left")
        .select("manufacturer", "distinct_models", "model_year_observations", *measures)
        .orderBy(F.desc("median_combined_mpg"), F.asc("manufacturer"))
    )


def class_extremes(class_meds: DataFrame) -> DataFrame:
    """Most and least efficient class: first and last row in (median desc, class asc) order."""
    first = F.min(F.struct(-F.col("median_combined_mpg"), F.col("class")))
    last = F.max(F.struct(-F.col("median_combined_mpg"), F.col("class")))
    picked = class_meds.agg(first.alias("_first"), last.alias("_last"))
    return picked.select(
        F.col("_first.class").alias("most_efficient_class"),
        (-F.col("_first.col1")).alias("most_efficient_class_median_mpg"),
        F.col("_last.class").alias("least_efficient_class"),
        (-F.col("_last.col1")).alias("least_efficient_class_median_mpg"),
    )


def top_manufacturer(maker_meds: DataFrame, min_models: int = MIN_DISTINCT_MODELS) -> DataFrame:
    """The maker with the highest median of medians (ties to the smallest name).

    Raises at execution time when no maker qualifies.
    """
    best = maker_meds.agg(F.min(F.struct(-F.col("median_combined_mpg"), F.col("manufacturer"))).alias("_b"))
    name = F.col("_b.manufacturer")
    return best.select(
        F.lit(min_models).cast("int").alias("manufacturer_minimum_distinct_models"),
        F.when(name.isNotNull(), name)
        .otherwise(F.raise_error(F.lit(f"No maker to rank: none reaches {min_models} models")))
        .cast("string")
        .alias("top_manufacturer"),
        (-F.col("_b.col1")).alias("top_manufacturer_median_mpg"),
    )


def overall_stats(histogram: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Year range, distinct makers and model names, and overall medians of the ratings.

    Takes the clean rows or their histogram.  Names are counted over maker-model pairs,
    because each distinct count multiplies the rows it runs over; the pairs are taken from
    the model-year ``groups`` if these are there already.
    """
    figures = histogram.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        _median(histogram, "hwy").alias("median_highway_mpg"),
        _median(histogram, "cty").alias("median_city_mpg"),
        _median(histogram, "combined_mpg").alias("median_combined_mpg"),
    )
    names = (histogram if groups is None else groups).select("manufacturer", "model").distinct().agg(
        F.count_distinct("manufacturer").alias("manufacturer_count"), F.count_distinct("model").alias("model_count")
    )
    return side_by_side(figures, names).select(
        "first_year", "last_year", "manufacturer_count", "model_count", "median_highway_mpg", "median_city_mpg", "median_combined_mpg"
    )


def rows_by_year(clean: DataFrame) -> DataFrame:
    """Clean rows per year."""
    return clean.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).orderBy("year")


def band_counts_by_year(clean: DataFrame) -> DataFrame:
    """Clean rows per (year, efficiency band), bands in their natural order."""
    return (
        clean.groupBy("year", "efficiency_band")
        .agg(F.count(F.lit(1)).alias("observations"))
        .orderBy("year", band_position(F.col("efficiency_band")))
    )


def approx_distinct_counts(clean: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimates of distinct makers, model names and maker-model keys."""
    key = F.when(
        F.col("manufacturer").isNotNull() & F.col("model").isNotNull(),
        F.struct("manufacturer", "model"),
    )
    return clean.agg(
        F.approx_count_distinct("manufacturer", rsd).alias("manufacturers"),
        F.approx_count_distinct("model", rsd).alias("models"),
        F.approx_count_distinct(key, rsd).alias("model_keys"),
    )


# --- Mean benchmarks (SQL semantics: null keys are a group) -------------------------


def year_balance(vehicles: DataFrame) -> DataFrame:
    """Per year: rows, distinct maker:model texts and rounded mean ratings."""
    return (
        vehicles.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("source_observations"),
            F.count_distinct(F.concat("manufacturer", F.lit(":"), "model")).alias("distinct_models"),
            _round2(F.avg("cty")).alias("avg_city_mpg"),
            _round2(F.avg("hwy")).alias("avg_highway_mpg"),
            _round2(F.avg("combined_mpg")).alias("avg_combined_mpg"),
        )
        .orderBy("year")
    )


def class_ranking(vehicles: DataFrame) -> DataFrame:
    """Classes by mean combined MPG with a dense rank (1, 1, 2), best first.

    The rank window runs over one row per class, after the aggregation.
    """
    per_class = vehicles.groupBy("class").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("combined_mpg").alias("_mean"),
        F.avg("fuel_intensity_gal_per_100mi").alias("_intensity"),
    )
    ranked = dense_rank_groups(per_class, "_mean")
    return ranked.select(
        "class",
        "observations",
        _round2(F.col("_mean")).alias("avg_combined_mpg"),
        _round2(F.col("_intensity")).alias("avg_gal_per_100mi"),
        F.col("efficiency_rank").cast("int"),
    ).orderBy("efficiency_rank", F.asc_nulls_first("class"))


def _maker_means(vehicles: DataFrame, min_models: int) -> DataFrame:
    """Unweighted means of model-year means per maker with enough distinct models."""
    # Displacements are decimal quantities: their means are taken in exact decimal
    # arithmetic, so a mean that lands on a rounding half does not depend on the
    # order in which partitions are summed.
    model_year = vehicles.groupBy(*MODEL_YEAR_KEYS).agg(
        F.avg("combined_mpg").alias("_my_mpg"),
        F.avg(F.col("displ").cast("decimal(18,6)")).alias("_my_displ"),
    )
    return (
        model_year.groupBy("manufacturer")
        .agg(
            F.count_distinct("model").alias("distinct_models"),
            F.count(F.lit(1)).alias("model_year_observations"),
            F.avg("_my_mpg").alias("_mean"),
            F.avg("_my_displ").alias("_displ"),
        )
        .filter(F.col("distinct_models") >= min_models)
    )


def manufacturer_ranking(vehicles: DataFrame, min_models: int = MIN_DISTINCT_MODELS) -> DataFrame:
    """Makers by unweighted mean of model-year means, ranked with gaps (1, 1, 3)."""
    makers = _maker_means(vehicles, min_models)
    ranked = rank_groups(makers, "_mean")
    return ranked.select(
        "manufacturer",
        "distinct_models",
        "model_year_observations",
        _round2(F.col("_mean")).alias("avg_combined_mpg"),
        F.round(F.col("_displ"), 2).cast("double").alias("avg_displacement"),
        F.col("efficiency_rank").cast("int"),
    ).orderBy("efficiency_rank", F.asc_nulls_first("manufacturer"))


def segment_intensity(vehicles: DataFrame, by_year: bool = False) -> DataFrame:
    """Per engine-size segment (optionally per year): rows and rounded mean figures."""
    keys = ["year", "displacement_segment"] if by_year else ["displacement_segment"]
    grouped = vehicles.withColumn("displacement_segment", displacement_segment(F.col("displ"))).groupBy(*keys)
    out = grouped.agg(
        F.count(F.lit(1)).alias("observations"),
        _round2(F.avg("hwy")).alias("avg_highway_mpg"),
        _round2(F.avg("fuel_intensity_gal_per_100mi")).alias("avg_gal_per_100mi"),
    )
    if by_year:
        return out.orderBy("year", "avg_gal_per_100mi", "displacement_segment")
    return out.orderBy("avg_gal_per_100mi", "displacement_segment")


def class_benchmark_compare(clean: DataFrame) -> DataFrame:
    """Median and mean class benchmarks side by side with their dense ranks."""
    per_class = (
        clean.filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.median("combined_mpg").alias("median_combined_mpg"),
            F.avg("combined_mpg").alias("avg_combined_mpg"),
        )
    )
    return (
        per_class.withColumn(
            "median_rank", F.dense_rank().over(Window.orderBy(F.desc("median_combined_mpg"))).cast("int")
        )
        .withColumn("mean_rank", F.dense_rank().over(Window.orderBy(F.desc("avg_combined_mpg"))).cast("int"))
        .orderBy("median_rank", "class")
    )


def manufacturer_benchmark_compare(
    clean: DataFrame, model_years: DataFrame, min_models: int = MIN_DISTINCT_MODELS
) -> DataFrame:
    """Median-of-medians and mean-of-means maker benchmarks side by side, ranked with gaps."""
    medians = manufacturer_medians(model_years, min_models).select("manufacturer", "median_combined_mpg")
    means = (
        _maker_means(clean, min_models)
        .filter(F.col("manufacturer").isNotNull())
        .select("manufacturer", F.col("_mean").alias("avg_combined_mpg"))
    )
    both = medians.join(means, "manufacturer")
    return (
        both.withColumn("median_rank", F.rank().over(Window.orderBy(F.desc("median_combined_mpg"))).cast("int"))
        .withColumn("mean_rank", F.rank().over(Window.orderBy(F.desc("avg_combined_mpg"))).cast("int"))
        .orderBy("median_rank", "manufacturer")
    )




def class_mean_ranks(vehicles: DataFrame) -> DataFrame:
    """Classes (null class as one group) with their unrounded mean combined MPG and dense rank."""
    per_class = vehicles.groupBy("class").agg(F.avg("combined_mpg").alias("avg_combined_mpg"))
    return dense_rank_groups(per_class, "avg_combined_mpg").orderBy("efficiency_rank", F.asc_nulls_first("class"))


def manufacturer_mean_ranks(vehicles: DataFrame, min_models: int = MIN_DISTINCT_MODELS) -> DataFrame:
    """Qualifying makers with their unrounded mean of model-year means and rank with gaps."""
    makers = _maker_means(vehicles, min_models).select("manufacturer", F.col("_mean").alias("avg_combined_mpg"))
    return rank_groups(makers, "avg_combined_mpg").orderBy("efficiency_rank", F.asc_nulls_first("manufacturer"))


def best_models_by_class(clean: DataFrame, places: int = 5) -> DataFrame:
    """The most efficient models of the newest model year in each class.

    Models rank by the median combined MPG of their rows in the class; tied models share
    a place and leave a gap, so a class can have more than ``places`` rows.  Spark prunes
    each task's rows to the best ``places`` before the ranks are shuffled.
    """
    newest = clean.agg(F.max("year").alias("year"))
    models = (
        clean.filter(F.col("class").isNotNull() & F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
        .join(newest, "year", "left_semi")
        .groupBy("class", *MODEL_YEAR_KEYS)
        .agg(F.count("*").alias("configurations"), F.median("combined_mpg").alias("median_combined_mpg"))
    )
    by_class = Window.partitionBy("class").orderBy(F.desc("median_combined_mpg"))
    return (
        models.withColumn("place", F.rank().over(by_class))
        .filter(F.col("place") <= places)
        .select("class", "place", *MODEL_YEAR_KEYS, "configurations", "median_combined_mpg")
    )


def displacement_highway_fit(clean: DataFrame) -> DataFrame:
    """Least-squares line of highway MPG over displacement, per year and (null year) overall.

    Where displacement does not vary there is no line; where only highway MPG does not
    vary the line is flat and the correlation undefined.
    """
    one_displacement = F.min("displ") == F.max("displ")
    flat = F.min("hwy") == F.max("hwy")
    return clean.rollup("year").agg(
        F.count("*").alias("observations"),
        F.when(one_displacement, None).when(flat, 0.0).otherwise(F.regr_slope("hwy", "displ")).alias("slope"),
        F.when(one_displacement, None).when(flat, F.min("hwy")).otherwise(F.regr_intercept("hwy", "displ")).alias("intercept"),
        F.when(~one_displacement & ~flat, F.corr("displ", "hwy")).alias("correlation"),
    )
