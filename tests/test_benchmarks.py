"""Benchmarks, pairing and the panel of seven models over two years."""

import math

import pytest
from pyspark.sql import functions as F

from builders import panel, panel_rows, typed_rows
from ratingscope.operators import benchmarks as bm
from ratingscope.operators import cleaning, pairing
from ratingscope.operators.comparison import paired_changes, paired_comparison


@pytest.fixture
def panel_clean(spark):
    return cleaning.clean_table(panel(spark), tokens=False)


def test_panel_pairs_and_changes(spark, panel_clean):
    older, newer, changes = paired_changes(panel_clean)
    assert (older, newer) == (2001, 2011)
    got = {r.model: round(r.change, 9) for r in changes.collect()}
    assert got == {"alto": 3, "brio": -1, "corso": 2, "delta": 0, "echo": 4, "fjord": -5, "gamma": 6}
    summary = pairing.change_summary(changes).first()
    assert (summary.paired_models, summary.models_improved, summary.models_unchanged, summary.models_declined) == (7, 4, 1, 2)
    assert summary.median_change_mpg == pytest.approx(2)


def test_panel_benchmarks(spark, panel_clean):
    # wagon: 25 27 28 30 31 33, van: 18 18 20 22, truck: 9 12 14 16
    classes = [(r["class"], round(r.median_combined_mpg, 6)) for r in bm.class_medians(panel_clean).collect()]
    assert classes == [("wagon", 29), ("van", 19), ("truck", 13)]
    # norrin: 20 22 27 28 30 33, okta: 9 12 14 16 18 18 25 31 hold each model-year once
    makers = bm.manufacturer_medians(bm.model_year_medians(panel_clean)).collect()
    assert [(r.manufacturer, round(r.median_combined_mpg, 6), r.distinct_models) for r in makers] == [
        ("norrin", 27.5, 3),
        ("okta", 17, 4),
    ]
    segments = {r.displacement_segment: r.observations for r in bm.segment_intensity(panel_clean).collect()}
    assert segments == {"<2.0L": 6, "2.0-2.9L": 4, "3.0L+": 4}


def test_panel_paired_comparison_record(spark, panel_clean):
    row = paired_comparison(panel_clean, resamples=500).first()
    assert (row.paired_models, row.models_improved, row.models_declined) == (7, 4, 2)
    # Without the zero, the changes rank 1 (-1), 2, 3, 4, 5 (-5) and 6.  Losses have 6 of
    # 21; the mean is 10.5 and the variance 6 * 7 * 13 / 24 = 22.75.
    assert row.wilcoxon_statistic == 6
    assert row.wilcoxon_pvalue == pytest.approx(math.erfc(4.5 / math.sqrt(2 * 22.75)), abs=1e-9)
    low, high = row.bootstrap_95_ci_mpg
    assert low <= row.median_change_mpg <= high


def test_missing_model_year_drops_one_pair(spark):
    rows = [r for r in panel_rows() if not (r["model"] == "echo" and r["year"] == 2011)]
    _, _, changes = paired_changes(cleaning.clean_table(typed_rows(spark, rows), tokens=False))
    assert changes.count() == 6


@pytest.mark.parametrize("years", [[2011], [2001, 2006, 2011]])
def test_not_two_years_fails(spark, years):
    rows = [{"year": y, "model": f"m{y}"} for y in years]
    clean = cleaning.clean_table(typed_rows(spark, rows), tokens=False)
    with pytest.raises(ValueError, match="Two periods"):
        pairing.two_periods(clean)


def test_no_shared_model_fails(spark):
    clean = cleaning.clean_table(typed_rows(spark, [{"year": 2001, "model": "a"}, {"year": 2011, "model": "b"}]), tokens=False)
    with pytest.raises(ValueError, match="both 2001 and 2011"):
        paired_changes(clean)


def test_null_maker_is_clean_but_not_a_model_year(spark):
    clean = cleaning.clean_table(typed_rows(spark, [{"manufacturer": None}, {}]), tokens=False)
    assert clean.count() == 2
    assert bm.model_year_medians(clean).count() == 1
    balance = bm.year_balance(clean).first()
    assert (balance.source_observations, balance.distinct_models) == (2, 1)


def test_model_name_under_two_makers(spark):
    clean = cleaning.clean_table(typed_rows(spark, [{"manufacturer": "a"}, {"manufacturer": "b"}]), tokens=False)
    assert bm.overall_stats(clean).first().model_count == 1
    assert bm.year_balance(clean).first().distinct_models == 2
    assert bm.year_medians(bm.model_year_medians(clean)).first().models == 2


def test_dense_rank_and_rank_with_ties(spark):
    rows = [{"class": "a", "manufacturer": "a", "model": f"a{i}"} for i in range(3)]
    rows += [{"class": "b", "manufacturer": "b", "model": f"b{i}"} for i in range(3)]
    rows += [{"class": "c", "manufacturer": "c", "model": f"c{i}", "cty": 15, "hwy": 20} for i in range(3)]
    clean = cleaning.clean_table(typed_rows(spark, rows), tokens=False)
    assert [r.efficiency_rank for r in bm.class_ranking(clean).collect()] == [1, 1, 2]
    assert [r.efficiency_rank for r in bm.manufacturer_ranking(clean).collect()] == [1, 1, 3]


def test_makers_with_two_models_yield_no_rows_and_top_fails(spark):
    rows = [{"manufacturer": "a", "model": m} for m in ("x", "y")]
    clean = cleaning.clean_table(typed_rows(spark, rows), tokens=False)
    makers = bm.manufacturer_medians(bm.model_year_medians(clean))
    assert makers.count() == 0
    assert bm.manufacturer_ranking(clean).count() == 0
    with pytest.raises(Exception, match="No maker"):
        bm.top_manufacturer(makers).collect()


def test_class_extremes_ties(spark):
    rows = [{"class": c} for c in ("b", "a", "c")]
    clean = cleaning.clean_table(typed_rows(spark, rows), tokens=False)
    row = bm.class_extremes(bm.class_medians(clean)).first()
    assert (row.most_efficient_class, row.least_efficient_class) == ("a", "c")


def test_swapping_periods_negates_change(spark, panel_clean):
    swapped = panel_clean.withColumn("year", F.when(F.col("year") == 2001, 2020).otherwise(F.col("year")))
    _, _, a = paired_changes(panel_clean)
    _, _, b = paired_changes(swapped)
    fwd = {r.model: r.change for r in a.collect()}
    back = {r.model: r.change for r in b.collect()}
    assert all(fwd[m] == -back[m] for m in fwd)


def test_swapping_periods_keeps_pvalue_and_negates_interval(spark, panel_clean):
    swapped = panel_clean.withColumn("year", F.when(F.col("year") == 2001, 2020).otherwise(F.col("year")))
    fwd = paired_comparison(panel_clean, resamples=2000).first()
    back = paired_comparison(swapped, resamples=2000).first()
    assert back.median_change_mpg == -fwd.median_change_mpg
    assert back.wilcoxon_pvalue == pytest.approx(fwd.wilcoxon_pvalue, rel=1e-12)
    assert (back.models_improved, back.models_declined) == (fwd.models_declined, fwd.models_improved)
    low, high = back.bootstrap_95_ci_mpg
    assert (low, high) == pytest.approx((-fwd.bootstrap_95_ci_mpg[1], -fwd.bootstrap_95_ci_mpg[0]), rel=1e-12)
