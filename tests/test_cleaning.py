"""Cleaning and quality counters on small built tables, including deliberately odd values."""

import pytest
from pyspark.sql import functions as F

from builders import text_rows, typed_rows
from frames import normalized_rows
from ratingscope.operators import cleaning, quality
from ratingscope.schema import WHITESPACE_CHARS


def quality_row(df):
    return quality.quality_report(df).first().asDict()


def test_default_row_is_clean_with_harmonic_mpg(spark):
    out = cleaning.clean_table(typed_rows(spark, [{}]), tokens=False).first()
    assert out.combined_mpg == pytest.approx(28.235294, abs=1e-6)
    assert out.fuel_intensity_gal_per_100mi == pytest.approx(3.5416667)
    assert out.efficiency_band == "High"


def test_duplicates_are_kept_and_counted(spark):
    df = typed_rows(spark, [{}, {}])
    assert cleaning.clean_table(df, tokens=False).count() == 2
    q = quality_row(df)
    assert (q["rows_clean"], q["duplicate_rows_detected"]) == (2, 1)


def test_missing_columns_are_named_in_order(spark):
    df = typed_rows(spark, [{}]).drop("hwy", "cty")
    with pytest.raises(ValueError, match="cty, hwy"):
        cleaning.clean_table(df)


def test_padded_text_and_number_forms_are_duplicates(spark):
    df = text_rows(spark, [{}, {"manufacturer": "\tvelda\t", "cty": "24.0"}])
    q = quality_row(df)
    assert (q["rows_clean"], q["duplicate_rows_detected"]) == (2, 1)


@pytest.mark.parametrize("value", ["abc", "20d", "0x17", "inf", "2,0", "20l4"])
def test_unparseable_number_is_invalid_not_missing(spark, value):
    q = quality_row(text_rows(spark, [{"cty": value}]))
    assert (q["invalid_rows_removed"], q["null_cells_raw"]) == (1, 0)


@pytest.mark.parametrize("value", [None, "NA", "", "NULL", "n/a"])
def test_missing_number_is_invalid_and_a_null_cell(spark, value):
    q = quality_row(text_rows(spark, [{"cty": value}]))
    assert (q["invalid_rows_removed"], q["null_cells_raw"]) == (1, 1)


def test_padded_token_is_text_not_missing(spark):
    q = quality_row(text_rows(spark, [{"fl": " NA"}]))
    assert q["null_cells_raw"] == 0
    assert cleaning.clean_table(text_rows(spark, [{"fl": " NA"}])).first().fl == "NA"


def test_two_unparseable_rows_are_duplicates(spark):
    q = quality_row(text_rows(spark, [{"cty": "abc"}, {"cty": "xyz"}]))
    assert (q["duplicate_rows_detected"], q["invalid_rows_removed"]) == (1, 2)


def test_extra_column_breaks_duplicates_and_is_kept(spark):
    df = typed_rows(spark, [{}, {}]).withColumn("note", F.monotonically_increasing_id().cast("string"))
    assert quality_row(df)["duplicate_rows_detected"] == 0
    assert "note" in cleaning.clean_table(df, tokens=False).columns


@pytest.mark.parametrize(
    "column,low,high,below,above",
    [
        ("year", "1980", "2030", "1979", "2031"),
        ("displ", "0.5", "10", "0.49", "10.01"),
        ("cyl", "2", "16", "1", "17"),
        ("cty", "5", "100", "4.99", "100.5"),
        ("hwy", "5", "100", "4.99", "100.5"),
    ],
)
def test_range_bounds_kept_and_just_outside_removed(spark, column, low, high, below, above):
    kept = cleaning.clean_table(text_rows(spark, [{column: low}, {column: high}])).count()
    removed = cleaning.clean_table(text_rows(spark, [{column: below}, {column: above}])).count()
    assert (kept, removed) == (2, 0)


def test_fractional_year_is_invalid_whole_float_year_kept(spark):
    out = cleaning.clean_table(text_rows(spark, [{"year": "2008.0"}, {"year": "2008.5"}])).collect()
    assert [r.year for r in out] == [2008]


def test_band_edges_are_right_closed(spark):
    rows = [{"cty": 18, "hwy": 18}, {"cty": 23, "hwy": 23}, {"cty": 22, "hwy": 42}]
    out = cleaning.clean_table(typed_rows(spark, rows), tokens=False).orderBy("combined_mpg").collect()
    assert [(r.combined_mpg, r.efficiency_band) for r in out] == [
        (18.0, "Low"),
        (23.0, "Moderate"),
        (pytest.approx(28.0, abs=1e-12), "Efficient"),
    ]


def test_whitespace_of_every_kind_is_stripped_and_inner_text_kept(spark):
    padded = WHITESPACE_CHARS + "Big  Maker" + WHITESPACE_CHARS[::-1]
    out = cleaning.trim_strings(text_rows(spark, [{"manufacturer": padded, "model": "   "}])).first()
    assert out.manufacturer == "Big  Maker"
    assert out.model == ""


@pytest.mark.parametrize("text,value", [("20", 20.0), (" 20.0", 20.0), ("2.014e3", 2014.0), (".9", 0.9), ("+2.5", 2.5)])
def test_decimal_literals_parse(spark, text, value):
    assert cleaning.coerce_numeric(text_rows(spark, [{"cty": text}])).first().cty == value


def test_quarantine_lists_failed_checks_in_order(spark):
    df = text_rows(spark, [{"year": "2008.5", "cty": "abc", "hwy": "500"}, {}])
    out = cleaning.invalid_rows(df).collect()
    assert len(out) == 1
    assert out[0].failed_checks == ["year", "cty", "hwy"]
    assert out[0].cty == "abc"


def test_clean_plus_invalid_equals_raw_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")
    assert cleaning.clean_table(raw).count() + cleaning.invalid_rows(raw).count() == raw.count()


def test_null_counts_by_column_sum_to_total(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")
    by_col = sum(r.null_cells for r in quality.null_cells_by_column(raw).collect())
    assert by_col == quality.null_cell_count(raw).first().null_cells == quality_row(raw)["null_cells_raw"]


def test_cleaning_plan_has_no_python_and_no_shuffle(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")
    plan = cleaning.clean_table(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_clean_rows_come_with_all_quality_counters(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")
    clean, figures = quality.clean_with_quality(raw)
    assert figures == quality_row(raw)
    assert figures["rows_clean"] == clean.count() and len(figures) == 5


def test_counters_while_writing_on_made_up_rows(spark):
    """Nulls in different columns, repeats that differ in white space, and one bad number."""
    rows = [
        {"trans": None, "drv": "x"}, {"trans": "x", "drv": None}, {"model": " mira "}, {"model": "mira"}, {"model": "mira\t"}, {"cty": "3"},
    ]
    clean, figures = quality.clean_with_quality(text_rows(spark, rows))
    assert figures == {
        "rows_raw": 6, "rows_clean": 5, "duplicate_rows_detected": 2, "invalid_rows_removed": 1, "null_cells_raw": 2,
    }
    assert normalized_rows(clean.collect()) == normalized_rows(cleaning.clean_table(text_rows(spark, rows)).collect())


def test_rows_that_differ_in_writing_only_are_repeats(spark):
    """Made-up rows: zero with and without a sign, a whole number with decimals, two bad numbers."""
    rows = [{"displ": "0"}, {"displ": "-0"}, {"cty": "20"}, {"cty": "20.0"}, {"hwy": "abc"}, {"hwy": "xyz"}, {"fl": None}]
    raw = text_rows(spark, rows)
    assert quality_row(raw)["duplicate_rows_detected"] == quality.duplicate_count(raw).first().duplicate_rows == 3
    assert sum(r.occurrences - 1 for r in quality.duplicate_groups(raw).collect()) == 3


def test_spellings_of_every_text_column(spark):
    rows = [{"class": "SUV"}, {"class": "suv"}, {"class": "suv"}]
    found = quality.spelling_variants(cleaning.clean_table(text_rows(spark, rows))).orderBy("spelling").collect()
    assert [tuple(r) for r in found] == [("class", "SUV", 1, "suv"), ("class", "suv", 2, "suv")]
