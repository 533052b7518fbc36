"""Reference SQL (DuckDB dialect) that states what each exactly-defined query returns.

Each constant is one complete statement over the raw tables, registered as views
under their own names (``fuel_ratings``, ``rating_submissions``).  The tests run them
in DuckDB and compare the results with the Spark operators.  Queries whose result is
not fixed exactly (sketches, bootstrap intervals, stored outputs) have no entry.
"""

from __future__ import annotations

from ratingscope.schema import (
    DECIMAL_LITERAL_PATTERN,
    MISSING_TOKENS,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    WHITESPACE_CHARS,
)

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_RX = DECIMAL_LITERAL_PATTERN.lstrip("^").rstrip("$")


def _q(name: str) -> str:
    return f'"{name}"'


def _text(c: str) -> str:
    return f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE trim({_q(c)}, {_WS}) END"


def _number(c: str) -> str:
    s = f"trim({_q(c)}, {_WS})"
    return (
        f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match({s}, '{_RX}') THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _normalized_select(source: str) -> str:
    cols = []
    for c in REQUIRED_COLUMNS:
        expr = _text(c) if c in TEXT_COLUMNS else _number(c)
        cols.append(f"{expr} AS {_q(c)}")
    return f"SELECT {', '.join(cols)} FROM {source}"


_VALID = (
    'year BETWEEN 1980 AND 2030 AND year = floor(year) AND displ BETWEEN 0.5 AND 10 '
    'AND cyl BETWEEN 2 AND 16 AND cty BETWEEN 5 AND 100 AND hwy BETWEEN 5 AND 100'
)
_RATE = "(CAST(0.55 AS DOUBLE) / cty + CAST(0.45 AS DOUBLE) / hwy)"
_BAND = (
    "CASE WHEN combined_mpg <= 18 THEN 'Low' WHEN combined_mpg <= 23 THEN 'Moderate' "
    "WHEN combined_mpg <= 28 THEN 'Efficient' ELSE 'High' END"
)

# normalized: every raw rating row stripped and parsed; vehicles: the clean rows.
RATINGS_CTE = f"""
WITH normalized AS ({_normalized_select("fuel_ratings")}),
valid AS (
  SELECT manufacturer, model, displ, CAST(year AS INTEGER) AS year, cyl, trans, drv, cty, hwy, fl, "class",
         1.0 / {_RATE} AS combined_mpg, 100.0 * {_RATE} AS fuel_intensity_gal_per_100mi
  FROM normalized WHERE {_VALID}
),
vehicles AS (SELECT *, {_BAND} AS efficiency_band FROM valid)
"""

_FEED_TEXT = ", ".join(f"trim({_q(c)}, {_WS}) AS {_q(c)}" for c in TEXT_COLUMNS)

# feed_normalized: the typed feed with text stripped and NaN read as null.
FEED_CTE = f"""
WITH feed_normalized AS (
  SELECT submission_id, received_at, lab, {_FEED_TEXT},
         CASE WHEN isnan(displ) THEN NULL ELSE displ END AS displ, year,
         CAST(cyl AS DOUBLE) AS cyl, CAST(cty AS DOUBLE) AS cty, CAST(hwy AS DOUBLE) AS hwy
  FROM rating_submissions
),
feed_valid AS (
  SELECT submission_id, received_at, lab, manufacturer, model, displ, year, cyl, trans, drv, cty, hwy, fl, "class",
         1.0 / {_RATE} AS combined_mpg, 100.0 * {_RATE} AS fuel_intensity_gal_per_100mi
  FROM feed_normalized WHERE {_VALID}
),
vehicles AS (SELECT *, {_BAND} AS efficiency_band FROM feed_valid)
"""

_MISSING_RAW = " + ".join(
    f"CASE WHEN {_q(c)} IS NULL OR {_q(c)} IN ({_TOKENS}) THEN 1 ELSE 0 END" for c in REQUIRED_COLUMNS
)
_ALL = ", ".join(_q(c) for c in REQUIRED_COLUMNS)
_CLEAN_COLS = _ALL + ", combined_mpg, fuel_intensity_gal_per_100mi, efficiency_band"

CLEAN_TABLE_SQL = RATINGS_CTE + f"SELECT {_CLEAN_COLS} FROM vehicles"
TRIM_STRINGS_SQL = RATINGS_CTE + "SELECT manufacturer, model, trans, drv, fl, \"class\" FROM normalized"
COERCE_NUMERIC_SQL = RATINGS_CTE + "SELECT displ, year, cyl, cty, hwy FROM normalized"
RANGE_FILTER_SQL = RATINGS_CTE + f"SELECT {_ALL} FROM vehicles"
COMBINED_MPG_SQL = RATINGS_CTE + "SELECT cty, hwy, combined_mpg FROM vehicles"
FUEL_INTENSITY_SQL = RATINGS_CTE + "SELECT cty, hwy, fuel_intensity_gal_per_100mi FROM vehicles"
EFFICIENCY_BAND_SQL = RATINGS_CTE + "SELECT combined_mpg, efficiency_band FROM vehicles"
_SEGMENT = "CASE WHEN displ < 2.0 THEN '<2.0L' WHEN displ < 3.0 THEN '2.0-2.9L' ELSE '3.0L+' END"
DISPLACEMENT_SEGMENT_SQL = RATINGS_CTE + f"SELECT displ, {_SEGMENT} AS displacement_segment FROM vehicles"

CSV_SCAN_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" for c in REQUIRED_COLUMNS
) + " FROM fuel_ratings"

DUPLICATE_COUNT_SQL = RATINGS_CTE + (
    f"SELECT CAST((SELECT count(*) FROM normalized) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM normalized)) AS BIGINT) AS duplicate_rows"
)
DUPLICATE_GROUPS_SQL = RATINGS_CTE + (
    f"SELECT {_ALL}, CAST(count(*) AS BIGINT) AS occurrences FROM normalized GROUP BY ALL HAVING count(*) > 1"
)
NULL_CELL_COUNT_SQL = f"SELECT CAST(coalesce(sum({_MISSING_RAW}), 0) AS BIGINT) AS null_cells FROM fuel_ratings"
NULL_CELLS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} IS NULL OR {_q(c)} IN ({_TOKENS})) AS BIGINT) AS null_cells FROM fuel_ratings"
    for c in REQUIRED_COLUMNS
)
QUALITY_REPORT_SQL = RATINGS_CTE + f"""
SELECT CAST((SELECT count(*) FROM fuel_ratings) AS BIGINT) AS rows_raw,
       CAST((SELECT count(*) FROM vehicles) AS BIGINT) AS rows_clean,
       CAST((SELECT count(*) FROM normalized) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM normalized)) AS BIGINT) AS duplicate_rows_detected,
       CAST((SELECT count(*) FROM fuel_ratings) - (SELECT count(*) FROM vehicles) AS BIGINT) AS invalid_rows_removed,
       CAST((SELECT coalesce(sum({_MISSING_RAW}), 0) FROM fuel_ratings) AS BIGINT) AS null_cells_raw
"""

_RAW_PARSED = ", ".join(f"{_number(c)} AS p_{c}" for c in NUMBER_COLUMNS)
INVALID_ROWS_QUARANTINE_SQL = f"""
WITH parsed AS (SELECT *, {_RAW_PARSED} FROM fuel_ratings)
SELECT {_ALL},
  list_filter([
    CASE WHEN p_year BETWEEN 1980 AND 2030 AND p_year = floor(p_year) THEN NULL ELSE 'year' END,
    CASE WHEN p_displ BETWEEN 0.5 AND 10 THEN NULL ELSE 'displ' END,
    CASE WHEN p_cyl BETWEEN 2 AND 16 THEN NULL ELSE 'cyl' END,
    CASE WHEN p_cty BETWEEN 5 AND 100 THEN NULL ELSE 'cty' END,
    CASE WHEN p_hwy BETWEEN 5 AND 100 THEN NULL ELSE 'hwy' END], lambda x: x IS NOT NULL) AS failed_checks
FROM parsed
WHERE NOT coalesce(p_year BETWEEN 1980 AND 2030 AND p_year = floor(p_year) AND p_displ BETWEEN 0.5 AND 10
      AND p_cyl BETWEEN 2 AND 16 AND p_cty BETWEEN 5 AND 100 AND p_hwy BETWEEN 5 AND 100, false)
"""

# --- Median benchmarks ----------------------------------------------------------------

_MODEL_YEAR = """
model_years AS (
  SELECT manufacturer, model, year, CAST(count(*) AS BIGINT) AS configurations,
         median(cty) AS median_city_mpg, median(hwy) AS median_highway_mpg,
         median(combined_mpg) AS median_combined_mpg, median(fuel_intensity_gal_per_100mi) AS median_fuel_intensity
  FROM vehicles WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY manufacturer, model, year
)"""
_MAKERS = """
makers AS (
  SELECT manufacturer, CAST(count(DISTINCT model) AS BIGINT) AS distinct_models,
         CAST(count(*) AS BIGINT) AS model_year_observations,
         median(median_city_mpg) AS median_city_mpg, median(median_highway_mpg) AS median_highway_mpg,
         median(median_combined_mpg) AS median_combined_mpg
  FROM model_years GROUP BY manufacturer HAVING count(DISTINCT model) >= 3
)"""
_CLASSES = """
classes AS (
  SELECT "class", CAST(count(*) AS BIGINT) AS observations, median(combined_mpg) AS median_combined_mpg
  FROM vehicles WHERE "class" IS NOT NULL GROUP BY "class"
)"""

MODEL_YEAR_MEDIANS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + " SELECT * FROM model_years"
YEAR_MEDIANS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + """
SELECT year, CAST(count(*) AS BIGINT) AS models, median(median_city_mpg) AS median_city_mpg,
       median(median_highway_mpg) AS median_highway_mpg, median(median_combined_mpg) AS median_combined_mpg,
       median(median_fuel_intensity) AS median_fuel_intensity
FROM model_years GROUP BY year ORDER BY year"""
CLASS_MEDIANS_SQL = RATINGS_CTE + "," + _CLASSES + ' SELECT * FROM classes ORDER BY median_combined_mpg DESC, "class"'
CLASS_YEAR_MEDIANS_SQL = RATINGS_CTE + """
SELECT "class", year, CAST(count(*) AS BIGINT) AS observations, median(combined_mpg) AS median_combined_mpg
FROM vehicles WHERE "class" IS NOT NULL GROUP BY "class", year ORDER BY "class", year"""
DRIVETRAIN_MEDIANS_SQL = RATINGS_CTE + """
SELECT drv, median(combined_mpg) AS median_combined_mpg FROM vehicles WHERE drv IS NOT NULL
GROUP BY drv ORDER BY median_combined_mpg, drv"""
MANUFACTURER_MEDIANS_SQL = (
    RATINGS_CTE + "," + _MODEL_YEAR + "," + _MAKERS + " SELECT * FROM makers ORDER BY median_combined_mpg DESC, manufacturer"
)
CLASS_EXTREMES_SQL = RATINGS_CTE + "," + _CLASSES + """,
ordered AS (SELECT *, row_number() OVER (ORDER BY median_combined_mpg DESC, "class") AS r,
                      row_number() OVER (ORDER BY median_combined_mpg ASC, "class" DESC) AS r_last FROM classes)
SELECT (SELECT "class" FROM ordered WHERE r = 1) AS most_efficient_class,
       (SELECT median_combined_mpg FROM ordered WHERE r = 1) AS most_efficient_class_median_mpg,
       (SELECT "class" FROM ordered WHERE r_last = 1) AS least_efficient_class,
       (SELECT median_combined_mpg FROM ordered WHERE r_last = 1) AS least_efficient_class_median_mpg"""
TOP_MANUFACTURER_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _MAKERS + """
SELECT CAST(3 AS INTEGER) AS manufacturer_minimum_distinct_models, manufacturer AS top_manufacturer,
       median_combined_mpg AS top_manufacturer_median_mpg
FROM makers ORDER BY median_combined_mpg DESC, manufacturer LIMIT 1"""
OVERALL_STATS_SQL = RATINGS_CTE + """
SELECT min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT manufacturer) AS BIGINT) AS manufacturer_count, CAST(count(DISTINCT model) AS BIGINT) AS model_count,
       median(hwy) AS median_highway_mpg, median(cty) AS median_city_mpg, median(combined_mpg) AS median_combined_mpg
FROM vehicles"""
ROWS_BY_YEAR_SQL = RATINGS_CTE + "SELECT year, CAST(count(*) AS BIGINT) AS \"rows\" FROM vehicles GROUP BY year ORDER BY year"
YEAR_COVERAGE_SQL = RATINGS_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS configurations, CAST(count(DISTINCT model) AS BIGINT) AS distinct_models
FROM vehicles GROUP BY year ORDER BY year"""
BAND_COUNTS_BY_YEAR_SQL = RATINGS_CTE + """
SELECT year, efficiency_band, CAST(count(*) AS BIGINT) AS observations FROM vehicles GROUP BY year, efficiency_band
ORDER BY year, list_position(['Low', 'Moderate', 'Efficient', 'High'], efficiency_band)"""

# --- Mean benchmarks --------------------------------------------------------------------

YEAR_BALANCE_SQL = RATINGS_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS source_observations,
       CAST(count(DISTINCT manufacturer || ':' || model) AS BIGINT) AS distinct_models,
       round(avg(cty), 2) AS avg_city_mpg, round(avg(hwy), 2) AS avg_highway_mpg, round(avg(combined_mpg), 2) AS avg_combined_mpg
FROM vehicles GROUP BY year ORDER BY year"""
CLASS_RANKING_SQL = RATINGS_CTE + """
SELECT "class", CAST(count(*) AS BIGINT) AS observations, round(avg(combined_mpg), 2) AS avg_combined_mpg,
       round(avg(fuel_intensity_gal_per_100mi), 2) AS avg_gal_per_100mi,
       CAST(dense_rank() OVER (ORDER BY avg(combined_mpg) DESC) AS INTEGER) AS efficiency_rank
FROM vehicles GROUP BY "class" ORDER BY efficiency_rank, "class" NULLS FIRST"""
# Displacement means in exact decimal arithmetic, written with integers: millionths
# of a litre, model-year means rounded half up to 10 places, maker means to 14.
_MAKER_MEANS = """
model_year_means AS (
  SELECT manufacturer, model, year, avg(combined_mpg) AS mpg,
         (2 * sum(CAST(CAST(displ AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) AS displ_e10
  FROM vehicles GROUP BY manufacturer, model, year
), maker_means AS (
  SELECT manufacturer, CAST(count(DISTINCT model) AS BIGINT) AS distinct_models, CAST(count(*) AS BIGINT) AS model_year_observations,
         avg(mpg) AS avg_combined_mpg,
         CAST((2 * ((2 * sum(displ_e10) * 10000 + count(*)) // (2 * count(*))) + 1000000000000) // 2000000000000 AS DOUBLE) / 100 AS avg_displacement_2
  FROM model_year_means GROUP BY manufacturer HAVING count(DISTINCT model) >= 3
)"""
MANUFACTURER_RANKING_SQL = RATINGS_CTE + "," + _MAKER_MEANS + """
SELECT manufacturer, distinct_models, model_year_observations, round(avg_combined_mpg, 2) AS avg_combined_mpg,
       avg_displacement_2 AS avg_displacement,
       CAST(rank() OVER (ORDER BY avg_combined_mpg DESC) AS INTEGER) AS efficiency_rank
FROM maker_means ORDER BY efficiency_rank, manufacturer NULLS FIRST"""
SEGMENT_INTENSITY_SQL = RATINGS_CTE + f"""
SELECT {_SEGMENT} AS displacement_segment, CAST(count(*) AS BIGINT) AS observations,
       round(avg(hwy), 2) AS avg_highway_mpg, round(avg(fuel_intensity_gal_per_100mi), 2) AS avg_gal_per_100mi
FROM vehicles GROUP BY 1 ORDER BY avg_gal_per_100mi, displacement_segment"""
SEGMENT_INTENSITY_BY_YEAR_SQL = RATINGS_CTE + f"""
SELECT year, {_SEGMENT} AS displacement_segment, CAST(count(*) AS BIGINT) AS observations,
       round(avg(hwy), 2) AS avg_highway_mpg, round(avg(fuel_intensity_gal_per_100mi), 2) AS avg_gal_per_100mi
FROM vehicles GROUP BY 1, 2 ORDER BY year, avg_gal_per_100mi, displacement_segment"""
CLASS_BENCHMARK_COMPARE_SQL = RATINGS_CTE + """,
per_class AS (
  SELECT "class", CAST(count(*) AS BIGINT) AS observations, median(combined_mpg) AS median_combined_mpg,
         avg(combined_mpg) AS avg_combined_mpg
  FROM vehicles WHERE "class" IS NOT NULL GROUP BY "class"
)
SELECT *, CAST(dense_rank() OVER (ORDER BY median_combined_mpg DESC) AS INTEGER) AS median_rank,
       CAST(dense_rank() OVER (ORDER BY avg_combined_mpg DESC) AS INTEGER) AS mean_rank
FROM per_class ORDER BY median_rank, "class\""""
MANUFACTURER_BENCHMARK_COMPARE_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _MAKERS + "," + _MAKER_MEANS + """,
both_ AS (
  SELECT m.manufacturer, m.median_combined_mpg, a.avg_combined_mpg
  FROM makers m JOIN maker_means a ON m.manufacturer = a.manufacturer
)
SELECT *, CAST(rank() OVER (ORDER BY median_combined_mpg DESC) AS INTEGER) AS median_rank,
       CAST(rank() OVER (ORDER BY avg_combined_mpg DESC) AS INTEGER) AS mean_rank
FROM both_ ORDER BY median_rank, manufacturer"""

# --- Pairing --------------------------------------------------------------------------------

_PAIRS = """
periods AS (SELECT min(year) AS older_year, max(year) AS newer_year FROM vehicles),
pairs AS (
  SELECT o.manufacturer, o.model, o.median_combined_mpg AS older_value, n.median_combined_mpg AS newer_value,
         n.median_combined_mpg - o.median_combined_mpg AS change
  FROM model_years o JOIN model_years n ON o.manufacturer = n.manufacturer AND o.model = n.model
  JOIN periods p ON o.year = p.older_year AND n.year = p.newer_year
)"""
TWO_PERIODS_SQL = RATINGS_CTE + "SELECT min(year) AS older_year, max(year) AS newer_year FROM vehicles"
PAIR_PERIODS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + " SELECT manufacturer, model, older_value, newer_value FROM pairs"
PAIRED_CHANGE_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + " SELECT * FROM pairs"
UNPAIRED_MODELS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + """
SELECT manufacturer, model, min(year) AS year, CAST(sum(configurations) AS BIGINT) AS configurations
FROM model_years GROUP BY manufacturer, model HAVING count(*) = 1"""
_SUMMARY = """
  CAST(count(*) AS BIGINT) AS paired_models, median(change) AS median_change_mpg,
  CAST(count(*) FILTER (WHERE change > 0) AS BIGINT) AS models_improved,
  CAST(count(*) FILTER (WHERE change = 0) AS BIGINT) AS models_unchanged,
  CAST(count(*) FILTER (WHERE change < 0) AS BIGINT) AS models_declined"""
CHANGE_SUMMARY_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + f" SELECT {_SUMMARY} FROM pairs"
MANUFACTURER_CHANGE_SUMMARY_SQL = (
    RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS
    + f" SELECT manufacturer, {_SUMMARY} FROM pairs GROUP BY manufacturer ORDER BY manufacturer"
)


def _describe(col: str) -> str:
    return f"""
    SELECT '{col}' AS c, [CAST(count({col}) AS DOUBLE), avg({col}), stddev_samp({col}), min({col}),
            quantile_cont({col}, 0.25), quantile_cont({col}, 0.5), quantile_cont({col}, 0.75), max({col})] AS v
    FROM pairs"""


PAIRED_DESCRIBE_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + f""",
stats AS ({_describe("older_value")} UNION ALL {_describe("newer_value")} UNION ALL {_describe("change")}),
names AS (SELECT * FROM (VALUES (1, 'count'), (2, 'mean'), (3, 'std'), (4, 'min'), (5, '25%'), (6, '50%'), (7, '75%'), (8, 'max')) t(i, statistic))
SELECT statistic,
       round_even(max(CASE WHEN c = 'older_value' THEN v[i] END), 2) AS older_value,
       round_even(max(CASE WHEN c = 'newer_value' THEN v[i] END), 2) AS newer_value,
       round_even(max(CASE WHEN c = 'change' THEN v[i] END), 2) AS change
FROM names, stats GROUP BY statistic, i ORDER BY i"""

SIGNED_RANK_SUMS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + """,
nz AS (SELECT abs(change) AS a, change > 0 AS pos FROM pairs WHERE change <> 0),
ranked AS (SELECT a, pos, rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS r,
                  count(*) OVER (PARTITION BY a) AS t FROM nz)
SELECT CAST(count(*) AS BIGINT) AS nonzero_pairs,
       sum(CASE WHEN pos THEN r ELSE 0 END) AS w_plus, sum(CASE WHEN pos THEN 0 ELSE r END) AS w_minus
FROM ranked"""

# --- Hash-fixed bootstrap ---------------------------------------------------------------------

BOOTSTRAP_CI_HASHED_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _PAIRS + """,
numbered AS (SELECT row_number() OVER (ORDER BY change) - 1 AS pos, change FROM pairs),
size AS (SELECT count(*) AS n FROM pairs),
draws AS (
  SELECT b, CAST(CAST('0x' || substr(md5('42:' || b || ':' || j), 1, 15) AS UBIGINT) % n AS BIGINT) AS pos
  FROM size, range(0, 500) r(b), range(0, n) s(j)
),
medians AS (SELECT b, median(change) AS m FROM draws JOIN numbered USING (pos) GROUP BY b)
SELECT CAST(500 AS INTEGER) AS resamples, quantile_cont(m, 0.025) AS ci_low, quantile_cont(m, 0.975) AS ci_high FROM medians"""

# --- Charts -----------------------------------------------------------------------------------

CHART_YEAR_SERIES_SQL = RATINGS_CTE + "," + _MODEL_YEAR + """
SELECT year, 'city' AS series, median(median_city_mpg) AS value FROM model_years GROUP BY year
UNION ALL SELECT year, 'highway', median(median_highway_mpg) FROM model_years GROUP BY year
ORDER BY year, series"""
CHART_DISPLACEMENT_POINTS_SQL = RATINGS_CTE + """
SELECT year, displ, hwy, CAST(count(*) AS BIGINT) AS points FROM vehicles GROUP BY year, displ, hwy"""
CHART_RANKED_BARS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + "," + _MAKERS + "," + _CLASSES + """,
bars AS (
  SELECT 'class' AS chart, "class" AS label, median_combined_mpg AS value FROM classes
  UNION ALL SELECT 'drivetrain', drv, median(combined_mpg) FROM vehicles WHERE drv IS NOT NULL GROUP BY drv
  UNION ALL SELECT 'manufacturer', manufacturer, median_combined_mpg FROM makers
)
SELECT *, CAST(row_number() OVER (PARTITION BY chart ORDER BY value, label) AS INTEGER) AS position
FROM bars ORDER BY chart, position"""

# --- Typed feed --------------------------------------------------------------------------------

_FEED_ALL = "submission_id, received_at, lab, " + _ALL
SUBMISSIONS_CLEAN_SQL = FEED_CTE + f"SELECT {_FEED_ALL}, combined_mpg, fuel_intensity_gal_per_100mi, efficiency_band FROM vehicles"
_FEED_MISSING = " + ".join(
    f"CASE WHEN {_q(c)} IS NULL THEN 1 ELSE 0 END"
    for c in ("submission_id", "received_at", "lab", *REQUIRED_COLUMNS)
) + " + CASE WHEN isnan(displ) THEN 1 ELSE 0 END"


def _feed_quality(group: str = "") -> str:
    key = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    return FEED_CTE + f""",
raw_counts AS (SELECT {key}count(*) AS n, sum({_FEED_MISSING}) AS nulls FROM rating_submissions{by}),
distinct_counts AS (SELECT {key}count(*) AS d FROM (SELECT DISTINCT {_FEED_ALL} FROM feed_normalized) x{by}),
clean_counts AS (SELECT {key}count(*) AS c FROM vehicles{by})
SELECT {"r." + group + ", " if group else ""}CAST(r.n AS BIGINT) AS rows_raw, CAST(coalesce(c.c, 0) AS BIGINT) AS rows_clean,
       CAST(r.n - d.d AS BIGINT) AS duplicate_rows_detected, CAST(r.n - coalesce(c.c, 0) AS BIGINT) AS invalid_rows_removed,
       CAST(r.nulls AS BIGINT) AS null_cells_raw
FROM raw_counts r {"JOIN distinct_counts d USING (" + group + ") LEFT JOIN clean_counts c USING (" + group + ")" if group else ", distinct_counts d, clean_counts c"}
{"ORDER BY r." + group if group else ""}"""


SUBMISSIONS_QUALITY_SQL = _feed_quality()
LAB_QUALITY_SQL = _feed_quality("lab")
REPLAYED_SUBMISSIONS_SQL = """
SELECT submission_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS received_at, min(lab) AS lab
FROM rating_submissions GROUP BY submission_id HAVING count(*) > 1"""


def _clean_profile() -> str:
    text = [c for c in REQUIRED_COLUMNS if c in TEXT_COLUMNS] + ["efficiency_band"]
    cols = []
    for c in (*REQUIRED_COLUMNS, "combined_mpg", "fuel_intensity_gal_per_100mi", "efficiency_band"):
        if c in text:
            cols.append(f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE {_q(c)} END AS {_q(c)}")
        else:
            cols.append(_q(c))
    nulls = " + ".join(f"CASE WHEN {_q(c)} IS NULL THEN 1 ELSE 0 END" for c in (*REQUIRED_COLUMNS, "combined_mpg", "fuel_intensity_gal_per_100mi", "efficiency_band"))
    return RATINGS_CTE + f""",
stored AS (SELECT {", ".join(cols)} FROM vehicles)
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(14 AS BIGINT) AS "columns", CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored)) AS BIGINT) AS duplicate_source_rows,
       CAST(coalesce(sum({nulls}), 0) AS BIGINT) AS null_cells,
       CAST(count(DISTINCT manufacturer) AS BIGINT) AS manufacturers, CAST(count(DISTINCT model) AS BIGINT) AS models
FROM stored"""


CLEAN_PROFILE_SQL = _clean_profile()

SUBMISSIONS_MODEL_YEAR_MEDIANS_SQL = FEED_CTE + "," + _MODEL_YEAR + " SELECT * FROM model_years"
SUBMISSIONS_YEAR_BALANCE_SQL = FEED_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS source_observations,
       CAST(count(DISTINCT manufacturer || ':' || model) AS BIGINT) AS distinct_models,
       round(avg(cty), 2) AS avg_city_mpg, round(avg(hwy), 2) AS avg_highway_mpg, round(avg(combined_mpg), 2) AS avg_combined_mpg
FROM vehicles GROUP BY year ORDER BY year"""

DENSE_RANK_GROUPS_SQL = RATINGS_CTE + """
SELECT "class", avg(combined_mpg) AS avg_combined_mpg,
       CAST(dense_rank() OVER (ORDER BY avg(combined_mpg) DESC) AS INTEGER) AS efficiency_rank
FROM vehicles GROUP BY "class" ORDER BY efficiency_rank, "class" NULLS FIRST"""
RANK_GROUPS_SQL = RATINGS_CTE + "," + _MAKER_MEANS + """
SELECT manufacturer, avg_combined_mpg, CAST(rank() OVER (ORDER BY avg_combined_mpg DESC) AS INTEGER) AS efficiency_rank
FROM maker_means ORDER BY efficiency_rank, manufacturer NULLS FIRST"""
ORDERED_GROUPS_SQL = RATINGS_CTE + "," + _MODEL_YEAR + """
SELECT * FROM model_years ORDER BY median_combined_mpg DESC NULLS FIRST, manufacturer, model, year"""

LAB_DRIFT_SQL = FEED_CTE + """,
once AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
per_lab AS (SELECT lab, year, CAST(count(*) AS BIGINT) AS submissions, median(combined_mpg) AS median_combined_mpg
            FROM once GROUP BY lab, year),
per_year AS (SELECT year, median(combined_mpg) AS all_labs_median_combined_mpg FROM once GROUP BY year)
SELECT lab, year, submissions, median_combined_mpg, all_labs_median_combined_mpg,
       median_combined_mpg - all_labs_median_combined_mpg AS drift_mpg
FROM per_lab JOIN per_year USING (year) ORDER BY lab, year"""

LATE_ARRIVALS_SQL = """
WITH once AS (
  SELECT submission_id, min(received_at) AS received_at, min(lab) AS lab FROM rating_submissions GROUP BY submission_id
), paired AS (
  SELECT *, lead(submission_id) OVER (ORDER BY submission_id) AS next_submission_id,
         lead(received_at) OVER (ORDER BY submission_id) AS next_received_at
  FROM once
)
SELECT submission_id, lab, received_at, next_submission_id, next_received_at,
       CAST(epoch_us(received_at) - epoch_us(next_received_at) AS DOUBLE) / 1e6 AS delay_seconds
FROM paired WHERE received_at > next_received_at ORDER BY submission_id"""


# --- Classes, models and sources in detail --------------------------------------------

BEST_MODELS_BY_CLASS_SQL = RATINGS_CTE + """
, models AS (
  SELECT "class", manufacturer, model, year, CAST(count(*) AS BIGINT) AS configurations,
         median(combined_mpg) AS median_combined_mpg
  FROM vehicles
  WHERE year = (SELECT max(year) FROM vehicles)
    AND "class" IS NOT NULL AND manufacturer IS NOT NULL AND model IS NOT NULL
  GROUP BY "class", manufacturer, model, year
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY "class" ORDER BY median_combined_mpg DESC) AS INTEGER) AS place FROM models
)
SELECT "class", place, manufacturer, model, year, configurations, median_combined_mpg FROM ranked WHERE place <= 5"""

DISPLACEMENT_HIGHWAY_FIT_SQL = RATINGS_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS observations, regr_slope(hwy, displ) AS slope,
       regr_intercept(hwy, displ) AS intercept, corr(displ, hwy) AS correlation
FROM vehicles GROUP BY ROLLUP (year)"""

INTENSITY_CHANGE_BY_CLASS_SQL = RATINGS_CTE + """
, sides AS (SELECT min(year) AS older, max(year) AS newer FROM vehicles),
overall AS (
  SELECT count(*) FILTER (year = older) AS n0, count(*) FILTER (year = newer) AS n1,
         (avg(fuel_intensity_gal_per_100mi) FILTER (year = older)
          + avg(fuel_intensity_gal_per_100mi) FILTER (year = newer)) / 2 AS middle
  FROM vehicles, sides
), per_class AS (
  SELECT "class", count(*) FILTER (year = older) AS c0, count(*) FILTER (year = newer) AS c1,
         avg(fuel_intensity_gal_per_100mi) FILTER (year = older) AS m0,
         avg(fuel_intensity_gal_per_100mi) FILTER (year = newer) AS m1
  FROM vehicles, sides GROUP BY "class"
)
SELECT "class", c0 / n0 AS older_share, c1 / n1 AS newer_share, m0 AS older_mean, m1 AS newer_mean,
       (c0 / n0 + c1 / n1) / 2 * (coalesce(m1, m0) - coalesce(m0, m1)) AS within_effect,
       (c1 / n1 - c0 / n0) * ((coalesce(m0, m1) + coalesce(m1, m0)) / 2 - middle) AS mix_effect
FROM per_class, overall"""

SPELLING_VARIANTS_SQL = RATINGS_CTE + ", spelt AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS spelling, CAST(count(*) AS BIGINT) AS observations FROM vehicles WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("manufacturer", "model", "trans", "drv", "fl", "class")
) + """)
SELECT column_name, spelling, observations,
       first_value(spelling) OVER (PARTITION BY column_name, lower(spelling) ORDER BY observations DESC, spelling) AS main_spelling
FROM spelt QUALIFY count(*) OVER (PARTITION BY column_name, lower(spelling)) > 1"""

_MEDIANS = """SELECT manufacturer, model, year, count(*) AS n, median(combined_mpg) AS mpg FROM {rows}
WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY ALL"""
_ONCE = "(SELECT DISTINCT ON (submission_id) * FROM vehicles)"
SOURCE_RECONCILIATION_SQL = f"""
SELECT manufacturer, model, year, CAST(coalesce(t.n, 0) AS BIGINT) AS text_configurations,
       CAST(coalesce(f.n, 0) AS BIGINT) AS feed_configurations, t.mpg AS text_median_combined_mpg,
       f.mpg AS feed_median_combined_mpg, f.mpg - t.mpg AS difference_mpg
FROM ({RATINGS_CTE} {_MEDIANS.format(rows="vehicles")}) t
FULL JOIN ({FEED_CTE} {_MEDIANS.format(rows=_ONCE)}) f USING (manufacturer, model, year)"""

REPLACE_MODEL_YEAR_SQL = f"""
SELECT * FROM ({RATINGS_CTE} SELECT {_CLEAN_COLS} FROM vehicles WHERE year <> 2024)
UNION ALL SELECT * FROM ({FEED_CTE} SELECT {_CLEAN_COLS} FROM {_ONCE} WHERE year = 2024)"""
