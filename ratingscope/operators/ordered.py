"""Distributed order statistics: running totals, sorted positions and exact quantiles.

An unpartitioned window (``Window.orderBy(...)`` with no partition) moves every row
into one task.  These helpers instead sort the rows into ranges of similar size, take
running sums inside each range in parallel, and add the totals of the earlier ranges of
the same group.  Spark draws the range bounds from a sample; they only balance the work,
so results are exact whatever they are.  The ranged rows are stored once, so every later
step and every retried task sees the same ranges.

Inputs are first reduced to one row per (group, distinct value) with a multiplicity,
so a value repeated by a third of all rows is still a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import materialize

_PART = "_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; keeps the left key columns."""
    if not keys:
        return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k", how).drop("_k")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def range_parts(df: DataFrame, order: Sequence[str | Column], parts: int | None = None) -> DataFrame:
    """The stored rows with ``_part``: every row of a part comes before all of the next."""
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    return materialize(ranged.withColumn(_PART, F.spark_partition_id()))


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Adds ``ordinal``, the place (from 0) of each row in ascending order, nulls last."""
    order = F.col(column).asc_nulls_last()
    parts = range_parts(df, [order])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row a part.
    offsets = parts.groupBy(_PART).count().select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(_PART).orderBy(order)) - 1
    return (
        parts.withColumn("_within", within)
        .join(offsets, _PART)
        .withColumn("ordinal", F.col("_within") + F.col("_before"))
        .drop(_PART, "_within", "_before")
    )


def running_totals(
    df: DataFrame,
    order_col: str,
    weight_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Add ``_cum_<w>``, the inclusive running sum of each weight in ascending order, and
    ``_all_<w>``, its sum over the whole group.

    ``df`` must hold at most one row per (group, order value).  Sums restart for every
    group.  Neither a large group nor a global ordering runs in a single task.
    """
    group_cols = list(group_cols)
    ranged = range_parts(df, [*group_cols, order_col], parts)
    so_far = Window.partitionBy(*group_cols, _PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_loc_{w}": F.sum(w).over(so_far) for w in weight_cols})

    # One row per group and part.
    totals = ranged.groupBy(*group_cols, _PART).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weight_cols])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        _PART,
        *[F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
        *[F.sum(f"_tot_{w}").over(group).alias(f"_all_{w}") for w in weight_cols],
    )
    joined = _null_safe_join(local, offsets, [*group_cols, _PART])
    return joined.select(
        *df.columns,
        *[(F.col(f"_loc_{w}") + F.col(f"_off_{w}")).alias(f"_cum_{w}") for w in weight_cols],
        *[f"_all_{w}" for w in weight_cols],
    )


def value_counts(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, non-null value) with its multiplicity ``_count``."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_count"))
    )


def sorted_positions(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = (), parts: int | None = None
) -> DataFrame:
    """Number the non-null values of each group 0..n-1 in ascending order.

    Returns (group..., ``position``, value).  Equal values take consecutive positions.
    A value repeated many times is expanded in chunks, so no single array or task
    holds all of its copies.
    """
    counts = value_counts(df, value_col, group_cols)
    ranged = running_totals(counts, value_col, ["_count"], group_cols, parts)
    chunk = 4096
    starts = ranged.withColumn("_start", F.col("_cum__count") - F.col("_count"))
    chunks = starts.select(
        *group_cols,
        value_col,
        "_start",
        "_count",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_count") - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    # The chunks of a value repeated by many rows go to different tasks before they are
    # expanded into positions.
    chunks = chunks.repartition(*[F.col(c) for c in group_cols], F.col(value_col), F.col("_chunk"))
    expanded = chunks.select(
        *group_cols,
        value_col,
        F.explode(
            F.sequence(
                F.col("_start") + F.col("_chunk") * chunk,
                F.col("_start") + F.least(F.col("_count"), (F.col("_chunk") + 1) * chunk) - 1,
            )
        ).alias("position"),
    )
    return expanded.select(*group_cols, F.col("position").cast("long"), value_col)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group, without collecting a group.

    Quantile p sits at 0-based position p(c - 1) of the c sorted non-null values; it is
    interpolated between the neighbouring values as (hi - pos) * lower + (pos - lo) *
    upper, so the median of an even count is the mean of the two middle values.
    Groups with no non-null value get no row.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    with_size = running_totals(value_counts(df, value_col, group_cols), value_col, ["_count"], group_cols, parts)

    end = F.col("_cum__count")
    start = end - F.col("_count")
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_all__count") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo < end), F.col(value_col))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < end), F.col(value_col))).alias(f"_hi{i}"))
        aggs.append(F.first(pos).alias(f"_pos{i}"))
    picked = with_size.groupBy(*group_cols).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        pos, lo_v, hi_v = F.col(f"_pos{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        interp = F.when(lo_i == hi_i, lo_v).otherwise((hi_i - pos) * lo_v + (pos - lo_i) * hi_v)
        outs.append(interp.alias(name))
    return picked.select(*group_cols, *outs)


def grouped_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    parts: int | None = None,
) -> DataFrame:
    """Exact medians of several columns per group, in one distributed pass.

    The measures are stacked into (measure, value) rows so one run of
    ``exact_quantiles`` serves all of them; the result has one row per group with one
    column per measure (null where a group has no value of a measure).
    """
    group_cols = list(group_cols)
    stacked = df.select(
        *group_cols,
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("_measure"), F.col(m).cast("double").alias("_value")) for m in measures]
            )
        ),
    )
    medians = exact_quantiles(stacked, "_value", [0.5], [*group_cols, "_measure"], names=["_median"], parts=parts)
    wide = medians.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_measure") == m, F.col("_median"))).alias(m) for m in measures]
    )
    return wide
