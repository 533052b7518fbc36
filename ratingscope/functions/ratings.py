"""Derived fuel-economy measures and labels, as JVM-side column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingscope.schema import (
    BAND_EDGES,
    BAND_LABELS,
    CITY_WEIGHT,
    HIGHWAY_WEIGHT,
    SEGMENT_EDGES,
    SEGMENT_LABELS,
)


def consumption_rate(cty: Column, hwy: Column) -> Column:
    """Weighted gallons per mile: 0.55/cty + 0.45/hwy, in doubles and in that order."""
    return F.lit(CITY_WEIGHT) / cty.cast("double") + F.lit(HIGHWAY_WEIGHT) / hwy.cast("double")


def combined_mpg(cty: Column, hwy: Column) -> Column:
    """The 55/45 weighted harmonic mean of city and highway MPG."""
    return F.lit(1.0) / consumption_rate(cty, hwy)


def fuel_intensity(cty: Column, hwy: Column) -> Column:
    """Gallons per 100 miles under the same 55/45 weighting."""
    return F.lit(100.0) * consumption_rate(cty, hwy)


def efficiency_band(mpg: Column) -> Column:
    """Right-closed bins over the unrounded combined MPG: Low, Moderate, Efficient, High."""
    expr = F.when(mpg <= F.lit(BAND_EDGES[0]), F.lit(BAND_LABELS[0]))
    for edge, label in zip(BAND_EDGES[1:], BAND_LABELS[1:-1]):
        expr = expr.when(mpg <= F.lit(edge), F.lit(label))
    return expr.when(mpg.isNotNull(), F.lit(BAND_LABELS[-1]))


def band_position(band: Column) -> Column:
    """1-based position of a band label in its natural order, for sorting."""
    return F.array_position(F.array(*[F.lit(label) for label in BAND_LABELS]), band).cast("int")


def displacement_segment(displ: Column) -> Column:
    """Left-closed engine-size bins: <2.0L, 2.0-2.9L, 3.0L+."""
    expr = F.when(displ < F.lit(SEGMENT_EDGES[0]), F.lit(SEGMENT_LABELS[0]))
    for edge, label in zip(SEGMENT_EDGES[1:], SEGMENT_LABELS[1:-1]):
        expr = expr.when(displ < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(SEGMENT_LABELS[-1]))
