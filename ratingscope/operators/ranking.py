"""Ranking and ordering of grouped results.

The ranks run over one row per group (after aggregation), so a window without a
partition sees only as many rows as there are groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_groups(groups: DataFrame, metric: str, rank_name: str = "efficiency_rank") -> DataFrame:
    """Dense rank of ``metric``, highest first: tied groups share a rank, no gaps (1, 1, 2)."""
    return groups.withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.desc(metric))).cast("int"))


def rank_groups(groups: DataFrame, metric: str, rank_name: str = "efficiency_rank") -> DataFrame:
    """Rank of ``metric``, highest first: tied groups share a rank and leave a gap (1, 1, 3)."""
    return groups.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc(metric))).cast("int"))


def ordered_groups(groups: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort grouped rows by (column, ascending) keys; nulls sort first in either direction."""
    order = [F.asc_nulls_first(c) if asc else F.desc_nulls_first(c) for c, asc in keys]
    return groups.orderBy(*order)
