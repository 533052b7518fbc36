"""Small helpers for combining one-row result frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one_row_key"


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Join one-row frames column-wise through a constant equi-join key.

    Each input holds exactly one row (a global aggregate), so the join is one row
    against one row; Spark plans it as a broadcast of a single row.
    """
    keyed = [f.withColumn(_KEY, F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, _KEY), keyed).drop(_KEY)
