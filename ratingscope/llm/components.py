"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is its component's least node.

    Links are columns ``a`` and ``b`` of any ordered type.  Each pass hangs every node and
    its larger neighbours onto the least node in sight, first among all neighbours and
    then among the smaller ones, until each component is a star around its root.  The
    number of passes grows with the logarithm of the longest chain.  Passes are written to
    the shared folder, so a lost executor costs one pass at most.
    """
    stars = materialize(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(larger.filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = materialize(
            small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
