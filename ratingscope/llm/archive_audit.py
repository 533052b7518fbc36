"""Fixity audit of web archives: finds where two copies of an archive differ.

Each record of an archive is hashed together with its offset.  The hashes of a range of
offsets give the hash of the range, neighbouring ranges give a node, and so on up to one
root an archive: a Merkle tree.  The audit compares the roots of both copies and goes
down only where hashes differ, so sound archives cost one comparison each.

Ranges are cut by offset, not by counting records, so a lost record changes its own range
and leaves the others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import materialize

RANGE_BYTES = 1 << 20
CHILDREN = 64
#: Levels of nodes between the ranges and the root; the last ones cover 4 GB each.
LEVELS = 2


def record_hashes(records: DataFrame, archive: str, offset: str, content: str) -> DataFrame:
    """``archive, offset, length, digest, place`` of each record; null content is empty."""
    body = F.coalesce(F.col(content).cast("binary"), F.lit(b""))
    return records.select(
        F.col(archive).alias("archive"),
        F.col(offset).cast("long").alias("offset"),
        F.length(body).alias("length"),
        F.sha2(body, 256).alias("digest"),
        F.coalesce(F.floor(F.col(offset) / RANGE_BYTES), F.lit(-1)).alias("place"),
    )


def _joined(order: str, digest: Column) -> Column:
    """One hash for a group's hashes in their order; equal rows in it are harmless."""
    listed = F.sort_array(F.collect_list(F.struct(F.coalesce(F.col(order), F.lit(-1)), digest.alias("digest"))))
    return F.sha2(F.array_join(listed["digest"], "|"), 256).alias("digest")


def tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of nodes from the roots down to the ranges.

    A node has its ``archive``, its ``place`` in the level, the place of the node ``above``
    it and its ``digest``.
    """
    leaf = F.concat_ws(":", F.col("offset"), F.col("length"), F.col("digest"))
    nodes = hashes.groupBy("archive", "place").agg(_joined("offset", leaf))
    levels = [materialize(nodes.withColumn("above", F.floor(F.col("place") / CHILDREN)))]
    for level in range(LEVELS + 1):
        nodes = levels[-1].groupBy("archive", F.col("above").alias("in")).agg(_joined("place", F.col("digest")))
        above = F.floor(F.col("in") / CHILDREN) if level < LEVELS - 1 else F.lit(0).cast("long")
        levels.append(nodes.select("archive", F.col("in").alias("place"), "digest", above.alias("above")))
    return levels[::-1]


def _within(rows: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """The rows that lie under one of the nodes."""
    nodes = nodes.select(F.col("archive").alias("_archive"), F.col("place").alias("_place"))
    return rows.join(
        nodes, rows["archive"].eqNullSafe(nodes["_archive"]) & (rows[column] == nodes["_place"]), "left_semi"
    )


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that one copy lacks or whose hashes differ."""
    return (
        left.select("archive", "place", "digest")
        .union(right.select("archive", "place", "digest"))
        .groupBy("archive", "place")
        .agg(F.count("*").alias("copies"), F.min("digest").alias("least"), F.max("digest").alias("most"))
        .filter("copies < 2 or least != most")
    )


def damaged_records(
    first: DataFrame, second: DataFrame, archive: str = "archive", offset: str = "offset", content: str = "content"
) -> DataFrame:
    """Records in which two copies of the same archives differ.

    One row a record: ``archive``, ``offset``, the record's length and hash in both
    copies, and ``finding``: ``altered``, or ``missing`` or ``added`` in the second copy.
    Where a copy holds several records at one offset, those without an equal partner are
    paired in the order of their hashes.  Equal copies and empty tables give no row.
    """
    copies = [materialize(record_hashes(c, archive, offset, content)) for c in (first, second)]
    suspects = None
    for left, right in zip(*map(tree, copies)):
        if suspects is not None:
            left, right = _within(left, "above", suspects), _within(right, "above", suspects)
        suspects = materialize(_differing(left, right))
    left, right = (_within(c, "place", suspects).drop("place") for c in copies)
    numbered = F.row_number().over(Window.partitionBy("archive", "offset").orderBy("digest"))
    mine = left.exceptAll(right).withColumn("n", numbered)
    other = right.exceptAll(left).withColumn("n", numbered)
    other = other.select(*[F.col(c).alias(f"second_{c}") for c in other.columns])
    same = reduce(lambda a, b: a & b, [mine[c].eqNullSafe(other[f"second_{c}"]) for c in ("archive", "offset", "n")])
    missing, added = F.col("second_digest").isNull(), F.col("digest").isNull()
    return mine.join(other, same, "full").select(
        F.when(added, F.col("second_archive")).otherwise(F.col("archive")).alias("archive"),
        F.when(added, F.col("second_offset")).otherwise(F.col("offset")).alias("offset"),
        "length",
        "digest",
        "second_length",
        "second_digest",
        F.when(missing, "missing").when(added, "added").otherwise("altered").alias("finding"),
    )
