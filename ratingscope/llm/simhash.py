"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints that differ
in few bits are linked, and linked documents form a component.

Two fingerprints within three bits agree to within one bit in their upper or their lower
half, so each half is searched on its own with radius 1.  A vantage-point tree divides
the half-fingerprints by Hamming distance; the triangle inequality tells which ones lie
so close to a boundary that a partner may be on the other side, and those go to both
sides.  Each leaf is then searched exactly over all 64 bits.  Leaves are small and
spread over tasks; identical fingerprints enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.components import components
from ratingscope.llm.text import lower_words
from ratingscope.session import materialize

BITS = 64
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))

#: Fingerprints aimed at per leaf, and the most that the tree is laid out from.  The
#: sample only places the boundaries: every fingerprint is routed and searched.
LEAF = 4096
TREE_SAMPLE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit b is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(
        (digest(b" ".join(words[i : i + shingle]), 42) for i in range(count)), np.uint64, count
    )
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 8192):
        block = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long holding the 64 bits."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return column(text)


def vantage_tree(sample: np.ndarray, half: np.uint64, radius: int, leaf: int, seed: int = 0) -> list[tuple]:
    """Boundaries that cut the sample into leaves of about ``leaf`` fingerprints.

    Node i is ``(vantage, limit, inner, outer)``, or ``()`` for a leaf.  What lies up to
    ``limit`` from the vantage point goes to ``inner``, what lies beyond ``limit -
    radius`` to ``outer``: two fingerprints within the radius always share a side.
    """
    random = np.random.default_rng(seed)
    nodes: list[tuple] = [()]
    open_nodes = [(0, sample)]
    while open_nodes:
        at, points = open_nodes.pop()
        if len(points) <= leaf:
            continue
        vantage = points[random.integers(len(points))]
        distance = np.bitwise_count((points ^ vantage) & half)
        upto = np.cumsum(np.bincount(distance, minlength=BITS + 1))
        below = np.concatenate([np.zeros(radius, np.int64), upto])[: BITS + 1]
        larger_side = np.maximum(upto, len(points) - below)
        limit = int(larger_side.argmin())
        if larger_side[limit] > 0.9 * len(points):
            continue  # a dense group that no boundary divides is searched as one leaf
        nodes[at] = (vantage, limit, len(nodes), len(nodes) + 1)
        nodes += [(), ()]
        open_nodes += [(len(nodes) - 2, points[distance <= limit]), (len(nodes) - 1, points[distance > limit - radius])]
    return nodes


def route(points: np.ndarray, nodes: list[tuple], half: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf that some of the points reach, with those points."""
    open_nodes = [(0, points)]
    while open_nodes:
        at, points = open_nodes.pop()
        if not len(points):
            continue
        if not nodes[at]:
            yield at, points
            continue
        vantage, limit, inner, outer = nodes[at]
        distance = np.bitwise_count((points ^ vantage) & half)
        open_nodes += [(inner, points[distance <= limit]), (outer, points[distance > limit - radius])]


def link_leaf(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links each point to the least point that it can reach inside the leaf.

    All pairs are compared in blocks, but only one link a point comes out, so a dense
    group costs no memory for its pairs.
    """
    points = np.unique(points)
    root = np.arange(len(points))
    rows = max(1, (1 << 21) // max(1, len(points)))
    for start in range(0, len(points), rows):
        block = points[start : start + rows, None]
        a, b = np.nonzero(np.bitwise_count(block ^ points[None, start:]) <= max_bits)
        a, b = a + start, b + start
        while True:
            left, right = root[a], root[b]
            apart = left != right
            if not apart.any():
                break
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            parent = np.arange(len(points))
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            root = parent[root]
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``).

    Fingerprints within ``max_bits`` are connected by the links, directly or through
    others.
    """
    radius = max_bits // 2
    total = prints.count()
    # A uniform sample that every run draws alike: the least by a hash of the value.
    sample = (
        prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(TREE_SAMPLE).toPandas()["fingerprint"]
        .to_numpy(np.int64).view(np.uint64)
    )
    leaf = max(8, LEAF * len(sample) // max(1, total))
    trees = [vantage_tree(sample, half, radius, leaf) for half in HALVES]

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for side, (half, tree) in enumerate(zip(HALVES, trees)):
                for at, found in route(points, tree, half, radius):
                    yield pd.DataFrame({"leaf": 2 * at + side, "fingerprint": found.view(np.int64)})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        a, b = link_leaf(group["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    leaves = prints.select("fingerprint").mapInPandas(to_leaves, "leaf long, fingerprint long")
    return leaves.groupBy("leaf").applyInPandas(search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row a document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, its own included.
    Null and empty texts have fingerprint 0 and are linked like any other; a component
    whose documents all lack an id has none.  Repeated rows come out repeated.  Further
    columns of ``docs`` are not read.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    reach = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = labelled.select("fingerprint", "root").join(reach, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
