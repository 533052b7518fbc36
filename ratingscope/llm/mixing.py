"""Mixing sources to target weights.

Sources share the corpus's word count by weight, with a ceiling on how often a source
may be repeated.  Within a source, documents are put in a random order that a hash of
their id fixes; running totals of their words say where the source's budget ends.  A
source whose budget exceeds its size is taken in whole passes first.

Running totals are computed in two steps, so no source is ever in one task: random keys
cut each source into ranges of similar size, the totals of the ranges are summed up, and
each range adds its own documents to what lies before it.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratingscope.llm.text import text_key, word_count
from ratingscope.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3

_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Documents aimed at per range of a source.
RANGE_DOCS = 20_000


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Adds ``ordinal``, the place (from 0) of each row in code-point order, nulls last."""
    parts = materialize(
        df.repartitionByRange(F.col(column).asc_nulls_last()).withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy(F.col(column).asc_nulls_last())
    return (
        parts.withColumn("within", F.row_number().over(within) - 1)
        .join(offsets, "part")
        .withColumn("ordinal", F.col("within") + F.col("before"))
        .drop("part", "within", "before")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` words to each source (columns ``source``, ``source_size``).

    Targets are proportional to the weights, which repeat over the sources in code-point
    order.  A source stops at ``most_passes`` times its size and the others share what it
    leaves, until none is above its ceiling.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("ordinal") % len(weights)).cast("int"))
    ceiling = F.col("source_size") * float(most_passes)
    weighted = materialize(numbered(sizes, "source").withColumn("weight", weight))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        above = F.col("weight") * rate >= ceiling
        if full < 0:
            above = F.lit(False)
        row = weighted.agg(
            F.count_if(above), F.sum(F.when(above, ceiling)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, rate = row[0], (total - (row[1] or 0.0)) / row[2]
    return weighted.withColumn("target", F.least(F.col("weight") * rate, ceiling)).select(
        "source", "source_size", "docs", "target"
    )


def random_place(doc_id: Column, seed: int) -> Column:
    """A number from 0 up to 1 that only the id and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / float(1 << 53)


def mix_plan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most_passes: int = MOST_PASSES,
    seed: int = 17,
    row_key: str | None = None,
) -> DataFrame:
    """How many words the mix takes from each document.

    One row a document: id, ``size`` in words (0 for a null text), ``source_size``,
    ``target`` of its source and ``taken``.  The words taken from a source add up to its
    target, rounded; the document at the cut is taken in part.  Documents without a source
    form one source.  Repeated rows are documents of their own.  Documents without an id
    are ordered by their text.  Other columns are not read, but ``row_key``, if given, is
    handed on: ``take_mix`` needs it where ids are missing or repeated.
    """
    carried = [row_key] if row_key else []
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            text_key(F.col(text)).alias("key"),
            *carried,
        ).withColumn("place", F.when(F.col("id").isNull(), random_place(F.col("key"), seed)).otherwise(random_place(F.col("id"), seed)))
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = materialize(source_targets(sizes, weights, most_passes).withColumnRenamed("source", "of"))
    ranged = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", F.floor(F.col("place") * F.ceil(F.col("docs") / RANGE_DOCS))
    )
    earlier = Window.partitionBy("in_source").orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(F.col("of").alias("in_source"), F.col("range").alias("in_range"))
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("words")
    )
    within = Window.partitionBy("of", "range").orderBy("place", "id", "size", "key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    rest = budget - passes * F.col("source_size")
    return (
        ranged.join(offsets, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
        .withColumn("start", start)
        .select(
            F.col("id").alias(doc_id),
            "size",
            "source_size",
            "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))).alias("taken"),
            *carried,
        )
    )


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The text up to the end of its n-th word; null for null."""

    def one(text: str | None, count: int) -> str | None:
        if text is None:
            return None
        last = next(islice(_WORD.finditer(text), count - 1, None), None)
        return text[: last.end()] if last else text

    return pd.Series([one(t, int(n)) for t, n in zip(texts, counts)], dtype=object)


def take_mix(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: a row for each pass over a document, numbered by ``pass``.

    The text of a document that the budget takes in part ends after its share of words.
    ``doc_id`` names a column of both that is never null and differs in every row: the id,
    or the ``row_key`` of the plan.
    """
    shares = plan.filter("taken > 0").select(F.col(doc_id).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    part = F.least(F.col("_size"), F.col("_taken") - (F.col("pass") - 1) * F.col("_size"))
    beginning = first_words(F.when(part < F.col("_size"), F.col(text)), part)
    return (
        docs.drop("pass")
        .join(shares, F.col(doc_id) == F.col("_id"))
        .withColumn("pass", F.explode(copies))
        .withColumn(text, F.coalesce(beginning, F.col(text)))
        .drop("_id", "_size", "_taken")
    )
