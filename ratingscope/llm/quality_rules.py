"""Rule-based quality filter: text measures held against a table of thresholds.

The measures and the verdict are Spark expressions, so the filter is one projection
over the text: no shuffle, no join and no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.text import words

WINDOW = 8
SYMBOLS = r"[^#*$%&|<>]+"

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was with for on be by "
    "der die das und in den von zu mit ist nicht im "
    "de la le les et des en un une du est que "
    "el los las y por con para una se del"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure / per`` must lie within the bounds; a text with ``per`` = 0 passes."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value = F.col(self.measure)
        if self.per:
            value = F.try_divide(value, F.col(self.per))
        bounds = []
        if self.least is not None:
            bounds.append(value >= self.least)
        if self.most is not None:
            bounds.append(value <= self.most)
        return F.coalesce(reduce(lambda a, b: a & b, bounds), F.lit(True))



RULES = (
    Rule("ordinary word length", "word_chars", "n_words", least=2.0, most=15.0),
    Rule("few symbols", "n_symbols", "n_words", most=0.1),
    Rule("has function words", "n_stop_words", "n_words", least=0.01),
    Rule("few repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of two equally long pieces that start ``step`` words apart."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeat_words(hashes: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text.

    Windows are compared by hash.  Sorting (hash, position) puts equal windows side by
    side; the positions of repeated ones, in order, then cover ``min(8, gap)`` words each.
    """

    def covered(order: Column) -> Column:
        repeated = F.filter(
            order,
            lambda x, i: (x["h"] == F.get(order, i - 1)["h"]) | (x["h"] == F.get(order, i + 1)["h"]),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).cast("long").alias("n"), i.alias("last")
            ),
            lambda acc: acc["n"],
        )

    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds the sorted windows once for both neighbours.
    heavy = F.transform(F.array(order), covered)[0]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), heavy).otherwise(F.lit(0).cast("long"))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text measures as further columns.

    A null text counts as empty.  Columns of ``docs`` that bear the name of a measure are
    replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return (
        docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
        # Pieces of 1, 2, 4 and 8 words: each level joins two pieces of the one before.
        .withColumn("_1", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_2", _joined(F.col("_1"), 1))
        .withColumn("_4", _joined(F.col("_2"), 2))
        .withColumn("_8", _joined(F.col("_4"), 4))
        .withColumn("_windows", F.slice("_8", F.lit(1), F.greatest(F.size("_8") - WINDOW + 1, F.lit(0))))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(content, SYMBOLS, "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))).cast("long"),
                "n_repeat_words": _repeat_words(F.col("_windows")),
            }
        )
        .drop("_words", "_lines", "_1", "_2", "_4", "_8", "_windows")
    )


def passes_all(rules: tuple[Rule, ...]) -> Column:
    """The verdict of a whole threshold table as one expression."""
    return reduce(lambda a, b: a & b, [rule.passes() for rule in rules], F.lit(True))


def quality_verdict(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept`` to every document."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        with_measures(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & passes_all(rules))
    )
