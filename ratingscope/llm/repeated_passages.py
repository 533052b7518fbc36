"""Removal of passages that repeat across documents.

Texts are cut into sentences.  Sentences are normalised and hashed, the digests are grouped
over the whole corpus, and the earliest sentence of each group stays.  Later ones form runs.
A passage may start and end inside a sentence, so each run is extended word by word into the
sentences beside it, as far as they agree with those beside the earliest occurrence.  Runs
of at least ``min_words`` words go; shorter repeats, such as greetings and licence lines, are
ordinary text and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratingscope.llm.text import text_key
from ratingscope.session import materialize

_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"[^.!?\n。！？]+")
CLOSING = ".!?。！？"

#: A sentence with more words is also cut after each word whose checksum is a multiple of 8.
LONG_SENTENCE = 64

#: A digest of at least one in so many sentences is joined on its own; there are at most so many.
COMMON = 1000

#: Documents are told apart by a mark of so many values before their texts are moved.
MARKS = 1 << 20


def sentences(text: str | None) -> Iterator[list[str]]:
    """The words of each sentence that has one, as they are written."""
    for sentence in _SENTENCE.findall(text or ""):
        words = _WORD.findall(sentence)
        start = 0
        for at in range(LONG_SENTENCE, len(words)):
            if crc32(words[at - 1].lower().encode()) % 8 == 0:
                yield words[start:at]
                start = at
        if words[start:]:
            yield words[start:]


def plain(words: list[str]) -> str:
    return " ".join(words).lower()


def _sentence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "key", "unit", "first_word", "words", "before", "after", "digest"]
    kinds = [pa.int64(), *[pa.int32()] * 5, pa.int64()]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows, taken = [], []
            for place, (key, text) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                found = list(sentences(text))
                sizes = [0, *map(len, found), 0]
                first = 0
                for unit, words in enumerate(found):
                    digest = xxh64_intdigest(plain(words).encode("utf-8", "surrogatepass")) - (1 << 63)
                    rows.append((key, unit, first, len(words), sizes[unit], sizes[unit + 2], digest))
                    first += len(words)
                taken += [place] * len(found)
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(taken)), *columns], names)


def _mark(key: Column) -> Column:
    return F.pmod(key, F.lit(MARKS))


def _with_key_in(texts: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` may be among those of ``keys``, so that other texts stay in place.

    At most ``MARKS`` numbers go to every task.
    """
    marks = keys.select(_mark(F.col("key")).alias("mark")).distinct()
    return texts.join(F.broadcast(marks), _mark(texts["key"]) == marks["mark"], how)


def repeated_runs(source: DataFrame, min_words: int) -> DataFrame:
    """Runs of sentences that an earlier document has, with the sentences beside it there.

    ``source`` has ``id``, ``key`` and ``text``.  A row has a document's ``id`` and ``key``,
    its ``first_unit`` and ``last_unit``, the id ``first`` of the earliest document with the
    run's first sentence, and ``before`` and ``after``: what stands there before and after
    the run.  Runs that cannot reach ``min_words`` with the sentences beside them are left
    out.  A digest has 64 bits: sentences that share one by chance are too short to matter.
    """
    id_type = source.schema["id"].dataType.simpleString()
    units = materialize(
        source.mapInArrow(
            _sentence_rows, f"id {id_type}, key long, unit int, first_word int, words int, before int, after int, digest long"
        )
    )
    place = F.struct("id", "key", "unit")
    firsts = materialize(units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("uses")).filter("uses > 1"))
    many = units.count() / COMMON
    common = F.broadcast(firsts.filter(F.col("uses") >= many).select("digest", "first"))
    rare = firsts.filter(F.col("uses") < many).select("digest", "first")
    repeats = units.join(common, "digest").unionByName(units.join(common, "digest", "left_anti").join(rare, "digest"))
    # Rows that are alike are one document, so their sentences share a rank.
    by_unit = Window.partitionBy("id", "key").orderBy("unit")
    head, tail = F.col("head"), F.col("tail")
    runs = materialize(
        repeats.drop("digest").filter(place != F.col("first"))
        .withColumn("run", F.col("unit") - F.dense_rank().over(by_unit))
        .groupBy("id", "key", "run")
        .agg(F.min(F.struct("unit", "first", "first_word", "before")).alias("head"), F.max(F.struct("unit", "first", "first_word", "words", "after")).alias("tail"))
        .filter(tail["first_word"] + tail["words"] + tail["after"] - head["first_word"] + head["before"] >= min_words)
    )

    def beside(first: Column, step: int) -> Column:
        return F.struct(F.lit(step).alias("step"), first["id"].alias("of"), first["key"].alias("of_key"), (first["unit"] + step).alias("of_unit"))

    ends = F.array(F.when(head["before"] > 0, beside(head["first"], -1)), F.when(tail["after"] > 0, beside(tail["first"], 1)))
    wanted = runs.select("id", "key", "run", F.inline(F.array_compact(ends)))
    by_text = wanted.groupBy("of", F.col("of_key").alias("key")).agg(F.collect_set("of_unit").alias("units")).withColumnRenamed("key", "in_key")

    def said(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, taken = [], []
            for place, (key, text, units) in enumerate(zip(*(column.to_pylist() for column in batch.columns[1:]))):
                found = list(sentences(text))
                rows += [(key, unit, plain(found[unit])) for unit in units if 0 <= unit < len(found)]
                taken += [place] * (len(rows) - len(taken))
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(taken)), *columns], ["at", "at_key", "at_unit", "said"])

    near = _with_key_in(source, by_text.select(F.col("in_key").alias("key"))).dropDuplicates(["id", "key"])
    spoken = near.join(by_text, near["id"].eqNullSafe(by_text["of"]) & (near["key"] == by_text["in_key"])).select("id", "key", "text", "units").mapInArrow(
        said, f"at {id_type}, at_key long, at_unit int, said string"
    )
    same = F.col("of").eqNullSafe(F.col("at")) & (F.col("of_key") == F.col("at_key")) & (F.col("of_unit") == F.col("at_unit"))
    whole = wanted.join(spoken, same).select("id", "key", "run", "step", "said")
    runs = runs.select("id", "key", "run", head["unit"].alias("first_unit"), tail["unit"].alias("last_unit"), head["first"]["id"].alias("first"))
    return (
        runs.unionByName(whole, allowMissingColumns=True).groupBy("id", "key", "run")
        .agg(
            *[F.max(c).alias(c) for c in ("first_unit", "last_unit", "first")],
            F.max(F.when(F.col("step") < 0, F.col("said"))).alias("before"),
            F.max(F.when(F.col("step") > 0, F.col("said"))).alias("after"),
        )
    )


def _shared(a: list[str], b: list[str]) -> int:
    """How many words two lists have in common from their start."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def spans_of(text: str, runs: list[dict], min_words: int) -> list[dict]:
    """The spans of the text that its runs cover with the words they share beside them."""
    units = list(sentences(text))
    begin = [0]
    for words in units:
        begin.append(begin[-1] + len(words))
    places = [word.span() for word in _WORD.finditer(text)]
    spans: list[dict] = []
    for run in runs:
        first, last = run["first_unit"], run["last_unit"]
        start, end = begin[first], begin[last + 1]
        if run["before"] and first:
            start -= _shared(plain(units[first - 1]).split()[::-1], run["before"].split()[::-1])
        if run["after"] and last + 1 < len(units):
            end += _shared(plain(units[last + 1]).split(), run["after"].split())
        if end - start < min_words:
            continue
        start, end = places[start][0], places[end - 1][1]
        while end < len(text) and text[end] in CLOSING:  # what closes the last sentence
            end += 1
        if spans and start < spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end, "first": run["first"]})
    return spans


def without_spans(text: str, spans: list[dict]) -> str:
    """The text without the given spans and the line break that ends one."""
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["end"] + (text[span["end"] : span["end"] + 1] == "\n")
    return "".join([*kept, text[at:]])


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50
) -> DataFrame:
    """Every document with its text freed of repeated passages, and ``removed``.

    ``removed`` lists the spans taken out, by their offsets (code points) in the original
    text and with the id of the earliest document that has the passage's first sentence; it
    is empty for documents that keep their whole text.  Documents rank by id, then by a hash
    of their text.  Null texts stay null.  Rows equal in id and text are one document and
    all keep its passages; rows without an id rank first.  Ids may have any type that can be
    sorted.  Further columns stay, save one named ``removed``, which is replaced.
    """
    kept = docs.drop("removed")
    # All columns travel inside one, so none can clash with those added here.
    rows = kept.select(F.struct(*[kept[c] for c in kept.columns]).alias("doc"), kept[doc_id].alias("id"), F.coalesce(text_key(kept[text]), F.lit(0)).alias("key"))
    source = rows.select("id", "key", F.col("doc")[text].alias("text")).filter("text is not null")
    run = F.struct("first_unit", "last_unit", "first", "before", "after")
    found = materialize(
        repeated_runs(source, min_words).groupBy(F.col("id").alias("in"), F.col("key").alias("in_key")).agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    spans_type = f"array<struct<start:int,end:int,first:{kept.schema[doc_id].dataType.simpleString()}>>"

    @F.pandas_udf(f"text string, removed {spans_type}")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for content, runs in zip(texts, found):
            spans = spans_of(content, list(runs), min_words) if runs is not None and content is not None else []
            out.append((without_spans(content, spans) if spans else content, spans))
        return pd.DataFrame(out, columns=["text", "removed"])

    keys = found.select(F.col("in_key").alias("key"))
    moved = _with_key_in(rows, keys)
    joined = moved.join(found, moved["id"].eqNullSafe(found["in"]) & (moved["key"] == found["in_key"]), "left")
    changed = joined.select("doc", cut(F.col("doc")[text], F.col("runs")).alias("cut")).select(
        *[(F.col("cut.text") if c == text else F.col("doc")[c]).alias(c) for c in kept.columns], F.col("cut.removed").alias("removed")
    )
    whole = _with_key_in(rows, keys, "left_anti").select(*[F.col("doc")[c].alias(c) for c in kept.columns], F.array().cast(spans_type).alias("removed"))
    return whole.union(changed)
