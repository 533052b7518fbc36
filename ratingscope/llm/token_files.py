"""Token ids of a corpus in word-aligned files (Simple-8b).

A file holds blocks, and a block holds whole documents.  Its ids are packed into 64-bit
words: the upper four bits of a word are a selector that says how many ids it holds and
how wide they are, the other 60 bits hold the ids, the first one lowest.

========  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==
selector   1   2   3   4   5   6   7   8   9  10  11  12  13  14
ids       60  30  20  15  12  10   8   7   6   5   4   3   2   1
bits       1   2   3   4   5   6   7   8  10  12  15  20  30  60
========  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==  ==

Selector 0 is an escape for one id wider than 60 bits: the word's other bits are its place
among the block's ``escapes``.  Every document starts with a new word, and the block lists
these words, so a document can be decoded alone and a block as a whole without a loop over
its words.

Blocks are rows of Parquet files, so Spark commits them, and any store it writes to will
do.  Files, blocks and documents are in ascending order of the document id.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids a word holds and their bits, for selectors from 1.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
SELECTOR_SHIFT = np.uint64(60)
PAYLOAD = np.uint64((1 << 60) - 1)

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 17

#: Pieces of text whose ids a task remembers at a time.
REMEMBERED = 1_000_000

#: Bytes of text that are encoded at a time; a longer document is encoded alone.
TEXT_BYTES = 1 << 22


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each document, and escapes of a block.

    ``ids`` are the 64-bit ids of all documents in a row, ``sizes`` their numbers.
    """
    ids = ids.astype(np.uint64)
    total = len(ids)
    place = np.arange(total)
    end = np.repeat(np.cumsum(sizes), sizes)
    # The narrowest packing whose ids all fit is taken; a word may end with its document.
    # What does not fit a packing fits no narrower one.
    selector = np.zeros(total, np.uint8)
    taken = np.ones(total, np.int64)
    left = place
    widest = int(ids.max(initial=0)).bit_length()
    narrow = ids.astype(np.uint32) if widest <= 32 else ids
    enough = next((number for number, (_, bits) in enumerate(PACKINGS, 1) if bits >= widest), len(PACKINGS))
    if PACKINGS[enough - 1][1] >= widest:
        # Every id fits this one.
        selector[:] = enough
        taken = np.minimum(place + PACKINGS[enough - 1][0], end) - place
        enough -= 1
    for number in range(enough, 0, -1):
        count, bits = PACKINGS[number - 1]
        # Most words begin with an id that is too wide already.
        left = left[narrow[left] < 1 << bits]
        last = np.minimum(left + count, end[left])
        if len(left) * count < total:
            fits = (narrow[np.minimum(left[:, None] + np.arange(count), last[:, None] - 1)] < 1 << bits).all(axis=1)
        else:
            wide_before = np.concatenate([[0], np.cumsum(narrow >= 1 << bits, dtype=np.int32)])
            fits = wide_before[last] == wide_before[left]
        left, last = left[fits], last[fits]
        selector[left] = number
        taken[left] = last - left
    steps, at, starts = taken.astype(np.uint8).tobytes(), 0, []
    while at < total:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << SELECTOR_SHIFT
    for number, (count, bits) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(chosen == number)
        if len(mine):
            at, packed = first[mine], words[mine]
            full = taken[at] == count
            for k in range(count):
                if k and not full.all():
                    # Words that end with their document hold fewer ids.
                    held = full | (k < taken[at])
                    packed[held] |= ids[at[held] + k] << np.uint64(k * bits)
                else:
                    packed |= ids[at + k] << np.uint64(k * bits)
            words[mine] = packed
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(first, np.cumsum(sizes) - sizes), ids[first[escaped]]


def unpack(words: np.ndarray, first_word: np.ndarray, sizes: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of a block's documents in a row."""
    selector = (words >> SELECTOR_SHIFT).astype(np.int64)
    room = np.array([1] + [count for count, _ in PACKINGS], np.int64)[selector]
    start = np.cumsum(room) - room
    wide = np.empty(int(room.sum()), np.uint64)
    for number, (count, bits) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(selector == number)
        if len(mine):
            values = (words[mine][:, None] >> (np.arange(count) * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
            wide[start[mine][:, None] + np.arange(count)] = values
    escaped = np.flatnonzero(selector == 0)
    wide[start[escaped]] = escapes[(words[escaped] & PAYLOAD).astype(np.int64)]
    # What the last word of a document has beyond its ids is left out.
    begin = np.append(start, len(wide))[first_word]
    shift = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
    return wide[np.arange(int(sizes.sum())) + shift]


class Encoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    A byte-level tokenizer with the usual pattern never merges across the space before a
    word, across a single line break, nor from a letter to what is no letter.  Its texts are
    cut there, and each distinct piece is encoded once while it is remembered.  Words of
    Latin letters go straight to the tokenizer's merges.  Other tokenizers encode whole texts.
    """

    #: A Latin word, with the space before it.
    _WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
    _LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        whole = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in parts.get("added_tokens") or [])
        usual = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.cuts = usual and not whole and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merges = self.tokenizer.model
        # Byte-level tokenizers write each byte as a character: itself if it can be seen,
        # else one from 256 on.
        seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in seen]
        as_character = {b: 256 + place for place, b in enumerate(hidden)}
        self.characters = "".join(chr(as_character.get(b, b)) for b in range(256))

    def _learn(self, pieces: set[str]) -> None:
        """Adds the ids of pieces that are not known."""
        words = [p for p in pieces if self._WORD.fullmatch(p)]
        others = list(pieces.difference(words))
        self.known.update(zip(others, self._ids(others)))
        letters = codecs.charmap_decode("\n".join(words).encode(), "strict", self.characters)[0].split(self.characters[10])
        # One list for all words: Python's garbage collection slows down with many lists.
        merged: list[int] = []
        ends = []
        for word in letters if words else []:
            merged += [t.id for t in self.merges.tokenize(word)]
            ends.append(4 * len(merged))
        ids = np.array(merged, "<u4").tobytes()
        self.known.update((word, ids[a:b]) for word, (a, b) in zip(words, pairwise([0, *ends])))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _cuts(self, text: np.ndarray) -> np.ndarray:
        """Whether UTF-8 text may be cut before each of its bytes, the first one aside."""
        plain = (text > 32) & (text < 128)
        # The last byte of each character that is surely no white space.
        solid = plain.copy()
        if (text >= 128).any():
            solid[1:] |= ((text >= 0xC3) & (text < 0xE0))[:-1]
            solid[2:] |= ((text == 0xE0) | (text >= 0xE4) & (text < 0xF0))[:-2]
            solid[3:] |= (text >= 0xF0)[:-3]
        letter = self._LETTER[text]
        cuts = np.zeros(len(text), bool)
        cuts[1:] = (text[1:] == 32) & solid[:-1] | letter[:-1] & ~letter[1:] & (text[1:] < 128)
        cuts[2:] |= (text[1:-1] == 10) & solid[:-2] & plain[2:]
        return cuts

    def _remembered(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces."""
        ids = list(map(self.known.get, pieces))
        unknown = [at for at, known in enumerate(ids) if known is None]
        new = {pieces[at] for at in unknown}
        if len(self.known) + len(new) > REMEMBERED // 2:
            # Pieces not used since the last time are forgotten.
            self.known, self.older = {}, self.known
        again = new & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        self._learn(new - again)
        for at in unknown:
            ids[at] = self.known[pieces[at]]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.cuts or any(token in text for token in self.added for text in texts):
            return self._ids(texts)
        encoded = [text.encode() for text in texts]
        content = b"".join(encoded)
        if not content:
            return [b""] * len(texts)
        bounds = np.cumsum([0, *map(len, encoded)])
        cuts = self._cuts(np.frombuffer(content, np.uint8))
        cuts[bounds[bounds < len(content)]] = True
        starts = np.append(np.flatnonzero(cuts), len(content)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)).dictionary_encode()
        ids = pa.array(self._remembered(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(pieces.indices)
        _, ends, packed = ids.buffers()
        spans = np.frombuffer(ends, np.int32)[np.searchsorted(starts, bounds)].tolist()
        return [packed[a:b].to_pybytes() for a, b in pairwise(spans)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every document and writes the ids under ``path``, which must not exist.

    Documents are written in ascending order of their id, those without one first and
    equal ids in the order of the input.  ``end_id`` is added to each.  A null text is
    empty.  ``tokenizer_path`` is a definition file of the tokenizers library; it is read
    once and sent to the tasks.  Further columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part, number, before, size = TaskContext.get().partitionId(), 0, 0, 0
        names: list[pa.Array] = []
        found: list[bytes] = []

        def block() -> pa.RecordBatch:
            sizes = np.array([len(f) // 4 for f in found], np.int64)
            words, first_word, escapes = pack(np.frombuffer(b"".join(found), "<u4"), sizes)
            ids = pa.concat_arrays(names)
            one = [pa.array([v]) for v in (number, before, size)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), a) for a in (ids, pa.array(sizes), pa.array(first_word))]
            packed = [pa.array([a.astype("<u8").tobytes()], pa.binary()) for a in (words, escapes)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *one, *lists, *packed],
                ["part", "block", "before", "n_ids", "docs", "sizes", "first_word", "words", "escapes"],
            )

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES, prepend=-1)).tolist()
            for at, after in pairwise([*starts, batch.num_rows]):
                rows = batch.slice(at, after - at)
                encoded = encoder(definition.value).encode([t or "" for t in rows.column(1).to_pylist()])
                begin = 0
                for row, ids in enumerate(encoded, 1):
                    found.append(ids + end)
                    size += len(found[-1]) // 4
                    if size >= BLOCK_IDS:
                        names.append(rows.column(0).slice(begin, row - begin))
                        yield block()
                        number, before, size, begin = number + 1, before + size, 0, row
                        names, found = [], []
                names.append(rows.column(0).slice(begin))
        if found:
            yield block()

    # The row number keeps one id with many rows from being one range.
    ordered = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange("id", "row")
        .sortWithinPartitions("id", "row")
    )
    id_type = ordered.schema["id"].dataType.simpleString()
    ordered.select("id", "text").mapInArrow(
        blocks,
        f"part int, block long, before long, n_ids long, docs array<{id_type}>, sizes array<long>, first_word array<long>, words binary, escapes binary",
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """One row a document: its id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit
    integers.
    """
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file, so it is small enough for every task.
    files = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = stored.join(F.broadcast(files), "part").withColumn("before", F.col("before") + F.col("earlier"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, docs, sizes, first_word, words, escapes = (column[row] for column in batch.columns)
                sizes, first_word = (v.values.to_numpy() for v in (sizes, first_word))
                ids = unpack(np.frombuffer(words.as_py(), "<u8"), first_word, sizes, np.frombuffer(escapes.as_py(), "<u8"))
                content, last = ids.astype("<u4").tobytes(), np.cumsum(sizes)
                spans = [content[4 * a : 4 * b] for a, b in zip(last - sizes, last)]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(before.as_py() + last - sizes), pa.array(sizes), pa.array(spans, pa.binary())],
                    ["id", "start", "n_tokens", "ids"],
                )

    id_type = stored.schema["docs"].dataType.elementType.simpleString()
    return placed.select("before", "docs", "sizes", "first_word", "words", "escapes").mapInArrow(
        documents, f"id {id_type}, start long, n_tokens long, ids binary"
    ).withColumnRenamed("id", doc_id)
