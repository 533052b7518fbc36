"""Benchmark decontamination by greedy string tiling.

A document contains a benchmark item if common passages of five words or more cover most
of the item, in any order.  Passages are found from shared five-word seeds: rolling
(Karp-Rabin) hashes of the documents are held against those of the benchmark, and runs of
matching seeds are laid as tiles, longest first, without overlap in either text.

Most documents share no seed with any item.  A bit table of fixed size, filled from the
benchmark, stops their seeds inside the scanning task; what passes is joined exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.text import text_key

SEED = 5

#: The bit table takes 4 MB, however many items there are.
TABLE_BITS = 25

#: ASCII characters other than letters and digits separate words.
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def seeds(text: str | None) -> tuple[np.ndarray, int]:
    """Rolling hash of every five words in a row, and the number of words."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()
    n = len(words)
    if n < SEED:
        return np.empty(0, np.uint64), n
    codes = np.fromiter(map(crc32, words), np.uint64, n) + np.uint64(1)
    rolling = np.zeros(n - SEED + 1, np.uint64)
    for k in range(SEED):
        rolling = rolling * np.uint64(_BASE) + codes[k : n - SEED + 1 + k]
    rolling ^= rolling >> np.uint64(29)
    return rolling * np.uint64(0xBF58476D1CE4E5B9), n


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, key, text in zip(batch["id"], batch["key"], batch["text"]):
            hashes, n = seeds(text)
            yield pd.DataFrame(
                {"item": item, "item_key": key, "item_words": n, "item_at": np.arange(len(hashes)), "seed": hashes.view(np.int64), "slot": _slots(hashes)}
            )


def tiles(doc_at: np.ndarray, item_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling from the positions of shared seeds: ``(doc word, item word, words)``.

    The longest common run of words not yet covered is taken again and again, down to
    runs of five words.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    d, i = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(d) != 1) | (np.diff(i) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    ends = np.concatenate([breaks, [len(d)]])
    heap = [(-(e - s + SEED - 1), int(d[s]), int(i[s])) for s, e in zip(starts, ends)]
    heapq.heapify(heap)
    doc_low, item_low = int(d.min()), int(i.min())
    doc_free = np.ones(int(d.max()) - doc_low + SEED, bool)
    item_free = np.ones(int(i.max()) - item_low + SEED, bool)
    laid = []
    while heap:
        length, doc, item = heapq.heappop(heap)
        length = -int(length)
        free = doc_free[doc - doc_low :][:length] & item_free[item - item_low :][:length]
        if free.all():
            laid.append((doc, item, length))
            doc_free[doc - doc_low :][:length] = False
            item_free[item - item_low :][:length] = False
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for s, e in zip(edges[::2], edges[1::2]):
            if e - s >= SEED:
                heapq.heappush(heap, (-int(e - s), doc + int(s), item + int(s)))
    return laid


def _tile_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        covered = []
        for shared in batch["shared"]:
            at = np.array([(s["doc_at"], s["item_at"]) for s in shared], np.int64)
            covered.append(sum(length for _, _, length in tiles(at[:, 0], at[:, 1])))
        yield pd.DataFrame(
            {
                "doc": batch["doc"],
                "item": batch["item"],
                "item_words": batch["item_words"],
                "covered_words": covered,
                "coverage": np.array(covered) / batch["item_words"].to_numpy(),
            }
        )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    coverage: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    One row a pair: both ids, the item's words, how many of them the document covers, and
    their share.  Items of fewer than five words are ordinary phrases and match nothing;
    null texts are empty.  Repeated rows give their pair once.  Further columns are not
    read.
    """
    items = benchmark.select(F.col(item_id).alias("id"), text_key(F.col(item_text)).alias("key"), F.col(item_text).alias("text"))
    item_type = items.schema["id"].dataType.simpleString()
    planted = (
        items.distinct()
        .mapInPandas(_item_seeds, f"item {item_type}, item_key long, item_words int, item_at int, seed long, slot long")
    )
    table = np.zeros(1 << TABLE_BITS, bool)
    table[planted.select("slot").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def shared_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = table.value
        for batch in batches:
            for doc, key, content in zip(batch["id"], batch["key"], batch["text"]):
                hashes, _ = seeds(content)
                slot = _slots(hashes)
                at = np.flatnonzero(bits[slot >> 3] & (np.uint8(128) >> (slot & 7).astype(np.uint8)))
                if len(at):
                    yield pd.DataFrame({"doc": doc, "doc_key": key, "doc_at": at, "seed": hashes[at].view(np.int64)})

    source = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    doc_type = source.schema["id"].dataType.simpleString()
    found = source.mapInPandas(shared_seeds, f"doc {doc_type}, doc_key long, doc_at int, seed long")
    pairs = (
        found.join(planted.drop("slot"), "seed")
        .groupBy("doc", "doc_key", "item", "item_key", "item_words")
        .agg(F.collect_set(F.struct("doc_at", "item_at")).alias("shared"))
        # A pair that shares too few seeds to reach the coverage needs no tiling.
        .filter(F.size(F.array_distinct("shared.item_at")) * SEED >= coverage * F.col("item_words"))
    )
    return (
        pairs.select("doc", "item", "item_words", "shared")
        .mapInPandas(
            _tile_pairs,
            f"doc {doc_type}, item {item_type}, item_words int, covered_words int, coverage double",
        )
        .filter(F.col("coverage") >= coverage)
        .distinct()
        .withColumnsRenamed({"doc": doc_id, "item": item_id})
    )
