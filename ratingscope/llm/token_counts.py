"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, because a
tokenizer's merges cross the cuts.  Here each document is encoded once, each token gets
its character span, and the spans are joined to the sections.  A token that crosses a
boundary belongs to the section that holds its first character, so the counts of the
sections always add up to the count of the document.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces within which bytes are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BREAK = re.compile("\n")


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content, and the length in bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={}), lengths


def token_starts(text: str, ranks: bytes) -> np.ndarray:
    """The character in which each token of the text starts."""
    encoding, lengths = encoder(ranks)
    ids = encoding.encode_to_numpy(text, disallowed_special=())
    size = lengths[ids]
    at = np.cumsum(size) - size
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(raw) == len(text):
        return at
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[at]


def tokens_by_section(text: str, starts: np.ndarray, ranks: bytes) -> np.ndarray:
    """Number of tokens of each section; sections are given by their first characters."""
    section = np.searchsorted(starts, token_starts(text, ranks), side="right") - 1
    return np.bincount(section, minlength=len(starts))


def line_starts(text: str) -> np.ndarray:
    """Lines as sections; each line ends with its line break."""
    return np.array([0, *(m.end() for m in _BREAK.finditer(text) if m.end() < len(text))], np.int64)


def section_tokens(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a line of each document: ``section`` (from 0), its span and ``n_tokens``.

    ``doc_tokens`` repeats the document's total.  Offsets count characters.  An empty or
    null text has one section of no tokens.  ``ranks_path`` is a file of token ranks, by
    default the one in the folder that TOKENIZER_DIR names; it is read once and sent to
    the tasks.  Repeated rows come out repeated; further columns are not read.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, content in zip(batch["id"], batch["text"]):
                content = content or ""
                starts = line_starts(content)
                tokens = tokens_by_section(content, starts, ranks.value)
                rows.append((doc, starts, np.append(starts[1:], len(content)), tokens))
            sections = [len(r[1]) for r in rows]
            yield pd.DataFrame(
                {
                    "id": batch["id"].repeat(sections),
                    "section": np.concatenate([np.arange(n) for n in sections]),
                    "start": np.concatenate([r[1] for r in rows]),
                    "end": np.concatenate([r[2] for r in rows]),
                    "n_tokens": np.concatenate([r[3] for r in rows]),
                    "doc_tokens": np.repeat([r[3].sum() for r in rows], sections),
                }
            )

    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, section int, start int, end int, n_tokens long, doc_tokens long"
    return source.mapInPandas(count, schema).withColumnRenamed("id", doc_id)
