"""Words and row keys, the same for Spark expressions and for code inside tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return end a word.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, as UTF-8; none for null.

    ``bytes.lower`` changes ASCII letters only and ``bytes.split`` splits on exactly the
    six characters of ``SPACES``.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def words(text: Column) -> Column:
    """The same words as an array column, with their case kept; empty for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(trimmed, SPACE_RUN, -1), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null and for texts without a word."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_key(text: Column) -> Column:
    """Tells documents apart that share an id; rows equal in both are one document."""
    return F.xxhash64(text, F.lit(7))
