"""Column expressions for raw text fields: missing-value tokens and outer white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingscope.schema import MISSING_TOKENS, WHITESPACE_CHARS


def is_missing_token(col: Column) -> Column:
    """True when the raw text is null or exactly one of the missing-value tokens."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def missing_to_null(col: Column) -> Column:
    """The raw text, or null when it is a missing-value token (matched exactly)."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def strip_outer(col: Column) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) from both ends.

    Case and inner characters are kept; text made only of white space becomes "".
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))
