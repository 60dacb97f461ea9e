"""Word-level text expressions used by review-text analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, line feed and carriage return.
_SEPARATORS = "[ \t\n\r]+"

# Words for frequency counts: maximal runs of Unicode letters and digits.
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _tokens(col: Column | str) -> Column:
    # split keeps empty strings at the edges; drop them so an empty body has no words.
    return F.array_remove(F.split(_as_column(col), _SEPARATORS), "")


def word_count(col: Column | str) -> Column:
    """Number of white-space separated words; null for a null text, 0 for an empty one."""
    text = _as_column(col)
    return F.when(text.isNotNull(), F.size(_tokens(text)))


def word_set(col: Column | str) -> Column:
    """Distinct lower-cased white-space separated words of a text."""
    return F.array_distinct(_tokens(F.lower(_as_column(col))))


def letter_words(col: Column | str) -> Column:
    """Lower-cased runs of Unicode letters and digits, in text order."""
    return F.regexp_extract_all(F.lower(_as_column(col)), F.lit(_LETTERS_AND_DIGITS), 0)
