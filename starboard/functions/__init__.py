"""Column expressions shared by the operators: dates, text and request paths."""

from starboard.functions.dates import parse_review_date, review_period, is_valid_review_date
from starboard.functions.text import word_count, word_set, letter_words

__all__ = [
    "parse_review_date",
    "review_period",
    "is_valid_review_date",
    "word_count",
    "word_set",
    "letter_words",
]
