"""Review-date parsing.

Review dates arrive as text.  A date is valid when, trimmed of surrounding
white space, it reads ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (four-digit year,
one- or two-digit month and day), the last optionally followed by a space or
``T`` and anything, and names a real calendar day; a missing month or day
means 1.  Spark's own string-to-date cast accepts a wider language (five-digit
years, trailing junk after a space), so the shape is checked with a regular
expression first and the cast only decides whether the day exists.  Both steps
are built-in expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a trimmed review date; (?s) lets the free tail hold line breaks.
REVIEW_DATE_SHAPE = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_review_date(col: Column | str) -> Column:
    """DATE named by a review-date text, or null when the text is not a valid date."""
    trimmed = F.regexp_replace(_as_column(col), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(REVIEW_DATE_SHAPE), trimmed.try_cast("date"))


def is_valid_review_date(col: Column | str) -> Column:
    """True when the text is a valid review date; false for null or malformed text."""
    return F.coalesce(parse_review_date(col).isNotNull(), F.lit(False))


def review_period(date_col: Column | str) -> Column:
    """Calendar month of a DATE as ``yyyy-MM`` text, the time grain of all monthly tables."""
    return F.date_format(_as_column(date_col), "yyyy-MM")


def utc_date(ts_col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_as_column(ts_col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
