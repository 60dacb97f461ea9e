"""Request-path expressions for the review service's seven routes.

A path is split at the first ``?`` into the route part and the query
string; one trailing ``/`` of the route part is ignored.  Matching is
case-sensitive.  Query parameters are ``key=value`` pairs separated by
``&`` in any order; the first occurrence of a key counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route names and the leaderboard paths that select them.
LEADERBOARD_ROUTES = {
    "top_products": "/reviews/top-products",
    "top_customers": "/reviews/top-customers",
    "top_haters": "/reviews/top-haters",
    "top_backers": "/reviews/top-backers",
}

DEFAULT_N = 10
DEFAULT_PERIOD = "2005-09"

_INTEGER = r"^[+-]?[0-9]+$"
_PERIOD = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def route_part(path: Column) -> Column:
    """The path before any query string, without one trailing slash."""
    return F.regexp_replace(F.regexp_extract(path, r"^([^?]*)", 1), "/$", "")


def query_part(path: Column) -> Column:
    """The query string after the first ``?``, or null when there is none."""
    return F.when(path.contains("?"), F.regexp_extract(path, r"^[^?]*\?(.*)$", 1))


def query_param(query: Column, name: str) -> Column:
    """Raw text of the first ``name=`` parameter in a query string; null when absent."""
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def as_integer(text: Column) -> Column:
    """INT of a decimal integer text, null for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER) & text.try_cast("int").isNotNull()


def is_period(text: Column) -> Column:
    return text.rlike(_PERIOD)
