"""Keyed detail tables, as the product and customer lookups read them.

Each table holds one row per key.  Rows that share a key but differ keep
the greatest by a fixed tie-break order, so a rebuild is deterministic.
``max`` over a struct compares field by field with nulls lowest and text
by code point, and it aggregates partially before the shuffle, so repeated
rows collapse map-side.  Keys include the review id, so no single group is
large even when one product holds a big share of the reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import review_period
from starboard.schema import (
    REVIEWS_BY_CUSTOMER_COLUMNS,
    REVIEWS_BY_MONTH_COLUMNS,
    REVIEWS_BY_PRODUCT_COLUMNS,
)


def keep_greatest(
    df: DataFrame, key: Sequence[str], tie_break: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row greatest by ``tie_break`` (nulls lowest)."""
    best = F.max(F.struct(*[F.col(c) for c in tie_break])).alias("_best")
    grouped = df.groupBy(*key).agg(best)
    return grouped.select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def reviews_by_product(clean: DataFrame) -> DataFrame:
    """One row per (product_id, star_rating, review_id) of clean rows with id and rating set."""
    rows = clean.where(F.col("review_id").isNotNull() & F.col("star_rating").isNotNull())
    return keep_greatest(
        rows,
        ["product_id", "star_rating", "review_id"],
        ["review_body", "customer_id", "review_date"],
        REVIEWS_BY_PRODUCT_COLUMNS,
    )


def reviews_by_customer(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, review_date, review_id) of clean rows with customer and id set."""
    rows = clean.where(F.col("customer_id").isNotNull() & F.col("review_id").isNotNull())
    return keep_greatest(
        rows,
        ["customer_id", "review_date", "review_id"],
        ["star_rating", "verified_purchase", "product_id"],
        REVIEWS_BY_CUSTOMER_COLUMNS,
    )


def reviews_by_month(clean: DataFrame) -> DataFrame:
    """One row per (year_month, review_date, review_id) of clean rows with a review id."""
    rows = clean.where(F.col("review_id").isNotNull()).withColumn(
        "year_month", review_period("review_date")
    )
    return keep_greatest(
        rows,
        ["year_month", "review_date", "review_id"],
        ["star_rating", "verified_purchase", "customer_id", "product_id"],
        REVIEWS_BY_MONTH_COLUMNS,
    )


# Storage layout of each detail table: the lookup key first, then its row order.
def product_table_order():
    return [F.col("product_id"), F.col("star_rating").desc(), F.col("review_id")]


def customer_table_order():
    return [F.col("customer_id"), F.col("review_date").desc(), F.col("review_id")]


def month_table_order():
    return [F.col("year_month"), F.col("review_date"), F.col("review_id")]
