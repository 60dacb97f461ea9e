"""Keyed lookups of the review service, answered from the detail tables.

Each lookup is a filter on the table's leading key, which reaches the
Parquet scan as a pushed filter (and skips row groups through min/max
statistics on range-clustered stored tables), followed by numbering in the
table's row order.  There is no limit: a product with many reviews returns
them all, numbered by ``with_position`` so no single task holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.ordering import with_position


def product_reviews(by_product: DataFrame, product_id: str) -> DataFrame:
    """All stored reviews of one product, highest rating first, then by review id."""
    rows = by_product.where(F.col("product_id") == F.lit(product_id))
    numbered = with_position(rows, [F.col("star_rating").desc(), F.col("review_id").asc()])
    return numbered.select(
        F.col("position").cast("int"), "review_id", "star_rating", "customer_id", "review_body",
        "review_date",
    )


def product_reviews_by_rating(by_product: DataFrame, product_id: str, rating: int) -> DataFrame:
    """Stored reviews of one product with exactly one star rating, by review id."""
    rows = by_product.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("star_rating") == F.lit(int(rating)))
    )
    numbered = with_position(rows, [F.col("review_id").asc()])
    return numbered.select(
        F.col("position").cast("int"), "review_id", "star_rating", "customer_id", "review_body",
        "review_date",
    )


def customer_reviews(by_customer: DataFrame, customer_id: str) -> DataFrame:
    """All stored reviews by one customer, newest first, then by review id."""
    rows = by_customer.where(F.col("customer_id") == F.lit(customer_id))
    numbered = with_position(rows, [F.col("review_date").desc(), F.col("review_id").asc()])
    return numbered.select(
        F.col("position").cast("int"), "review_id", "review_date", "product_id", "star_rating",
        "verified_purchase",
    )


def sample_product_reviews(by_product: DataFrame) -> DataFrame:
    """Reviews of one repeatably picked product: the smallest product id by code point."""
    picked = by_product.agg(F.min("product_id").alias("product_id")).where(
        F.col("product_id").isNotNull()
    )
    # One row at most, so broadcasting it is always safe.
    rows = by_product.join(F.broadcast(picked), "product_id", "left_semi")
    numbered = with_position(rows, [F.col("star_rating").desc(), F.col("review_id").asc()])
    return numbered.select(
        F.col("position").cast("int"), "product_id", "star_rating", "review_date", "review_id"
    )


def table_preview(table: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """First n rows of a table in key order, with a position from 1; repeatable."""
    order = [F.col(c).asc() for c in key]
    head = table.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *table.columns
    )
