"""Cleaning, validation and shaping of staged reviews.

The loader's cleaning rule is deliberately narrow: a row survives when its
review date is valid and its product id is not null.  Everything else
(null ids, null ratings, odd flags, repeated rows) passes through, because
counts are defined over the rows as staged.  Key checks for the serving
tables are a separate step (``split_valid_keys``) that sets rejected rows
aside with their reasons instead of dropping them silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import parse_review_date
from starboard.schema import CANONICAL_REVIEW_COLUMNS

# Validation reasons, in the order they are reported.
REJECT_REASONS = [
    "invalid_date",
    "null_product_id",
    "null_review_id",
    "null_customer_id",
    "null_star_rating",
]


def with_review_date(df: DataFrame) -> DataFrame:
    """Replace the text ``review_date`` with its DATE (null when invalid), keeping column order."""
    return df.withColumn("review_date", parse_review_date("review_date"))


def clean_reviews(df: DataFrame) -> DataFrame:
    """Rows with a valid review date and a non-null product id; review_date becomes a DATE.

    Empty product ids, null review ids, customers and ratings, and repeated rows
    are all kept.  One projection and one filter, fused by code generation.
    """
    dated = with_review_date(df)
    return dated.where(F.col("review_date").isNotNull() & F.col("product_id").isNotNull())


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of the distinct rows of ``df`` (rows equal in every column count once).

    Rows are identified by two independent 64-bit hashes of all columns plus a
    null mask (so ``(a, null)`` and ``(null, a)`` differ), and only the hashes
    and the kept columns cross the shuffle: long texts that a query does not
    read are not moved.  Copies of a row are identical, so any one represents it.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(*cols, mask)
    h2 = F.xxhash64(F.lit("second"), mask, *reversed(cols))
    keyed = df.select(h1.alias("_h1"), h2.alias("_h2"), *[F.col(c) for c in keep])
    return keyed.dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


def deduplicate_reviews(clean: DataFrame) -> DataFrame:
    """Collapse rows that are equal in every column (nulls equal nulls).

    ``distinct`` aggregates partially before its shuffle, so copies are
    removed map-side first and only one copy per task crosses the network.
    """
    return clean.distinct()


def conform_reviews(df: DataFrame) -> DataFrame:
    """Canonical seven-column review shape with typed values; no row is dropped.

    Present columns are cast (ids and text as strings, the rating as INT and
    the date through the review-date rule).  An absent column becomes ``''``
    for ids, 0 for the rating and null for date, body and flag.
    """
    present = set(df.columns)
    defaults = {
        "review_id": F.lit(""),
        "customer_id": F.lit(""),
        "product_id": F.lit(""),
        "star_rating": F.lit(0),
        "review_date": F.lit(None),
        "review_body": F.lit(None),
        "verified_purchase": F.lit(None),
    }
    cols = []
    for name, dtype in CANONICAL_REVIEW_COLUMNS:
        if name in present:
            if name == "review_date":
                expr = parse_review_date(F.col(name).cast("string"))
            elif dtype == "int":
                expr = F.col(name).try_cast("double").try_cast("int")
            else:
                expr = F.col(name).cast(dtype)
        else:
            expr = defaults[name]
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def label_review_priority(df: DataFrame, high_from: int = 4) -> DataFrame:
    """Drop rows without a review id and label the rest ``High`` or ``Low`` by rating.

    A rating of at least ``high_from`` is High, any lower rating (0 included)
    Low, and a null rating gets a null label.
    """
    rating = F.col("star_rating")
    priority = F.when(rating >= high_from, "High").when(rating < high_from, "Low")
    return df.where(F.col("review_id").isNotNull()).select(
        "review_id", "product_id", "star_rating", priority.alias("priority")
    )


def rejection_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: every rule the row breaks, in reporting order (empty when none).

    Expects ``review_date`` still as text.
    """
    checks = [
        (parse_review_date("review_date").isNull(), "invalid_date"),
        (F.col("product_id").isNull(), "null_product_id"),
        (F.col("review_id").isNull(), "null_review_id"),
        (F.col("customer_id").isNull(), "null_customer_id"),
        (F.col("star_rating").isNull(), "null_star_rating"),
    ]
    tagged = F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks])
    return df.withColumn("reasons", F.filter(tagged, lambda r: r.isNotNull()))


def quarantine_invalid_reviews(df: DataFrame) -> DataFrame:
    """Every staged row that breaks at least one serving rule, with all its reasons."""
    return (
        rejection_reasons(df)
        .where(F.size("reasons") > 0)
        .select("review_id", "customer_id", "product_id", "star_rating", "review_date", "reasons")
    )


def split_valid_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key columns are all set and the rejects with a reason.

    The reject table carries ``reason`` (``null_<column>`` of the first null key
    column) so a load can store what it set aside.
    """
    reason = F.lit(None).cast("string")
    for column in reversed(list(key)):
        reason = F.when(F.col(column).isNull(), F.lit(f"null_{column}")).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected
