"""Delivered review feed: merging new versions, appending batches, quality reports.

Feed lines are versions of reviews.  A later line (greater batch_id, then
line_no) replaces an earlier version of the same review_id, and a line
delivered twice is an identical copy, so applying it again changes
nothing.  Because "latest wins" is a maximum over an order key, a merge is
one ``groupBy(review_id)`` with ``max`` over a struct led by that key:
partial aggregation before the shuffle, no join, and the same result
whether batches are applied one by one or together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.dates import parse_review_date, utc_date

MERGED_COLUMNS = [
    "review_id", "customer_id", "product_id", "star_rating", "review_date", "verified_purchase",
    "review_body", "source", "batch_id",
]

VERSION_COLUMNS = [
    "customer_id", "product_id", "star_rating", "review_date", "verified_purchase", "review_body",
]

# Tie-break among staged rows sharing a review_id: the greatest by these, nulls lowest.
BASE_TIE_BREAK = [
    "total_votes", "helpful_votes", "star_rating", "review_body", "review_headline",
    "verified_purchase",
]


def valid_versions(df: DataFrame) -> DataFrame:
    """Rows with a review id, a product id and a valid review date (parsed to DATE)."""
    dated = df.withColumn("review_date", parse_review_date("review_date"))
    return dated.where(
        F.col("review_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("review_date").isNotNull()
    )


def _versioned(df: DataFrame, order: list[Column], payload: list[str]) -> DataFrame:
    return df.select(
        "review_id",
        F.struct(*order, *[F.col(c) for c in payload]).alias("_v"),
    )


def _payload() -> list[str]:
    return ["customer_id", "product_id", "star_rating", "review_date", "verified_purchase",
            "review_body", "source", "batch_id", "line_no"]


def base_versions(staged: DataFrame) -> DataFrame:
    """Staged reviews as versions that any feed line supersedes."""
    rows = valid_versions(staged).select(
        "review_id", "customer_id", "product_id", "star_rating", "review_date",
        "verified_purchase", "review_body", "review_headline", "total_votes", "helpful_votes",
        F.lit("base").alias("source"), F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("int").alias("line_no"),
    )
    order = [F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_b"),
             F.lit(None).cast("int").alias("_l")]
    order += [F.col(c).alias(f"_t_{c}") for c in BASE_TIE_BREAK]
    return _versioned(rows, order, _payload())


def feed_versions(feed: DataFrame) -> DataFrame:
    """Valid feed lines as versions ordered by (batch_id, line_no)."""
    rows = valid_versions(feed).select(
        "review_id", "customer_id", "product_id", "star_rating", "review_date",
        "verified_purchase", "review_body", "review_headline",
        F.lit(None).cast("int").alias("total_votes"), F.lit(None).cast("int").alias("helpful_votes"),
        F.lit("feed").alias("source"), "batch_id", "line_no",
    )
    order = [F.lit(1).alias("_src"), F.col("batch_id").alias("_b"), F.col("line_no").alias("_l")]
    order += [F.lit(None).cast(t).alias(f"_t_{c}") for c, t in zip(
        BASE_TIE_BREAK, ["int", "int", "int", "string", "string", "string"])]
    return _versioned(rows, order, _payload())


def stored_versions(merged: DataFrame) -> DataFrame:
    """A stored merged table (with its line_no) as versions, so later lines can supersede it."""
    order = [
        F.when(F.col("source") == "feed", 1).otherwise(0).alias("_src"),
        F.col("batch_id").alias("_b"),
        F.col("line_no").alias("_l"),
    ]
    order += [F.lit(None).cast(t).alias(f"_t_{c}") for c, t in zip(
        BASE_TIE_BREAK, ["int", "int", "int", "string", "string", "string"])]
    return _versioned(merged, order, _payload())


def latest_versions(*versions: DataFrame) -> DataFrame:
    """One row per review_id: its greatest version; keeps line_no for later merges."""
    union = versions[0]
    for v in versions[1:]:
        union = union.unionByName(v)
    best = union.groupBy("review_id").agg(F.max("_v").alias("_v"))
    return best.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in _payload()])


def version_history(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version that a review has had, numbered from 1, with the time it applied.

    The staged row comes first, then each distinct valid feed line in delivery order.
    """
    delivered = valid_versions(feed.dropDuplicates(["batch_id", "line_no"])).select(
        "review_id", F.col("delivered_at").alias("valid_from"), "batch_id", "line_no", *VERSION_COLUMNS
    )
    base = latest_versions(base_versions(staged)).select(
        "review_id", F.lit(None).cast("timestamp").alias("valid_from"), "batch_id", "line_no", *VERSION_COLUMNS
    )
    order = Window.partitionBy("review_id").orderBy(
        F.col("batch_id").asc_nulls_first(), F.col("line_no").asc_nulls_first()
    )
    return base.unionByName(delivered).select(
        "review_id", F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "batch_id", "line_no", *VERSION_COLUMNS,
    )


def append_once(feed: DataFrame, already_appended: DataFrame | None) -> DataFrame:
    """Feed lines of batches not appended yet, one row per (batch_id, line_no)."""
    pending = feed
    if already_appended is not None:
        pending = pending.join(already_appended.select("batch_id").distinct(), "batch_id", "left_anti")
    return pending.dropDuplicates(["batch_id", "line_no"])


def _lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line with the number of copies received."""
    cols = [c for c in feed.columns if c not in ("batch_id", "line_no")]
    return feed.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
    )


def feed_batch_report(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per batch: delivery time, distinct lines, re-sent copies, invalid lines, late reviews."""
    lines = _lines(feed).withColumn("_date", parse_review_date("review_date"))
    valid = (
        F.col("review_id").isNotNull() & F.col("product_id").isNotNull() & F.col("_date").isNotNull()
    )
    lag = F.datediff(utc_date("delivered_at"), F.col("_date"))
    return lines.groupBy("batch_id").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & (lag > late_after_days)).alias("late"),
    )


def late_review_report(feed: DataFrame) -> DataFrame:
    """Feed lines per delivery month and lateness bucket, with the largest lag."""
    lines = (
        feed.dropDuplicates(["batch_id", "line_no"])
        .withColumn("_date", parse_review_date("review_date"))
        .where(F.col("review_id").isNotNull() & F.col("_date").isNotNull())
        .withColumn("lag_days", F.datediff(utc_date("delivered_at"), F.col("_date")))
    )
    lag = F.col("lag_days")
    bucket = (
        F.when(lag < 0, "future")
        .when(lag <= 2, "on_time")
        .when(lag <= 29, "late")
        .when(lag <= 365, "very_late")
        .otherwise("stale")
    )
    return (
        lines.withColumn("bucket", bucket)
        .withColumn("delivery_month", F.date_format(utc_date("delivered_at"), "yyyy-MM"))
        .groupBy("delivery_month", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("lag_days").cast("int").alias("max_lag_days"))
    )


def keyed_upsert(current: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with the same key; others are inserted.

    ``batch`` may hold several rows per key: the greatest by all its other
    columns wins, so the result is deterministic.  Same schema on both sides.
    One grouped maximum over the union, led by a source rank, instead of a
    join: partial aggregation keeps the shuffle to one row per key and task.
    """
    rest = [c for c in current.columns if c not in key]
    ranked = current.select(*key, F.struct(F.lit(0).alias("_src"), *rest).alias("_v")).unionByName(
        batch.select(*key, F.struct(F.lit(1).alias("_src"), *rest).alias("_v"))
    )
    best = ranked.groupBy(*key).agg(F.max("_v").alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*current.columns)
