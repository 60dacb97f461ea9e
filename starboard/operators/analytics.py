"""Descriptive review analytics: monthly summaries, profiles and per-group rating habits.

All of these are single ``groupBy``/``agg`` plans over clean reviews with
partial aggregation before the shuffle.  Queries defined over distinct
reviews remove exact copies first with ``distinct`` (itself partially
aggregated).  Shares are ratios of conditional counts, so they need no
second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.dates import review_period
from starboard.operators.cleaning import distinct_rows
from starboard.functions.text import word_count
from starboard.operators.stats import is_high, is_low, is_verified


def _share(condition: Column, among: Column | None = None) -> Column:
    """Fraction of rows (or of rows where ``among`` holds) meeting ``condition``; null if none."""
    if among is None:
        return F.count_if(condition) / F.count(F.lit(1))
    denominator = F.count_if(among)
    return F.when(denominator > 0, F.count_if(among & condition) / denominator)


def _mean_rating() -> Column:
    return F.avg(F.col("star_rating").cast("double"))


def monthly_review_summary(clean: DataFrame) -> DataFrame:
    """Per month: reviews, verified, low, high, distinct products and reviewers, mean rating."""
    rows = clean.withColumn("period", review_period("review_date"))
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(is_verified()).alias("verified"),
        F.count_if(is_low()).alias("low"),
        F.count_if(is_high()).alias("high"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
        _mean_rating().alias("avg_rating"),
    )


def product_rating_summary(by_product: DataFrame) -> DataFrame:
    """Per product over stored reviews: count, star histogram, mean rating, first and last date."""
    stars = [
        F.count_if(F.col("star_rating") == k).alias(f"stars_{k}") for k in range(1, 6)
    ]
    return by_product.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *stars,
        _mean_rating().alias("avg_rating"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def category_monthly_stats(clean: DataFrame) -> DataFrame:
    """Per category and month: reviews, mean rating and the share of low ratings."""
    rows = clean.withColumn("period", review_period("review_date"))
    return rows.groupBy("product_category", "period").agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean_rating().alias("avg_rating"),
        _share(is_low(), F.col("star_rating").isNotNull()).alias("low_share"),
    )


def customer_profiles(clean: DataFrame) -> DataFrame:
    """Per reviewer over distinct clean reviews: span, volume, rating habits, verified share."""
    rows = distinct_rows(
        clean.where(F.col("customer_id").isNotNull()),
        ["customer_id", "product_id", "review_date", "star_rating", "verified_purchase"],
    )
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        _mean_rating().alias("avg_rating"),
        F.count_if(is_low()).alias("low"),
        F.count_if(is_high()).alias("high"),
        _share(is_verified()).alias("verified_share"),
    )


def product_family_stats(clean: DataFrame) -> DataFrame:
    """Reviews rolled up from product variants to their product family."""
    return clean.groupBy("product_parent").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("reviews"),
        _mean_rating().alias("avg_rating"),
        F.max("review_date").alias("last_date"),
    )


def marketplace_monthly_stats(clean: DataFrame) -> DataFrame:
    """Per marketplace and month: reviews, mean rating and verified share."""
    rows = clean.withColumn("period", review_period("review_date"))
    return rows.groupBy("marketplace", "period").agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean_rating().alias("avg_rating"),
        _share(is_verified()).alias("verified_share"),
    )


def vine_rating_comparison(clean: DataFrame) -> DataFrame:
    """Ratings of invited-programme reviews against all others, split by verified purchase."""
    rows = distinct_rows(clean, ["vine", "verified_purchase", "star_rating"]).withColumn(
        "verified", F.coalesce(is_verified(), F.lit(False))
    )
    return rows.groupBy("vine", "verified").agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean_rating().alias("avg_rating"),
        _share(is_high(), F.col("star_rating").isNotNull()).alias("high_share"),
    )


def review_length_by_rating(clean: DataFrame) -> DataFrame:
    """Per star rating over distinct reviews: count, null bodies, mean and longest word count."""
    counted = clean.where(F.col("star_rating").isNotNull()).withColumn(
        "_words", word_count("review_body")
    ).withColumn("_null_body", F.col("review_body").isNull())
    # The word count and null flag are functions of the row, so hashing them too keeps
    # the same distinct rows while the bodies themselves stay out of the shuffle.
    rows = distinct_rows(counted, ["star_rating", "_words", "_null_body"])
    return rows.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("_null_body")).alias("null_bodies"),
        F.avg(F.col("_words").cast("double")).alias("avg_words"),
        F.max("_words").cast("int").alias("max_words"),
    )


def helpfulness_by_product(clean: DataFrame) -> DataFrame:
    """Per product over distinct reviews: helpful and total votes and their ratio."""
    rows = distinct_rows(clean, ["product_id", "helpful_votes", "total_votes"])
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.sum("total_votes").cast("bigint").alias("total_votes"),
    )
    return agg.withColumn(
        "helpful_ratio",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def reviewer_retention(clean: DataFrame) -> DataFrame:
    """Per cohort (month of the first review) and months since: its size, active reviewers and their share."""
    month = (F.year("review_date") * 12 + F.month("review_date") - 1).alias("month")
    # A reviewer has at most one entry per calendar month, so the set stays small.
    reviewers = (
        clean.where(F.col("customer_id").isNotNull())
        .select("customer_id", month)
        .groupBy("customer_id")
        .agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    )
    active = (
        reviewers.select("first", F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in the month of the first review.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.withColumn("customers", size).select(
        cohort.alias("cohort"), F.col("months_since").cast("int"), "customers", "active",
        (F.col("active") / F.col("customers")).alias("share"),
    )


def product_rating_shifts(by_product: DataFrame) -> DataFrame:
    """Per product the day that best splits its ratings into an earlier and a later level.

    Ratings are first summed per product and day, so even the most reviewed
    product has no more rows than days.  Of equally good days the earliest counts.
    """
    daily = by_product.groupBy("product_id", "review_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("stars")
    )
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    a, b = F.col("reviews_before"), F.col("reviews_after")
    splits = (
        daily.select(
            "product_id", "review_date", F.sum("n").over(earlier).alias("reviews_before"),
            F.sum("stars").over(earlier).alias("stars_before"), F.sum("n").over(product).alias("total"),
            F.sum("stars").over(product).alias("total_stars"),
        )
        .where(a.isNotNull())
        .withColumn("reviews_after", F.col("total") - a)
        .withColumn("avg_before", F.col("stars_before") / a)
        .withColumn("avg_after", (F.col("total_stars") - F.col("stars_before")) / b)
        .withColumn("weight", a * b / (a + b) * F.pow(F.col("avg_after") - F.col("avg_before"), F.lit(2.0)))
        .withColumn("best", F.max("weight").over(product))
        .where((F.col("best") > 0) & (F.col("weight") >= F.col("best") * (1 - 1e-9)))
    )
    columns = ["reviews_before", "reviews_after", "avg_before", "avg_after", "weight"]
    first = splits.groupBy("product_id").agg(F.min(F.struct("review_date", *columns)).alias("s"))
    return first.select("product_id", F.col("s.review_date").alias("shift_date"), *(f"s.{c}" for c in columns))
