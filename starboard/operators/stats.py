"""Monthly statistics and all-time counts.

All counts are of rows: repeated rows count each time, as the monthly
tables have always been defined.  Every aggregation here is a plain
``groupBy``/``agg`` over built-in expressions, so Spark aggregates
partially inside each task before shuffling one row per group and task;
a product or customer holding a large share of the rows costs no more in
the shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import review_period


@dataclass(frozen=True)
class Measure:
    """One leaderboard measure: which id it ranks, what it counts and how the count is named."""

    name: str
    id_column: str
    count_column: str
    cache_prefix: str
    condition: Callable[[], Column] | None = None

    def rows(self, clean: DataFrame) -> DataFrame:
        """Clean rows that this measure counts."""
        out = clean
        if self.id_column == "customer_id":
            out = out.where(F.col("customer_id").isNotNull())
        if self.condition is not None:
            out = out.where(self.condition())
        return out


def is_verified() -> Column:
    """Verified purchase means the flag is exactly ``Y``; ``y``, `` Y`` and null are not."""
    return F.col("verified_purchase") == F.lit("Y")


def is_low() -> Column:
    """A low review has at most 2 stars; 0 counts, null does not."""
    return F.col("star_rating") <= 2


def is_high() -> Column:
    """A high review has at least 4 stars, with no upper bound; null does not count."""
    return F.col("star_rating") >= 4


PRODUCTS = Measure("products", "product_id", "review_count", "top_prod")
CUSTOMERS = Measure("customers", "customer_id", "review_count", "top_cust")
VERIFIED_CUSTOMERS = Measure(
    "verified_customers", "customer_id", "review_count", "top_cust", is_verified
)
HATERS = Measure("haters", "customer_id", "bad_reviews_count", "top_haters", is_low)
BACKERS = Measure("backers", "customer_id", "good_reviews_count", "top_backers", is_high)

# The four leaderboards the review service exposes, in their usual order.
LEADERBOARD_MEASURES = [PRODUCTS, CUSTOMERS, HATERS, BACKERS]


def with_period(clean: DataFrame) -> DataFrame:
    return clean.withColumn("period", review_period("review_date"))


def monthly_counts(clean: DataFrame, measure: Measure) -> DataFrame:
    """(period, id, count) for one measure; groups without a counted row are absent."""
    rows = measure.rows(clean).select(review_period("review_date").alias("period"), measure.id_column)
    return rows.groupBy("period", measure.id_column).agg(
        F.count(F.lit(1)).cast("int").alias(measure.count_column)
    )


def product_stats(clean: DataFrame) -> DataFrame:
    """Reviews per product per calendar month."""
    return monthly_counts(clean, PRODUCTS)


def customer_stats(clean: DataFrame) -> DataFrame:
    """Reviews per customer per month, verified or not."""
    return monthly_counts(clean, CUSTOMERS)


def verified_customer_stats(clean: DataFrame) -> DataFrame:
    """Verified-purchase reviews per customer per month."""
    return monthly_counts(clean, VERIFIED_CUSTOMERS)


def hater_stats(clean: DataFrame) -> DataFrame:
    """Low-rated reviews per customer per month."""
    return monthly_counts(clean, HATERS)


def backer_stats(clean: DataFrame) -> DataFrame:
    """High-rated reviews per customer per month."""
    return monthly_counts(clean, BACKERS)


def customer_period_stats(clean: DataFrame) -> DataFrame:
    """All four monthly customer measures from one grouping (one shuffle instead of four)."""
    rows = clean.where(F.col("customer_id").isNotNull()).select(
        review_period("review_date").alias("period"), "customer_id", "star_rating", "verified_purchase"
    )
    return rows.groupBy("period", "customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("review_count"),
        F.count_if(is_verified()).cast("int").alias("verified_count"),
        F.count_if(is_low()).cast("int").alias("bad_reviews_count"),
        F.count_if(is_high()).cast("int").alias("good_reviews_count"),
    )


def split_customer_period_stats(combined: DataFrame) -> dict[str, DataFrame]:
    """The three per-customer stats tables the load writes, taken from the combined table."""
    out = {}
    for column, name in [
        ("review_count", "customer_stats"),
        ("bad_reviews_count", "hater_stats"),
        ("good_reviews_count", "backer_stats"),
    ]:
        out[name] = combined.where(F.col(column) > 0).select("period", "customer_id", column)
    return out


def product_review_counts(by_product: DataFrame) -> DataFrame:
    """Stored reviews per (product, rating), plus one row per product with a null rating for its total."""
    return (
        by_product.rollup("product_id", "star_rating")
        .agg(F.count(F.lit(1)).alias("review_count"), F.grouping_id().alias("_level"))
        .where(F.col("_level") < 3)
        .drop("_level")
    )


def customer_review_counts(by_customer: DataFrame) -> DataFrame:
    """Stored reviews per customer."""
    return by_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("review_count"))


def dataset_metadata(df: DataFrame) -> DataFrame:
    """One row describing a staged data set: row count, column count, names and a summary line."""
    names = df.columns
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    column_count = F.lit(len(names)).cast("int")
    return counted.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        column_count.alias("column_count"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
        F.format_string("Dataset: %d cols, %d rows", column_count, F.col("row_count")).alias(
            "summary"
        ),
    )
