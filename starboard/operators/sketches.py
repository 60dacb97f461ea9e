"""Approximate answers in one pass with bounded memory: distinct counts, quantiles,
heavy hitters and repeatable sampling.

Each sketch is an aggregate that merges partial results, so every task
summarises its rows into a small fixed-size sketch and only sketches cross
the shuffle; the cost does not grow with a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import review_period
from starboard.functions.text import word_count
from starboard.operators.cleaning import distinct_rows

# HyperLogLog register count exponent: 2^14 registers give about 0.8% relative standard
# error, while small groups (sparse sketches) come out exact.
HLL_LG_K = 14


def approx_distinct_reviewers_by_month(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null reviewers per month from HyperLogLog sketches."""
    rows = clean.select(review_period("review_date").alias("period"), "customer_id")
    return rows.groupBy("period").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0)
        ).cast("bigint").alias("reviewers")
    )


def approx_review_length_quantiles(
    clean: DataFrame, accuracy: int = 10000, probabilities=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate word-count quantiles per category over distinct reviews with a body.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank
    error is at most 1/accuracy of the group's row count, and it returns
    values that occur in the data.
    """
    with_words = clean.where(F.col("review_body").isNotNull()).withColumn(
        "_words", word_count("review_body")
    )
    rows = distinct_rows(with_words, ["product_category", "_words"])
    q = F.percentile_approx("_words", list(probabilities), accuracy)
    agg = rows.groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "product_category",
        "rows",
        *[F.col("_q")[i].cast("int").alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)],
    )


def approx_heavy_hitter_products(
    clean: DataFrame, min_share: float = 0.005, max_items_tracked: int = 10000
) -> DataFrame:
    """Products with at least ``min_share`` of all clean rows, with approximate counts.

    One aggregation computes a frequent-items sketch and the row count N.  The
    sketch's count error is below 3.5 N / ``max_items_tracked``; reporting
    products whose estimate reaches 0.9 x ``min_share`` x N therefore lists
    every product at or above the share and none far below it.
    """
    k = int(math.ceil(1.0 / (0.8 * min_share)))
    sketch = clean.select("product_id").agg(
        F.expr(f"approx_top_k(product_id, {k}, {max_items_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = sketch.select("_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.lit(0.9 * min_share) * F.col("_n")).select(
        F.col("_t.item").alias("product_id"), F.col("_t.count").cast("bigint").alias("est_count")
    )


def sample_reviews_by_rating(
    staged: DataFrame, clean_fn, fraction: float = 0.01, seed: int = 17, ratings=range(1, 6)
) -> DataFrame:
    """Keep each clean review with probability ``fraction`` per star rating, repeatably.

    The draw is a hash of the seed, the row's content and its number among
    identical rows, so copies are drawn independently and the sample depends on
    neither partitioning nor the place of the files.  Only hashes are shuffled
    to count the copies; texts move for the drawn rows.
    """
    columns = ["review_id", "customer_id", "product_id", "star_rating", "review_date", "review_body"]
    clean = clean_fn(staged).where(F.col("star_rating").isin(list(ratings))).select(
        *columns, F.xxhash64(*columns).alias("_a"), F.xxhash64(*reversed(columns)).alias("_b")
    )

    def is_drawn(copy: F.Column) -> F.Column:
        draw = F.pmod(F.xxhash64(F.lit(seed), "_a", "_b", copy), F.lit(1 << 53)) / float(1 << 53)
        return draw < fraction

    drawn = clean.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_a", "_b", F.filter(F.sequence(F.lit(1).cast("long"), "_n"), is_drawn).alias("_copies")
    )
    kept = (
        clean.join(drawn.where(F.size("_copies") > 0), ["_a", "_b"])
        .dropDuplicates(["_a", "_b"])
        .withColumn("_copy", F.explode("_copies"))
    )
    return kept.select(
        "review_id", "customer_id", "product_id", "star_rating", "review_date", "review_body"
    )
