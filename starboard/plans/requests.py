"""Jobs over the review service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import cache, cleaning, detail
from starboard.operators import requests as ops
from starboard.sources.tables import read_requests, read_reviews


def parse_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and typed parameters of every logged request."""
    return ops.parsed_request_log(read_requests(spark, data_dir))


def answer_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, cache key and item count of every logged request, answered from the reviews."""
    clean = cleaning.clean_reviews(read_reviews(spark, data_dir))
    return ops.answer_requests(
        read_requests(spark, data_dir),
        detail.reviews_by_product(clean),
        detail.reviews_by_customer(clean),
        clean,
    )


def requested_key_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per cache key, to choose which responses to precompute."""
    return ops.requested_key_popularity(read_requests(spark, data_dir))


def replay_response_cache(spark: SparkSession, data_dir: str, ttl_seconds: int = 300) -> DataFrame:
    """Which requests the response cache would answer, and which would reach the tables.

    An empty leaderboard counts as nothing stored, so each request for it is a miss.
    """
    answers = answer_api_requests(spark, data_dir).where(F.col("cache_key").isNotNull())
    empty_board = F.col("route").startswith("top_") & (F.col("item_count") == 0)
    times = read_requests(spark, data_dir).select("request_id", "requested_at")
    return cache.replay_cache(
        answers.join(times, "request_id").select("request_id", "requested_at", "cache_key", (~empty_board).alias("storable")),
        ttl_seconds,
    )
