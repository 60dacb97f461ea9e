"""Jobs for sketches, text mining, graph communities and learned models over reviews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starboard.operators import cleaning, detail, graph, models, sketches, text_mining
from starboard.session import run_dir
from starboard.sources.tables import read_reviews


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(read_reviews(spark, data_dir))


def approx_distinct_reviewers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month (HyperLogLog)."""
    return sketches.approx_distinct_reviewers_by_month(_clean(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per category."""
    return sketches.approx_review_length_quantiles(_clean(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least half a percent of all reviews, from one sketch pass."""
    return sketches.approx_heavy_hitter_products(_clean(spark, data_dir))


def sample_reviews_by_rating(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Repeatable one-percent sample of clean reviews per star rating."""
    return sketches.sample_reviews_by_rating(
        read_reviews(spark, data_dir), cleaning.clean_reviews, fraction, seed
    )


def review_word_counts_by_rating(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words at each star rating."""
    return text_mining.review_word_counts_by_rating(_clean(spark, data_dir), k)


def product_complaint_words(spark: SparkSession, data_dir: str, min_score: float = 10.83) -> DataFrame:
    """What customers complain about: the words that mark each product's low-rated reviews."""
    return text_mining.product_complaint_words(detail.reviews_by_product(_clean(spark, data_dir)), min_score)


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different reviews with nearly the same text."""
    return text_mining.near_duplicate_reviews(read_reviews(spark, data_dir))


def reviewer_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer communities connected through the products they reviewed."""
    return graph.reviewer_components(_clean(spark, data_dir))


def reviewer_bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product scores corrected for reviewer harshness or kindness."""
    return models.bias_adjusted_scores(detail.reviews_by_product(_clean(spark, data_dir)))


def review_sentiment_model(
    spark: SparkSession, data_dir: str, split_date: str = "2015-01-01", model_dir: str | None = None
) -> DataFrame:
    """Train on older reviews' text, save the model, score newer reviews with p_high."""
    clean = _clean(spark, data_dir)
    path = model_dir or os.path.join(run_dir(spark, "sentiment_model"), "model")
    model = models.train_sentiment(clean, split_date, path)
    return models.score_sentiment(model, clean, split_date)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unreviewed products for each active reviewer, learned from who reviewed what."""
    return models.recommend_products(_clean(spark, data_dir))
