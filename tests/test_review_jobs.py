"""Each review job against its reference SQL, on two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from starboard.plans import review_sql
from starboard.plans import reviews as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    "clean_reviews",
    "deduplicate_reviews",
    "label_review_priority",
    "dataset_metadata",
    "product_stats",
    "customer_stats",
    "verified_customer_stats",
    "hater_stats",
    "backer_stats",
    "customer_period_stats",
    "top_products",
    "top_customers",
    "top_verified_customers",
    "top_haters",
    "top_backers",
    "top_products_in_range",
    "top_customers_in_range",
    "top_haters_in_range",
    "top_backers_in_range",
    "top_per_period",
    "leaderboard_rank_changes",
    "top_products_per_category",
    "reviews_by_product",
    "reviews_by_customer",
    "reviews_by_month",
    "product_review_counts",
    "customer_review_counts",
    "product_reviews",
    "product_reviews_by_rating",
    "customer_reviews",
    "sample_product_reviews",
    "table_preview",
    "quarantine_invalid_reviews",
    "monthly_review_summary",
    "product_rating_summary",
    "category_monthly_stats",
    "customer_profiles",
    "product_family_stats",
    "marketplace_monthly_stats",
    "vine_rating_comparison",
    "review_length_by_rating",
    "helpfulness_by_product",
    "reviewer_retention",
    "product_rating_shifts",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    sql = getattr(review_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
