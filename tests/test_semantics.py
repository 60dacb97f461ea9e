"""Cleaning, counting and keying rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starboard.functions.dates import parse_review_date
from starboard.operators import cleaning, leaderboards, stats
from starboard.schema import STAGED_REVIEW_SCHEMA

# Made-up reviews for the test: an exact copy, a null body, an unverified review, a
# next-month rating boundary, a neutral rating, a null product, an impossible date,
# a null rating and a null customer with rating 0 and a lower-case flag.
ROWS = [
    ("E1", "9", "PA", 5, "fine", "2005-09-01", "Y"),
    ("E1", "9", "PA", 5, "fine", "2005-09-01", "Y"),
    ("E2", "10", "PA", 1, None, "2005-09-30", "Y"),
    ("E3", "10", "PB", 2, "poor", " 2005-09-30 ", "N"),
    ("E4", "11", "PA", 4, "good", "2005-10-01 00:00:00", "Y"),
    ("E5", "11", "PB", 3, "fair", "2005-9-15", "N"),
    ("E6", "12", None, 4, "x", "2005-09-02", "Y"),
    ("E7", "12", "PB", 4, "x", "2005-02-30", "Y"),
    ("E8", "12", "PC", None, "x", "2005-09-03", "Y"),
    ("E9", None, "PC", 0, "x", "2005-09-04", "y"),
]


@pytest.fixture(scope="module")
def staged(spark):
    full = []
    for rid, cid, pid, rating, body, date, flag in ROWS:
        full.append(("US", cid, rid, pid, 1, "t", "Books", rating, 0, 0, "N", flag, "h", body, date))
    return spark.createDataFrame(full, STAGED_REVIEW_SCHEMA)


def _pairs(df, key, value):
    return Counter((r[key], r[value]) for r in df.collect())


def test_clean_keeps_all_but_bad_dates_and_null_products(staged):
    clean = cleaning.clean_reviews(staged)
    assert clean.count() == 8
    assert cleaning.deduplicate_reviews(clean).count() == 7


def test_monthly_counts(staged):
    clean = cleaning.clean_reviews(staged)
    sept = F.col("period") == "2005-09"
    assert _pairs(stats.product_stats(clean).where(sept), "product_id", "review_count") == Counter(
        {("PA", 3): 1, ("PB", 2): 1, ("PC", 2): 1}
    )
    assert _pairs(stats.customer_stats(clean).where(sept), "customer_id", "review_count") == Counter(
        {("10", 2): 1, ("9", 2): 1, ("11", 1): 1, ("12", 1): 1}
    )
    assert _pairs(
        stats.verified_customer_stats(clean).where(sept), "customer_id", "review_count"
    ) == Counter({("9", 2): 1, ("10", 1): 1, ("12", 1): 1})
    assert _pairs(stats.hater_stats(clean).where(sept), "customer_id", "bad_reviews_count") == Counter(
        {("10", 2): 1}
    )
    backers = {(r["period"], r["customer_id"], r["good_reviews_count"]) for r in stats.backer_stats(clean).collect()}
    assert backers == {("2005-09", "9", 2), ("2005-10", "11", 1)}


def test_leaderboard_order_and_errors(staged):
    clean = cleaning.clean_reviews(staged)
    top = leaderboards.top_for_month(clean, stats.CUSTOMERS, 3, "2005-09").collect()
    assert [(r["rank"], r["customer_id"], r["review_count"]) for r in top] == [
        (1, "10", 2), (2, "9", 2), (3, "11", 1)
    ]
    assert leaderboards.top_for_month(clean, stats.PRODUCTS, 5, "2005-13").count() == 0
    with pytest.raises(ValueError):
        leaderboards.top_for_month(clean, stats.PRODUCTS, 0, "2005-09")


def test_reasons_in_order(staged):
    rows = {r["review_id"]: r["reasons"] for r in cleaning.quarantine_invalid_reviews(staged).collect()}
    assert rows == {
        "E6": ["null_product_id"],
        "E7": ["invalid_date"],
        "E8": ["null_star_rating"],
        "E9": ["null_customer_id"],
    }


def test_priority_labels(staged):
    labels = {r["review_id"]: r["priority"] for r in cleaning.label_review_priority(staged).collect()}
    assert labels["E1"] == "High" and labels["E4"] == "High"
    assert labels["E3"] == "Low" and labels["E9"] == "Low" and labels["E8"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2005-09-14", dt.date(2005, 9, 14)),
        ("  2005-09-14\t", dt.date(2005, 9, 14)),
        ("2005-9-4", dt.date(2005, 9, 4)),
        ("2005-09", dt.date(2005, 9, 1)),
        ("2005", dt.date(2005, 1, 1)),
        ("2005-09-14 junk", dt.date(2005, 9, 14)),
        ("2005-09-14T10:11", dt.date(2005, 9, 14)),
        ("2005-09-14junk", None),
        ("12345", None),
        ("20150831", None),
        ("02/14/2015", None),
        ("2015-02-30", None),
        ("0000-00-00", None),
        ("not available", None),
        ("", None),
        (None, None),
    ],
)
def test_review_date_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_review_date("s").alias("d")).first()["d"] == expected


def test_distinct_rows_tells_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    assert cleaning.distinct_rows(df, ["x", "y"]).count() == 2
