"""Schemas of the staged inputs and column lists of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

STAGED_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

REVIEW_FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("file_text", T.StringType())]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)

# The canonical review shape that lookups and responses read.
CANONICAL_REVIEW_COLUMNS = [
    ("review_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("star_rating", "int"),
    ("review_date", "date"),
    ("review_body", "string"),
    ("verified_purchase", "string"),
]

# Stored detail tables: columns in stored order.
REVIEWS_BY_PRODUCT_COLUMNS = [
    "product_id", "star_rating", "review_id", "customer_id", "review_body", "review_date",
]
REVIEWS_BY_CUSTOMER_COLUMNS = [
    "customer_id", "review_date", "review_id", "product_id", "star_rating", "verified_purchase",
]
REVIEWS_BY_MONTH_COLUMNS = [
    "year_month", "review_date", "review_id", "customer_id", "product_id", "star_rating",
    "verified_purchase",
]
