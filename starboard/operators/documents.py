"""Nested response documents and their JSON serialisation.

Instead of building one response per request, every response is exported
in bulk, one row per key, ready to load into a cache or a key-value store.
Review lists are collected per key and ordered with ``sort_array`` on a
struct whose leading fields encode the lookup order, then reshaped with
``transform``; both are built-in expressions.

A document holds its key's whole list, as the responses do.  For a key with
a very large share of the reviews the list is correspondingly large; the
paged variant ``product_document_pages`` bounds each document instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.joins import spread_join
from starboard.operators.ordering import with_position
from starboard.operators.stats import LEADERBOARD_MEASURES


def product_documents(by_product: DataFrame) -> DataFrame:
    """{product_id, count, reviews: [{id, rating, date, body}]} per product, in lookup order."""
    entry = F.struct(
        (-F.col("star_rating")).alias("k"),
        F.col("review_id").alias("id"),
        F.col("star_rating").alias("rating"),
        F.date_format("review_date", "yyyy-MM-dd").alias("date"),
        F.col("review_body").alias("body"),
    )
    grouped = by_product.groupBy("product_id").agg(F.sort_array(F.collect_list(entry)).alias("_r"))
    reviews = F.transform(
        "_r", lambda r: F.struct(r["id"].alias("id"), r["rating"].alias("rating"),
                                 r["date"].alias("date"), r["body"].alias("body"))
    )
    return grouped.select(
        "product_id", F.size("_r").cast("int").alias("count"), reviews.alias("reviews")
    )


def product_document_pages(by_product: DataFrame, page_size: int = 1000) -> DataFrame:
    """Product documents split into pages of at most ``page_size`` reviews each.

    Pages are numbered from 1 in lookup order; ``total`` repeats the product's
    full count on every page.  Each page is an independent group, so a very
    popular product is assembled by many tasks.
    """
    numbered = with_position(
        by_product,
        [F.col("product_id").asc(), F.col("star_rating").desc(), F.col("review_id").asc()],
        name="_pos",
    )
    extents = numbered.groupBy("product_id").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).cast("int").alias("total")
    )
    paged = spread_join(numbered, extents, ["product_id"], F.col("_pos")).withColumn(
        "page", ((F.col("_pos") - F.col("_first")) / page_size).cast("int") + 1
    )
    entry = F.struct(
        F.col("_pos").alias("k"),
        F.col("review_id").alias("id"),
        F.col("star_rating").alias("rating"),
        F.date_format("review_date", "yyyy-MM-dd").alias("date"),
        F.col("review_body").alias("body"),
    )
    pages = paged.groupBy("product_id", "page").agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(entry)).alias("_r")
    )
    return pages.select(
        "product_id",
        "page",
        "total",
        F.transform(
            "_r", lambda r: F.struct(r["id"].alias("id"), r["rating"].alias("rating"),
                                     r["date"].alias("date"), r["body"].alias("body"))
        ).alias("reviews"),
    )


def product_rating_documents(by_product: DataFrame) -> DataFrame:
    """{product_id, rating, count, reviews: [{id, rating, date}]} per product and rating, by id."""
    entry = F.struct(
        F.col("review_id").alias("id"),
        F.col("star_rating").alias("rating"),
        F.date_format("review_date", "yyyy-MM-dd").alias("date"),
    )
    grouped = by_product.groupBy("product_id", "star_rating").agg(
        F.sort_array(F.collect_list(entry)).alias("reviews")
    )
    return grouped.select(
        "product_id",
        F.col("star_rating").alias("rating"),
        F.size("reviews").cast("int").alias("count"),
        "reviews",
    )


def customer_documents(by_customer: DataFrame) -> DataFrame:
    """{customer_id, count, reviews: [{id, product, rating}]}, newest first; dates order only."""
    entry = F.struct(
        (-F.unix_date("review_date")).alias("k"),
        F.col("review_id").alias("id"),
        F.col("product_id").alias("product"),
        F.col("star_rating").alias("rating"),
    )
    grouped = by_customer.groupBy("customer_id").agg(F.sort_array(F.collect_list(entry)).alias("_r"))
    reviews = F.transform(
        "_r", lambda r: F.struct(r["id"].alias("id"), r["product"].alias("product"),
                                 r["rating"].alias("rating"))
    )
    return grouped.select(
        "customer_id", F.size("_r").cast("int").alias("count"), reviews.alias("reviews")
    )


def leaderboard_documents(ranked: DataFrame, n: int) -> DataFrame:
    """One document per (measure, period) of ``top_per_period`` output, entries in rank order."""
    prefix = F.lit(None).cast("string")
    for m in LEADERBOARD_MEASURES:
        prefix = F.when(F.col("measure") == m.name, F.lit(m.cache_prefix)).otherwise(prefix)
    entry = F.struct(F.col("rank"), F.col("id"), F.col("count"))
    grouped = ranked.groupBy("measure", "period").agg(
        F.sort_array(F.collect_list(entry)).alias("_e")
    )
    return grouped.select(
        "measure",
        "period",
        F.concat_ws(":", prefix, F.lit(str(n)), F.col("period")).alias("cache_key"),
        F.transform("_e", lambda e: F.struct(e["id"].alias("id"), e["count"].alias("count"))).alias(
            "entries"
        ),
    )


def documents_to_json(documents: DataFrame, key: str, key_prefix: str) -> DataFrame:
    """(cache_key, payload): each document as JSON text under ``{key_prefix}:{key}``.

    Null fields are written as JSON null rather than omitted, so a response
    with a missing body keeps its shape.
    """
    payload = F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"})
    return documents.select(
        F.concat(F.lit(key_prefix + ":"), F.col(key)).alias("cache_key"), payload.alias("payload")
    )


def documents_from_json(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse stored JSON payloads back into documents."""
    return payloads.select("cache_key", F.from_json("payload", schema).alias("doc")).select(
        "cache_key", "doc.*"
    )
