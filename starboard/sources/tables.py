"""Readers of the staged input tables, each with a declared schema.

Reading with a declared schema avoids inference passes over the data and
fixes column types, so a drifting upstream file fails loudly instead of
silently changing a type.  Column pruning and filter pushdown reach the
Parquet scan because every later step is a plain projection or filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starboard.schema import FEED_SCHEMA, REQUEST_SCHEMA, REVIEW_FILE_SCHEMA, STAGED_REVIEW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a staged table named ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet reader; a missing path raises instead of returning an empty table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw reviews (``review_records``)."""
    return read_parquet(spark, table_path(data_dir, "review_records"), STAGED_REVIEW_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review feed batches (``review_feed``)."""
    return read_parquet(spark, table_path(data_dir, "review_feed"), FEED_SCHEMA)


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports, one row per file (``review_files``)."""
    return read_parquet(spark, table_path(data_dir, "review_files"), REVIEW_FILE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests to the review service (``api_requests``)."""
    return read_parquet(spark, table_path(data_dir, "api_requests"), REQUEST_SCHEMA)
