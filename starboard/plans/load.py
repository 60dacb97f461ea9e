"""The load job: staged reviews to the two detail tables and the monthly stats tables.

The clean rows, without their long texts, are persisted before the writes start,
so that five of the six tables share one scan; the table with review texts reads
the source itself.  The three per-customer stats tables come from one combined
aggregation.  Rows whose key columns are null are written to a reject table with
the reason.  Every table is replaced as a whole, so a rerun produces identical
tables.  Each write reports its own success, so one failure does not hide the rest.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import detail, stats
from starboard.operators.cleaning import clean_reviews, split_valid_keys
from starboard.sources.store import write_table
from starboard.sources.tables import read_reviews

# Columns of the clean reviews that all tables but reviews_by_product read.
_SHARED_COLUMNS = [
    "review_id", "customer_id", "product_id", "star_rating", "review_date", "verified_purchase",
]

TABLES = [
    "reviews_by_product",
    "reviews_by_customer",
    "product_stats_by_period",
    "customer_stats_by_period",
    "hater_stats_by_period",
    "backer_stats_by_period",
]

# Stored order of each monthly table: by month, then count descending, then id.
_STATS_LAYOUT = {
    "product_stats_by_period": ("product_id", "review_count"),
    "customer_stats_by_period": ("customer_id", "review_count"),
    "hater_stats_by_period": ("customer_id", "bad_reviews_count"),
    "backer_stats_by_period": ("customer_id", "good_reviews_count"),
}


def _write_and_count(df: DataFrame, path: str, **layout) -> int:
    write_table(df, path, **layout)
    # Parquet answers a row count from file footers, without reading data pages.
    return df.sparkSession.read.parquet(path).count()


def store_stats(df: DataFrame, path: str, id_column: str, count_column: str) -> int:
    """Write a monthly stats table partitioned by period, leaderboard order within each month."""
    return _write_and_count(
        df,
        path,
        partition_by=["period"],
        cluster_by=[F.col("period"), F.col(count_column).desc(), F.col(id_column)],
    )


def store_reviews_by_product(clean: DataFrame, path: str) -> int:
    valid, rejected = split_valid_keys(clean, ["product_id", "star_rating", "review_id"])
    rejected.write.mode("overwrite").parquet(path + "_rejects")
    return _write_and_count(
        detail.reviews_by_product(valid), path, cluster_by=detail.product_table_order()
    )


def store_reviews_by_customer(clean: DataFrame, path: str) -> int:
    valid, rejected = split_valid_keys(clean, ["customer_id", "review_date", "review_id"])
    rejected.write.mode("overwrite").parquet(path + "_rejects")
    return _write_and_count(
        detail.reviews_by_customer(valid), path, cluster_by=detail.customer_table_order()
    )


@dataclass(frozen=True)
class LoadStep:
    """Outcome of writing one table."""

    table: str
    path: str
    rows: int
    seconds: float
    error: Exception | None = None


def _attempt(table: str, path: str, write: Callable[[], int]) -> LoadStep:
    start = time.monotonic()
    try:
        return LoadStep(table, path, write(), time.monotonic() - start)
    except Exception as error:
        return LoadStep(table, path, 0, time.monotonic() - start, error)


def load_tables(
    spark: SparkSession, data_dir: str, out_dir: str, parallel_writes: int = 6
) -> list[LoadStep]:
    """Write the six serving tables below ``out_dir``; one step per table, failed ones included.

    The writes are independent Spark jobs and are submitted together, so small
    tables do not wait behind large ones.
    """
    path = {name: os.path.join(out_dir, name) for name in TABLES}
    start = time.monotonic()
    cached = []
    try:
        clean = clean_reviews(read_reviews(spark, data_dir))
        for make in (
            lambda: clean.select(*_SHARED_COLUMNS), lambda: stats.customer_period_stats(cached[0])
        ):
            cached.append(make().persist(StorageLevel.MEMORY_AND_DISK))
            cached[-1].count()
        shared, combined = cached
        parts = stats.split_customer_period_stats(combined)
        monthly = {
            "product_stats_by_period": stats.product_stats(shared),
            "customer_stats_by_period": parts["customer_stats"],
            "hater_stats_by_period": parts["hater_stats"],
            "backer_stats_by_period": parts["backer_stats"],
        }

        def write(table: str) -> int:
            if table == "reviews_by_product":
                return store_reviews_by_product(clean, path[table])
            if table == "reviews_by_customer":
                return store_reviews_by_customer(shared, path[table])
            return store_stats(monthly[table], path[table], *_STATS_LAYOUT[table])

        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            return list(pool.map(lambda name: _attempt(name, path[name], lambda: write(name)), TABLES))
    except Exception as error:
        # The shared input failed, so no table was written.
        return [LoadStep(name, path[name], 0, time.monotonic() - start, error) for name in TABLES]
    finally:
        for df in cached:
            df.unpersist()


def build_review_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load staged reviews into six stored tables below ``out_dir``; rows written per table."""
    steps = load_tables(spark, data_dir, out_dir)
    for step in steps:
        if step.error is not None:
            raise step.error
    return spark.createDataFrame([(s.table, s.rows) for s in steps], "table_name string, row_count bigint")


def load_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the load and report each table: success, rows, output path, error and duration."""
    rows = []
    for step in load_tables(spark, data_dir, out_dir):
        ok = step.error is None
        reason = "" if ok else str(step.error).strip() or type(step.error).__name__
        summary = f"OK: {step.table} ({step.rows} rows)" if ok else f"ERROR: {step.table} - {reason}"
        rows.append((step.table, ok, step.rows, step.path if ok else None, reason, step.seconds, summary))
    return spark.createDataFrame(
        rows,
        "operation string, success boolean, rows_processed bigint, output_path string, "
        "error_message string, duration_seconds double, summary string",
    )
