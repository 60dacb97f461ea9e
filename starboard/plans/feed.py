"""Jobs over the delivered review feed.

``upsert_review_feed`` keeps a merged review table keyed by review_id.
Each run writes a new generation next to the current one and marks it
committed only after the write succeeded; a failed run leaves the current
generation untouched.  Every generation records the feed batches it has
applied, so a rerun or a restart applies only batches it has not seen.
Pending batches are applied in ascending batch_id, optionally a bounded
number per generation; since a line supersedes every version with a
smaller (batch_id, line_no), the result equals applying them one by one.

``append_feed_batches`` appends raw feed lines to a staged table.  Every run
writes a folder of its own and then logs the batches in it.  Only logged
folders are read, so what a stopped run left behind is never part of the
table, and its batches are appended anew.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import cleaning
from starboard.operators import feed as ops
from starboard.schema import FEED_COLUMNS, FEED_SCHEMA
from starboard.session import run_dir
from starboard.sources.store import VersionedTable, path_exists, read_table
from starboard.sources.tables import read_feed, read_reviews

_DATA = "data"
_APPLIED = "applied_batches"


def _write_generation(table: VersionedTable, merged: DataFrame, applied: DataFrame) -> str:
    version, path = table.next_path()
    merged.repartition("review_id").write.mode("errorifexists").parquet(os.path.join(path, _DATA))
    applied.write.mode("errorifexists").parquet(os.path.join(path, _APPLIED))
    table.commit(version)
    return path


def stored_base(spark: SparkSession, data_dir: str, table: VersionedTable) -> str:
    """Folder of the current generation; the staged reviews become the first one."""
    current = table.current_path()
    if current is None:
        base = ops.latest_versions(ops.base_versions(read_reviews(spark, data_dir)))
        current = _write_generation(table, base, spark.createDataFrame([], "batch_id bigint"))
    return current


def generation_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Merged reviews of one generation."""
    return read_table(spark, os.path.join(path, _DATA))


def generation_batches(spark: SparkSession, path: str) -> DataFrame:
    """Ids of the feed batches that one generation has applied."""
    return read_table(spark, os.path.join(path, _APPLIED))


def upsert_review_feed(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    max_batches_per_generation: int | None = None,
) -> DataFrame:
    """Merge every delivered feed batch into the clean review table; returns the merged table."""
    table = VersionedTable(spark, table_root or run_dir(spark, "merged_reviews"))
    current = stored_base(spark, data_dir, table)
    feed = read_feed(spark, data_dir)
    delivered = feed.select("batch_id").distinct()
    while True:
        applied = generation_batches(spark, current)
        pending = delivered.join(applied, "batch_id", "left_anti")
        if max_batches_per_generation:
            pending = pending.orderBy("batch_id").limit(max_batches_per_generation)
        if pending.isEmpty():
            return generation_reviews(spark, current).select(*ops.MERGED_COLUMNS)
        lines = feed.join(pending, "batch_id", "left_semi")
        stored = ops.stored_versions(generation_reviews(spark, current))
        merged = ops.latest_versions(stored, ops.feed_versions(lines))
        current = _write_generation(table, merged, applied.unionByName(pending))


_LOG_SCHEMA = "batch_id long, run string"


def append_feed_batches(spark: SparkSession, data_dir: str, staged_root: str | None = None):
    """Append every delivered batch once to the staged raw feed table; returns that table."""
    root = staged_root or run_dir(spark, "staged_feed")
    log_path = os.path.join(root, "appended_batches")
    feed = read_feed(spark, data_dir)
    # A run that stopped early may have left the log's folder without a file.
    seen = read_table(spark, log_path, _LOG_SCHEMA) if path_exists(spark, log_path) else None
    pending = ops.append_once(feed, None if seen is None else seen.select("batch_id"))
    run = uuid.uuid4().hex
    folder = os.path.join(root, "staged_feed", run)
    pending.write.mode("errorifexists").parquet(folder)
    # One file, so that the log names all batches of the run or none.
    new_ids = read_table(spark, folder, FEED_SCHEMA).select("batch_id").distinct()
    new_ids.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(log_path)
    runs = [row.run for row in read_table(spark, log_path, _LOG_SCHEMA).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], FEED_SCHEMA)
    folders = [os.path.join(root, "staged_feed", name) for name in sorted(runs)]
    return spark.read.schema(FEED_SCHEMA).parquet(*folders).select(*FEED_COLUMNS)


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows in the canonical seven-column review shape; no row dropped."""
    return cleaning.conform_reviews(read_feed(spark, data_dir))


def feed_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report per delivered batch."""
    return ops.feed_batch_report(read_feed(spark, data_dir))


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per delivery month and lateness bucket."""
    return ops.late_review_report(read_feed(spark, data_dir))


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version a review has had and when it applied, so that past answers can be explained."""
    return ops.version_history(read_reviews(spark, data_dir), read_feed(spark, data_dir))
