"""Keeping the serving tables up to date while review feeds arrive.

``refresh_serving_tables`` merges the delivered feed batches and brings three
tables to the new state: reviews by product, reviews by customer, and monthly
counts of the four leaderboard measures.  Only reviews that the new batches
touched are counted again, and only months whose counts changed are written.

Below the table folder lie:

* ``reviews``: generations of the merged reviews;
* ``tables``: one generation per refresh, with both detail tables, the changes,
  the list of months with the version that holds each, and the generation of
  the merged reviews that it reflects;
* ``monthly_counts``: a folder per version and changed month.

A generation counts once it is marked committed.  A refresh that fails leaves the
earlier tables as they were, and the next one starts from them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators.leaderboards import monthly_measure_counts
from starboard.plans import feed
from starboard.plans.load import store_reviews_by_customer, store_reviews_by_product
from starboard.session import run_dir
from starboard.sources.store import VersionedTable, read_table, write_table

_KEY = ["measure", "period", "id"]
_CHANGES = "measure string, period string, id string, old_count bigint, new_count bigint"
_COUNTS = "measure string, id string, count bigint, period string"


def _tables(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(root, "tables"))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts (measure, id, count, period); reads one folder per month."""
    base = os.path.join(root, "monthly_counts")
    # One row per calendar month.
    months = read_table(spark, os.path.join(_tables(spark, root).current_path(), "months")).collect()
    folders = [os.path.join(base, f"version={m.version}", f"period={m.period}") for m in months]
    if not folders:
        return spark.createDataFrame([], _COUNTS)
    stored = spark.read.schema(_COUNTS).option("basePath", base).parquet(*folders)
    return stored.select("measure", "id", "count", "period")


def changed_counts(before: DataFrame, after: DataFrame, stored: DataFrame) -> DataFrame:
    """Monthly counts that differ once the reviews ``before`` are replaced by ``after``.

    ``stored`` holds the counts of all reviews before the change.
    """
    taken = monthly_measure_counts(before).withColumn("count", -F.col("count"))
    change = (
        taken.unionByName(monthly_measure_counts(after))
        .groupBy(*_KEY).agg(F.sum("count").alias("change")).where("change <> 0")
    )
    old = F.coalesce("count", F.lit(0))
    return change.join(stored, _KEY, "left").select(
        *_KEY, old.cast("long").alias("old_count"), (old + F.col("change")).cast("long").alias("new_count")
    )


def _write_tables(
    spark: SparkSession, root: str, reviews: DataFrame, source: int, changes: DataFrame
) -> DataFrame:
    """Write and commit the next generation of all tables; returns the stored changes."""
    tables = _tables(spark, root)
    first = tables.current_version() is None
    version, path = tables.next_path()
    changes.write.parquet(os.path.join(path, "changes"))
    changes = read_table(spark, os.path.join(path, "changes"))
    store_reviews_by_product(reviews, os.path.join(path, "reviews_by_product"))
    store_reviews_by_customer(reviews, os.path.join(path, "reviews_by_customer"))

    months = changes.select("period").distinct()
    counts = changes.select(*_KEY, F.col("new_count").alias("count"))
    if not first:
        same = monthly_counts(spark, root).join(months, "period", "left_semi").join(changes, _KEY, "left_anti")
        counts = counts.unionByName(same)
    folder = os.path.join(root, "monthly_counts", f"version={version}")
    write_table(
        counts.where("count > 0"), folder, partition_by=["period"], mode="errorifexists",
        cluster_by=[F.col("period"), F.col("measure"), F.col("count").desc(), F.col("id")],
    )
    # A month whose last review moved away has no folder.
    held = read_table(spark, folder, _COUNTS).select("period").distinct()
    held = held.withColumn("version", F.lit(version))
    if not first:
        known = read_table(spark, os.path.join(tables.current_path(), "months"))
        held = held.unionByName(known.join(months, "period", "left_anti"))
    held.write.parquet(os.path.join(path, "months"))
    spark.createDataFrame([(source,)], "version int").write.parquet(os.path.join(path, "source"))
    tables.commit(version)
    return changes


def refresh_serving_tables(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply delivered feed batches to the serving tables; returns every monthly count that changed.

    A first run builds the tables from the staged reviews before it applies the feed.
    Without new batches nothing is written and no row is returned.
    """
    root = table_root or run_dir(spark, "serving_tables")
    merged = VersionedTable(spark, os.path.join(root, "reviews"))
    tables = _tables(spark, root)
    if tables.current_version() is None:
        reviews = feed.generation_reviews(spark, feed.stored_base(spark, data_dir, merged))
        counts = monthly_measure_counts(reviews).select(
            *_KEY, F.lit(0).cast("long").alias("old_count"), F.col("count").cast("long").alias("new_count")
        )
        _write_tables(spark, root, reviews, merged.current_version(), counts)

    feed.upsert_review_feed(spark, data_dir, merged.root)
    source = read_table(spark, os.path.join(tables.current_path(), "source")).first().version
    if source == merged.current_version():
        return spark.createDataFrame([], _CHANGES)
    old, new = merged.version_path(source), merged.current_path()
    reviews = feed.generation_reviews(spark, new)
    after = reviews.where("source = 'feed'").join(feed.generation_batches(spark, old), "batch_id", "left_anti")
    before = feed.generation_reviews(spark, old).join(after.select("review_id"), "review_id", "left_semi")
    changes = changed_counts(before, after, monthly_counts(spark, root))
    return _write_tables(spark, root, reviews, merged.current_version(), changes)
