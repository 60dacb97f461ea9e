"""Streams over the delivered review feed.

``land_feed`` appends feed lines to a staged table exactly once per
(batch_id, line_no).  Each micro-batch drops copies within itself and
anti-joins the lines already staged for the same range of batches, then
writes its rows into its own epoch folder.  Files are clustered by batch,
so that Parquet's statistics limit this reading to few of them, however
many batches the table holds.

``track_reviews`` keeps the latest valid version of every review: the one with the
greatest (batch_id, line_no).  Each micro-batch is merged by review_id into the
stored table (see ``epochs.merge_epoch``).  Re-sent lines and stale versions change
nothing, and late reviews are applied like any other line.  Monthly counts are
aggregated from the latest versions, so a review that moves to another product or
month is counted where it is now.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.dates import review_period
from starboard.operators.feed import valid_versions
from starboard.schema import FEED_COLUMNS, FEED_SCHEMA
from starboard.operators.stats import is_high, is_low
from starboard.streaming.epochs import merge_epoch, read_epochs, read_merged, run_to_completion, write_epoch

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
VERSION_COLUMNS = [f.name for f in VERSION_SCHEMA.fields]


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None):
    """The feed folder as a stream of lines, with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


# ---- landing ----------------------------------------------------------------------------


def _land_batch(spark: SparkSession, staged_dir: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.dropDuplicates(["batch_id", "line_no"])
        earlier = read_epochs(spark, staged_dir, FEED_SCHEMA, before=epoch_id)
        if earlier is not None:
            first, last = batch.agg(F.min("batch_id"), F.max("batch_id")).first()
            seen = earlier.where(F.col("batch_id").between(F.lit(first), F.lit(last))).select("batch_id", "line_no")
            lines = lines.join(seen, ["batch_id", "line_no"], "left_anti")
        order = ["batch_id", "line_no"]
        clustered = lines.select(*FEED_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
        write_epoch(clustered, staged_dir, epoch_id)

    return apply


def land_feed(
    spark: SparkSession,
    landing_dir: str,
    staged_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream feed files from ``landing_dir`` into the staged table at ``staged_dir``."""
    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_land_batch(spark, staged_dir))
    )
    return run_to_completion(writer, available_now)


def staged_feed(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The staged feed table written by ``land_feed``."""
    df = read_epochs(spark, staged_dir, FEED_SCHEMA)
    if df is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return df.select(*FEED_COLUMNS)


# ---- latest versions and monthly counts ---------------------------------------------------


def _latest_per_review(df: DataFrame) -> DataFrame:
    rest = [c for c in VERSION_COLUMNS if c != "review_id"]
    best = df.groupBy("review_id").agg(F.max(F.struct("batch_id", "line_no", F.struct(*rest).alias("row"))).alias("v"))
    return best.select("review_id", "v.row.*").select(*VERSION_COLUMNS)


def track_reviews(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream feed files into the table of latest review versions at ``out_dir``."""

    def merge(lines: DataFrame, epoch_id: int) -> None:
        merge_epoch(lines, out_dir, epoch_id, VERSION_SCHEMA, _latest_per_review)

    writer = (
        valid_versions(feed_stream(spark, landing_dir, max_files_per_trigger))
        .select(*VERSION_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    return run_to_completion(writer, available_now)


def latest_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per review id: its latest valid version."""
    return _latest_per_review(read_merged(spark, out_dir, VERSION_SCHEMA))


def monthly_product_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reviews per (period, product_id) among the latest versions."""
    return latest_reviews(spark, out_dir).groupBy(
        review_period("review_date").alias("period"), "product_id"
    ).agg(F.count(F.lit(1)).alias("review_count"))


def customer_monthly_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """All, low-rated and high-rated reviews per (period, customer_id) among the latest versions."""
    return latest_reviews(spark, out_dir).where(F.col("customer_id").isNotNull()).groupBy(
        review_period("review_date").alias("period"), "customer_id"
    ).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(is_low()).alias("bad_reviews_count"),
        F.count_if(is_high()).alias("good_reviews_count"),
    )
