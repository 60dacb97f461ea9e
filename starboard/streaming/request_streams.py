"""Requests per route in hourly event-time windows, from the request log stream.

The window is ``window(requested_at, '1 hour')`` on event time, so a request
counts in the hour it was made, whenever it arrives.  No watermark is set:
the state is one small row per (hour, route), and nothing is ever dropped
as late.  The aggregation runs in update mode; each micro-batch writes the
rows it changed into its epoch folder, and the final table keeps, per
(hour, route), the row from the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.operators.requests import parse_requests
from starboard.schema import REQUEST_SCHEMA
from starboard.streaming.epochs import read_epochs, run_to_completion, write_epoch

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("invalid", T.LongType()),
    ]
)


def hourly_route_counts(requests: DataFrame) -> DataFrame:
    """(window_start, route, requests, invalid) over a batch or streaming request table."""
    parsed = parse_requests(requests).withColumn("route", F.coalesce("route", F.lit("unknown")))
    return parsed.groupBy(F.window("requested_at", "1 hour").alias("w"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("valid")).alias("invalid"),
    ).select(F.col("w.start").alias("window_start"), "route", "requests", "invalid")


def count_requests(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream request files from ``landing_dir`` into hourly per-route counts at ``out_dir``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_route_counts(reader.parquet(landing_dir))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_dir, epoch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    return run_to_completion(writer, available_now)


def request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly per-route counts: each key's row from the newest epoch that updated it."""
    df = read_epochs(spark, out_dir, COUNT_SCHEMA)
    if df is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    newest = Window.partitionBy("window_start", "route").orderBy(F.col("epoch").desc())
    return (
        df.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select("window_start", "route", "requests", "invalid")
    )
