"""Ingesting CSV review exports as they land in a watched folder.

The folder is read as a stream of whole files (``wholetext``), one row per
file named by its path.  The file source records the files it has seen in
the checkpoint, so a restart does not read them again; each micro-batch
also skips file names already ingested in earlier epochs, so a file that
lands again under the same name adds nothing.  These names are kept merged,
so a micro-batch reads few folders however many came before it.  Files are parsed with the
same rules as the batch conversion; malformed records go to quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.sources.csv_text import parse_review_files
from starboard.streaming.epochs import merge_epoch, merged_before, read_epochs, run_to_completion, write_epoch

INGESTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _ingest_batch(spark: SparkSession, out_dir: str):
    staged_dir = os.path.join(out_dir, "staged_reviews")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    log_dir = os.path.join(out_dir, "ingested_files")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        files = batch.dropDuplicates(["file_name"])
        files = files.join(merged_before(spark, log_dir, epoch_id, INGESTED_SCHEMA), "file_name", "left_anti").cache()
        good, bad = parse_review_files(files)
        write_epoch(good, staged_dir, epoch_id)
        write_epoch(bad, quarantine_dir, epoch_id)
        merge_epoch(files.select("file_name"), log_dir, epoch_id, INGESTED_SCHEMA, DataFrame.distinct)
        files.unpersist()

    return apply


def ingest_csv_folder(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream CSV files landing in ``watch_dir`` into the staged review table at ``out_dir``."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(watch_dir).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("file_text"),
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        _ingest_batch(spark, out_dir)
    )
    return run_to_completion(writer, available_now)


def ingested_reviews(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The staged review table written by ``ingest_csv_folder``."""
    df = read_epochs(spark, os.path.join(out_dir, "staged_reviews"), schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("epoch")
