"""Epoch-folder sinks shared by the streaming jobs."""

from __future__ import annotations

import os

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.sources.store import list_subfolders, path_exists


def epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"epoch={epoch_id:012d}")


def write_epoch(df: DataFrame, root: str, epoch_id: int):
    """Write one micro-batch's output, replacing whatever an earlier attempt of it wrote."""
    df.write.mode("overwrite").parquet(epoch_path(root, epoch_id))


def read_epochs(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame | None:
    """All epoch outputs below ``root`` (only epochs before ``before`` when given)."""
    if not path_exists(spark, root):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    df = spark.read.schema(full).parquet(root)
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(before))
    return df


def _folders(end: int, start: int = 0) -> Iterator[int]:
    """Epochs whose merged folders together cover the epochs from ``start`` up to before ``end``."""
    while end > start:
        yield end - 1
        end -= end & -end


def merge_epoch(
    rows: DataFrame, root: str, epoch_id: int, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge one micro-batch into the table at ``root``.

    An epoch's folder also takes in the folders of the epochs before it, one epoch
    in every second case, two in every fourth, and so on.  A row is thus rewritten,
    and the table read from, a number of times that grows with the logarithm of the
    epochs.  Earlier folders are only read, so running an epoch again is harmless.
    """
    end = epoch_id + 1
    earlier = [epoch_path(root, e) for e in _folders(epoch_id, end - (end & -end))]
    if earlier:
        rows = rows.unionByName(rows.sparkSession.read.schema(schema).parquet(*earlier))
    write_epoch(merge(rows), root, epoch_id)


def merged_before(spark: SparkSession, root: str, epoch_id: int, schema: T.StructType) -> DataFrame:
    """Rows that ``merge_epoch`` stored before this epoch, still to be merged across their few folders."""
    folders = [epoch_path(root, e) for e in _folders(epoch_id)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_merged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written by ``merge_epoch``, still to be merged across its few folders."""
    finished = [
        name for name in list_subfolders(spark, root)
        if name.startswith("epoch=") and path_exists(spark, os.path.join(root, name, "_SUCCESS"))
    ]
    if not finished:
        return spark.createDataFrame([], schema)
    return merged_before(spark, root, int(max(finished).removeprefix("epoch=")) + 1, schema)


def run_to_completion(stream_writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process everything present, then stop."""
    if available_now:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = stream_writer.start()
    return query
