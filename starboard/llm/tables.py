"""Reading corpus tables and storing working tables between passes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starboard.session import run_dir
from starboard.sources.store import delete_folder
from starboard.sources.tables import read_parquet, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The staged table ``name`` (documents, pages, labels, conversations, embeddings)."""
    return read_parquet(spark, table_path(data_dir, name))


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared working folder and return the written table.

    A later pass then reads files that every executor sees, so losing an
    executor costs no recomputation of earlier passes.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkingTables:
    """Tables that one run of a job stores between its passes, and deletes when no later pass reads them."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._root = spark, run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as ``name``, once in a run, and return the written table."""
        path = os.path.join(self._root, name)
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            delete_folder(self._spark, os.path.join(self._root, name))
