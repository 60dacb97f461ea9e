"""Keyed table store on plain Parquet.

Each serving table is a folder of Parquet files laid out for the lookup that
reads it:

* ``partition_by`` writes one sub-folder per value (months), so a filter on
  that column prunes whole folders;
* ``cluster_by`` range-partitions the rows on the lookup key and its order
  columns before writing and sorts within each file.  Range partitioning
  samples the keys, so a hot key that holds a large share of the rows is
  spread over several files instead of landing in one task, while Parquet
  min/max statistics still let a point lookup skip nearly every row group.

Versioned tables keep every generation in its own ``v=NNNNNNNNNN`` folder and
mark it committed only after the write succeeded, so a failed job leaves the
previous generation readable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

_COMMITTED = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``; empty when it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, with all its files."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, replacing an earlier one."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[Column | str] = (),
    num_files: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path`` with the layout its lookups need."""
    out = df
    # Tables cut into folders (months) are aggregates with many small folders: they are
    # written by the session's shuffle-partition count of tasks, so folder files are
    # written in parallel.  Large unfoldered tables get no fixed count, so adaptive
    # execution sizes the range partitions by data volume and files stay well sized.
    spread = cluster_by or partition_by
    if spread:
        if not num_files and partition_by:
            num_files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if num_files:
            out = out.repartitionByRange(int(num_files), *spread)
        else:
            out = out.repartitionByRange(*spread)
        if cluster_by:
            out = out.sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class VersionedTable:
    """A table whose generations live side by side; readers see the newest committed one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self) -> list[int]:
        out = []
        for name in list_subfolders(self.spark, self.root):
            if name.startswith("v=") and path_exists(
                self.spark, os.path.join(self.root, name, _COMMITTED)
            ):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:010d}")

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else self.version_path(v)

    def next_path(self) -> tuple[int, str]:
        taken = [int(n[2:]) for n in list_subfolders(self.spark, self.root) if n.startswith("v=")]
        v = (max(taken) + 1) if taken else 1
        return v, self.version_path(v)

    def commit(self, version: int) -> None:
        write_marker(self.spark, os.path.join(self.version_path(version), _COMMITTED), str(version))
