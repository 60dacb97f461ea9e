"""File sources and sinks: CSV scans, CSV-to-Parquet conversion and table appends.

``read_csv`` keeps the common export defaults (a header line, inferred
types) and exposes the options that matter for real exports: a declared
schema instead of inference, records spanning lines and doubled-quote
escaping.  Inference turns all-digit ids into numbers and drops their
leading zeros, so a declared schema with text ids is the safe choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    quote_escape: str | None = None,
    **options: str,
) -> DataFrame:
    """CSV files with a header; inferred types unless ``schema`` is given."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if multiline:
        reader = reader.option("multiLine", "true")
    if quote_escape is not None:
        reader = reader.option("escape", quote_escape)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, **csv_options) -> int:
    """Rewrite CSV files as Parquet, replacing earlier output; returns the rows written."""
    df = read_csv(spark, csv_path, **csv_options)
    df.write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path).count()


def append_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Append rows to a table in any built-in or installed format."""
    writer = df.write.format(fmt).mode("append")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def write_rows(
    spark: SparkSession, rows: list[tuple], schema: T.StructType | str, path: str, fmt: str = "parquet"
) -> None:
    """Append literal rows, typed by ``schema`` (so counts narrow to the stored type)."""
    append_table(spark.createDataFrame(rows, schema), path, fmt)
