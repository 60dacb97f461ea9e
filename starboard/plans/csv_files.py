"""Jobs over raw CSV review exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starboard.session import run_dir
from starboard.sources.csv_text import file_report, parse_review_files
from starboard.sources.store import read_table
from starboard.sources.tables import read_review_files


def convert_review_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Parse the exports into a typed staged table; malformed records go to quarantine.

    Both tables are written as Parquet, replacing earlier output; the staged
    table is returned.
    """
    out = out_dir or run_dir(spark, "converted_reviews")
    good, bad = parse_review_files(read_review_files(spark, data_dir))
    staged = os.path.join(out, "staged_reviews")
    good.write.mode("overwrite").parquet(staged)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return read_table(spark, staged)


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion report per raw CSV export."""
    return file_report(read_review_files(spark, data_dir))
