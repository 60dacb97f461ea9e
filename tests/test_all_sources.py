"""The load of all sources against its reference SQL, and what a second or failed run leaves."""

from __future__ import annotations

import os
import tempfile

import pytest

from starboard.plans import feed_sql, reviews
from starboard.plans.all_sources import load_all_sources
from starboard.plans.csv_files import convert_review_csv
from starboard.schema import REVIEW_COLUMNS
from starboard.sources.store import VersionedTable
from starboard.sources.tables import read_reviews
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_report_matches_reference_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    base = os.path.join(tempfile.mkdtemp(prefix="base-"), "rows")
    exported = convert_review_csv(spark, data_dir).select(REVIEW_COLUMNS)
    read_reviews(spark, data_dir).select(REVIEW_COLUMNS).unionByName(exported).coalesce(1).write.parquet(base)
    con = duck(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW review_records AS SELECT * FROM read_parquet('{base}/*.parquet')")
    assert_same_rows(load_all_sources(spark, data_dir), con, feed_sql.LOAD_ALL_SOURCES_SQL)


def test_second_run_changes_nothing_and_a_failed_one_keeps_the_tables(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="sources-")
    first = rows_of_spark(load_all_sources(spark, sf_mid, root))
    assert rows_of_spark(load_all_sources(spark, sf_mid, root)) == first
    table = VersionedTable(spark, root)
    current = table.current_path()
    with pytest.raises(Exception):
        load_all_sources(spark, os.path.join(root, "missing"), root)
    assert table.current_path() == current
    rejected = spark.read.parquet(os.path.join(current, "rejected_reviews"))
    assert {r.source for r in rejected.select("source").distinct().collect()} == {
        "review_records", "review_files", "review_feed"
    }
    assert rejected.where("source = 'review_records'").count() == reviews.quarantine_invalid_reviews(spark, sf_mid).count()
    assert spark.read.parquet(os.path.join(current, "malformed_records")).count() > 0
