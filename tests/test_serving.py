"""Refreshing the serving tables: changes, reruns, failures and untouched months."""

from __future__ import annotations

import os
import tempfile

import pytest

from starboard.operators.leaderboards import monthly_measure_counts
from starboard.plans import feed, feed_sql, serving
from starboard.sources.store import VersionedTable
from tests.oracle import assert_same_rows, duck, rows_of_spark


def _assert_counts_match_reviews(spark, data_dir, root):
    stored = serving.monthly_counts(spark, root).select("measure", "period", "id", "count")
    merged = feed.upsert_review_feed(spark, data_dir)
    assert rows_of_spark(stored) == rows_of_spark(monthly_measure_counts(merged))


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_changes_match_reference_sql_and_a_rerun_finds_none(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    root = tempfile.mkdtemp(prefix="serving-")
    changes = serving.refresh_serving_tables(spark, data_dir, root)
    assert_same_rows(changes, duck(data_dir), feed_sql.REFRESH_SERVING_TABLES_SQL)
    _assert_counts_match_reviews(spark, data_dir, root)
    assert serving.refresh_serving_tables(spark, data_dir, root).isEmpty()


def test_a_failed_refresh_leaves_the_tables_and_the_next_one_completes(spark, sf_mid, monkeypatch):
    root = tempfile.mkdtemp(prefix="serving-")
    store, calls = serving.store_reviews_by_customer, []

    def fail_on_the_feed(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("disk full")
        return store(*args)

    monkeypatch.setattr(serving, "store_reviews_by_customer", fail_on_the_feed)
    with pytest.raises(OSError):
        serving.refresh_serving_tables(spark, sf_mid, root)
    staged = feed.generation_reviews(spark, VersionedTable(spark, os.path.join(root, "reviews")).version_path(1))
    kept = serving.monthly_counts(spark, root).select("measure", "period", "id", "count")
    assert rows_of_spark(kept) == rows_of_spark(monthly_measure_counts(staged))

    changes = serving.refresh_serving_tables(spark, sf_mid, root)
    assert_same_rows(changes, duck(sf_mid), feed_sql.REFRESH_SERVING_TABLES_SQL)
    _assert_counts_match_reviews(spark, sf_mid, root)


def test_only_changed_months_are_written(spark):
    root = tempfile.mkdtemp(prefix="serving-")
    # Made-up reviews for the test: the second one moves from February to March.
    rows = (
        "SELECT 'r{}' AS review_id, 'c' AS customer_id, 'p' AS product_id, {} AS star_rating, "
        "DATE'{}' AS review_date, 'Y' AS verified_purchase, 'text' AS review_body"
    )
    january, february, march = (
        spark.sql(rows.format(*r)) for r in [(1, 5, "2020-01-05"), (2, 1, "2020-02-05"), (2, 3, "2020-03-05")]
    )
    nothing = spark.createDataFrame([], "measure string, period string, id string, count bigint")
    first = serving.changed_counts(january.limit(0), january.union(february), nothing)
    serving._write_tables(spark, root, january.union(february), 1, first)
    moved = serving.changed_counts(february, march, serving.monthly_counts(spark, root))
    serving._write_tables(spark, root, january.union(march), 2, moved)
    written = sorted(
        name for name in os.listdir(os.path.join(root, "monthly_counts", "version=2")) if "=" in name
    )
    assert written == ["period=2020-03"]
    current = serving.monthly_counts(spark, root).select("measure", "period", "id", "count")
    assert rows_of_spark(current) == rows_of_spark(monthly_measure_counts(january.union(march)))
