"""Feed jobs against their reference SQL, plus restart and rerun behaviour."""

from __future__ import annotations

import os
import tempfile

import pytest

from starboard.plans import feed as jobs
from starboard.plans import feed_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark

CASES = [
    "conform_reviews",
    "append_feed_batches",
    "upsert_review_feed",
    "feed_batch_report",
    "late_review_report",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_feed_job_matches_reference_sql(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    sql = getattr(feed_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_append_is_idempotent_across_reruns(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="append-")
    first = rows_of_spark(jobs.append_feed_batches(spark, sf_mid, root))
    second = rows_of_spark(jobs.append_feed_batches(spark, sf_mid, root))
    assert first == second
    assert len(os.listdir(os.path.join(root, "staged_feed")))


def test_append_after_a_stop_replaces_what_was_half_written(spark, sf_mid):
    whole = rows_of_spark(jobs.append_feed_batches(spark, sf_mid))
    root = tempfile.mkdtemp(prefix="append-")
    # A run that stopped after three lines and before its log entry.
    left = jobs.read_feed(spark, sf_mid).orderBy("batch_id", "line_no").limit(3)
    left.write.parquet(os.path.join(root, "staged_feed", "stopped"))
    assert rows_of_spark(jobs.append_feed_batches(spark, sf_mid, root)) == whole


def test_append_after_a_stop_while_the_log_was_written(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="append-")
    os.makedirs(os.path.join(root, "appended_batches", "_temporary"))
    whole = rows_of_spark(jobs.append_feed_batches(spark, sf_mid))
    assert rows_of_spark(jobs.append_feed_batches(spark, sf_mid, root)) == whole


def test_upsert_rerun_changes_nothing_and_batches_apply_in_steps(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="upsert-")
    stepwise = rows_of_spark(jobs.upsert_review_feed(spark, sf_mid, root, max_batches_per_generation=1))
    rerun = rows_of_spark(jobs.upsert_review_feed(spark, sf_mid, root))
    at_once = rows_of_spark(jobs.upsert_review_feed(spark, sf_mid, tempfile.mkdtemp(prefix="upsert-")))
    assert stepwise == rerun == at_once


def test_keyed_upsert_replaces_and_inserts(spark):
    from starboard.operators.feed import keyed_upsert

    schema = "review_id string, star_rating int, body string"
    # Made-up rows for the test: r2 changes twice within the batch, r3 is new.
    current = spark.createDataFrame([("r1", 5, "a"), ("r2", 1, "b")], schema)
    batch = spark.createDataFrame([("r2", 3, "c"), ("r2", 4, "d"), ("r3", 2, None)], schema)
    got = sorted(tuple(r) for r in keyed_upsert(current, batch, ["review_id"]).collect())
    assert got == [("r1", 5, "a"), ("r2", 4, "d"), ("r3", 2, None)]
    again = keyed_upsert(keyed_upsert(current, batch, ["review_id"]), batch, ["review_id"])
    assert sorted(tuple(r) for r in again.collect()) == got
