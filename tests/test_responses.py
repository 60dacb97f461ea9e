"""Bulk answers from the serving tables, the stored responses and the load behind them."""

from __future__ import annotations

import json
import tempfile
from starboard.plans import feed, load, reviews
from tests.oracle import rows_of_spark


def test_load_reports_rows_and_failures_and_serves_lookups(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="tables-")
    report = load.load_report(spark, sf_mid, out).collect()
    assert [r.operation for r in report] == load.TABLES and all(r.success for r in report)
    contents = {r.operation: rows_of_spark(spark.read.parquet(r.output_path)) for r in report}
    assert all(sum(contents[r.operation].values()) == r.rows_processed > 0 for r in report)
    assert contents["reviews_by_product"] == rows_of_spark(reviews.reviews_by_product(spark, sf_mid))
    load.build_review_tables(spark, sf_mid, out)
    assert all(rows_of_spark(spark.read.parquet(r.output_path)) == contents[r.operation] for r in report)
    reasons = spark.read.parquet(f"{out}/reviews_by_customer_rejects")
    assert reasons.where("customer_id IS NOT NULL AND review_id IS NOT NULL").isEmpty()

    top = reviews.top_customers(spark, sf_mid, tables_dir=out)
    assert rows_of_spark(top) == rows_of_spark(reviews.top_customers(spark, sf_mid))
    assert "PartitionFilters: [isnotnull(period" in top._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(reviews.customer_reviews(spark, sf_mid, tables_dir=out)) == rows_of_spark(
        reviews.customer_reviews(spark, sf_mid)
    )

    failed = load.load_report(spark, out + "/missing", out).collect()
    assert len(failed) == 6
    assert all(not r.success and r.error_message and r.rows_processed == 0 and not r.output_path for r in failed)


def test_version_history_ends_with_the_merged_review(spark, sf_mid):
    history = feed.review_version_history(spark, sf_mid).collect()
    merged = {r.review_id: r for r in feed.upsert_review_feed(spark, sf_mid).collect()}
    versions = {}
    for row in history:
        versions.setdefault(row.review_id, {})[row.version] = row
    assert versions.keys() == merged.keys() and max(map(len, versions.values())) > 1
    for review_id, found in versions.items():
        assert sorted(found) == list(range(1, len(found) + 1))
        last = found[len(found)]
        assert last.valid_to is None
        assert (last.batch_id, last.star_rating, last.review_body) == (
            merged[review_id].batch_id, merged[review_id].star_rating, merged[review_id].review_body
        )
        assert all(found[v].valid_to == found[v + 1].valid_from for v in range(1, len(found)))
