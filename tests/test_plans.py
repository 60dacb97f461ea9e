"""Physical plans: pruning, pushdown, partial aggregation and top-k nodes; no Python in the hot path."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from starboard.operators import cleaning, detail, leaderboards, stats
from starboard.plans import reviews as jobs
from starboard.sources.tables import read_reviews

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_leaderboard_prunes_and_takes_top_k(spark, sf_mid):
    plan = _plan(jobs.top_products(spark, sf_mid))
    assert "TakeOrderedAndProject" in plan
    assert "StringContains(review_date,2005)" in plan
    assert "ReadSchema: struct<product_id:string,review_date:string>" in plan
    assert "partial_count" in plan


def test_all_month_leaderboards_limit_before_the_shuffle(spark, sf_mid):
    clean = cleaning.clean_reviews(read_reviews(spark, sf_mid))
    assert "WindowGroupLimit" in _final_plan(leaderboards.top_per_period(clean, 10))


def test_product_lookup_filter_reaches_the_scan(spark, sf_mid):
    clean = cleaning.clean_reviews(read_reviews(spark, sf_mid))
    rows = detail.reviews_by_product(clean).where(F.col("product_id") == "B0001NJCQ4")
    assert "EqualTo(product_id,B0001NJCQ4)" in _plan(rows)


def test_stored_month_table_prunes_folders(spark, sf_mid):
    stored = jobs.product_stats(spark, sf_mid).where(F.col("period") == "2005-09")
    assert "PartitionFilters: [isnotnull(period" in _plan(stored)


def test_combined_customer_stats_use_one_shuffle(spark, sf_mid):
    clean = cleaning.clean_reviews(read_reviews(spark, sf_mid))
    plan = _plan(stats.customer_period_stats(clean))
    assert plan.count("Exchange hashpartitioning") == 1


BATCH_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in {"build_review_tables", "quarantine_invalid_reviews"}
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_all_month_leaderboards_scan_once(spark, sf_mid):
    clean = cleaning.clean_reviews(read_reviews(spark, sf_mid))
    plan = _plan(leaderboards.top_per_period(clean, 10))
    assert plan.count("FileScan parquet") == 1
