"""Jobs over staged reviews: cleaning, stats, leaderboards, lookups, documents, analytics.

Each job reads ``review_records`` from ``data_dir`` with a declared schema
and returns a DataFrame.  Jobs whose tables are meant to be stored (the
monthly stats, the detail tables, the leaderboards) write them with their
serving layout below the session's working folder and return what was
stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators import analytics, cleaning, detail, documents, leaderboards, lookups, stats
from starboard.operators.stats import (
    BACKERS,
    CUSTOMERS,
    HATERS,
    PRODUCTS,
    VERIFIED_CUSTOMERS,
)
from starboard.plans.load import build_review_tables as _build_tables
from starboard.operators.responses import STATS_TABLES
from starboard.plans.load import load_report as _load_report
from starboard.plans.load import store_reviews_by_customer, store_reviews_by_product, store_stats
from starboard.session import run_dir
from starboard.sources.store import read_table, write_table
from starboard.sources.tables import read_reviews, table_path

DEFAULT_PERIOD = "2005-09"
DEFAULT_RANGE = ("2010-01-01", "2010-03-31")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(read_reviews(spark, data_dir))


def _by_product(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The product detail table, from the stored serving tables if their folder is given."""
    if tables_dir:
        return read_table(spark, os.path.join(tables_dir, "reviews_by_product"))
    return detail.reviews_by_product(_clean(spark, data_dir))


def _by_customer(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    if tables_dir:
        return read_table(spark, os.path.join(tables_dir, "reviews_by_customer"))
    return detail.reviews_by_customer(_clean(spark, data_dir))


# ---- cleaning and shaping -------------------------------------------------------------


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews with a valid date and a product id; review_date as DATE."""
    return _clean(spark, data_dir)


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with exact copies collapsed."""
    return cleaning.deduplicate_reviews(_clean(spark, data_dir))


def label_review_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with an id, labelled High (4 stars and up) or Low."""
    return cleaning.label_review_priority(read_reviews(spark, data_dir))


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected staged rows with all their reasons; the accepted rows are loaded.

    Below ``out_dir`` the job writes the rejected rows to ``quarantine``, the accepted
    ones as staged to ``accepted``, and from these the serving tables to ``tables``.
    """
    out = out_dir or run_dir(spark, "quarantine")
    rejected, accepted = (os.path.join(out, name) for name in ("quarantine", "accepted"))
    tagged = cleaning.rejection_reasons(read_reviews(spark, data_dir))
    tagged.where(F.size("reasons") > 0).select(
        "review_id", "customer_id", "product_id", "star_rating", "review_date", "reasons"
    ).write.mode("overwrite").parquet(rejected)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
        table_path(accepted, "review_records")
    )
    _build_tables(spark, accepted, os.path.join(out, "tables"))
    return read_table(spark, rejected)


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, columns and a summary line of the staged reviews."""
    return stats.dataset_metadata(read_reviews(spark, data_dir))


# ---- monthly statistics ---------------------------------------------------------------


def _stored_stats(spark: SparkSession, df: DataFrame, name: str, id_column: str, count_column: str):
    path = os.path.join(run_dir(spark, name), name)
    store_stats(df, path, id_column, count_column)
    return read_table(spark, path).select("period", id_column, count_column)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product per month, stored partitioned by period."""
    df = stats.product_stats(_clean(spark, data_dir))
    return _stored_stats(spark, df, "product_stats_by_period", "product_id", "review_count")


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per customer per month, stored partitioned by period."""
    df = stats.customer_stats(_clean(spark, data_dir))
    return _stored_stats(spark, df, "customer_stats_by_period", "customer_id", "review_count")


def verified_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified-purchase reviews per customer per month."""
    return stats.verified_customer_stats(_clean(spark, data_dir))


def hater_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-rated reviews per customer per month, stored partitioned by period."""
    df = stats.hater_stats(_clean(spark, data_dir))
    return _stored_stats(spark, df, "hater_stats_by_period", "customer_id", "bad_reviews_count")


def backer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-rated reviews per customer per month, stored partitioned by period."""
    df = stats.backer_stats(_clean(spark, data_dir))
    return _stored_stats(spark, df, "backer_stats_by_period", "customer_id", "good_reviews_count")


def customer_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four monthly customer measures from one aggregation."""
    return stats.customer_period_stats(_clean(spark, data_dir))


def product_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews per product and rating, plus each product's total."""
    return stats.product_review_counts(_by_product(spark, data_dir))


def customer_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews per customer."""
    return stats.customer_review_counts(_by_customer(spark, data_dir))


# ---- leaderboards ---------------------------------------------------------------------


def _month_top(spark, data_dir, measure, n, period, tables_dir=None):
    if tables_dir:
        stored = read_table(spark, os.path.join(tables_dir, STATS_TABLES[measure.name]))
        return leaderboards.top_from_stats(stored, measure, n, period)
    staged = leaderboards.staged_rows_of_month(read_reviews(spark, data_dir), period)
    return leaderboards.top_for_month(cleaning.clean_reviews(staged), measure, n, period)


def top_products(
    spark: SparkSession, data_dir: str, n: int = 10, period: str = DEFAULT_PERIOD,
    tables_dir: str | None = None,
):
    """The n most reviewed products of one month."""
    return _month_top(spark, data_dir, PRODUCTS, n, period, tables_dir)


def top_customers(
    spark: SparkSession, data_dir: str, n: int = 10, period: str = DEFAULT_PERIOD,
    tables_dir: str | None = None,
):
    """The n customers with the most reviews in one month."""
    return _month_top(spark, data_dir, CUSTOMERS, n, period, tables_dir)


def top_verified_customers(
    spark: SparkSession, data_dir: str, n: int = 10, period: str = DEFAULT_PERIOD
):
    """The n customers with the most verified-purchase reviews in one month."""
    return _month_top(spark, data_dir, VERIFIED_CUSTOMERS, n, period)


def top_haters(
    spark: SparkSession, data_dir: str, n: int = 10, period: str = DEFAULT_PERIOD,
    tables_dir: str | None = None,
):
    """The n customers with the most low-rated reviews in one month."""
    return _month_top(spark, data_dir, HATERS, n, period, tables_dir)


def top_backers(
    spark: SparkSession, data_dir: str, n: int = 10, period: str = DEFAULT_PERIOD,
    tables_dir: str | None = None,
):
    """The n customers with the most high-rated reviews in one month."""
    return _month_top(spark, data_dir, BACKERS, n, period, tables_dir)


def _range_top(spark, data_dir, measure, n, start_date, end_date, tables_dir=None):
    if tables_dir:
        stored = read_table(spark, os.path.join(tables_dir, STATS_TABLES[measure.name]))
        staged = read_reviews(spark, data_dir)
        return leaderboards.top_in_range_from_stats(stored, staged, measure, n, start_date, end_date)
    return leaderboards.top_in_date_range(_clean(spark, data_dir), measure, n, start_date, end_date)


def top_products_in_range(
    spark, data_dir, n: int = 10, start_date=DEFAULT_RANGE[0], end_date=DEFAULT_RANGE[1], tables_dir=None
):
    """The n most reviewed products over an inclusive date range."""
    return _range_top(spark, data_dir, PRODUCTS, n, start_date, end_date, tables_dir)


def top_customers_in_range(
    spark, data_dir, n: int = 10, start_date=DEFAULT_RANGE[0], end_date=DEFAULT_RANGE[1], tables_dir=None
):
    """The n customers with the most reviews over an inclusive date range."""
    return _range_top(spark, data_dir, CUSTOMERS, n, start_date, end_date, tables_dir)


def top_haters_in_range(
    spark, data_dir, n: int = 10, start_date=DEFAULT_RANGE[0], end_date=DEFAULT_RANGE[1], tables_dir=None
):
    """The n customers with the most low-rated reviews over an inclusive date range."""
    return _range_top(spark, data_dir, HATERS, n, start_date, end_date, tables_dir)


def top_backers_in_range(
    spark, data_dir, n: int = 10, start_date=DEFAULT_RANGE[0], end_date=DEFAULT_RANGE[1], tables_dir=None
):
    """The n customers with the most high-rated reviews over an inclusive date range."""
    return _range_top(spark, data_dir, BACKERS, n, start_date, end_date, tables_dir)


def top_per_period(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every month's four leaderboards, stored partitioned by period.

    Within a month's folder rows are sorted by measure and rank, so reading one
    measure's leaderboard prunes to one folder and a contiguous run of rows.
    """
    ranked = leaderboards.top_per_period(_clean(spark, data_dir), n)
    path = os.path.join(run_dir(spark, "leaderboards"), "leaderboards")
    write_table(
        ranked,
        path,
        partition_by=["period"],
        cluster_by=[F.col("period"), F.col("measure"), F.col("rank")],
    )
    return read_table(spark, path).select("measure", "period", "rank", "id", "count")


def leaderboard_rank_changes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Monthly top products with their rank in the previous month."""
    return leaderboards.leaderboard_rank_changes(_clean(spark, data_dir), n)


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most reviewed products of each category over all time."""
    return leaderboards.top_products_per_category(_clean(spark, data_dir), n)


# ---- detail tables and lookups --------------------------------------------------------


def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail table keyed by product, rating and review id, stored in lookup order."""
    path = os.path.join(run_dir(spark, "reviews_by_product"), "reviews_by_product")
    store_reviews_by_product(_clean(spark, data_dir), path)
    return read_table(spark, path)


def reviews_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail table keyed by customer, date and review id, stored in lookup order."""
    path = os.path.join(run_dir(spark, "reviews_by_customer"), "reviews_by_customer")
    store_reviews_by_customer(_clean(spark, data_dir), path)
    return read_table(spark, path)


def reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics table keyed by month, date and review id, partitioned by month."""
    path = os.path.join(run_dir(spark, "reviews_by_month"), "reviews_by_month")
    write_table(
        detail.reviews_by_month(_clean(spark, data_dir)),
        path,
        partition_by=["year_month"],
        cluster_by=detail.month_table_order(),
    )
    return read_table(spark, path).select(*detail.REVIEWS_BY_MONTH_COLUMNS)


def _most_reviewed(by_key: DataFrame, key: str) -> str | None:
    top = (
        by_key.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(key).asc())
        .limit(1)
        .collect()
    )
    return top[0][key] if top else None


def product_reviews(
    spark: SparkSession, data_dir: str, product_id: str | None = None, tables_dir: str | None = None
):
    """All stored reviews of one product (by default the most reviewed one), in lookup order."""
    by_product = _by_product(spark, data_dir, tables_dir)
    if product_id is None:
        product_id = _most_reviewed(by_product, "product_id")
    return lookups.product_reviews(by_product, product_id)


def product_reviews_by_rating(
    spark: SparkSession, data_dir: str, product_id: str | None = None, rating: int = 5,
    tables_dir: str | None = None,
):
    """Stored reviews of one product with one rating (by default the most reviewed product)."""
    by_product = _by_product(spark, data_dir, tables_dir)
    if product_id is None:
        product_id = _most_reviewed(by_product, "product_id")
    return lookups.product_reviews_by_rating(by_product, product_id, rating)


def customer_reviews(
    spark: SparkSession, data_dir: str, customer_id: str | None = None, tables_dir: str | None = None
):
    """All stored reviews by one customer (by default the most active one), newest first."""
    by_customer = _by_customer(spark, data_dir, tables_dir)
    if customer_id is None:
        customer_id = _most_reviewed(by_customer, "customer_id")
    return lookups.customer_reviews(by_customer, customer_id)


def sample_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the smallest product id: a repeatable smoke check of the product table."""
    return lookups.sample_product_reviews(_by_product(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows of the stored product stats table in key order."""
    stored = product_stats(spark, data_dir)
    return lookups.table_preview(stored, ["period", "product_id"], n)


# ---- documents ------------------------------------------------------------------------


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response document per product with all its reviews in lookup order."""
    return documents.product_documents(_by_product(spark, data_dir))


def product_document_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Product documents in pages of at most ``page_size`` reviews, each page its own row."""
    return documents.product_document_pages(_by_product(spark, data_dir), page_size)


def product_rating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response document per product and rating, without bodies."""
    return documents.product_rating_documents(_by_product(spark, data_dir))


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response document per customer, newest first, without dates."""
    return documents.customer_documents(_by_customer(spark, data_dir))


def leaderboard_documents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every month's four leaderboards as ordered lists under their cache keys."""
    ranked = leaderboards.top_per_period(_clean(spark, data_dir), n)
    return documents.leaderboard_documents(ranked, n)


def product_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product documents as JSON text under ``product:{id}`` keys, null fields kept."""
    docs = documents.product_documents(_by_product(spark, data_dir))
    return documents.documents_to_json(docs, "product_id", "product")


# ---- load -----------------------------------------------------------------------------


def build_review_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Load job writing the six serving tables; returns rows written per table."""
    return _build_tables(spark, data_dir, out_dir or run_dir(spark, "tables"))


def load_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load job with a report of each table's success, rows, path, error and duration."""
    return _load_report(spark, data_dir, out_dir or run_dir(spark, "tables"))


# ---- analytics ------------------------------------------------------------------------


def monthly_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_review_summary(_clean(spark, data_dir))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_rating_summary(_by_product(spark, data_dir))


def category_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_monthly_stats(_clean(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_profiles(_clean(spark, data_dir))


def product_family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_family_stats(_clean(spark, data_dir))


def marketplace_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.marketplace_monthly_stats(_clean(spark, data_dir))


def vine_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vine_rating_comparison(_clean(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_length_by_rating(_clean(spark, data_dir))


def helpfulness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.helpfulness_by_product(_clean(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of reviewers by first review, and how many write in each later month."""
    return analytics.reviewer_retention(_clean(spark, data_dir))


def product_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day at which each product's ratings changed level most."""
    return analytics.product_rating_shifts(_by_product(spark, data_dir))
