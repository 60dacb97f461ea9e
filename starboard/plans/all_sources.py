"""The load of every review source into one set of serving tables.

Staged reviews, records of CSV exports and delivered feed lines become one review per
review_id, and from these come the detail tables and the monthly counts, those of
verified purchases included.  Each run writes a new generation of all tables below its
root and marks it committed at the end, so readers see either the old tables or the new
ones, never a mixture, and a failed run changes nothing for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import review_period
from starboard.operators import detail, stats
from starboard.operators import feed as merging
from starboard.operators.cleaning import rejection_reasons
from starboard.plans.load import store_stats
from starboard.schema import REVIEW_COLUMNS
from starboard.session import run_dir
from starboard.sources.csv_text import parse_review_files
from starboard.sources.store import VersionedTable, read_table, write_table
from starboard.sources.tables import read_feed, read_review_files, read_reviews

#: Monthly tables with the measure that each one counts.
MONTHLY_TABLES = {
    "product_stats_by_period": stats.PRODUCTS,
    "customer_stats_by_period": stats.CUSTOMERS,
    "customer_verified_stats_by_period": stats.VERIFIED_CUSTOMERS,
    "hater_stats_by_period": stats.HATERS,
    "backer_stats_by_period": stats.BACKERS,
}


def _rejected(rows: DataFrame, source: str) -> DataFrame:
    """Rows of one source that break a rule of the serving tables, with all their reasons."""
    return rejection_reasons(rows).where(F.size("reasons") > 0).select(
        F.lit(source).alias("source"), "review_id", "customer_id", "product_id", "star_rating", "review_date", "reasons"
    )


def _periods(table: str, rows: DataFrame, period, reviews) -> DataFrame:
    return rows.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("row_count"), reviews.cast("long").alias("reviews")
    ).select(F.lit(table).alias("table_name"), "period", "row_count", "reviews")


def load_all_sources(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load all three sources; rows and reviews per table and month are returned.

    Beside the seven tables a generation holds ``reviews`` (the merged reviews),
    ``malformed_records`` (of CSV exports, with file and reason) and
    ``rejected_reviews`` (of all sources, with their reasons).
    """
    table = VersionedTable(spark, table_root or run_dir(spark, "all_sources"))
    version, root = table.next_path()

    def path(name: str) -> str:
        return os.path.join(root, name)

    records, malformed = parse_review_files(read_review_files(spark, data_dir))
    malformed.write.parquet(path("malformed_records"))
    # Parsed once: the merge and the rejects both read the exported records.
    records.write.parquet(path("exported_records"))
    records = read_table(spark, path("exported_records"))
    staged, feed = read_reviews(spark, data_dir), read_feed(spark, data_dir)
    _rejected(staged, "review_records").unionByName(_rejected(records, "review_files")).unionByName(
        _rejected(feed.dropDuplicates(["batch_id", "line_no"]), "review_feed")
    ).write.parquet(path("rejected_reviews"))

    base = staged.select(REVIEW_COLUMNS).unionByName(records.select(REVIEW_COLUMNS))
    merging.latest_versions(merging.base_versions(base), merging.feed_versions(feed)).write.parquet(path("reviews"))
    reviews = read_table(spark, path("reviews"))

    details = {
        "reviews_by_product": (detail.reviews_by_product(reviews), detail.product_table_order()),
        "reviews_by_customer": (detail.reviews_by_customer(reviews), detail.customer_table_order()),
    }
    report = []
    for name, (rows, order) in details.items():
        write_table(rows, path(name), cluster_by=order)
        report.append(_periods(name, read_table(spark, path(name)), review_period("review_date"), F.count(F.lit(1))))
    for name, measure in MONTHLY_TABLES.items():
        store_stats(stats.monthly_counts(reviews, measure), path(name), measure.id_column, measure.count_column)
        report.append(_periods(name, read_table(spark, path(name)), F.col("period").cast("string"), F.sum(measure.count_column)))
    table.commit(version)
    whole = report[0]
    for part in report[1:]:
        whole = whole.unionByName(part)
    return whole
