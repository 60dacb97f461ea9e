"""Leaderboards: most reviewed products and most active, critical or favourable customers.

Order is count descending, then id ascending by code point (ids are text,
so ``'1306'`` precedes ``'299'``); ties at the cut go to the smaller id and
``rank`` numbers the kept rows from 1.

* One month or one date range: ``orderBy(...).limit(n)`` plans as
  ``TakeOrderedAndProject``, a per-task top-n followed by a merge of n rows
  per task, never a full sort.
* Every month at once: ``row_number`` over a window partitioned by month
  with ``rank <= n`` plans as ``WindowGroupLimit``, which trims each task's
  rows to the top n per month before the shuffle.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.dates import review_period
from starboard.operators.cleaning import clean_reviews
from starboard.operators.stats import LEADERBOARD_MEASURES, PRODUCTS, Measure, monthly_counts

_PERIOD = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def check_n(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    return n


def is_period(period: str) -> bool:
    """True for ``yyyy-MM`` with month 01 to 12."""
    return bool(period) and _PERIOD.match(period) is not None


def _ranked_top(counts: DataFrame, id_column: str, count_column: str, n: int) -> DataFrame:
    order = [F.col(count_column).desc(), F.col(id_column).asc()]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one task is free.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        id_column,
        F.col(count_column).cast("int").alias(count_column),
    )


def top_from_stats(stats: DataFrame, measure: Measure, n: int, period: str) -> DataFrame:
    """Top n of one month from a monthly stats table, stored (pruned by period) or live."""
    check_n(n)
    month = stats.where(F.col("period") == F.lit(period))
    return _ranked_top(month, measure.id_column, measure.count_column, n)


def staged_rows_of_month(staged: DataFrame, period: str) -> DataFrame:
    """Staged rows that may belong to ``period``: a superset, filtered on the raw date text.

    Any valid date of a month contains its year as text, so this filter drops most
    other rows before the dates are parsed; it is pushed into the Parquet scan.  A
    malformed period matches no valid date at all.
    """
    if not is_period(period):
        return staged.where(F.lit(False))
    return staged.where(F.col("review_date").contains(period[:4]))


def top_for_month(clean: DataFrame, measure: Measure, n: int, period: str) -> DataFrame:
    """Top n of one month computed from clean reviews."""
    check_n(n)
    month = clean.where(review_period("review_date") == F.lit(period))
    return top_from_stats(monthly_counts(month, measure), measure, n, period)


def top_in_date_range(
    clean: DataFrame, measure: Measure, n: int, start_date: str | date, end_date: str | date
) -> DataFrame:
    """Top n over an inclusive date range, counted over the whole range at once."""
    check_n(n)
    in_range = measure.rows(clean).where(
        F.col("review_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    )
    counts = in_range.groupBy(measure.id_column).agg(
        F.count(F.lit(1)).cast("int").alias(measure.count_column)
    )
    return _ranked_top(counts, measure.id_column, measure.count_column, n)


def whole_months(start: date, end: date) -> tuple[date, date] | None:
    """First and last day of the whole calendar months in an inclusive date range, if it has any."""
    first = start if start.day == 1 else (start.replace(day=1) + timedelta(days=32)).replace(day=1)
    last = (end + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return (first, last) if first <= last else None


def top_in_range_from_stats(
    stats: DataFrame, staged: DataFrame, measure: Measure, n: int, start_date: str | date, end_date: str | date
) -> DataFrame:
    """Top n over an inclusive date range, from stored monthly counts and the days at both ends.

    Whole months come from ``stats``, of which only their folders are read.  Only the
    days before and after them are counted from ``staged`` reviews, and not at all if
    the range starts and ends with a month.
    """
    check_n(n)
    start, end = (date.fromisoformat(str(day)) for day in (start_date, end_date))
    months, held, ends = whole_months(start, end), F.lit(False), [(start, end)]
    if months:
        first, last = months
        held = F.col("period").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
        ends = [(start, first - timedelta(days=1)), (last + timedelta(days=1), end)]
    parts = [stats.where(held).select(measure.id_column, measure.count_column)]
    for begin, close in ends:
        if begin <= close:
            near = staged.where(reduce(or_, (
                F.col("review_date").contains(f"{year:04d}") for year in range(begin.year, close.year + 1)
            )))
            days = clean_reviews(near).where(F.col("review_date").between(F.lit(begin), F.lit(close)))
            parts.append(monthly_counts(days, measure).select(measure.id_column, measure.count_column))
    counts = reduce(DataFrame.unionByName, parts).groupBy(measure.id_column).agg(
        F.sum(measure.count_column).cast("int").alias(measure.count_column)
    )
    return _ranked_top(counts, measure.id_column, measure.count_column, n)


def monthly_measure_counts(clean: DataFrame) -> DataFrame:
    """(measure, period, id, count) for products, customers, haters and backers in one pass.

    Each clean row contributes one product key and one customer key; a single
    grouping counts all rows, low and high ratings per key, and the four
    measures are read from that one aggregation, so the reviews are scanned
    and shuffled once instead of once per measure.
    """
    from starboard.operators.stats import is_high, is_low

    keys = F.array(
        F.struct(F.lit("p").alias("kind"), F.col("product_id").alias("id")),
        F.struct(F.lit("c").alias("kind"), F.col("customer_id").alias("id")),
    )
    rows = clean.select(
        review_period("review_date").alias("period"), F.explode(keys).alias("k"), "star_rating"
    ).where(F.col("k.id").isNotNull())
    agg = rows.groupBy("period", F.col("k.kind").alias("kind"), F.col("k.id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_low()).alias("low"),
        F.count_if(is_high()).alias("high"),
    )
    # Each aggregated row yields its measures (one for a product, three for a customer);
    # exploding them keeps a single branch over the one aggregation.
    def entry(measure: str, column: str):
        return F.struct(F.lit(measure).alias("measure"), F.col(column).cast("int").alias("count"))

    measures = F.when(F.col("kind") == "p", F.array(entry("products", "n"))).otherwise(
        F.array(entry("customers", "n"), entry("haters", "low"), entry("backers", "high"))
    )
    exploded = agg.select("period", "id", F.explode(measures).alias("m"))
    return exploded.where(F.col("m.count") > 0).select(
        F.col("m.measure").alias("measure"), "period", "id", F.col("m.count").alias("count")
    )


def top_per_period(clean: DataFrame, n: int, measures=LEADERBOARD_MEASURES) -> DataFrame:
    """Every month's leaderboards for all measures: (measure, period, rank, id, count)."""
    check_n(n)
    if list(measures) == list(LEADERBOARD_MEASURES):
        return rank_per_period(monthly_measure_counts(clean), n)
    parts = []
    for m in measures:
        parts.append(
            monthly_counts(clean, m).select(
                F.lit(m.name).alias("measure"),
                "period",
                F.col(m.id_column).alias("id"),
                F.col(m.count_column).alias("count"),
            )
        )
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    return rank_per_period(stats, n)


def rank_per_period(stats: DataFrame, n: int) -> DataFrame:
    """Rank (measure, period, id, count) rows within each (measure, period); keep the top n."""
    w = Window.partitionBy("measure", "period").orderBy(F.col("count").desc(), F.col("id").asc())
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "measure", "period", F.col("rank").cast("int").alias("rank"), "id", F.col("count").cast("int")
    )


def leaderboard_rank_changes(clean: DataFrame, n: int) -> DataFrame:
    """Each month's top n products with their rank in the previous calendar month's top n."""
    current = top_per_period(clean, n, [PRODUCTS]).select(
        "period", F.col("id").alias("product_id"), "rank", F.col("count").alias("review_count")
    )
    previous = current.select(
        F.date_format(
            F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), 1), "yyyy-MM"
        ).alias("period"),
        "product_id",
        F.col("rank").alias("previous_rank"),
    )
    joined = current.join(previous, ["period", "product_id"], "left")
    return joined.select(
        "period",
        "product_id",
        "rank",
        "review_count",
        F.col("previous_rank").cast("int").alias("previous_rank"),
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"),
    )


def top_products_per_category(clean: DataFrame, n: int) -> DataFrame:
    """The n most reviewed products of each category over all time."""
    check_n(n)
    counts = clean.groupBy("product_category", "product_id").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    w = Window.partitionBy("product_category").orderBy(
        F.col("review_count").desc(), F.col("product_id").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "product_category", F.col("rank").cast("int"), "product_id", F.col("review_count").cast("bigint")
    )
