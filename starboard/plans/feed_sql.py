"""Reference SQL for the feed jobs, in DuckDB's dialect, over the staged tables as views."""

from starboard.plans.review_sql import _PARSED_DATE, _TRIMMED

# Feed lines with review_date parsed (null when invalid); ``_t`` is the trimmed date text.
_FEED_PARSED = f"""feed_parsed AS (
  SELECT * EXCLUDE (_t), {_PARSED_DATE} AS parsed_date
  FROM (SELECT *, {_TRIMMED} FROM review_feed)
)"""

CONFORM_REVIEWS_SQL = f"""WITH {_FEED_PARSED}
SELECT review_id, customer_id, product_id, star_rating, parsed_date AS review_date, review_body,
       verified_purchase
FROM feed_parsed"""

APPEND_FEED_BATCHES_SQL = """
SELECT DISTINCT batch_id, line_no, delivered_at, review_id, customer_id, product_id, star_rating,
       review_headline, review_body, review_date, verified_purchase
FROM review_feed"""

UPSERT_REVIEW_FEED_SQL = f"""WITH {_FEED_PARSED}, base AS (
  SELECT * EXCLUDE (_t), {_PARSED_DATE} AS parsed_date
  FROM (SELECT *, {_TRIMMED} FROM review_records)
), base_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY total_votes DESC NULLS LAST, helpful_votes DESC NULLS LAST,
               star_rating DESC NULLS LAST, review_body DESC NULLS LAST,
               review_headline DESC NULLS LAST, verified_purchase DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               parsed_date DESC NULLS LAST) AS _k
    FROM base
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND parsed_date IS NOT NULL)
  WHERE _k = 1
), feed_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, line_no DESC) AS _k
    FROM feed_parsed
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND parsed_date IS NOT NULL)
  WHERE _k = 1
)
SELECT review_id, customer_id, product_id, star_rating, parsed_date AS review_date,
       verified_purchase, review_body, 'feed' AS source, batch_id
FROM feed_best
UNION ALL
SELECT review_id, customer_id, product_id, star_rating, parsed_date, verified_purchase,
       review_body, 'base', NULL
FROM base_best WHERE review_id NOT IN (SELECT review_id FROM feed_best)"""

FEED_BATCH_REPORT_SQL = f"""WITH {_FEED_PARSED}, lines AS (
  SELECT batch_id, line_no, any_value(delivered_at) AS delivered_at,
         any_value(review_id) AS review_id, any_value(product_id) AS product_id,
         any_value(parsed_date) AS parsed_date, count(*) AS copies
  FROM feed_parsed GROUP BY batch_id, line_no
)
SELECT batch_id, max(delivered_at) AS delivered_at, count(*)::BIGINT AS lines,
       (sum(copies) - count(*))::BIGINT AS resent,
       count(*) FILTER (WHERE review_id IS NULL OR product_id IS NULL OR parsed_date IS NULL)::BIGINT
         AS invalid,
       count(*) FILTER (WHERE review_id IS NOT NULL AND product_id IS NOT NULL
                          AND parsed_date IS NOT NULL
                          AND (delivered_at AT TIME ZONE 'UTC')::DATE - parsed_date > 7)::BIGINT
         AS late
FROM lines GROUP BY batch_id"""

LATE_REVIEW_REPORT_SQL = f"""WITH {_FEED_PARSED}, lines AS (
  SELECT DISTINCT batch_id, line_no, delivered_at, review_id, parsed_date FROM feed_parsed
), lagged AS (
  SELECT strftime((delivered_at AT TIME ZONE 'UTC'), '%Y-%m') AS delivery_month,
         (delivered_at AT TIME ZONE 'UTC')::DATE - parsed_date AS lag_days
  FROM lines WHERE review_id IS NOT NULL AND parsed_date IS NOT NULL
)
SELECT delivery_month,
       CASE WHEN lag_days < 0 THEN 'future' WHEN lag_days <= 2 THEN 'on_time'
            WHEN lag_days <= 29 THEN 'late' WHEN lag_days <= 365 THEN 'very_late'
            ELSE 'stale' END AS bucket,
       count(*)::BIGINT AS lines, max(lag_days)::INT AS max_lag_days
FROM lagged GROUP BY ALL"""

# The merged reviews without and with the feed, counted by month in the four measures.
REFRESH_SERVING_TABLES_SQL = f"""WITH before AS (
  WITH review_feed AS (SELECT * FROM review_feed LIMIT 0)
  SELECT * FROM ({UPSERT_REVIEW_FEED_SQL})
), after AS (
  SELECT * FROM ({UPSERT_REVIEW_FEED_SQL})
), reviews AS (
  SELECT *, 1 AS was, 0 AS now FROM before UNION ALL SELECT *, 0, 1 FROM after
), counted AS (
  SELECT 'products' AS measure, product_id AS id, * FROM reviews
  UNION ALL SELECT 'customers', customer_id, * FROM reviews
  UNION ALL SELECT 'haters', customer_id, * FROM reviews WHERE star_rating <= 2
  UNION ALL SELECT 'backers', customer_id, * FROM reviews WHERE star_rating >= 4
)
SELECT measure, strftime(review_date, '%Y-%m') AS period, id,
       sum(was)::BIGINT AS old_count, sum(now)::BIGINT AS new_count
FROM counted WHERE id IS NOT NULL
GROUP BY ALL HAVING sum(was) <> sum(now)"""

# Here the view review_records also holds the records of the CSV exports.
LOAD_ALL_SOURCES_SQL = f"""WITH reviews AS (
  SELECT *, strftime(review_date, '%Y-%m') AS period FROM ({UPSERT_REVIEW_FEED_SQL})
), held AS (
  SELECT 'reviews_by_product' AS table_name, period, review_id AS id FROM reviews WHERE star_rating IS NOT NULL
  UNION ALL SELECT 'reviews_by_customer', period, review_id FROM reviews WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'product_stats_by_period', period, product_id FROM reviews
  UNION ALL SELECT 'customer_stats_by_period', period, customer_id FROM reviews WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'customer_verified_stats_by_period', period, customer_id FROM reviews
    WHERE customer_id IS NOT NULL AND verified_purchase = 'Y'
  UNION ALL SELECT 'hater_stats_by_period', period, customer_id FROM reviews
    WHERE customer_id IS NOT NULL AND star_rating <= 2
  UNION ALL SELECT 'backer_stats_by_period', period, customer_id FROM reviews
    WHERE customer_id IS NOT NULL AND star_rating >= 4
)
SELECT table_name, period, count(DISTINCT id) AS row_count, count(*) AS reviews
FROM held GROUP BY ALL"""
