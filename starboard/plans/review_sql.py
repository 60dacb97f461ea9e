"""Reference SQL for the review jobs, in DuckDB's dialect.

Each constant states in plain SQL what the job of the same name returns,
over the staged tables registered as views under their names.  The test
suite runs these in DuckDB and compares with the Spark jobs.  They share
one definition of a clean review, written out once below.
"""

# DuckDB expression for a review date under the review-date rule; ``_t`` is the trimmed text.
_PARSED_DATE = r"""CASE WHEN regexp_matches(_t, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$', 's')
  THEN try_cast(concat(substr(_t, 1, 4), '-',
        coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), '-',
        coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1')) AS DATE)
  END"""

_TRIMMED = r"regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS _t"

# Clean reviews: valid date (as DATE) and non-null product id, columns in staged order.
CLEAN_REVIEWS_CTE = f"""clean AS (
  SELECT * EXCLUDE (_t) REPLACE ({_PARSED_DATE} AS review_date)
  FROM (SELECT *, {_TRIMMED} FROM review_records)
  WHERE ({_PARSED_DATE}) IS NOT NULL AND product_id IS NOT NULL
)"""

# Keyed detail tables: one row per key, the greatest by the tie-break columns, nulls lowest.
BY_PRODUCT_CTE = """rbp AS (
  SELECT product_id, star_rating, review_id, customer_id, review_body, review_date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, star_rating, review_id
      ORDER BY review_body DESC NULLS LAST, customer_id DESC NULLS LAST,
               review_date DESC NULLS LAST) AS _k
    FROM clean WHERE review_id IS NOT NULL AND star_rating IS NOT NULL)
  WHERE _k = 1
)"""

BY_CUSTOMER_CTE = """rbc AS (
  SELECT customer_id, review_date, review_id, product_id, star_rating, verified_purchase FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, review_date, review_id
      ORDER BY star_rating DESC NULLS LAST, verified_purchase DESC NULLS LAST,
               product_id DESC NULLS LAST) AS _k
    FROM clean WHERE customer_id IS NOT NULL AND review_id IS NOT NULL)
  WHERE _k = 1
)"""

CLEAN_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM clean"

DEDUPLICATE_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT DISTINCT * FROM clean"

LABEL_REVIEW_PRIORITY_SQL = """
SELECT review_id, product_id, star_rating,
       CASE WHEN star_rating >= 4 THEN 'High' WHEN star_rating < 4 THEN 'Low' END AS priority
FROM review_records WHERE review_id IS NOT NULL
"""

DATASET_METADATA_SQL = """
SELECT count(*)::BIGINT AS row_count, 15 AS column_count,
       ['marketplace', 'customer_id', 'review_id', 'product_id', 'product_parent',
        'product_title', 'product_category', 'star_rating', 'helpful_votes', 'total_votes',
        'vine', 'verified_purchase', 'review_headline', 'review_body', 'review_date'] AS column_names,
       'Dataset: 15 cols, ' || count(*) || ' rows' AS summary
FROM review_records
"""


def _monthly(id_column: str, count_column: str, where: str = "TRUE") -> str:
    return f"""WITH {CLEAN_REVIEWS_CTE}
SELECT strftime(review_date, '%Y-%m') AS period, {id_column}, count(*)::INT AS {count_column}
FROM clean WHERE {where} GROUP BY ALL"""


PRODUCT_STATS_SQL = _monthly("product_id", "review_count")
CUSTOMER_STATS_SQL = _monthly("customer_id", "review_count", "customer_id IS NOT NULL")
VERIFIED_CUSTOMER_STATS_SQL = _monthly(
    "customer_id", "review_count", "customer_id IS NOT NULL AND verified_purchase = 'Y'"
)
HATER_STATS_SQL = _monthly(
    "customer_id", "bad_reviews_count", "customer_id IS NOT NULL AND star_rating <= 2"
)
BACKER_STATS_SQL = _monthly(
    "customer_id", "good_reviews_count", "customer_id IS NOT NULL AND star_rating >= 4"
)

CUSTOMER_PERIOD_STATS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT strftime(review_date, '%Y-%m') AS period, customer_id,
       count(*)::INT AS review_count,
       count(*) FILTER (WHERE verified_purchase = 'Y')::INT AS verified_count,
       count(*) FILTER (WHERE star_rating <= 2)::INT AS bad_reviews_count,
       count(*) FILTER (WHERE star_rating >= 4)::INT AS good_reviews_count
FROM clean WHERE customer_id IS NOT NULL GROUP BY ALL"""


def _top_month(id_column: str, count_column: str, where: str, n: int = 10, period: str = "2005-09"):
    return f"""WITH {CLEAN_REVIEWS_CTE}, counts AS (
  SELECT {id_column}, count(*)::INT AS {count_column} FROM clean
  WHERE strftime(review_date, '%Y-%m') = '{period}' AND {where} GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY {count_column} DESC, {id_column})::INT AS rank,
       {id_column}, {count_column}
FROM counts ORDER BY rank LIMIT {n}"""


def _top_range(id_column: str, count_column: str, where: str, n: int = 10,
               start: str = "2010-01-01", end: str = "2010-03-31"):
    return f"""WITH {CLEAN_REVIEWS_CTE}, counts AS (
  SELECT {id_column}, count(*)::INT AS {count_column} FROM clean
  WHERE review_date BETWEEN DATE '{start}' AND DATE '{end}' AND {where} GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY {count_column} DESC, {id_column})::INT AS rank,
       {id_column}, {count_column}
FROM counts ORDER BY rank LIMIT {n}"""


_CUSTOMER = "customer_id IS NOT NULL"
TOP_PRODUCTS_SQL = _top_month("product_id", "review_count", "TRUE")
TOP_CUSTOMERS_SQL = _top_month("customer_id", "review_count", _CUSTOMER)
TOP_VERIFIED_CUSTOMERS_SQL = _top_month(
    "customer_id", "review_count", _CUSTOMER + " AND verified_purchase = 'Y'"
)
TOP_HATERS_SQL = _top_month("customer_id", "bad_reviews_count", _CUSTOMER + " AND star_rating <= 2")
TOP_BACKERS_SQL = _top_month("customer_id", "good_reviews_count", _CUSTOMER + " AND star_rating >= 4")
TOP_PRODUCTS_IN_RANGE_SQL = _top_range("product_id", "review_count", "TRUE")
TOP_CUSTOMERS_IN_RANGE_SQL = _top_range("customer_id", "review_count", _CUSTOMER)
TOP_HATERS_IN_RANGE_SQL = _top_range(
    "customer_id", "bad_reviews_count", _CUSTOMER + " AND star_rating <= 2"
)
TOP_BACKERS_IN_RANGE_SQL = _top_range(
    "customer_id", "good_reviews_count", _CUSTOMER + " AND star_rating >= 4"
)

_ALL_MONTHLY = f"""{CLEAN_REVIEWS_CTE}, monthly AS (
  SELECT 'products' AS measure, strftime(review_date, '%Y-%m') AS period, product_id AS id,
         count(*)::INT AS count FROM clean GROUP BY ALL
  UNION ALL
  SELECT 'customers', strftime(review_date, '%Y-%m'), customer_id, count(*)::INT
  FROM clean WHERE customer_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'haters', strftime(review_date, '%Y-%m'), customer_id, count(*)::INT
  FROM clean WHERE customer_id IS NOT NULL AND star_rating <= 2 GROUP BY ALL
  UNION ALL
  SELECT 'backers', strftime(review_date, '%Y-%m'), customer_id, count(*)::INT
  FROM clean WHERE customer_id IS NOT NULL AND star_rating >= 4 GROUP BY ALL
), ranked AS (
  SELECT measure, period,
         row_number() OVER (PARTITION BY measure, period ORDER BY count DESC, id)::INT AS rank,
         id, count
  FROM monthly
)"""

TOP_PER_PERIOD_SQL = f"WITH {_ALL_MONTHLY} SELECT * FROM ranked WHERE rank <= 10"

LEADERBOARD_RANK_CHANGES_SQL = f"""WITH {_ALL_MONTHLY}, top AS (
  SELECT period, id AS product_id, rank, count AS review_count FROM ranked
  WHERE measure = 'products' AND rank <= 10
)
SELECT cur.period, cur.product_id, cur.rank, cur.review_count,
       prev.rank AS previous_rank, (prev.rank - cur.rank)::INT AS change
FROM top cur LEFT JOIN top prev
  ON prev.product_id = cur.product_id
 AND prev.period = strftime(CAST(cur.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, counts AS (
  SELECT product_category, product_id, count(*)::BIGINT AS review_count FROM clean GROUP BY ALL
), ranked AS (
  SELECT product_category,
         row_number() OVER (PARTITION BY product_category ORDER BY review_count DESC, product_id)::INT AS rank,
         product_id, review_count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5"""

REVIEWS_BY_PRODUCT_SQL = f"WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE} SELECT * FROM rbp"
REVIEWS_BY_CUSTOMER_SQL = f"WITH {CLEAN_REVIEWS_CTE}, {BY_CUSTOMER_CTE} SELECT * FROM rbc"

REVIEWS_BY_MONTH_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT year_month, review_date, review_id, customer_id, product_id, star_rating, verified_purchase
FROM (
  SELECT *, strftime(review_date, '%Y-%m') AS year_month, row_number() OVER (
    PARTITION BY strftime(review_date, '%Y-%m'), review_date, review_id
    ORDER BY star_rating DESC NULLS LAST, verified_purchase DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS _k
  FROM clean WHERE review_id IS NOT NULL)
WHERE _k = 1"""

PRODUCT_REVIEW_COUNTS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}
SELECT product_id, star_rating, count(*)::BIGINT AS review_count FROM rbp GROUP BY ALL
UNION ALL
SELECT product_id, NULL, count(*)::BIGINT FROM rbp GROUP BY product_id"""

CUSTOMER_REVIEW_COUNTS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_CUSTOMER_CTE}
SELECT customer_id, count(*)::BIGINT AS review_count FROM rbc GROUP BY ALL"""

# Lookups default to the key with the most stored rows (ties to the smaller id).
PRODUCT_REVIEWS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}, pick AS (
  SELECT product_id FROM rbp GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY star_rating DESC, review_id)::INT AS position,
       review_id, star_rating, customer_id, review_body, review_date
FROM rbp WHERE product_id = (SELECT product_id FROM pick)"""

PRODUCT_REVIEWS_BY_RATING_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}, pick AS (
  SELECT product_id FROM rbp GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY review_id)::INT AS position,
       review_id, star_rating, customer_id, review_body, review_date
FROM rbp WHERE product_id = (SELECT product_id FROM pick) AND star_rating = 5"""

CUSTOMER_REVIEWS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_CUSTOMER_CTE}, pick AS (
  SELECT customer_id FROM rbc GROUP BY ALL ORDER BY count(*) DESC, customer_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY review_date DESC, review_id)::INT AS position,
       review_id, review_date, product_id, star_rating, verified_purchase
FROM rbc WHERE customer_id = (SELECT customer_id FROM pick)"""

SAMPLE_PRODUCT_REVIEWS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}
SELECT row_number() OVER (ORDER BY star_rating DESC, review_id)::INT AS position,
       product_id, star_rating, review_date, review_id
FROM rbp WHERE product_id = (SELECT min(product_id) FROM rbp)"""

TABLE_PREVIEW_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, stats AS (
  SELECT strftime(review_date, '%Y-%m') AS period, product_id, count(*)::INT AS review_count
  FROM clean GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY period, product_id)::INT AS position, period, product_id,
       review_count
FROM stats ORDER BY position LIMIT 5"""

QUARANTINE_INVALID_REVIEWS_SQL = f"""WITH tagged AS (
  SELECT review_id, customer_id, product_id, star_rating, review_date,
         list_filter([
           CASE WHEN ({_PARSED_DATE}) IS NULL THEN 'invalid_date' END,
           CASE WHEN product_id IS NULL THEN 'null_product_id' END,
           CASE WHEN review_id IS NULL THEN 'null_review_id' END,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN star_rating IS NULL THEN 'null_star_rating' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, {_TRIMMED} FROM review_records)
)
SELECT * FROM tagged WHERE len(reasons) > 0"""

MONTHLY_REVIEW_SUMMARY_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT strftime(review_date, '%Y-%m') AS period, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE verified_purchase = 'Y')::BIGINT AS verified,
       count(*) FILTER (WHERE star_rating <= 2)::BIGINT AS low,
       count(*) FILTER (WHERE star_rating >= 4)::BIGINT AS high,
       count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT customer_id)::BIGINT AS customers,
       avg(star_rating)::DOUBLE AS avg_rating
FROM clean GROUP BY ALL"""

PRODUCT_RATING_SUMMARY_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}
SELECT product_id, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE star_rating = 1)::BIGINT AS stars_1,
       count(*) FILTER (WHERE star_rating = 2)::BIGINT AS stars_2,
       count(*) FILTER (WHERE star_rating = 3)::BIGINT AS stars_3,
       count(*) FILTER (WHERE star_rating = 4)::BIGINT AS stars_4,
       count(*) FILTER (WHERE star_rating = 5)::BIGINT AS stars_5,
       avg(star_rating)::DOUBLE AS avg_rating, min(review_date) AS first_date,
       max(review_date) AS last_date
FROM rbp GROUP BY ALL"""

CATEGORY_MONTHLY_STATS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT product_category, strftime(review_date, '%Y-%m') AS period, count(*)::BIGINT AS reviews,
       avg(star_rating)::DOUBLE AS avg_rating,
       (count(*) FILTER (WHERE star_rating <= 2))::DOUBLE / nullif(count(star_rating), 0) AS low_share
FROM clean GROUP BY ALL"""

CUSTOMER_PROFILES_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, d AS (
  SELECT DISTINCT * FROM clean WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*)::BIGINT AS reviews, count(DISTINCT product_id)::BIGINT AS products,
       min(review_date) AS first_date, max(review_date) AS last_date,
       avg(star_rating)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE star_rating <= 2)::BIGINT AS low,
       count(*) FILTER (WHERE star_rating >= 4)::BIGINT AS high,
       (count(*) FILTER (WHERE verified_purchase = 'Y'))::DOUBLE / count(*) AS verified_share
FROM d GROUP BY ALL"""

PRODUCT_FAMILY_STATS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT product_parent, count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS reviews,
       avg(star_rating)::DOUBLE AS avg_rating, max(review_date) AS last_date
FROM clean GROUP BY ALL"""

MARKETPLACE_MONTHLY_STATS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT marketplace, strftime(review_date, '%Y-%m') AS period, count(*)::BIGINT AS reviews,
       avg(star_rating)::DOUBLE AS avg_rating,
       (count(*) FILTER (WHERE verified_purchase = 'Y'))::DOUBLE / count(*) AS verified_share
FROM clean GROUP BY ALL"""

VINE_RATING_COMPARISON_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, d AS (SELECT DISTINCT * FROM clean)
SELECT vine, coalesce(verified_purchase = 'Y', FALSE) AS verified, count(*)::BIGINT AS reviews,
       avg(star_rating)::DOUBLE AS avg_rating,
       (count(*) FILTER (WHERE star_rating >= 4))::DOUBLE / nullif(count(star_rating), 0) AS high_share
FROM d GROUP BY ALL"""

_WORDS = "len(list_filter(regexp_split_to_array(review_body, '[ \t\n\r]+'), lambda w: w <> ''))"

REVIEW_LENGTH_BY_RATING_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, d AS (SELECT DISTINCT * FROM clean)
SELECT star_rating, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE review_body IS NULL)::BIGINT AS null_bodies,
       avg({_WORDS})::DOUBLE AS avg_words, max({_WORDS})::INT AS max_words
FROM d WHERE star_rating IS NOT NULL GROUP BY ALL"""

HELPFULNESS_BY_PRODUCT_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, d AS (SELECT DISTINCT * FROM clean)
SELECT product_id, count(*)::BIGINT AS reviews, sum(helpful_votes)::BIGINT AS helpful_votes,
       sum(total_votes)::BIGINT AS total_votes,
       sum(helpful_votes)::DOUBLE / nullif(sum(total_votes), 0) AS helpful_ratio
FROM d GROUP BY ALL"""

REVIEWER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', review_date) AS month
    FROM ({CLEAN_REVIEWS_SQL}) WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS first FROM active GROUP BY 1),
sizes AS (SELECT first, count(*) AS customers FROM cohorts GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month)::INT AS months_since,
       customers, count(*) AS active, count(*) / customers AS share
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (first)
GROUP BY first, month, customers
"""

PRODUCT_RATING_SHIFTS_SQL = f"""
WITH reviews AS (SELECT product_id, review_date, star_rating FROM ({REVIEWS_BY_PRODUCT_SQL})),
days AS (SELECT DISTINCT product_id, review_date AS day FROM reviews),
splits AS (
    SELECT product_id, day, count(*) FILTER (review_date < day) AS a, count(*) FILTER (review_date >= day) AS b,
           avg(star_rating) FILTER (review_date < day) AS before, avg(star_rating) FILTER (review_date >= day) AS after
    FROM days JOIN reviews USING (product_id) GROUP BY 1, 2),
weighed AS (SELECT *, a * b / (a + b) * (before - after) ** 2 AS weight FROM splits WHERE a > 0),
best AS (SELECT *, max(weight) OVER (PARTITION BY product_id) AS top FROM weighed)
SELECT product_id, day AS shift_date, a AS reviews_before, b AS reviews_after, before AS avg_before,
       after AS avg_after, weight
FROM best WHERE top > 0 AND weight >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY day) = 1
"""

PRODUCT_COMPLAINT_WORDS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE}, totals AS (
  SELECT product_id, count(*) FILTER (star_rating <= 2) AS low_reviews,
         count(*) FILTER (star_rating > 2) AS other_reviews
  FROM rbp GROUP BY ALL
), words AS (
  SELECT product_id, star_rating,
         unnest(list_distinct(regexp_extract_all(lower(review_body), '[\\p{{L}}\\p{{N}}]+'))) AS word
  FROM rbp
), cells AS (
  SELECT *, low_with + other_with AS has, low_reviews + other_reviews AS total
  FROM (SELECT product_id, word, count(*) FILTER (star_rating <= 2) AS low_with,
               count(*) FILTER (star_rating > 2) AS other_with FROM words GROUP BY ALL)
  JOIN totals USING (product_id)
), observed AS (
  SELECT *, [[low_with, low_reviews * has], [low_reviews - low_with, low_reviews * (total - has)],
             [other_with, other_reviews * has],
             [other_reviews - other_with, other_reviews * (total - has)]] AS parts
  FROM cells
), scored AS (
  SELECT *, 2 * list_sum(list_transform(parts, lambda c:
    CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * total / c[2]) ELSE 0 END)) AS score
  FROM observed
)
SELECT product_id, word, low_with, low_reviews, other_with, other_reviews, score
FROM scored WHERE score >= 10.83 AND low_with * other_reviews > other_with * low_reviews"""
