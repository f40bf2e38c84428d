"""Reference SQL (DuckDB dialect) for the rating-ingest and business-feed jobs."""

_STARS = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$'"


def _clean(table: str) -> str:
    return f"""
SELECT DISTINCT review_id, user_id, business_id,
       CAST(regexp_extract(stars, {_STARS}, 1) AS DOUBLE) AS stars, posted_at, ingested_at
FROM {table}
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND regexp_matches(stars, {_STARS})
"""


def _current(clean_sql: str) -> str:
    return f"""
SELECT user_id, business_id, stars, posted_at, n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY posted_at DESC NULLS LAST, stars DESC) AS rk,
            count(*) OVER (PARTITION BY user_id, business_id) AS n_lines
  FROM ({clean_sql})
) WHERE rk = 1
"""


def _quarantine(table: str, source: str) -> str:
    return rf"""
SELECT DISTINCT '{source}' AS source, review_id, user_id, business_id, stars, reason FROM (
  SELECT *, CASE
    WHEN user_id = 'user_id' AND stars = 'stars' THEN 'header'
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN business_id IS NULL THEN 'missing_business'
    WHEN stars IS NULL OR regexp_matches(stars, '^\s*$') THEN 'missing_stars'
    WHEN NOT regexp_matches(stars, {_STARS}) THEN 'bad_stars' END AS reason
  FROM {table}
) WHERE reason IS NOT NULL
"""


CLEAN_TRAIN_SQL = _clean("train_ratings")
CLEAN_TEST_SQL = _clean("test_ratings")
CURRENT_TRAIN_SQL = _current(CLEAN_TRAIN_SQL)

TRAIN_RATINGS_CLEAN_SQL = CLEAN_TRAIN_SQL
TEST_RATINGS_CLEAN_SQL = CLEAN_TEST_SQL
RATINGS_LATEST_PER_PAIR_SQL = CURRENT_TRAIN_SQL
RATINGS_QUARANTINE_SQL = (
    _quarantine("train_ratings", "train") + " UNION ALL " + _quarantine("test_ratings", "test")
)

RATINGS_ORPHAN_REPORT_SQL = f"""
SELECT review_id, user_id, business_id, missing_user, missing_business FROM (
  SELECT c.review_id, c.user_id, c.business_id,
         NOT EXISTS (SELECT 1 FROM reviewers r WHERE r.user_id = c.user_id) AS missing_user,
         NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = c.business_id)
           AS missing_business
  FROM ({CLEAN_TRAIN_SQL}) c
) WHERE missing_user OR missing_business
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_items, avg(stars) AS mean_stars
FROM ({CURRENT_TRAIN_SQL}) GROUP BY user_id
"""

BUSINESS_RATING_STATS_SQL = f"""
SELECT business_id, CAST(count(*) AS BIGINT) AS n_users, avg(stars) AS mean_stars
FROM ({CURRENT_TRAIN_SQL}) GROUP BY business_id
"""

RATINGS_INCREMENTAL_MERGE_SQL = f"""
SELECT user_id, business_id, stars, posted_at, review_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
            ORDER BY posted_at DESC NULLS LAST, stars DESC, review_id ASC) AS rk
  FROM ({CLEAN_TRAIN_SQL}) WHERE ingested_at IS NOT NULL
) WHERE rk = 1
"""

BUSINESS_CURRENT_SNAPSHOT_SQL = """
SELECT business_id, name, city, state, categories, is_open, updated_at, n_snapshots FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rk,
         CAST(count(DISTINCT updated_at) OVER (PARTITION BY business_id) AS BIGINT)
           AS n_snapshots
  FROM businesses
) WHERE rk = 1
"""

BUSINESS_SNAPSHOT_HISTORY_SQL = """
WITH snaps AS (
  SELECT DISTINCT ON (business_id, updated_at) * FROM businesses
)
SELECT business_id, updated_at,
       lead(updated_at) OVER (PARTITION BY business_id ORDER BY updated_at) AS valid_to,
       name, city, state, categories, is_open,
       lead(updated_at) OVER (PARTITION BY business_id ORDER BY updated_at) IS NULL AS is_current
FROM snaps
"""

BULK_RATING_ACCOUNTS_SQL = f"""
WITH r AS (SELECT user_id, posted_at FROM ({CLEAN_TRAIN_SQL}) WHERE posted_at IS NOT NULL),
spans AS (
  SELECT user_id, posted_at, count(*) OVER (
    PARTITION BY user_id ORDER BY posted_at
    RANGE BETWEEN CURRENT ROW AND INTERVAL '86399.999999 seconds' FOLLOWING) AS n
  FROM r
)
SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings, CAST(max(n) AS BIGINT) AS peak_ratings,
       arg_min(posted_at, (-n, posted_at)) AS peak_start
FROM spans GROUP BY user_id
"""

RATINGS_BUSINESS_STATE_SQL = f"""
WITH s AS (SELECT DISTINCT business_id, updated_at, city, categories, is_open FROM businesses)
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.posted_at,
       s.updated_at AS snapshot_at, s.city, s.categories, s.is_open
FROM ({CLEAN_TRAIN_SQL}) r ASOF LEFT JOIN s ON r.business_id = s.business_id AND r.posted_at >= s.updated_at
"""
