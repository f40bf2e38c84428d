"""Reference SQL (DuckDB dialect) for the deterministic ALS jobs."""

from sparkmine.plans.ratings_sql import CLEAN_TEST_SQL, CLEAN_TRAIN_SQL, CURRENT_TRAIN_SQL

_BASE = f"""
WITH tr AS ({CLEAN_TRAIN_SQL}),
t AS ({CLEAN_TEST_SQL}),
pairs AS (SELECT user_id, business_id, count(*) AS rows FROM t GROUP BY user_id, business_id),
st AS (
  SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM tr) THEN 'unknown_user'
                 WHEN business_id NOT IN (SELECT business_id FROM tr) THEN 'unknown_business'
                 ELSE 'scored' END AS status
  FROM pairs
)
"""

ALS_SCORED_PAIRS_SQL = _BASE + "SELECT user_id, business_id FROM st WHERE status = 'scored'"

ALS_COVERAGE_REPORT_SQL = _BASE + """,
labels(status) AS (VALUES ('scored'), ('unknown_user'), ('unknown_business'))
SELECT labels.status, CAST(count(st.status) AS BIGINT) AS n,
       CAST(coalesce(sum(st.rows), 0) AS BIGINT) AS truth_rows
FROM labels LEFT JOIN st USING (status)
GROUP BY labels.status
"""

# Codes are each id's rank in binary order within its kind, from 0.
ALS_ID_DICTIONARY_SQL = f"""
WITH tr AS ({CLEAN_TRAIN_SQL}),
ids AS (SELECT DISTINCT 'user' AS kind, user_id AS id FROM tr
        UNION SELECT DISTINCT 'business' AS kind, business_id AS id FROM tr)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS code
FROM ids
"""

# Hits of the most popular businesses, from every judged account's whole list.
POPULAR_HIT_RATE_SQL = f"""
WITH tr AS ({CURRENT_TRAIN_SQL}),
liked AS (
  SELECT DISTINCT user_id, business_id FROM ({CLEAN_TEST_SQL})
  WHERE stars >= 4 AND user_id IN (SELECT user_id FROM tr) AND business_id IN (SELECT business_id FROM tr)
    AND (user_id, business_id) NOT IN (SELECT (user_id, business_id) FROM tr)
),
raters AS (SELECT business_id, count(*) AS n FROM tr GROUP BY business_id),
lists AS (
  SELECT user_id, business_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS rank
  FROM (SELECT DISTINCT user_id FROM liked) CROSS JOIN raters ANTI JOIN tr USING (user_id, business_id)
),
found AS (SELECT liked.*, rank <= 10 AS hit FROM liked JOIN lists USING (user_id, business_id))
SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_relevant, count_if(hit) AS n_hits,
       count(DISTINCT user_id) FILTER (hit) AS n_users_hit FROM found
"""
