"""Reference SQL (DuckDB dialect) for the suggestion jobs."""

from sparkmine.plans.ratings_sql import CLEAN_TRAIN_SQL, CURRENT_TRAIN_SQL

SIMILAR_BUSINESSES_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, business_id FROM ({CLEAN_TRAIN_SQL})),
n AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id),
shared AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS s
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY 1, 2 HAVING count(*) >= 2
),
ranked AS (
  SELECT s.business_id, similar_id, s, s / (x.n + y.n - s) AS similarity,
         row_number() OVER (PARTITION BY s.business_id
                            ORDER BY s / (x.n + y.n - s) DESC, s DESC, similar_id) AS rank
  FROM shared s JOIN n x ON x.business_id = s.business_id JOIN n y ON y.business_id = similar_id
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, similar_id, CAST(s AS BIGINT) AS shared_raters, similarity
FROM ranked WHERE rank <= 10
"""

CITY_TOP_BUSINESSES_SQL = f"""
WITH r AS ({CURRENT_TRAIN_SQL}),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rk FROM businesses)
  WHERE rk = 1 AND is_open AND city IS NOT NULL
),
scored AS (
  SELECT cur.city, business_id, any_value(cur.name) AS name, count(*) AS n_raters,
         (sum(stars) + 10 * (SELECT avg(stars) FROM r)) / (count(*) + 10) AS score
  FROM r JOIN cur USING (business_id) GROUP BY cur.city, business_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(score, 9) DESC, n_raters DESC, business_id) AS rank FROM scored
)
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, name, CAST(n_raters AS BIGINT) AS n_raters, score
FROM ranked WHERE rank <= 10
"""
