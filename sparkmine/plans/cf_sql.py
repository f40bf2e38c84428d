"""Reference SQL (DuckDB dialect) for the user-based collaborative-filtering jobs."""

from sparkmine.plans.ratings_sql import CLEAN_TEST_SQL, CLEAN_TRAIN_SQL, CURRENT_TRAIN_SQL

# Per distinct held-out request: user mean, neighbourhood sizes, weights and prediction.
_SCORED = f"""
WITH r AS (SELECT user_id, business_id, stars FROM ({CURRENT_TRAIN_SQL})),
t AS (SELECT review_id, user_id, business_id, stars FROM ({CLEAN_TEST_SQL})),
req AS (SELECT DISTINCT user_id, business_id FROM t),
means AS (SELECT user_id, avg(stars) AS m FROM r GROUP BY user_id),
kreq AS (SELECT * FROM req WHERE user_id IN (SELECT user_id FROM means)),
needed AS (
  SELECT DISTINCT k.user_id, r.user_id AS neighbor_id
  FROM kreq k JOIN r ON r.business_id = k.business_id
),
sums AS (
  SELECT p.user_id, p.neighbor_id, CAST(count(*) AS DOUBLE) AS n,
         sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * b.stars) AS sxy,
         sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
  FROM needed p
  JOIN r a ON a.user_id = p.user_id
  JOIN r b ON b.user_id = p.neighbor_id AND b.business_id = a.business_id
  GROUP BY p.user_id, p.neighbor_id
),
w AS (
  SELECT user_id, neighbor_id, CAST(n AS BIGINT) AS overlap, sy / n AS neighbor_mean,
    CASE WHEN n * sxx - sx * sx <= 1e-12 * n * sxx OR n * syy - sy * sy <= 1e-12 * n * syy
           THEN 0.0
         WHEN abs(n * sxy - sx * sy) <= 1e-12 * (sqrt(n * sxx) * sqrt(n * syy)) THEN 0.0
         ELSE least(greatest((n * sxy - sx * sy)
                / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)), -1.0), 1.0)
    END AS weight
  FROM sums
),
hood AS (
  SELECT k.user_id, k.business_id, count(*) AS n_raters,
         count(*) FILTER (WHERE coalesce(w.weight, 0) <> 0) AS n_weighted,
         sum(CASE WHEN coalesce(w.weight, 0) <> 0
                  THEN w.weight * (r.stars - w.neighbor_mean) END) AS num,
         sum(abs(coalesce(w.weight, 0))) AS sum_abs_weight
  FROM kreq k
  JOIN r ON r.business_id = k.business_id
  LEFT JOIN w ON w.user_id = k.user_id AND w.neighbor_id = r.user_id
  GROUP BY k.user_id, k.business_id
),
scored AS (
  SELECT q.user_id, q.business_id, means.m AS user_mean,
         CASE WHEN means.m IS NULL THEN 'unknown_user'
              WHEN coalesce(hood.sum_abs_weight, 0) = 0 THEN 'user_mean'
              ELSE 'weighted' END AS basis,
         coalesce(hood.n_raters, 0) AS n_raters, coalesce(hood.n_weighted, 0) AS n_weighted,
         coalesce(hood.sum_abs_weight, 0.0) AS sum_abs_weight,
         means.m + hood.num / hood.sum_abs_weight AS raw
  FROM req q LEFT JOIN means USING (user_id)
  LEFT JOIN hood ON hood.user_id = q.user_id AND hood.business_id = q.business_id
),
pred AS (
  SELECT *, CASE basis WHEN 'unknown_user' THEN 3.0 WHEN 'user_mean' THEN user_mean
            ELSE CASE WHEN raw < 0 THEN 0.0 WHEN raw > 5 THEN 5.0 ELSE raw END END AS prediction
  FROM scored
),
errors AS (
  SELECT t.review_id, t.user_id, t.business_id, t.stars, pred.prediction,
         round(abs(pred.prediction - t.stars), 9) AS abs_error
  FROM t JOIN pred USING (user_id, business_id)
)
"""

USER_CF_PREDICTIONS_SQL = _SCORED + "SELECT user_id, business_id, prediction FROM pred"

USER_CF_PREDICTIONS_FILE_SQL = (
    _SCORED + 'SELECT user_id AS "UserID", business_id AS "MovieId", prediction AS "Pred_rating" '
    "FROM pred"
)

CF_NEIGHBOR_WEIGHTS_SQL = (
    _SCORED + "SELECT user_id, neighbor_id, overlap, weight, neighbor_mean FROM w"
)

CF_NEIGHBOR_WEIGHTS_BOT_EXCLUDED_SQL = _SCORED + f""",
bulk AS (SELECT user_id FROM ({CLEAN_TRAIN_SQL}) GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
marked AS (SELECT *, user_id IN (FROM bulk) OR neighbor_id IN (FROM bulk) AS is_bulk FROM w)
SELECT k.is_bulk, count(m.weight) AS n_pairs, count(*) FILTER (WHERE m.weight <> 0) AS n_weighted,
       CAST(coalesce(sum(m.overlap), 0) AS BIGINT) AS shared_ratings, coalesce(sum(abs(m.weight)), 0) AS sum_abs_weight
FROM (VALUES (TRUE), (FALSE)) k(is_bulk) LEFT JOIN marked m ON m.is_bulk = k.is_bulk GROUP BY k.is_bulk
"""

CF_PREDICTION_ERRORS_SQL = _SCORED + "SELECT * FROM errors"

CF_ERROR_HISTOGRAM_SQL = _SCORED + """,
labels(bucket, label) AS (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'),
                                 (3, '>=3 and <4'), (4, '>=4')),
counts AS (
  SELECT CASE WHEN abs_error >= 4 THEN 4 ELSE CAST(floor(abs_error) AS INTEGER) END AS bucket,
         count(*) AS n
  FROM errors GROUP BY 1
)
SELECT CAST(labels.bucket AS INTEGER) AS bucket, labels.label,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM labels LEFT JOIN counts USING (bucket)
"""

CF_RMSE_SQL = _SCORED + """
SELECT CAST(count(*) AS BIGINT) AS n, avg(power(prediction - stars, 2)) AS mse,
       sqrt(avg(power(prediction - stars, 2))) AS rmse
FROM errors
"""

CF_PREDICTION_SOURCES_SQL = _SCORED + """,
bases(basis) AS (VALUES ('unknown_user'), ('user_mean'), ('weighted')),
counts AS (
  SELECT basis, count(*) AS n, count(*) FILTER (WHERE raw < 0 OR raw > 5) AS clamped
  FROM pred GROUP BY basis
)
SELECT bases.basis, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CAST(coalesce(clamped, 0) AS BIGINT) AS clamped
FROM bases LEFT JOIN counts USING (basis)
"""

CF_REQUEST_NEIGHBORHOODS_SQL = _SCORED + """
SELECT user_id, business_id, CAST(n_raters AS BIGINT) AS n_raters,
       CAST(n_weighted AS BIGINT) AS n_weighted, sum_abs_weight
FROM pred WHERE basis <> 'unknown_user'
"""

CF_ERROR_BY_CATEGORY_SQL = _SCORED + """,
cur AS (
  SELECT business_id, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rk
    FROM businesses) WHERE rk = 1
),
cats AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, unnest(categories) AS category FROM cur) WHERE category IS NOT NULL
)
SELECT cats.category, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg(power(prediction - stars, 2))) AS rmse
FROM errors LEFT JOIN cats USING (business_id)
GROUP BY cats.category
"""
