"""Reference SQL (DuckDB dialect) for the survey jobs, over the raw tables as views.

Each constant states independently what the job of the same name returns and is
compared with the Spark result in the tests.
"""

# Annual salary of usable rows with a pay period: commas removed, strict decimal
# reading (optional sign, fraction, exponent), x 12 Monthly, x 52 Weekly, else x 1.
_ANNUAL = r"""
WITH parsed AS (
  SELECT respondent_id, country, salary_type, currency, years_coding,
         regexp_extract(replace(salary, ',', ''),
           '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS core
  FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0') AND salary_type IS NOT NULL
)
SELECT respondent_id, country, salary_type, currency, years_coding,
       CASE WHEN core <> '' THEN CAST(core AS DOUBLE) END AS amount,
       CASE WHEN core <> '' THEN CAST(core AS DOUBLE) END
         * CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END
         AS annual_salary
FROM parsed
"""

SURVEY_USABLE_ROWS_SQL = """
SELECT respondent_id, country, salary, salary_type
FROM survey_responses
WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
"""

SURVEY_ANNUAL_SALARY_SQL = f"SELECT * EXCLUDE (currency, years_coding) FROM ({_ANNUAL})"

SURVEY_COUNTRY_COUNTS_SQL = """
WITH usable AS (
  SELECT country FROM survey_responses WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
)
SELECT 'Total' AS country, TRUE AS is_total, CAST(count(*) AS BIGINT) AS n FROM usable
UNION ALL
SELECT country, FALSE AS is_total, CAST(count(*) AS BIGINT) AS n FROM usable GROUP BY country
"""

SURVEY_SALARY_STATS_SQL = f"""
WITH annual AS ({_ANNUAL}),
agg AS (
  SELECT country, count(annual_salary) AS n, min(annual_salary) AS lo,
         max(annual_salary) AS hi, avg(annual_salary) AS mean
  FROM annual GROUP BY country
)
SELECT country, CAST(n AS BIGINT) AS n,
  CASE WHEN lo IS NULL THEN NULL WHEN isnan(lo) THEN 0 WHEN lo >= 2147483647 THEN 2147483647
       WHEN lo <= -2147483648 THEN -2147483648 ELSE CAST(trunc(lo) AS INTEGER) END AS min_salary,
  CASE WHEN hi IS NULL THEN NULL WHEN isnan(hi) THEN 0 WHEN hi >= 2147483647 THEN 2147483647
       WHEN hi <= -2147483648 THEN -2147483648 ELSE CAST(trunc(hi) AS INTEGER) END AS max_salary,
  round(mean, 2) AS avg_salary
FROM agg
"""

SURVEY_REJECTED_ROWS_SQL = r"""
WITH reasons AS (
  SELECT respondent_id, country, salary, salary_type,
    CASE WHEN salary IS NULL THEN 'missing_salary'
         WHEN salary IN ('NA', '0') THEN 'sentinel_salary'
         WHEN salary_type IS NULL THEN 'missing_period'
         WHEN NOT regexp_matches(replace(salary, ',', ''),
           '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$')
           THEN 'unparsable_salary'
    END AS reason
  FROM survey_responses
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

# Quartiles by sorting all salaries of a currency.
SURVEY_CURRENCY_SUMMARY_SQL = f"""
WITH annual AS ({_ANNUAL}),
usable AS (
  SELECT currency, count(*) AS n_usable FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0') GROUP BY currency
),
sorted AS (SELECT currency, list(annual_salary ORDER BY annual_salary) AS s FROM annual
           WHERE annual_salary IS NOT NULL GROUP BY currency)
SELECT u.currency, CAST(n_usable AS BIGINT) AS n_usable, CAST(coalesce(len(s), 0) AS BIGINT) AS n_salaries,
       s[(len(s) + 3) // 4] AS p25, s[(len(s) + 1) // 2] AS p50, s[(3 * len(s) + 3) // 4] AS p75
FROM usable u LEFT JOIN sorted q ON u.currency IS NOT DISTINCT FROM q.currency
"""

SURVEY_SALARY_OUTLIERS_SQL = f"""
WITH paid AS (SELECT * FROM ({_ANNUAL}) WHERE annual_salary > 0),
sorted AS (SELECT currency, list(annual_salary ORDER BY annual_salary) AS s FROM paid GROUP BY currency),
quartiles AS (SELECT currency, s[(len(s) + 3) // 4] AS p25, s[(3 * len(s) + 3) // 4] AS p75 FROM sorted),
limits AS (SELECT currency, p25 / pow(p75 / p25, 1.5) AS low_limit, p75 * pow(p75 / p25, 1.5) AS high_limit FROM quartiles)
SELECT respondent_id, country, p.currency, annual_salary, low_limit, high_limit
FROM paid p JOIN limits l ON p.currency IS NOT DISTINCT FROM l.currency
WHERE annual_salary < low_limit OR annual_salary > high_limit
"""

SURVEY_EXPERIENCE_PAY_SQL = f"""
WITH paid AS (SELECT * FROM ({_ANNUAL}) WHERE annual_salary IS NOT NULL AND currency IS NOT NULL),
sorted AS (SELECT currency, list(annual_salary ORDER BY annual_salary) AS s FROM paid GROUP BY currency),
medians AS (SELECT currency, s[(len(s) + 1) // 2] AS median FROM sorted),
relative AS (
  SELECT years_coding, list(annual_salary / median ORDER BY annual_salary / median) AS s
  FROM paid JOIN medians USING (currency) WHERE median > 0 GROUP BY years_coding
)
SELECT years_coding, CAST(len(s) AS BIGINT) AS n,
       s[(len(s) + 3) // 4] AS p25, s[(len(s) + 1) // 2] AS p50, s[(3 * len(s) + 3) // 4] AS p75
FROM relative
"""

SURVEY_SQL_VIEW_SQL = """
SELECT respondent_id, country, replace(salary, ',', '') AS salary, salary_type
FROM survey_responses WHERE salary IS NOT NULL AND salary <> 'NA' AND salary <> '0'
"""
