"""Reference SQL (DuckDB dialect) for the frequent-itemset jobs.

Frequent itemsets grow by one item at a time, by a recursive query that ends with the first size that
has none; candidate supports are recounted by plain containment of each candidate in each basket.
"""

from sparkmine.plans.ratings_sql import CLEAN_TRAIN_SQL

WORD_PAIRS = "SELECT DISTINCT basket_id, item FROM basket_items WHERE item IS NOT NULL"
# Support: 5% of the baskets, rounded up, in integer arithmetic.
WORD_SUPPORT = "SELECT (count(DISTINCT basket_id) * 5 + 99) // 100 AS s FROM pairs"


def _levels(pairs_sql: str, support_sql: str) -> str:
    return f"""
WITH RECURSIVE pairs AS ({pairs_sql}),
params AS ({support_sql}),
l1 AS (SELECT [item] AS items, count(*) AS support FROM pairs GROUP BY item
       HAVING count(*) >= (SELECT s FROM params)),
fp AS (SELECT p.basket_id, p.item, l1.support FROM pairs p JOIN l1 ON l1.items = [p.item]),
held AS (
  SELECT basket_id, [item] AS items, item AS last, support FROM fp
  UNION ALL
  SELECT * FROM (
    SELECT h.basket_id, list_append(h.items, f.item) AS items, f.item AS last,
           count(*) OVER (PARTITION BY list_append(h.items, f.item)) AS support
    FROM held h JOIN fp f ON f.basket_id = h.basket_id AND f.item > h.last)
  WHERE support >= (SELECT s FROM params)
),
freq AS (SELECT items, len(items) AS size, any_value(support) AS support FROM held GROUP BY items)
"""


def _select_freq(prefix: str) -> str:
    return prefix + (
        "SELECT items, CAST(size AS INTEGER) AS size, CAST(support AS BIGINT) AS support FROM freq")


_WORD_LEVELS = _levels(WORD_PAIRS, WORD_SUPPORT)

BASKET_SETS_SQL = """
SELECT basket_id, list_sort(list(DISTINCT item)) AS items,
       CAST(count(DISTINCT item) AS INTEGER) AS size
FROM basket_items WHERE item IS NOT NULL GROUP BY basket_id
"""

FREQUENT_SINGLE_ITEMS_SQL = _WORD_LEVELS + (
    "SELECT items[1] AS item, CAST(support AS BIGINT) AS support FROM l1")

FREQUENT_PAIR_CANDIDATES_SQL = _WORD_LEVELS + """
SELECT a.items[1] AS item_a, b.items[1] AS item_b FROM l1 a JOIN l1 b ON a.items[1] < b.items[1]
"""

APRIORI_LEVEL_CANDIDATES_SQL = _WORD_LEVELS + """
SELECT [a.items[1], a.items[2], b.items[2]] AS items, 3 AS size
FROM freq a JOIN freq b ON a.items[1] = b.items[1] AND a.items[2] < b.items[2]
WHERE a.size = 2 AND b.size = 2
"""

SON_FREQUENT_ITEMSETS_SQL = _select_freq(_WORD_LEVELS)

ITEMSET_SIZE_SUMMARY_SQL = _WORD_LEVELS + """
SELECT CAST(size AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS n_itemsets,
       CAST(max(support) AS BIGINT) AS max_support
FROM freq GROUP BY size
"""

ITEMSET_ASSOCIATION_RULES_SQL = _WORD_LEVELS + """,
rules AS (SELECT items, support, unnest(items) AS consequent FROM freq WHERE size > 1),
split AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, support FROM rules)
SELECT s.antecedent, s.consequent, CAST(s.support AS BIGINT) AS support, s.support / a.support AS confidence,
       (s.support / a.support) / (c.support / (SELECT count(DISTINCT basket_id) FROM pairs)) AS lift
FROM split s JOIN freq a ON a.items = s.antecedent JOIN freq c ON c.items = [s.consequent]
WHERE 2 * s.support >= a.support
"""

ITEMSET_REPORT_LINES_SQL = _WORD_LEVELS + """
SELECT CAST(size AS INTEGER) AS size,
       string_agg('(' || array_to_string(
                    list_transform(items, lambda x: replace(replace(x, ' ', ''), '''', '')), ',')
                  || ')', ',' ORDER BY items) AS line
FROM freq GROUP BY size
"""

# SON's first pass: chunk = basket_id mod 4; a chunk with m of the N baskets keeps
# an itemset counted x times in it when x * N >= s * m.
_LOCAL_PREFIX = f"""
WITH RECURSIVE pairs AS (SELECT *, CAST(((basket_id % 4) + 4) % 4 AS INTEGER) AS chunk FROM ({WORD_PAIRS})),
params AS ({WORD_SUPPORT}),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM pairs),
sizes AS (SELECT chunk, count(DISTINCT basket_id) AS m FROM pairs GROUP BY chunk),
fp AS (
  SELECT * FROM (SELECT p.*, z.m, count(*) OVER (PARTITION BY p.chunk, p.item) AS support
                 FROM pairs p JOIN sizes z USING (chunk))
  WHERE support * (SELECT n FROM nb) >= (SELECT s FROM params) * m
),
held AS (
  SELECT chunk, basket_id, [item] AS items, item AS last, m, support FROM fp
  UNION ALL
  SELECT * FROM (
    SELECT h.chunk, h.basket_id, list_append(h.items, f.item) AS items, f.item AS last, h.m,
           count(*) OVER (PARTITION BY h.chunk, list_append(h.items, f.item)) AS support
    FROM held h JOIN fp f ON f.chunk = h.chunk AND f.basket_id = h.basket_id AND f.item > h.last)
  WHERE support * (SELECT n FROM nb) >= (SELECT s FROM params) * m
),
local AS (SELECT chunk, items, len(items) AS size, any_value(support) AS support FROM held GROUP BY chunk, items)
"""

SON_LOCAL_CANDIDATES_SQL = _LOCAL_PREFIX + """
SELECT chunk, items, CAST(size AS INTEGER) AS size, CAST(support AS BIGINT) AS local_support
FROM local
"""

SON_CANDIDATE_SUPPORT_SQL = _LOCAL_PREFIX + """,
cands AS (SELECT DISTINCT items, size FROM local),
bsk AS (SELECT basket_id, list(item) AS items FROM pairs GROUP BY basket_id)
SELECT c.items, CAST(c.size AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM cands c JOIN bsk b ON list_has_all(b.items, c.items)
GROUP BY c.items, c.size
"""

CO_RATED_BUSINESS_ITEMSETS_SQL = _select_freq(_levels(
    f"SELECT DISTINCT user_id AS basket_id, business_id AS item FROM ({CLEAN_TRAIN_SQL})",
    "SELECT (count(DISTINCT basket_id) + 99) // 100 AS s FROM pairs",
))

BUSINESS_CATEGORY_ITEMSETS_SQL = _select_freq(_levels(
    """SELECT DISTINCT business_id AS basket_id, category AS item FROM (
         SELECT business_id, unnest(categories) AS category FROM (
           SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rk
           FROM businesses) WHERE rk = 1) WHERE category IS NOT NULL""",
    "SELECT (count(DISTINCT basket_id) + 99) // 100 AS s FROM pairs",
))

TEXT_BASKET_PAIRS_SQL = r"""
SELECT DISTINCT doc_id AS basket_id, item FROM (
  SELECT doc_id, unnest(regexp_extract_all(replace(replace(lower(text), chr(39), ''), chr(8217), ''), '[\p{L}\p{M}\p{Nd}]+')) AS item
  FROM documents
) WHERE item NOT IN ('a', 'and', 'for', 'i', 'in', 'is', 'it', 'my', 'of', 'that', 'the', 'they', 'this', 'to', 'was', 'we', 'with', 'you')
"""
