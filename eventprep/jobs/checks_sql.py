"""Reference SQL (DuckDB) for the check jobs in ``checks.py``."""

from eventprep.jobs.sql_common import STAGING_COLUMNS, bad_key_sql

_GATE_BAD = bad_key_sql("session_id", "id", "visitor_id")

CHECK_NOT_EMPTY_SQL = "SELECT count(*) AS rows, count(*) > 0 AS passed FROM staged_clicks"

CHECK_NULL_KEYS_SQL = f"""
SELECT count(*) FILTER (WHERE {_GATE_BAD}) AS null_key_rows,
       count(*) FILTER (WHERE {_GATE_BAD}) = 0 AS passed
FROM staged_clicks"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT d AS duplicate_rows, d = 0 AS passed
FROM (SELECT (SELECT count(*) FROM staged_clicks)
             - (SELECT count(*) FROM (SELECT DISTINCT session_id, item_id FROM staged_clicks) k) AS d) x"""

DUPLICATE_KEYS_SQL = """
SELECT session_id, item_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM staged_clicks
GROUP BY session_id, item_id
HAVING count(*) > 1"""

GATE_FAILURES_SQL = f"""
WITH k AS (SELECT session_id, item_id, count(*) AS n FROM staged_clicks GROUP BY session_id, item_id)
SELECT s.item_id, s.id, s.event_timestamp, s.device_type, s.session_id, s.visitor_id,
       s.redirection_source, s.item_price, s.product_type, s.department_name,
       {bad_key_sql('s.session_id', 's.id', 's.visitor_id')} AS null_key, k.n > 1 AS duplicate_key
FROM staged_clicks s
JOIN k ON s.session_id IS NOT DISTINCT FROM k.session_id AND s.item_id IS NOT DISTINCT FROM k.item_id
WHERE {bad_key_sql('s.session_id', 's.id', 's.visitor_id')} OR k.n > 1"""

# Remaining columns, NULLs first, break ties exactly as the job does.
_TIEBREAK = (
    "id NULLS FIRST, event_timestamp NULLS FIRST, device_type NULLS FIRST, visitor_id NULLS FIRST, "
    "redirection_source NULLS FIRST, item_price NULLS FIRST, product_type NULLS FIRST, "
    "department_name NULLS FIRST"
)

DEDUP_BY_KEY_SQL = f"""
SELECT {STAGING_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_id
    ORDER BY event_timestamp ASC NULLS LAST, id ASC NULLS LAST, {_TIEBREAK}) AS rn
  FROM staged_clicks) r
WHERE rn = 1"""

LATEST_PER_KEY_SQL = f"""
SELECT {STAGING_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_id
    ORDER BY event_timestamp DESC NULLS LAST, {_TIEBREAK}) AS rn
  FROM staged_clicks) r
WHERE rn = 1"""

TABLE_DIFF_SQL = f"""
WITH s AS (SELECT DISTINCT {STAGING_COLUMNS} FROM staged_clicks),
     p AS (SELECT DISTINCT {STAGING_COLUMNS} FROM prod_clicks)
SELECT 'staging' AS side, * FROM (SELECT * FROM s EXCEPT SELECT * FROM p) a
UNION ALL
SELECT 'production' AS side, * FROM (SELECT * FROM p EXCEPT SELECT * FROM s) b"""

PROMOTION_IMPACT_SQL = f"""
WITH u AS (
  SELECT {STAGING_COLUMNS}, 1 AS is_new FROM staged_clicks
  UNION ALL SELECT {STAGING_COLUMNS}, 0 AS is_new FROM prod_clicks),
variants AS (
  SELECT session_id, item_id, count(*) AS n
  FROM (SELECT DISTINCT {STAGING_COLUMNS} FROM u) d
  GROUP BY session_id, item_id),
per_key AS (
  SELECT u.session_id, u.item_id, sum(is_new) AS n_new, count(*) AS n_all, any_value(v.n) AS n_variants
  FROM u JOIN variants v
    ON u.session_id IS NOT DISTINCT FROM v.session_id AND u.item_id IS NOT DISTINCT FROM v.item_id
  GROUP BY u.session_id, u.item_id)
SELECT CASE WHEN n_new = n_all THEN 'added' WHEN n_new = 0 THEN 'removed'
            WHEN n_variants = 1 THEN 'unchanged' ELSE 'changed' END AS change,
       count(*) AS keys, CAST(sum(n_new) AS BIGINT) AS new_rows
FROM per_key
GROUP BY 1"""
