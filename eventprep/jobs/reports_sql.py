"""Reference SQL (DuckDB) for the exact report jobs in ``reports.py``.

The approximate reports have no statement here: their results are only
bounded, and the tests check them against exact figures with a tolerance.
"""

CLICKS_BY_DEPARTMENT_DAY_SQL = """
SELECT department_name, CAST(timezone('UTC', event_timestamp) AS DATE) AS day,
       count(*) AS clicks, count(DISTINCT visitor_id) AS visitors
FROM prod_clicks
GROUP BY 1, 2"""

TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, item_id ASC) AS INTEGER) AS rank, item_id, clicks
FROM (SELECT item_id, count(*) AS clicks FROM prod_clicks GROUP BY item_id) c
QUALIFY rank <= 10"""

DEVICE_SOURCE_MIX_SQL = """
SELECT device_type, redirection_source, count(*) AS clicks,
       count(*) / (SELECT count(*) FROM prod_clicks) AS share
FROM prod_clicks
GROUP BY device_type, redirection_source"""

SESSION_SUMMARY_SQL = """
SELECT session_id, count(*) AS clicks, count(DISTINCT item_id) AS items,
       count(DISTINCT visitor_id) AS visitors, min(event_timestamp) AS first_click,
       max(event_timestamp) AS last_click, sum(item_price) AS clicked_value
FROM prod_clicks
GROUP BY session_id"""

ALSO_CLICKED_ITEMS_SQL = """
WITH seen AS (SELECT DISTINCT session_id, item_id FROM prod_clicks),
pairs AS (
  SELECT a.item_id, b.item_id AS also_item_id, count(*) AS sessions
  FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.item_id <> b.item_id
  GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sessions DESC, also_item_id) AS INT) AS rank, also_item_id, sessions
FROM pairs
QUALIFY rank <= 5"""
