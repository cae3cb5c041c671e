"""Reference SQL (DuckDB) for the join jobs in ``joins.py``."""

from eventprep.jobs.sql_common import (
    CLEAN_CLICKS,
    CLEAN_ITEMS,
    CLICK_COLUMNS,
    CLICKS_NORMALISED,
    ITEMS_NORMALISED,
    bad_key_sql,
)

_CLICK_SIDE = "c.id, c.event_timestamp, c.device_type, c.session_id, c.visitor_id, c.redirection_source"
_ITEM_SIDE = "i.item_price, i.product_type, i.department_name"

JOIN_INNER_SQL = f"""
SELECT c.item_id, {_CLICK_SIDE}, {_ITEM_SIDE}
FROM click_log c JOIN item_feed i ON c.item_id = i.item_id"""

JOIN_LEFT_SQL = f"""
SELECT c.item_id, {_CLICK_SIDE}, {_ITEM_SIDE}
FROM click_log c LEFT JOIN item_feed i ON c.item_id = i.item_id"""

JOIN_RIGHT_SQL = f"""
SELECT i.item_id, {_CLICK_SIDE}, {_ITEM_SIDE}
FROM click_log c RIGHT JOIN item_feed i ON c.item_id = i.item_id"""

JOIN_FULL_SQL = f"""
SELECT coalesce(c.item_id, i.item_id) AS item_id, {_CLICK_SIDE}, {_ITEM_SIDE}
FROM click_log c FULL JOIN item_feed i ON c.item_id = i.item_id"""

JOIN_SEMI_SQL = f"""
SELECT {CLICK_COLUMNS} FROM click_log c
WHERE EXISTS (SELECT 1 FROM item_feed i WHERE i.item_id = c.item_id)"""

JOIN_ANTI_SQL = f"""
SELECT {CLICK_COLUMNS} FROM click_log c
WHERE NOT EXISTS (SELECT 1 FROM item_feed i WHERE i.item_id = c.item_id)"""

ENRICH_CLICKS_SQL = f"""
SELECT c.item_id, {_CLICK_SIDE}, {_ITEM_SIDE}
FROM ({CLEAN_CLICKS}) c JOIN ({CLEAN_ITEMS}) i ON c.item_id = i.item_id"""

ORPHAN_CLICKS_SQL = f"""
SELECT {CLICK_COLUMNS} FROM ({CLEAN_CLICKS}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_ITEMS}) i WHERE i.item_id = c.item_id)"""

UNCLICKED_ITEMS_SQL = f"""
SELECT item_id, item_price, product_type, department_name FROM ({CLEAN_ITEMS}) i
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CLICKS}) c WHERE c.item_id = i.item_id)"""

STAGE_COUNTS_SQL = f"""
WITH cn AS ({CLICKS_NORMALISED}),
     inorm AS ({ITEMS_NORMALISED}),
     cc AS ({CLEAN_CLICKS}),
     ci AS ({CLEAN_ITEMS})
SELECT 'clicks' AS dataset, 'raw' AS stage, count(*) AS rows FROM cn
UNION ALL SELECT 'clicks', 'valid_keys', count(*) FROM cn
  WHERE NOT {bad_key_sql('session_id', 'item_id')}
UNION ALL SELECT 'clicks', 'deduplicated', count(*) FROM cc
UNION ALL SELECT 'clicks', 'joined', count(*) FROM cc JOIN ci ON cc.item_id = ci.item_id
UNION ALL SELECT 'items', 'raw', count(*) FROM inorm
UNION ALL SELECT 'items', 'valid_keys', count(*) FROM inorm
  WHERE NOT {bad_key_sql('item_id')}
UNION ALL SELECT 'items', 'deduplicated', count(*) FROM ci"""
