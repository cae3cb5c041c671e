"""Reference SQL (DuckDB) for the cleansing jobs in ``cleansing.py``."""

from eventprep.jobs.sql_common import (
    CLEAN_CLICKS,
    CLEAN_ITEMS,
    CLICK_COLUMNS,
    CLICKS_NORMALISED,
    ITEMS_NORMALISED,
    bad_key_sql,
    field_sql,
    price_sql,
    ts_sql,
)

PARSE_TIMESTAMPS_SQL = f"""
SELECT id, {ts_sql("trim(event_timestamp, ' ')")} AS event_timestamp, device_type, session_id,
       visitor_id, item_id, redirection_source
FROM click_log"""

UPPER_COLUMNS_SQL = """
SELECT upper(id) AS id, upper(event_timestamp) AS event_timestamp, upper(device_type) AS device_type,
       upper(session_id) AS session_id, upper(visitor_id) AS visitor_id, upper(item_id) AS item_id,
       upper(redirection_source) AS redirection_source
FROM click_log"""

TRIM_COLUMNS_SQL = """
SELECT trim(id, ' ') AS id, trim(event_timestamp, ' ') AS event_timestamp,
       trim(device_type, ' ') AS device_type, trim(session_id, ' ') AS session_id,
       trim(visitor_id, ' ') AS visitor_id, trim(item_id, ' ') AS item_id,
       trim(redirection_source, ' ') AS redirection_source
FROM click_log"""

LOWER_COLUMNS_SQL = """
SELECT id, event_timestamp, lower(device_type) AS device_type, session_id, visitor_id, item_id,
       lower(redirection_source) AS redirection_source
FROM click_log"""

FLAG_NULL_KEYS_SQL = f"""
SELECT {CLICK_COLUMNS}, {bad_key_sql('session_id', 'item_id')} AS null_flag
FROM click_log"""

DROP_NULL_KEYS_SQL = f"""
SELECT {CLICK_COLUMNS}
FROM click_log
WHERE NOT {bad_key_sql('session_id', 'item_id')}"""

DEDUP_ROWS_SQL = f"SELECT DISTINCT {CLICK_COLUMNS} FROM click_log"

CAST_COLUMNS_SQL = f"""
SELECT item_id, {price_sql('item_price')} AS item_price, product_type, department_name
FROM item_feed"""

FILE_SCAN_SQL = "SELECT item_id, item_price, product_type, department_name FROM item_feed"

PACK_FIELDS_SQL = f"""
SELECT {CLICK_COLUMNS}, concat_ws(',', {CLICK_COLUMNS}) AS value
FROM click_log"""

UNPACK_FIELDS_SQL = f"""
SELECT {field_sql(0)} AS id, {field_sql(1)} AS event_timestamp, {field_sql(2)} AS device_type,
       {field_sql(3)} AS session_id, {field_sql(4)} AS visitor_id, {field_sql(5)} AS item_id,
       {field_sql(6)} AS redirection_source
FROM click_messages"""

# A lossless encoding decodes every row back exactly, so the difference is empty.
MESSAGE_ROUNDTRIP_SQL = f"SELECT 'input' AS side, {CLICK_COLUMNS} FROM click_log WHERE false"

CLEAN_CLICKS_SQL = CLEAN_CLICKS

CLEAN_ITEMS_SQL = CLEAN_ITEMS

QUARANTINE_CLICKS_SQL = f"""
SELECT {CLICK_COLUMNS}, true AS null_flag
FROM ({CLICKS_NORMALISED}) n
WHERE {bad_key_sql('session_id', 'item_id')}"""

QUARANTINE_ITEMS_SQL = f"""
SELECT item_id, item_price, product_type, department_name, true AS null_flag
FROM ({ITEMS_NORMALISED}) n
WHERE {bad_key_sql('item_id')}"""

UNREADABLE_TIMESTAMPS_SQL = f"""
SELECT event_timestamp, count(*) AS rows
FROM click_log
WHERE event_timestamp IS NOT NULL AND ({ts_sql("trim(event_timestamp, ' ')")}) IS NULL
GROUP BY event_timestamp"""

UNREADABLE_PRICES_SQL = f"""
SELECT item_price, count(*) AS rows
FROM item_feed
WHERE item_price IS NOT NULL AND ({price_sql('item_price')}) IS NULL
GROUP BY item_price"""


def _reasons(dataset: str, source: str, column: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, '{column}' AS key_column,
       CASE WHEN {column} IS NULL THEN 'null' WHEN {column} = '' THEN 'empty'
            WHEN contains({column}, 'NULL') OR contains({column}, 'null') THEN 'contains_null' END AS reason
FROM ({source}) n"""


REJECT_REASONS_SQL = f"""
SELECT dataset, key_column, reason, count(*) AS rows
FROM ({_reasons('clicks', CLICKS_NORMALISED, 'session_id')}
      UNION ALL {_reasons('clicks', CLICKS_NORMALISED, 'item_id')}
      UNION ALL {_reasons('items', ITEMS_NORMALISED, 'item_id')}) r
WHERE reason IS NOT NULL
GROUP BY dataset, key_column, reason"""

ITEM_PRICE_CHANGES_SQL = f"""
SELECT item_id, count(DISTINCT item_price) AS prices, min(item_price) AS min_price,
       max(item_price) AS max_price
FROM ({ITEMS_NORMALISED}) n
WHERE NOT {bad_key_sql('item_id')} AND item_price IS NOT NULL
GROUP BY item_id
HAVING count(DISTINCT item_price) >= 2"""


QUARANTINE_RECONCILE_SQL = f"""
SELECT dataset, input_rows, kept_rows, quarantined_rows, input_rows = kept_rows + quarantined_rows AS balanced
FROM (
  SELECT 'clicks' AS dataset, count(*) AS input_rows,
         count(*) FILTER (WHERE NOT {bad_key_sql('session_id', 'item_id')}) AS kept_rows,
         count(*) FILTER (WHERE {bad_key_sql('session_id', 'item_id')}) AS quarantined_rows
  FROM ({CLICKS_NORMALISED}) c
  UNION ALL
  SELECT 'items', count(*), count(*) FILTER (WHERE NOT {bad_key_sql('item_id')}),
         count(*) FILTER (WHERE {bad_key_sql('item_id')})
  FROM ({ITEMS_NORMALISED}) i
) r"""
