"""Reference SQL (DuckDB) for the streaming jobs in ``streams.py``.

A drained stream must equal the batch result over everything published, so
each statement is written over the whole topic table.  The watermarked dedup
has no statement: which late repeats it keeps is only bounded.
"""

from eventprep.jobs.sql_common import (
    CLEAN_CLICK_STREAM,
    CLEAN_ITEM_STREAM,
    CLEAN_ITEMS,
    CLICK_COLUMNS,
    CLICK_MESSAGES_NORMALISED,
    ITEM_MESSAGES_NORMALISED,
    bad_key_sql,
    field_sql,
    first_clicks,
    item_records,
)

TOPIC_SUBSCRIBE_SQL = """
SELECT msg_offset, decode(value) AS value, topic, topic_partition, publish_ts FROM click_messages"""

STREAM_FILE_SINK_SQL = f"""
SELECT msg_offset, {field_sql(0)} AS id, {field_sql(1)} AS event_timestamp, {field_sql(2)} AS device_type,
       {field_sql(3)} AS session_id, {field_sql(4)} AS visitor_id, {field_sql(5)} AS item_id,
       {field_sql(6)} AS redirection_source
FROM click_messages"""

CLEAN_CLICK_STREAM_SQL = CLEAN_CLICK_STREAM

CLEAN_ITEM_STREAM_SQL = CLEAN_ITEM_STREAM

STREAM_QUARANTINE_CLICKS_SQL = f"""
SELECT msg_offset, {CLICK_COLUMNS}, true AS null_flag
FROM ({CLICK_MESSAGES_NORMALISED}) n
WHERE {bad_key_sql('session_id', 'item_id')}"""

STREAM_QUARANTINE_ITEMS_SQL = f"""
SELECT msg_offset, item_id, item_price, product_type, department_name, true AS null_flag
FROM ({ITEM_MESSAGES_NORMALISED}) n
WHERE {bad_key_sql('item_id')}"""

_JOINED = (
    "c.item_id, c.id, c.event_timestamp, c.device_type, c.session_id, c.visitor_id, c.redirection_source, "
    "i.item_price, i.product_type, i.department_name"
)

STREAM_ENRICH_CLICKS_SQL = f"""
SELECT {_JOINED}
FROM ({CLEAN_CLICK_STREAM}) c JOIN ({CLEAN_ITEM_STREAM}) i ON c.item_id = i.item_id"""

STREAM_STATIC_ENRICH_SQL = f"""
SELECT {_JOINED}
FROM ({CLEAN_CLICK_STREAM}) c JOIN ({CLEAN_ITEMS}) i ON c.item_id = i.item_id"""

STREAM_DEDUP_SQL = """
SELECT msg_offset, decode(value) AS value FROM (
  SELECT msg_offset, value, row_number() OVER (PARTITION BY value ORDER BY publish_ts, msg_offset) AS rn
  FROM click_messages) r
WHERE rn = 1"""

STREAM_JOIN_SQL = f"""
SELECT c.msg_offset AS click_offset, i.msg_offset AS item_offset, {field_sql(5, 'c.value')} AS item_id
FROM click_messages c JOIN item_messages i ON {field_sql(5, 'c.value')} = {field_sql(0, 'i.value')}"""

STREAM_HOURLY_CLICKS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS window_start, count(*) AS clicks
FROM ({CLEAN_CLICK_STREAM}) c
WHERE event_timestamp IS NOT NULL
GROUP BY 1"""

# The last record of each item and publish time that has a readable price.
_PRICES = f"""
SELECT item_id, item_price, publish_ts FROM ({item_records('item_update_messages')}) n
WHERE NOT {bad_key_sql('item_id')} AND item_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, publish_ts ORDER BY msg_offset DESC, topic_partition DESC) = 1"""

STREAM_PRICE_HISTORY_SQL = f"""
SELECT item_id, publish_ts AS valid_from, lead(publish_ts) OVER (PARTITION BY item_id ORDER BY publish_ts) AS valid_to, item_price
FROM (SELECT *, lag(item_price) OVER (PARTITION BY item_id ORDER BY publish_ts) AS before FROM ({_PRICES}) p) c
WHERE before IS DISTINCT FROM item_price"""

STREAM_PRICE_AT_CLICK_SQL = f"""
SELECT session_id, c.item_id, id, visitor_id, event_timestamp,
       (SELECT max_by(item_price, publish_ts) FROM ({_PRICES}) p
        WHERE p.item_id = c.item_id AND p.publish_ts <= c.event_timestamp) AS price_at_click
FROM ({first_clicks('partitioned_click_messages')}) c"""
