"""Reference SQL (DuckDB) for the message jobs in ``messages.py``."""

from eventprep.jobs.sql_common import CLICK_COLUMNS, field_sql, ts_sql

PUBLISH_CLICKS_SQL = f"SELECT concat_ws(',', {CLICK_COLUMNS}) AS value FROM click_log"

PUBLISH_ITEMS_SQL = (
    "SELECT concat_ws(',', item_id, item_price, product_type, department_name) AS value FROM item_feed"
)


def _malformed(table: str, fields: int) -> str:
    count = "len(string_split(decode(value), ','))"
    return f"""
SELECT msg_offset, CAST({count} AS INTEGER) AS field_count
FROM {table}
WHERE value IS NULL OR {count} <> {fields}"""


MALFORMED_CLICK_MESSAGES_SQL = _malformed("click_messages", 7)

MALFORMED_ITEM_MESSAGES_SQL = _malformed("item_messages", 4)

REPUBLISHED_MESSAGES_SQL = """
SELECT msg_offset, first_offset
FROM (SELECT msg_offset, min(msg_offset) OVER (PARTITION BY value) AS first_offset FROM click_messages) m
WHERE msg_offset > first_offset"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS missing, publish_ts AS published_before, next_ts AS published_after
FROM (SELECT *, lead(msg_offset) OVER w AS next_offset, lead(publish_ts) OVER w AS next_ts
      FROM partitioned_click_messages
      WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset))
WHERE next_offset > msg_offset + 1"""

CLICK_PUBLISH_LAG_SQL = f"""
SELECT msg_offset, lag_seconds FROM (
  SELECT msg_offset,
         CAST(floor((epoch_us(publish_ts) - epoch_us({ts_sql(f"trim({field_sql(1)}, ' ')")})) / 1000000.0)
              AS BIGINT) AS lag_seconds
  FROM click_messages) l
WHERE lag_seconds IS NOT NULL"""
