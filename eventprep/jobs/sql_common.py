"""SQL fragments shared by the jobs' reference statements (DuckDB dialect).

The reference statements restate each job's expected result in plain SQL over
the same tables, registered as views under their names; the tests run them in
DuckDB and compare.
"""


def ts_sql(text: str) -> str:
    """Strict read of click-time text (two-digit month and day, hour of one or two digits), as UTC."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN timezone('UTC', try_strptime({text}, '%m/%d/%Y %H:%M')) END"
    )


def price_sql(text: str) -> str:
    """Plain decimal text as a double, ignoring outer white space; anything else NULL."""
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def bad_key_sql(*cols: str) -> str:
    """True when any column is NULL, empty, or contains NULL or null."""
    parts = [f"({c} IS NULL OR {c} = '' OR contains({c}, 'NULL') OR contains({c}, 'null'))" for c in cols]
    return "(" + " OR ".join(parts) + ")"


def norm(c: str) -> str:
    return f"upper(trim({c}, ' '))"


# Clicks trimmed, upper-cased and with the click time read.
CLICKS_NORMALISED = f"""
SELECT {norm('id')} AS id, {ts_sql(norm('event_timestamp'))} AS event_timestamp,
       {norm('device_type')} AS device_type, {norm('session_id')} AS session_id,
       {norm('visitor_id')} AS visitor_id, {norm('item_id')} AS item_id,
       {norm('redirection_source')} AS redirection_source
FROM click_log"""

# Items trimmed, upper-cased and with the price read.
ITEMS_NORMALISED = f"""
SELECT {norm('item_id')} AS item_id, {price_sql(norm('item_price'))} AS item_price,
       {norm('product_type')} AS product_type, {norm('department_name')} AS department_name
FROM item_feed"""

# Cleansed clicks: valid keys, the earliest click per key (then smallest id), lower-cased labels.
CLEAN_CLICKS = f"""
SELECT id, event_timestamp, lower(device_type) AS device_type, session_id, visitor_id, item_id,
       lower(redirection_source) AS redirection_source
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY session_id, item_id
    ORDER BY event_timestamp ASC NULLS LAST, id ASC NULLS LAST, id NULLS FIRST,
             event_timestamp NULLS FIRST, device_type NULLS FIRST, visitor_id NULLS FIRST,
             redirection_source NULLS FIRST) AS rn
  FROM ({CLICKS_NORMALISED}) n
  WHERE NOT {bad_key_sql('session_id', 'item_id')}
) r
WHERE rn = 1"""

# Cleansed items: valid ids, one row per id (readable lowest price first), lower-cased department.
CLEAN_ITEMS = f"""
SELECT item_id, item_price, product_type, lower(department_name) AS department_name
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY item_id
    ORDER BY item_price ASC NULLS LAST, item_price NULLS FIRST, product_type NULLS FIRST,
             department_name NULLS FIRST) AS rn
  FROM ({ITEMS_NORMALISED}) n
  WHERE NOT {bad_key_sql('item_id')}
) r
WHERE rn = 1"""

CLICK_COLUMNS = "id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source"
STAGING_COLUMNS = (
    "item_id, id, event_timestamp, device_type, session_id, visitor_id, redirection_source, "
    "item_price, product_type, department_name"
)


def field_sql(i: int, value: str = "value") -> str:
    """The i-th (0-based) comma-separated field of a message value, NULL when missing."""
    return f"string_split(decode({value}), ',')[{i + 1}]"


def _message_fields(table: str, names: list[str]) -> str:
    parts = ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(names))
    place = "msg_offset, publish_ts, topic_partition"
    return f"SELECT {place}, {parts} FROM (SELECT {place}, string_split(decode(value), ',') AS p FROM {table}) m"


def click_records(table: str) -> str:
    """Click records unpacked by position, trimmed, upper-cased and with the click time read."""
    return f"""
SELECT msg_offset, publish_ts, topic_partition, {norm('id')} AS id, {ts_sql(norm('event_timestamp'))} AS event_timestamp,
       {norm('device_type')} AS device_type, {norm('session_id')} AS session_id,
       {norm('visitor_id')} AS visitor_id, {norm('item_id')} AS item_id,
       {norm('redirection_source')} AS redirection_source
FROM ({_message_fields(table, CLICK_COLUMNS.split(', '))}) f"""


def item_records(table: str) -> str:
    """Item records unpacked by position, trimmed, upper-cased and with the price read."""
    return f"""
SELECT msg_offset, publish_ts, topic_partition, {norm('item_id')} AS item_id, {price_sql(norm('item_price'))} AS item_price,
       {norm('product_type')} AS product_type, {norm('department_name')} AS department_name
FROM ({_message_fields(table, ['item_id', 'item_price', 'product_type', 'department_name'])}) f"""


def first_clicks(table: str) -> str:
    """Cleansed clicks of a topic: valid keys, the first published record per key."""
    return f"""
SELECT id, event_timestamp, lower(device_type) AS device_type, session_id, visitor_id, item_id,
       lower(redirection_source) AS redirection_source
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_id ORDER BY publish_ts, msg_offset, topic_partition) AS rn
  FROM ({click_records(table)}) n
  WHERE NOT {bad_key_sql('session_id', 'item_id')}
) r
WHERE rn = 1"""


def first_items(table: str) -> str:
    """Cleansed items of a topic: valid ids, the first published record per id."""
    return f"""
SELECT item_id, item_price, product_type, lower(department_name) AS department_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY publish_ts, msg_offset, topic_partition) AS rn
  FROM ({item_records(table)}) n
  WHERE NOT {bad_key_sql('item_id')}
) r
WHERE rn = 1"""


CLICK_MESSAGES_NORMALISED = click_records("click_messages")
ITEM_MESSAGES_NORMALISED = item_records("item_messages")
CLEAN_CLICK_STREAM = first_clicks("click_messages")
CLEAN_ITEM_STREAM = first_items("item_messages")
