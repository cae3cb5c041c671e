"""Dataset specifications: what each feed looks like and how it is cleansed.

A :class:`DatasetSpec` holds everything that varies between feeds: the column
order of the raw record, which columns are parsed into which types, which
columns must carry a usable key, how duplicates are resolved and which columns
end up lower-case.  The click and item presets below describe the two feeds of
the load; other feeds are described by building another spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Pattern of click times in the raw feeds: two-digit month and day, four-digit
# year, hour of one or two digits, two-digit minute.
CLICK_TIME_PATTERN = "MM/dd/yyyy H:mm"


@dataclass(frozen=True)
class Cast:
    """How one raw text column is parsed: ``kind`` is ``timestamp`` or a Spark type name."""

    column: str
    kind: str
    pattern: str | None = None


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    columns: tuple[str, ...]
    casts: tuple[Cast, ...] = ()
    key_columns: tuple[str, ...] = ()
    dedup_keys: tuple[str, ...] = ()
    # Survivor order among rows sharing a dedup key: (column, ascending) pairs,
    # NULLs always last.  Remaining columns break any tie, so the choice is
    # deterministic.
    survivor_order: tuple[tuple[str, bool], ...] = ()
    lower_columns: tuple[str, ...] = ()
    # Columns the quality gate requires to be filled (staging tables only).
    gate_columns: tuple[str, ...] = ()

    @property
    def raw_schema(self) -> T.StructType:
        """All-string schema of the raw file or message, in column order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def cast_for(self, column: str) -> Cast | None:
        for c in self.casts:
            if c.column == column:
                return c
        return None


CLICKS = DatasetSpec(
    name="clicks",
    columns=(
        "id",
        "event_timestamp",
        "device_type",
        "session_id",
        "visitor_id",
        "item_id",
        "redirection_source",
    ),
    casts=(Cast("event_timestamp", "timestamp", CLICK_TIME_PATTERN),),
    key_columns=("session_id", "item_id"),
    dedup_keys=("session_id", "item_id"),
    survivor_order=(("event_timestamp", True), ("id", True)),
    lower_columns=("device_type", "redirection_source"),
)

ITEMS = DatasetSpec(
    name="items",
    columns=("item_id", "item_price", "product_type", "department_name"),
    casts=(Cast("item_price", "double"),),
    key_columns=("item_id",),
    dedup_keys=("item_id",),
    # Prefer a row with a readable price, then the lowest price.
    survivor_order=(("item_price", True),),
    lower_columns=("department_name",),
)

# The joined staging / production table: key first, click columns, item columns.
STAGING_COLUMNS = (
    "item_id",
    "id",
    "event_timestamp",
    "device_type",
    "session_id",
    "visitor_id",
    "redirection_source",
    "item_price",
    "product_type",
    "department_name",
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("visitor_id", T.StringType(), True),
        T.StructField("redirection_source", T.StringType(), True),
        T.StructField("item_price", T.DoubleType(), True),
        T.StructField("product_type", T.StringType(), True),
        T.StructField("department_name", T.StringType(), True),
    ]
)

STAGING = DatasetSpec(
    name="staging",
    columns=STAGING_COLUMNS,
    key_columns=("session_id", "item_id"),
    dedup_keys=("session_id", "item_id"),
    survivor_order=(("event_timestamp", True), ("id", True)),
    gate_columns=("session_id", "id", "visitor_id"),
)

# Column layout of a message topic, whatever its backend.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("publish_ts", T.TimestampType(), True),
    ]
)
