"""Jobs on the message topics: publishing and batch profiles of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.functions.messages import pack_plain
from eventprep.jobs.tables import CLICK_MESSAGES, ITEM_MESSAGES, PARTITIONED_CLICK_MESSAGES, TableFolder
from eventprep.operators.profile import malformed_messages, offset_gaps, publish_lag
from eventprep.operators.profile import republished_messages as _republished
from eventprep.sources.topics import FolderTopic, publish, read_batch
from eventprep.spec import CLICK_TIME_PATTERN, CLICKS, ITEMS, DatasetSpec
from eventprep.workspace import new_run_dir


def _publish(spark: SparkSession, raw: DataFrame, spec: DatasetSpec, topic_name: str) -> DataFrame:
    topic = FolderTopic(f"{new_run_dir(spark, 'topics')}/{topic_name}", name=topic_name)
    publish(raw.select(pack_plain(spec.columns).alias("value")), topic)
    return read_batch(spark, topic).select(F.col("value").cast("string").alias("value"))


def publish_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every raw click as one plain message to a click topic; returns the published values."""
    return _publish(spark, TableFolder(tables_dir).click_log(spark), CLICKS, "site-clicks")


def publish_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every raw item as one plain message to an item topic; returns the published values."""
    return _publish(spark, TableFolder(tables_dir).item_feed(spark), ITEMS, "catalog-items")


def malformed_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records that do not split into exactly seven fields."""
    return malformed_messages(TableFolder(tables_dir).messages(spark, CLICK_MESSAGES), len(CLICKS.columns))


def malformed_item_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item records that do not split into exactly four fields."""
    return malformed_messages(TableFolder(tables_dir).messages(spark, ITEM_MESSAGES), len(ITEMS.columns))


def republished_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records repeating an earlier record's text, with the first offset of that text."""
    return _republished(TableFolder(tables_dir).messages(spark, CLICK_MESSAGES))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records that expired unread: runs of offsets missing from each topic partition."""
    return offset_gaps(TableFolder(tables_dir).messages(spark, PARTITIONED_CLICK_MESSAGES))


def click_publish_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from click to publication for every click record with a readable time."""
    messages = TableFolder(tables_dir).messages(spark, CLICK_MESSAGES)
    return publish_lag(messages, CLICKS.columns.index("event_timestamp"), CLICK_TIME_PATTERN)
