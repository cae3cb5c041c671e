"""Streams over one or two topics that keep their output and progress under a folder.

Every function drains what is available into ``root`` and returns the table that the
stream has built so far.  Calling it again with the same ``root`` goes on from the last
call: records published since are added, nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.functions.messages import unpack_plain
from eventprep.operators.joins import salted_join
from eventprep.sources.files import read_output
from eventprep.sources.topics import Topic, read_stream
from eventprep.spec import CLICKS, ITEMS, STAGING_COLUMNS
from eventprep.streaming.first_arrival import first_arrival, read_first_arrivals
from eventprep.streaming.pipeline import (
    JOIN_SALT_BUCKETS,
    StreamFolders,
    cleansed_stream,
    enrich_against_snapshot,
    first_versions,
    places,
    start_cleansing,
    with_batch_id,
)
from eventprep.streaming.recent import start_recent_dedup
from eventprep.streaming.sinks import default_state_partitions, drain, read_batch_partitions, start_batch_partitions, start_files


def _to_files(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    drain(start_files(stream, f"{root}/out", f"{root}/checkpoint", state_partitions=default_state_partitions(spark)))
    return read_output(spark, f"{root}/out", stream.schema)


def archive_topic(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Every record from the earliest offset, its value decoded as text."""
    value = F.col("value").cast("string").alias("value")
    return _to_files(spark, read_stream(spark, topic).select("msg_offset", value, "topic", "topic_partition", "publish_ts"), root)


def unpack_clicks(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Click records split by position into their fields."""
    return _to_files(spark, read_stream(spark, topic).select("msg_offset", *unpack_plain(F.col("value"), CLICKS.columns)), root)


def distinct_values(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """The first record of each value; state is kept for the whole topic."""
    stream = first_arrival(read_stream(spark, topic).select("msg_offset", "publish_ts", "topic_partition", "value"), ["value"])
    drain(
        start_batch_partitions(
            stream, f"{root}/out", f"{root}/checkpoint", output_mode="update", state_partitions=default_state_partitions(spark)
        )
    )
    return read_first_arrivals(spark, f"{root}/out", ["value"], with_batch_id(stream.schema))


def recent_values(spark: SparkSession, topic: Topic, root: str, delay_seconds: int = 1800) -> DataFrame:
    """Records without repeats of their value within the delay; state is bounded by the delay, and no value is lost."""
    stream = read_stream(spark, topic).select("msg_offset", "publish_ts", "value")
    drain(start_recent_dedup(stream, "value", root, delay_seconds))
    return read_batch_partitions(spark, f"{root}/out", with_batch_id(stream.schema))


def join_topics(spark: SparkSession, clicks: Topic, items: Topic, root: str) -> DataFrame:
    """Every pair of a click and an item record with equal item-id fields, however far apart they were published."""
    item_id = CLICKS.columns.index("item_id")
    left = read_stream(spark, clicks).select(F.col("msg_offset").alias("click_offset"), unpack_plain(F.col("value"), CLICKS.columns)[item_id])
    right = read_stream(spark, items).select(F.col("msg_offset").alias("item_offset"), unpack_plain(F.col("value"), ITEMS.columns)[0])
    joined = salted_join(left, right, "item_id", "inner", JOIN_SALT_BUCKETS, salt_by=["click_offset"])
    return _to_files(spark, joined.select("click_offset", "item_offset", "item_id"), root)


def _cleanse_clicks(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Bring the cleansed clicks under ``root`` up to date, and return them as a stream."""
    folders = StreamFolders(root)
    quarantine, clean, schema = start_cleansing(spark, topic, CLICKS, folders)
    drain(quarantine, clean)
    return cleansed_stream(spark, folders, CLICKS, schema)


def enrich_from_catalogue(spark: SparkSession, topic: Topic, items: DataFrame, root: str) -> DataFrame:
    """Cleansed clicks joined to the cleansed ``items``, of which each call takes a snapshot; no join state is kept."""
    clicks = _cleanse_clicks(spark, topic, root).select(*CLICKS.columns, *places(CLICKS.name))
    joined = enrich_against_snapshot(spark, clicks, items, f"{root}/item-snapshot")
    return first_versions(_to_files(spark, joined, f"{root}/enriched")).select(*STAGING_COLUMNS)


def hourly_clicks(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Cleansed clicks per UTC hour of click time, as a running aggregate; late clicks count.

    A session's click on an item counts once, in the hour of the record that was read first.
    """
    clicks = _cleanse_clicks(spark, topic, root).dropDuplicates(list(CLICKS.dedup_keys))
    hour = F.window("event_timestamp", "1 hour").start.alias("window_start")
    counts = clicks.where(F.col("event_timestamp").isNotNull()).groupBy(hour).agg(F.count(F.lit(1)).alias("clicks"))
    drain(
        start_batch_partitions(
            counts, f"{root}/hourly", f"{root}/checkpoints/hourly", output_mode="update", state_partitions=default_state_partitions(spark)
        )
    )
    updates = read_output(spark, f"{root}/hourly", with_batch_id(counts.schema))
    # Each micro-batch writes the new totals of the hours it touched; the latest total wins.
    return updates.groupBy("window_start").agg(F.max_by("clicks", "batch_id").alias("clicks"))
