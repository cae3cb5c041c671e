"""Profiles of dirty input: unreadable values, reject reasons, bad messages.

These answer "what is wrong with the feed, and how often" so the source can
be fixed.  All are aggregations over built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventprep.functions.keys import NULL_MARKERS, null_key_reason
from eventprep.functions.messages import field_count, split_plain
from eventprep.functions.parse import parse_timestamp


def unreadable_values(df: DataFrame, column: str, parsed: Column) -> DataFrame:
    """Distinct stored texts of ``column`` that are not NULL but parse to NULL, with ``rows``."""
    return (
        df.select(column, parsed.alias("__parsed"))
        .where(F.col(column).isNotNull() & F.col("__parsed").isNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reject_reasons(
    df: DataFrame, dataset: str, key_columns: Iterable[str], markers: tuple[str, ...] = NULL_MARKERS
) -> DataFrame:
    """Rows per (dataset, key_column, reason) for keys that fail the null-key test.

    ``df`` should already be normalised as the load normalises it.  A row
    defective in two key columns counts once in each.
    """
    per_column = F.array(
        *[
            F.struct(F.lit(k).alias("key_column"), null_key_reason(k, markers).alias("reason"))
            for k in key_columns
        ]
    )
    return (
        df.select(F.inline(per_column))
        .where(F.col("reason").isNotNull())
        .groupBy("key_column", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dataset).alias("dataset"), "key_column", "reason", "rows")
    )


def value_changes(df: DataFrame, key: str, value: str, prefix: str = "price") -> DataFrame:
    """Keys with two or more distinct non-NULL values: count, minimum and maximum."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(F.col(value)).alias(f"{prefix}s"),
            F.min(value).alias(f"min_{prefix}"),
            F.max(value).alias(f"max_{prefix}"),
        )
        .where(F.col(f"{prefix}s") >= 2)
    )


def malformed_messages(messages: DataFrame, expected_fields: int, sep: str = ",") -> DataFrame:
    """Records whose plain-form value does not split into ``expected_fields`` pieces, or is NULL."""
    n = field_count(F.col("value").cast("string"), sep)
    return messages.select("msg_offset", n.alias("field_count")).where(
        F.col("field_count").isNull() | (F.col("field_count") != expected_fields)
    )


def republished_messages(messages: DataFrame) -> DataFrame:
    """Records repeating an earlier record's value bytes, with the first offset of that value.

    The first offset per repeated value is an aggregation (combined map-side),
    joined back on the value; a value repeated very often is split by adaptive
    skew handling rather than processed in one task.
    """
    first = messages.groupBy("value").agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("__n"))
    first = first.where(F.col("__n") > 1).select(F.col("value").alias("__value"), "first_offset")
    joined = messages.select("msg_offset", "value").join(
        first, F.col("value").eqNullSafe(F.col("__value")), "inner"
    )
    return joined.where(F.col("msg_offset") > F.col("first_offset")).select("msg_offset", "first_offset")


def offset_gaps(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Runs of offsets missing inside each topic partition, with the publish times around them.

    Records expired before a load reached them leave such runs.  Offsets are compared
    within blocks of ``block`` offsets, and then the edges of the blocks with each
    other, so the largest partition is spread over many tasks.
    """
    here = F.struct(F.col("msg_offset").alias("offset"), F.col("publish_ts").alias("at"))
    rows = messages.select("topic_partition", F.floor(F.col("msg_offset") / block).alias("block"), here.alias("here"))
    edges = rows.groupBy("topic_partition", "block").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    inside = Window.partitionBy("topic_partition", "block").orderBy("here")
    across = Window.partitionBy("topic_partition").orderBy("block")
    steps = rows.select("topic_partition", "here", F.lead("here").over(inside).alias("next")).union(
        edges.select("topic_partition", "here", F.lead("first").over(across).alias("next"))
    )
    missing = F.col("next.offset") - F.col("here.offset") - 1
    return steps.where(missing > 0).select(
        "topic_partition",
        (F.col("here.offset") + 1).alias("first_missing"),
        (F.col("next.offset") - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("here.at").alias("published_before"),
        F.col("next.at").alias("published_after"),
    )


def publish_lag(
    messages: DataFrame, time_field: int, pattern: str, tz: str = "UTC", sep: str = ","
) -> DataFrame:
    """Whole seconds (rounded down) from the record's own time field to its publish time."""
    event_text = F.get(split_plain(F.col("value"), sep), time_field)
    event_ts = parse_timestamp(event_text, pattern, tz)
    micros = F.unix_micros(F.col("publish_ts")) - F.unix_micros(event_ts)
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return messages.select("msg_offset", lag.alias("lag_seconds")).where(F.col("lag_seconds").isNotNull())
