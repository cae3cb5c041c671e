"""Reporting views over the production click table.

All are keyed aggregations that Spark combines map-side; the approximate
ones use mergeable sketches (HyperLogLog++ and quantile summaries), so a
best-selling item or a large department costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventprep.functions.text import utc_date


def clicks_by_department_day(prod: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per (department, UTC day)."""
    return (
        prod.withColumn("day", utc_date("event_timestamp"))
        .groupBy("department_name", "day")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("visitor_id").alias("visitors"))
    )


def top_items(prod: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked items, ties by item_id ascending, with ``rank`` 1..n."""
    counts = prod.groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = counts.orderBy(F.col("clicks").desc(), F.col("item_id").asc_nulls_last()).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("clicks").desc(), F.col("item_id").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "clicks")


def also_clicked(prod: DataFrame, n: int = 5) -> DataFrame:
    """For each item the ``n`` others clicked in the most sessions with it, ties by id: ``item_id, rank, also_item_id, sessions``.

    Each pair is counted once and then read both ways.  A session with very many items
    makes many pairs, but both sides of the join come straight from a shuffle, so
    adaptive execution splits such a session over tasks.
    """
    seen = prod.select("session_id", "item_id").where(F.col("session_id").isNotNull() & F.col("item_id").isNotNull()).distinct()
    other = seen.select("session_id", F.col("item_id").alias("also_item_id"))
    pairs = seen.join(other, "session_id").where(F.col("item_id") < F.col("also_item_id"))
    counts = pairs.groupBy("item_id", "also_item_id").agg(F.count(F.lit(1)).alias("sessions"))
    both = counts.union(counts.select("also_item_id", "item_id", "sessions"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("sessions"), "also_item_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= n).select("item_id", "rank", "also_item_id", "sessions")


def device_source_mix(prod: DataFrame) -> DataFrame:
    """Clicks and share of all clicks per (device_type, redirection_source)."""
    total = prod.select(F.count(F.lit(1))).scalar()
    return (
        prod.groupBy("device_type", "redirection_source")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .withColumn("share", F.col("clicks") / total)
    )


def session_summary(prod: DataFrame) -> DataFrame:
    """Per session: clicks, distinct items and visitors, first and last click, clicked value."""
    return prod.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.min("event_timestamp").alias("first_click"),
        F.max("event_timestamp").alias("last_click"),
        F.sum("item_price").alias("clicked_value"),
    )


def distinct_visitors_approx(prod: DataFrame, log_buckets: int = 13) -> DataFrame:
    """Estimated distinct visitors per item, about 1 % off with the default 2**13 buckets.

    The sketches start as short lists, so the many items with few clicks stay small.
    """
    sketch = F.hll_sketch_agg("visitor_id", log_buckets)
    return prod.groupBy("item_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("visitors"))


def price_quantiles_approx(prod: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of item prices per department."""
    q = F.percentile_approx("item_price", [0.5, 0.9], accuracy)
    return (
        prod.where(F.col("item_price").isNotNull())
        .groupBy("department_name")
        .agg(q.alias("__q"))
        .select("department_name", F.col("__q")[0].alias("median_price"), F.col("__q")[1].alias("p90_price"))
    )
