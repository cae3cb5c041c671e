"""Deduplication with bounded state that never loses a value.

A watermark would drop late records even where their value is new.  Here each
micro-batch is compared with the values seen within the delay, which are kept as a
small table beside the output: one row per value, dropped once it is older than
the newest record by more than the delay.  A late record whose value has been
forgotten comes out once more; no value is ever missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventprep.sources.files import delete_folder, read_output
from eventprep.streaming.sinks import start_batches, write_batch_partition


def drop_recent_repeats(batch: DataFrame, seen: DataFrame, value: str, delay_seconds: int) -> DataFrame:
    """Records of ``batch`` whose ``value`` occurs neither in ``seen`` nor in the batch within the delay before them.

    ``seen`` has each recent value and ``last``, the newest ``publish_ts`` read with it.
    NULL is a value.  Only the first record of each value and delay-long period can
    stay, so a value that fills a batch is reduced to those before any comparison.
    """
    period = F.floor(F.unix_seconds("publish_ts") / delay_seconds)
    record = F.struct("publish_ts", "msg_offset", *[c for c in batch.columns if c not in ("publish_ts", "msg_offset", value)])
    firsts = batch.groupBy(F.col(value).alias("__value"), period.alias("__period")).agg(F.min(record).alias("__first"), F.max("publish_ts").alias("__last"))
    before = F.max("__last").over(Window.partitionBy("__value").orderBy("__period").rowsBetween(Window.unboundedPreceding, -1))
    known = seen.select(F.col(value).alias("__known"), F.col("last").alias("__seen"))
    compared = firsts.withColumn("__before", before).join(known, F.col("__value").eqNullSafe(F.col("__known")), "left")
    latest = F.greatest("__before", "__seen")
    apart = F.unix_micros("__first.publish_ts") - F.unix_micros(latest) > delay_seconds * 1_000_000
    return compared.where(latest.isNull() | apart).select(*[F.col("__value" if c == value else f"__first.{c}").alias(c) for c in batch.columns])


def still_recent(batch: DataFrame, seen: DataFrame, value: str, delay_seconds: int) -> DataFrame:
    """``seen`` after ``batch``: each value's newest time, without those older than the newest of all by more than the delay."""
    both = seen.unionByName(batch.select(value, F.col("publish_ts").alias("last"))).groupBy(value).agg(F.max("last").alias("last"))
    newest = both.agg(F.max(F.unix_micros("last"))).first()[0]
    return both.where(F.unix_micros("last") >= F.lit(newest) - delay_seconds * 1_000_000)


def start_recent_dedup(stream: DataFrame, value: str, root: str, delay_seconds: int = 1800, available_now: bool = True) -> StreamingQuery:
    """Write ``stream`` without repeats of ``value`` within the delay to ``root/out``, resuming from ``root/checkpoint``.

    ``stream`` needs ``publish_ts`` and ``msg_offset``.  Each micro-batch leaves the seen values
    in a table of its own, so that it can be run again after a crash; tables that this call
    wrote are deleted when two newer ones exist.
    """
    spark = stream.sparkSession
    schema = T.StructType([stream.schema[value], T.StructField("last", T.TimestampType())])
    own: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_output(spark, f"{root}/seen/{batch_id - 1}", schema)
        batch = batch.persist()
        try:
            write_batch_partition(drop_recent_repeats(batch, seen, value, delay_seconds), batch_id, f"{root}/out")
            still_recent(batch, seen, value, delay_seconds).write.mode("overwrite").parquet(f"{root}/seen/{batch_id}")
        finally:
            batch.unpersist()
        own.append(f"{root}/seen/{batch_id}")
        if len(own) > 2:
            delete_folder(spark, own.pop(0))

    return start_batches(stream, handle, f"{root}/checkpoint", available_now=available_now)
