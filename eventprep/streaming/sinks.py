"""Streaming sinks and a helper to drain queries.

* :func:`start_files` -- append to a folder of files with Spark's file sink,
  exactly once through its commit log.
* :func:`start_jdbc_batches` -- stream into a database table, appending each
  micro-batch idempotently by batch id (or replacing the table).
* :func:`start_batch_partitions` -- write each micro-batch into its own
  ``batch_id=N`` partition, either replacing it (dynamic partition
  overwrite, so a replayed micro-batch replaces its own rows) or appending
  identical copies for a downstream stream to drop.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventprep.errors import PublishError
from eventprep.sources.files import read_output


@contextmanager
def query_settings(spark: SparkSession, state_partitions: int | None):
    """Session settings for the query started inside the block only.

    A streaming query copies the session's settings when it starts, and its
    first micro-batch records the shuffle-partition count -- the number of
    state partitions -- in the checkpoint for good.  Setting it here chooses
    that number deliberately instead of inheriting whatever the session holds.
    """
    if not state_partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def default_state_partitions(spark: SparkSession) -> int:
    """The session's ``spark.eventprep.statePartitions``, or else its ``spark.sql.shuffle.partitions``.

    The number is fixed in a query's checkpoint for good, so choose it for the
    size that the state will reach, not for the first run.
    """
    return int(spark.conf.get("spark.eventprep.statePartitions", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with query_settings(stream.sparkSession, state_partitions):
        return _trigger(writer, available_now, interval).start(path)


def write_batch_partition(
    batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet", replace: bool = True
) -> None:
    """Write ``batch`` into the ``batch_id`` partition of ``path``.

    With ``replace`` a replayed micro-batch overwrites its own partition
    (dynamic partition overwrite), so the folder holds each batch once.  Without
    it the batch is appended and a replay leaves identical copies for readers
    to drop; use that when another stream reads the folder, since an overwrite
    would delete files under a running reader.
    """
    writer = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.partitionBy("batch_id").format(fmt)
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    else:
        writer.mode("append").save(path)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``handle``, which must take a replayed one without harm."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    with query_settings(stream.sparkSession, state_partitions):
        return _trigger(writer, available_now, interval).start()


def start_batch_partitions(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    interval: str | None = None,
    fmt: str = "parquet",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    replace: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(transform(batch) if transform else batch, batch_id, path, fmt, replace)

    return start_batches(stream, handle, checkpoint, output_mode, available_now, interval, state_partitions)


def start_jdbc_batches(
    stream: DataFrame,
    table,
    checkpoint: str,
    mode: str = "append",
    output_mode: str = "append",
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream into a JDBC table (a :class:`~eventprep.sources.jdbc.JdbcTable`).

    ``mode="append"`` (default) appends each micro-batch idempotently, tagged
    with its batch id; ``mode="overwrite"`` replaces the whole table with every
    micro-batch, so only the last micro-batch survives -- use it only when one
    micro-batch carries everything.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if mode == "append":
            table.replace_batch(spark, batch, batch_id)
        else:
            table.replace(spark, batch)

    return start_batches(stream, handle, checkpoint, output_mode, available_now, interval, state_partitions)


def drain(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; raise if any failed."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        exc = q.exception()
        if exc is not None:
            raise PublishError(f"streaming query {q.name or q.id} failed: {exc}")


def read_batch_partitions(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Rows written by :func:`start_batch_partitions`, without the batch_id column.

    With ``schema`` (including ``batch_id``) a folder that no micro-batch
    created reads as empty.
    """
    if schema is not None:
        return read_output(spark, path, schema, fmt).drop("batch_id")
    return spark.read.format(fmt).load(path).drop("batch_id")
