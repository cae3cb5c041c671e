"""Helpers that several corpus operators use: written hand-over tables, filters by id, sorted groups, running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventprep.workspace import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that every executor can reach, instead of
    computing ``df`` again or losing it with an executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a filter by id. A full filter lets more rows pass.
FILTER_BITS = 1 << 27


def id_filter(hashed: DataFrame) -> Broadcast:
    """A bit for each hashed ``id`` in the table, in a filter of fixed size that every executor gets."""
    place = F.pmod(F.col("id"), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(32)).cast("int"))
    found = hashed.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return hashed.sparkSession.sparkContext.broadcast(words)


def passing(batch: pa.RecordBatch, words: np.ndarray) -> pa.RecordBatch:
    """The rows whose hashed ``id`` has its bit in the filter: all that were put in, and a few others."""
    at = batch.column("id").to_numpy() % FILTER_BITS
    return batch.filter(pa.array((words[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of a stream of batches that is sorted by ``key``, a few groups at a time.

    Every yielded table holds complete groups only. Memory is bounded by one batch
    plus one group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[0].column(key)[0].as_py() != keys[-1] or not held and keys[0] != keys[-1]:
            last = int(np.searchsorted(keys, keys[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


#: Rows that one task sorts to number them.
ROWS_PER_RANGE = 20_000


def hash_range(hashed: Column, rows: int) -> Column:
    """Number of the range that an evenly spread 64-bit hash falls in, about ``ROWS_PER_RANGE`` of ``rows`` in each."""
    bits = max(1, (rows // ROWS_PER_RANGE).bit_length())
    return F.shiftright(hashed, 64 - bits)


def running_total(df: DataFrame, group: str, part: Column, order: list[str], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the same ``group``.

    Rows are ordered by ``part``, a number that cuts a group into ranges, and then by
    ``order``. Each range is summed first, so the running sum of a group of any size
    brings no more than one range of it into a task. Rows equal in ``order`` may swap
    places. ``group`` must not be NULL.
    """
    df = df.withColumns({"_part": part, "_amount": amount.cast("long")})
    sums = df.groupBy(group, "_part").agg(F.sum("_amount").alias("_sum"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier(Window.partitionBy(group).orderBy("_part"))), F.lit(0))
    inside = F.coalesce(F.sum("_amount").over(earlier(Window.partitionBy(group, "_part").orderBy(*order))), F.lit(0))
    return (
        df.withColumn("_inside", inside)
        .join(sums.select(group, "_part", before.alias("_before")), [group, "_part"])
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_part", "_amount", "_before", "_inside")
    )
