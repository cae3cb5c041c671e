"""Assign rows to shards by jump consistent hashing.

A row's key alone decides its shard. The key draws a chain of ever larger shard
numbers; the row belongs to the last one below the number of shards. One more
shard can therefore only take rows into itself, and no table of ranges is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventprep.llm.shared import hash_range, running_total

#: Steps tried before the exact chain of full length; 40 shards take about four.
USUAL_STEPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, 0 to ``shards - 1``. Equal keys share a shard; NULL is a key too."""

    def jump(at, _):
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1
        further = F.floor((at["next"] + 1) * F.lit(float(2**31)) / draw)
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), further.alias("next"))).otherwise(at)

    def chain(steps: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    usual = chain(min(shards, USUAL_STEPS))
    if shards <= USUAL_STEPS:
        return usual["shard"].cast("int")
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(chain(shards)["shard"]).cast("int")


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Give every row its ``shard``, its ``slot`` in the shard and its ``grown_shard``.

    Returns the ``key``, ``size`` (UTF-8 bytes of ``text`` plus 16 for the record),
    ``text_crc32`` and the three numbers; other columns are ignored. Slots count from 0
    without gaps, in the order of the hashed key. ``grown_shard`` is where the row goes
    once there is one shard more. A NULL text counts as empty. Rows with equal or NULL
    keys share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col(key), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"), jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), F.col(key)).alias("_order"),
    )
    part = hash_range(F.col("_order"), documents.count() // shards)
    slotted = running_total(rows, "shard", part, ["_order", key, "text_crc32", "size"], F.lit(1), "slot")
    return slotted.select(key, "size", "text_crc32", "shard", "slot", "grown_shard")
