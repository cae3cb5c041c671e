"""Exact duplicates by a stateful stream with disk-backed keyed state.

The stream keeps one state row per digest and never lets it expire: how many
documents have shown the digest, the identifier of the one that stays and the
file that holds it. Where a digest has been seen before, the full texts are
compared, so two texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventprep.llm.shared import written
from eventprep.workspace import new_run_dir

#: State on disk; small logs of changes are kept instead of space set aside for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _stream_groups(arrivals: DataFrame, files_per_batch: int) -> DataFrame:
    """Run the keyed state over written ``arrivals (doc_id, digest, file)``; one row per digest."""
    spark = arrivals.sparkSession
    root = new_run_dir(spark, "exact-dedup")
    arrivals.write.parquet(f"{root}/arrivals")
    stream = spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{root}/arrivals")
    state = stream.groupBy("digest").agg(F.max(F.struct("doc_id", "file")).alias("stays"), F.count("*").alias("group_size"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/groups/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = state.writeStream.outputMode("update").trigger(availableNow=True).option("checkpointLocation", f"{root}/state").foreachBatch(keep).start()
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if not query.lastProgress:
        return spark.createDataFrame([], state.schema)
    # A digest's counts and survivors only grow, so its largest row is its last one.
    return spark.read.schema(state.schema).parquet(f"{root}/groups/batch=*").groupBy("digest").agg(F.max("stays").alias("stays"), F.max("group_size").alias("group_size"))


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest ``doc_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``kept_file`` (the file
    that the kept row was read from, empty if it came from none). NULL counts as the empty
    text. A row without ``doc_id`` stays only where no row with the same text has one.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    arrivals = written(texts.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("file")), "digests")
    groups = written(_stream_groups(arrivals, files_per_batch), "groups")

    hits = groups.where("group_size > 1").select("digest")
    compared = written(texts.withColumn("digest", digest(F.col("text"))).join(hits, "digest", "left_semi"), "hits")
    differing = written(compared.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("digest"), "differing")
    found = arrivals.join(groups, "digest").select("doc_id", "digest", "stays", "group_size")
    if not differing.isEmpty():
        by_text = compared.join(differing, "digest")
        own = by_text.groupBy("digest", "text").agg(F.max(F.struct("doc_id", F.lit("").alias("file"))).alias("stays"), F.count("*").alias("group_size"))
        found = found.join(differing, "digest", "left_anti").unionByName(by_text.join(own, ["digest", "text"]).select("doc_id", "digest", "stays", "group_size"))
    keep = F.col("stays.doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest", F.col("stays.file").alias("kept_file")
    )
