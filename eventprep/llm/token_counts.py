"""Token counts from a cache keyed by digests of the text and of the tokenizer.

A text is encoded once for each version of a tokenizer: later runs, and copies within a run,
find its count under the text's digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventprep.llm.hashed_text import text_slices
from eventprep.llm.shared import written
from eventprep.llm.vocabularies import Vocabulary
from eventprep.sources.files import read_output

CACHE_SCHEMA = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())])


def encode_lengths(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Number of tokens of every ``text``, beside its ``digest``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value.load()
        for batch in batches:
            column = batch.column("text")
            # A few megabytes at a time, so that the lists of ids stay small.
            for first, last, _, _ in text_slices(column):
                counts = [len(ids) for ids in tokenizer.encode(column.slice(first, last - first).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("digest").slice(first, last - first), pa.array(counts, pa.int64())], CACHE_SCHEMA.names)

    return texts.select("digest", "text").mapInArrow(run, CACHE_SCHEMA)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, cache: str) -> DataFrame:
    """Count the tokens of every whole ``text``: returns ``doc_id``, ``n_bytes`` and ``n_tokens``.

    ``cache`` is a folder that all executors reach. Counts found there are taken as they are;
    every other distinct text is encoded once and its count added. Runs that share a cache may
    overlap: a text that both encode is stored twice with the same count.

    A NULL text counts as empty, and an empty one has no tokens. Each row gives one row, also
    where ids are missing or repeated. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={vocabulary.digest}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")

    rows = written(documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), "text-digests")
    stored = read_output(spark, folder, CACHE_SCHEMA)
    missing = written(rows.select("digest").distinct().join(stored, "digest", "left_anti"), "missing-digests")
    # Copies meet in each task before the shuffle. A few missing digests are broadcast, by their
    # size on disk, and then only their texts are shuffled at all.
    texts = documents.select(digest, text.alias("text")).groupBy("digest").agg(F.min("text").alias("text"))
    encode_lengths(texts.join(missing, "digest", "left_semi"), vocabulary).write.mode("append").parquet(folder)

    counts = read_output(spark, folder, CACHE_SCHEMA).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
