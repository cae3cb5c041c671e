"""Prepare documents for training: filter, deduplicate, mix and tokenise them in one run.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept.
All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from eventprep.llm.jobs import read_ranks
from eventprep.llm.shared import written


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the documents has it in any case of letters."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _having(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``; a missing id counts as an id."""
    kept = _free(docs, "_kept")
    ids = ids.select(F.col("doc_id").alias(kept)).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _having(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _having(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents, so that every source comes near its target."""
    doc, times, copy = (_free(docs, name) for name in ("_doc", "_copies", "_copy"))
    copies: Column = mixing.copies_taken(F.col("taken"), F.col("size"))
    mixed = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias(doc)).agg(F.max(copies).alias(times)).where(F.col(times) > 0)
    taken = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col(doc)))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*(F.col(f"`{c}`") for c in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the byte offset at which each token ends."""
    return byte_bpe.encode(docs, read_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``tables_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
