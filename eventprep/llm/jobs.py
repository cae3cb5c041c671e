"""The corpus operators applied to a folder of tables: each job takes ``(spark, tables_dir)``.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages``. Jobs that tokenise read
the rank file in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.llm import alignment, byte_bpe, exact_dedup, line_dedup, mixing, near_dedup, neighbours, quality, sharding, token_counts, toxicity, warc
from eventprep.llm.shared import written
from eventprep.llm.vocabularies import Vocabulary
from eventprep.workspace import new_run_dir

SHARDS = 40
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
#: Tokens that one training sequence holds.
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary, from ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate documents 0 (poor), 1 (well written but toxic) or 2 (good), and select those likely to be well written."""
    documents = _table(spark, tables_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic"))
    model = quality.fit(documents, _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")), grades=3)
    return quality.score(documents, model)


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1 and so on in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels no classifier sees: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, by a classifier that never saw the labels of a third of them."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents.where(~held_out()), _table(spark, tables_dir, "labels").where(~held_out()))
    predicted = (F.col("score") >= toxicity.CUT).cast("int").alias("predicted")
    return toxicity.score(documents, model).select("doc_id", held_out().alias("held_out"), "score", predicted, "threshold", "toxic")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, exactly or up to a few edits."""
    return line_dedup.duplicate_lines(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the documents into 40 shards by their id alone, and say which would move to a 41st."""
    sharded = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, and the one of each that stays."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive and describe the records that it gives back."""
    folder = new_run_dir(spark, "archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both show that nothing is lost."""
    ranks = read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks).select("doc_id", "ids"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def read_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """A tokenizer file from ``folder`` or ``TOKENIZER_DIR``."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence. Each run starts a cache of its own."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), read_vocabulary(PIECE_FILE), new_run_dir(spark, "token-cache"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def align_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of two vocabularies meet in every document, and how well its links agree with the whole corpus."""
    pair = read_vocabulary(RANK_FILE), read_vocabulary(PIECE_FILE)
    tokens = written(alignment.tokenize_both(_table(spark, tables_dir, "documents"), *pair), "tokens")
    strengths = alignment.link_strengths(tokens, alignment.pair_counts(tokens, *pair), *pair)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = alignment.align(tokens, *pair).select("row", "doc_id", "n_a", "n_b", "n_groups", digest)
    return aligned.join(strengths, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
