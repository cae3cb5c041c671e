"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns every unit
vector, and the vector goes to the bucket of the signed axis that it is nearest to.
Several rotations give several tables. A query looks into the buckets of its nearest
axes in every table, and all candidates there are ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventprep.llm.shared import sorted_groups, written

TABLES = 8
PROBES = 20
#: Most vectors and queries that are multiplied at once.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n = x.shape[1]
    half = 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        half *= 2
        x = x.reshape(len(x), n)
    return x / np.sqrt(n)


def axes(vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table)
    for _ in range(3):
        x = _hadamard(x * signs.choice([-1.0, 1.0], size))
    both = np.concatenate([x, -x], 1)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _hashed(rows: DataFrame, probes: int) -> DataFrame:
    """A row for every bucket that a vector belongs to or looks into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            for table in range(TABLES):
                for axis in axes(vectors, table, probes).T:
                    buckets = pa.array(axis.astype(np.int64) * TABLES + table)
                    yield pa.RecordBatch.from_arrays([buckets, batch.column("id"), batch.column("vector")], ["bucket", "id", "vector"])

    return rows.mapInArrow(run, f"bucket long, id long, vector {rows.schema['vector'].dataType.simpleString()}")


def _nearest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; ties go to the smaller id."""
    return np.lexsort([ids, -scores])[:k]


def _compare(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of queries and candidates, every query's ``k`` best."""
        for table in sorted_groups(batches, "block"):
            block, query, ids = (table.column(c).to_numpy() for c in ("block", "query", "id"))
            vectors = _matrix(table.column("vector"))
            cuts = np.flatnonzero(np.diff(block)) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(block)], strict=True):
                asks = start + np.flatnonzero(query[start:end])
                has = start + np.flatnonzero(~query[start:end])
                if not len(has):
                    continue
                rough = vectors[asks] @ vectors[has].T
                # The product of two matrices rounds by their shapes: it only chooses, with some slack.
                least = np.partition(rough, -k, axis=1)[:, -k] if len(has) > k else rough.min(1)
                for i, row, low in zip(asks, rough, least, strict=True):
                    near = has[row >= low - 1e-9 * (1 + abs(low))]
                    scores = (vectors[near] * vectors[i]).sum(1)
                    best = _nearest(scores, ids[near], k)
                    found.append((ids[i], ids[near][best], scores[best]))
            if found:
                lists = [pa.array([f[n] for f in found]) for n in range(3)]
                yield pa.RecordBatch.from_arrays(lists, ["query", "ids", "scores"])

    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's ``k`` best of all its blocks, a row for each."""
        for table in sorted_groups(batches, "query"):
            table = table.combine_chunks()
            sizes = np.diff(table.column("ids").combine_chunks().offsets.to_numpy())
            query = np.repeat(table.column("query").to_numpy(), sizes)
            ids, scores = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "scores"))
            order = np.lexsort([ids, -scores, query])
            query, ids, scores = query[order], ids[order], scores[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (query[1:] != query[:-1])
            query, ids, scores = query[new], ids[new], scores[new]
            place = np.arange(len(ids)) - np.searchsorted(query, query)
            yield pa.RecordBatch.from_arrays([pa.array(x[place < k]) for x in (query, ids, scores)], ["query", "near", "score"])

    return run


def _search(has: DataFrame, asks: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors that share a bucket with each query, compared in blocks."""
    parts = lambda df, most, out: df.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(out))
    # A row for every bucket: tables times signed axes, however many vectors there are.
    split = F.broadcast(written(parts(has, BLOCK_VECTORS, "wide").join(parts(asks, BLOCK_QUERIES, "high"), "bucket"), "buckets"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = has.join(split, "bucket").select("bucket", own("wide").alias("x"), all_of("high").alias("y"), F.lit(False).alias("query"), "id", "vector")
    blocks = blocks.union(asks.join(split, "bucket").select("bucket", all_of("wide").alias("x"), own("high").alias("y"), F.lit(True).alias("query"), "id", "vector"))
    blocks = blocks.select(F.xxhash64("bucket", "x", "y").alias("block"), "query", "id", "vector").repartition("block").sortWithinPartitions("block")
    lists = blocks.mapInArrow(_compare(k), "query long, ids array<long>, scores array<double>")
    return lists.repartition("query").sortWithinPartitions("query").mapInArrow(_merge(k), "query long, near long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. All rows but the query's
    own are candidates. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first, ties to the smaller ``vec_id``. The hashing suits vectors of about equal length.

    NULL and zero vectors, those with NULL or non-finite components, and those of another
    dimension than most take no part; neither do rows without ``vec_id``. Rows that repeat a
    ``vec_id`` are candidates each, but not for a query of that number.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))

    # Equal vectors are searched once. Only their k + 1 smallest ids can be among a query's k nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    classes = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    classes = written(classes.withColumn("id", F.element_at("members", 1)), "vectors")
    asked = written(rows.where("asks").select("vec_id", "vector"), "queries")
    queries = written(asked.select("vector").distinct().withColumn("id", F.monotonically_increasing_id()), "distinct_queries")

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))

    def named_nearest(has: DataFrame, asks: DataFrame) -> DataFrame:
        near = _search(has, asks, k + 1)
        members = near.join(classes.select(F.col("id").alias("near"), "members"), "near").select("query", "score", F.explode("members").alias("vec_id"))
        return written(members.withColumn("place", best).where(F.col("place") <= k + 1).drop("place"), "nearest")

    members = named_nearest(_hashed(classes.select("id", "vector"), 1), _hashed(queries.select("id", "vector"), PROBES))
    # Queries whose buckets held too few vectors are compared with all of them.
    full = members.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("id"))
    short = written(queries.join(full, "id", "left_anti"), "short_lists")
    if not short.isEmpty():
        together = lambda df: df.select(F.lit(0).cast("long").alias("bucket"), "id", "vector")
        more = named_nearest(together(classes), together(short))
        members = members.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(more)
    named = asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.join(members, "query").where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
