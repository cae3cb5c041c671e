"""Alignment of two tokenizers over the same texts, by coalescing the byte ranges of their tokens.

Tokens of both sides are sorted by where they start. A group ends where the next token starts at
or after the furthest end so far, which is where both sides end a token. Within a group, each
pair of overlapping tokens is a link. How often two ids are linked in the whole corpus tells which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import text_slices
from eventprep.llm.shared import written
from eventprep.llm.vocabularies import Vocabulary

#: Id pairs whose counts every task holds. No more can have a share of all links above one in this many.
FREQUENT_PAIRS = 1_000_000
#: Tokens aligned at once; bounds the memory of the arrays made per token.
SLICE_TOKENS = 50_000
#: Bytes of text encoded at once, for the same reason.
SLICE_BYTES = 500_000
#: An id pair as one number: the first side's id times this, plus the second's.
PAIR_BASE = 1 << 31

TOKENS = "row long, doc_id {id}, a_ids array<int>, b_ids array<int>"


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and the offsets that cut them by text."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets


class _Joined:
    """Bytes that the ids of several texts stand for, by text."""

    def __init__(self, tokens: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        taken = tokens.take(pa.array(ids))
        self.ends = np.frombuffer(taken.buffers()[1], np.int64, len(ids) + 1)[offsets]
        self.data = memoryview(taken.buffers()[2] or b"").cast("B")

    def __getitem__(self, i: int) -> memoryview:
        return self.data[self.ends[i] : self.ends[i + 1]]


def tokenize_both(documents: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Ids of every whole text in both vocabularies: ``row`` (a number for each), ``doc_id``, ``a_ids`` and ``b_ids``.

    ``b`` puts a space before each text, so ``a`` is given one too. A text that is NULL or empty,
    or that either side's tokens don't spell out byte by byte, has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast((a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [v.load() for v in shared.value]
        tokens = [pa.array(s.token_bytes, pa.large_binary()) for s in sides]
        for batch in batches:
            for first, last, _, _ in text_slices(batch.column("text"), SLICE_BYTES):
                texts = [t or "" for t in batch.column("text").slice(first, last - first).to_pylist()]
                found = [sides[0].encode([" " + t if t else t for t in texts]), sides[1].encode(texts)]
                spelt = [_Joined(t, *_flat(ids)) for t, ids in zip(tokens, found, strict=True)]
                whole = [bool(t) and spelt[0][i] == spelt[1][i] == b" " + t.encode() for i, t in enumerate(texts)]
                columns = [_flat([x if w else [] for x, w in zip(ids, whole, strict=True)]) for ids in found]
                lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), ids) for ids, offsets in columns]
                rows = [batch.column(c).slice(first, last - first) for c in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*rows, *lists], ["row", "doc_id", "a_ids", "b_ids"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, TOKENS.format(id=rows.schema["doc_id"].dataType.simpleString()))


@dataclass(frozen=True)
class Side:
    """One side's tokens of several texts laid end to end: ids, and the bytes where each starts and ends."""

    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def lay(cls, column: pa.ListArray, widths: np.ndarray) -> Side:
        offsets = column.offsets.to_numpy()
        ids = column.values.to_numpy()[offsets[0] : offsets[-1]]
        ends = np.cumsum(widths[ids])
        return cls(ids, offsets - offsets[0], ends - widths[ids], ends)


def groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token of ``a`` and of ``b``."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((starts,))
    reached = np.maximum.accumulate(ends[order])
    number = np.empty(len(order), np.int64)
    number[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])[: len(order)]
    return number[: len(a.ids)], number[len(a.ids) :]


def links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens, as positions in ``a`` and in ``b``."""
    first = np.searchsorted(b.ends, a.starts, "right")
    sizes = np.searchsorted(b.starts, a.ends, "left") - first
    before = np.cumsum(sizes) - sizes
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) + np.repeat(first - before, sizes)


def token_widths(*vocabularies: Vocabulary) -> list[np.ndarray]:
    """Bytes that each id stands for, by vocabulary."""
    return [np.array([len(t) for t in v.load().token_bytes]) for v in vocabularies]


def _slices(batches: Iterator[pa.RecordBatch], widths: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Side, Side]]:
    """Batches of token lists cut to about ``SLICE_TOKENS`` each, with both sides laid out."""
    for batch in batches:
        tokens = batch.column("a_ids").offsets.to_numpy()
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(tokens, tokens[first] + SLICE_TOKENS, "right")) - 1)
            part = batch.slice(first, last - first)
            yield part, *(Side.lay(part.column(c), w) for c, w in zip(("a_ids", "b_ids"), widths, strict=True))
            first = last


def align(tokens: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Groups of the rows of :func:`tokenize_both`: ``row``, ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups``.

    ``groups`` lists them in order, as in ``5,6|9;7|3,4``: ids of ``a`` before the bar and of
    ``b`` after it. It is empty for a text without tokens.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(token_widths(a, b))
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(map(len, shared.value))
        # Every id in decimal, with each mark that can follow it.
        parts = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)], pa.large_string())
        for batch, one, two in _slices(batches, shared.value):
            group = np.concatenate(groups(one, two))
            side = np.repeat([0, 1], [len(one.ids), len(two.ids)])
            order = np.lexsort((side, group))
            group, side = group[order], side[order]
            marks = np.full(len(order), 2)
            marks[:-1][(group[1:] == group[:-1])] = 0
            marks[:-1][(group[1:] == group[:-1]) & (side[1:] != side[:-1])] = 1
            stops = one.offsets + two.offsets
            marks[stops[1:][np.diff(stops) > 0] - 1] = 3
            texts = parts.take(pa.array(marks * size + np.concatenate([one.ids, two.ids])[order]))
            cuts = np.frombuffer(texts.buffers()[1], np.int64, len(order) + 1)[stops]
            listed = pa.LargeStringArray.from_buffers(len(stops) - 1, pa.py_buffer(cuts), texts.buffers()[2]).cast(pa.string())
            closed = np.concatenate([[0], np.cumsum(marks >= 2)])[stops]
            counts = [pa.array(np.diff(x), pa.int64()) for x in (one.offsets, two.offsets, closed)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *counts, listed], names)

    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"row long, doc_id {doc_id}, n_a long, n_b long, n_groups long, groups string")


def pair_counts(tokens: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """How many links hold each pair of ids: ``pair``, ``links``, and ``best`` where no pair with the same id of ``b`` has more."""
    shared = tokens.sparkSession.sparkContext.broadcast(token_widths(a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, one, two in _slices(batches, shared.value):
            left, right = links(one, two)
            found = np.unique(one.ids[left].astype(np.int64) * PAIR_BASE + two.ids[right], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["pair", "links"])

    counts = written(tokens.select("a_ids", "b_ids").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")), "pairs")
    b_id = (F.col("pair") % PAIR_BASE).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("links").alias("most"))
    return counts.withColumn("b_id", b_id).join(most, "b_id").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def link_strengths(tokens: DataFrame, counts: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Sum up the corpus-wide counts of each row's links: ``row``, ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` comes from :func:`pair_counts`. Pairs with more than one in ``FREQUENT_PAIRS`` of
    all links make up most of every text. They are few by that rule, so each task holds their
    counts; only links of rarer pairs are joined.
    """
    spark = tokens.sparkSession
    total = counts.agg(F.sum("links")).first()[0] or 0
    frequent = counts.where(F.col("links") * FREQUENT_PAIRS > total).toArrow().sort_by("pair")
    known = [frequent[c].to_numpy() for c in ("pair", "links", "best")]
    shared = spark.sparkContext.broadcast((token_widths(a, b), known))
    names = ["row", "pair", "times", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths, (pairs, sizes, best) = shared.value
        for batch, one, two in _slices(batches, widths):
            left, right = links(one, two)
            keys = one.ids[left].astype(np.int64) * PAIR_BASE + two.ids[right]
            stops = np.searchsorted(left, one.offsets)
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            held = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            sums = [np.diff(stops)]
            for values in (best, sizes):
                values = np.where(held, values[at], 0) if len(pairs) else np.zeros(len(keys), np.int64)
                sums.append(np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[stops]))
            rows = batch.column("row").to_numpy()
            # Each row's own sums stand under a number that no pair has, different for each row.
            nothing = np.zeros(len(rows), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (rows, -1 - rows, nothing, *sums)], names)
            rare = ~held
            if rare.any():
                owner = np.repeat(np.arange(len(rows)), np.diff(stops))[rare]
                order = np.lexsort((keys[rare], owner))
                owner, rare_keys = owner[order], keys[rare][order]
                begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (rare_keys[1:] != rare_keys[:-1])]))
                times = np.diff(np.append(begins, len(owner)))
                nothing = np.zeros(len(begins), np.int64)
                columns = (rows[owner[begins]], rare_keys[begins], times, nothing, nothing, nothing)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    found = tokens.select("row", "a_ids", "b_ids").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    joined = found.join(counts, "pair", "left")
    best = F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)
    strength = F.col("count_sum") + F.col("times") * F.coalesce("links", F.lit(0))
    return joined.groupBy("row").agg(F.sum("n_links").alias("n_links"), F.sum(best).alias("n_best"), F.sum(strength).alias("count_sum"))
