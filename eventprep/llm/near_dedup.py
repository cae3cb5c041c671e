"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles. A tree starts with all sets at its root.
At every node a few coordinates of the sets' MinHash signatures are chosen, and
the sets branch by the minwise tokens that they hold there, so similar sets are
likely to follow a common path. Nodes with few open pairs left are compared
exhaustively. Independent trees bring the chance to miss a pair near zero, and
each link is confirmed on the full sets.

Only the links that connect documents matter for the groups, so a first node
compares its members with one leader. After those links are joined into groups,
only members outside a node's largest group are compared with the whole node. There a
pair leaves its task only if samples of both sets agree too, and members that are
surely linked count as one group at once. A thousand near copies thus cost
thousands of links, not a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.components import connected_components
from eventprep.llm.hashed_text import hash_words, mix, text_slices
from eventprep.llm.shared import id_filter, passing, sorted_groups, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Coordinates of a signature.
COORDINATES = 64
TREES = 12
#: A node with more sets outside its largest group branches again, down to the deepest level.
#: To compare a set with about so many others takes as long as to send it down one more branch.
SMALL_NODE = 1024
LEVELS = 3
#: Sets on either side of one exhaustive comparison.
BLOCK = 1024
#: Share of equal coordinates below which a pair isn't confirmed on full sets; at
#: similarity 0.75 a signature falls below it about once in 200,000 pairs.
LEAST_ESTIMATE = 0.5
#: Smallest shingle hashes of a set that its sample holds; most sets are held whole.
SAMPLE = 512
#: Similarity of samples, in percent, below which a pair of larger sets isn't confirmed:
#: five standard deviations under the similarity asked for.
LEAST_SAMPLED_PERCENT = 65

_STEPS = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle count as one."""
    for first, last, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        n = len(words.hashes)
        padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        joined = np.zeros(n, np.uint64)
        for k, step in enumerate(_STEPS):
            joined += padded[k : k + n] * step
        joined = mix(joined)
        for start, end in zip(words.starts[:-1], words.starts[1:], strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(joined[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield mix(np.array([(words.hashes[start:end] * _STEPS[: end - start]).sum() + np.uint64(end - start)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest permuted hash of each set under every seed, a row per set; empty sets give zeros."""
    out = np.zeros((len(sets), COORDINATES), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        tokens = np.concatenate([sets[i] for i in full]).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for k in range(COORDINATES):
            out[full, k] = np.minimum.reduceat((tokens ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint32(1)), starts)
    return out.view(np.int32)


def _samples(sets: list[np.ndarray]) -> pa.ListArray:
    """The upper halves of the smallest hashes of each set, in order."""
    smallest = [(s[:SAMPLE] >> np.uint64(32)).astype(np.uint32) for s in sets]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, smallest)]).astype(np.int32), np.concatenate(smallest).view(np.int32))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, done = [], 0
        for i, s in enumerate(shingle_sets(batch.column("text")), 1):
            sets.append(s)
            if i == batch.num_rows or i - done >= 1000:
                signatures = _signatures(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, i - done),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, signatures.size + 1, COORDINATES, dtype=np.int32), signatures.ravel()),
                        _samples(sets),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "sample"],
                )
                sets, done = [], i


def _full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ``id`` is in ``ids``, and of a few others.

    A filter holds the other texts back where they are read, so that no text is shuffled.
    """
    shared = id_filter(ids.select(F.xxhash64("id").alias("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = passing(batch, shared.value)
            for first, last, *_ in text_slices(wanted.column("text")):
                rows = wanted.slice(first, last - first)
                sets = list(shingle_sets(rows.column("text")))
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))], ["id", "shingles"]
                )

    known = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("id"))
    full = written(known.mapInArrow(run, "id long, shingles array<long>"), "sets")
    shared.destroy()
    return full


def _roots() -> list[tuple[int, int]]:
    """Tree and coordinate of every first branch: 4/3 of a coordinate a tree, the inverse of the similarity."""
    return [(tree, k % COORDINATES) for tree in range(TREES) for k in range(5 * tree, 5 * tree + (2 if tree % 3 == 0 else 1))]


def _estimated(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs ``(a, b)`` whose signatures differ too much."""
    own = lambda side: sets.select(F.col("id").alias(side), F.col("signature").alias(f"signature_{side}"))
    same = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(own("a"), "a").join(own("b"), "b").where(same >= LEAST_ESTIMATE * COORDINATES).select("a", "b")


def _agreeing(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In how many of the 64 one-byte coordinates each signature equals ``one``; eight are added at once."""
    lanes = (signatures == one).view(np.uint64).sum(1)
    return (lanes * np.uint64(0x0101010101010101)) >> np.uint64(56)


def _sampled(hashes: np.ndarray, starts: np.ndarray, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sets may be similar enough to set ``i`` by their samples, and which surely are.

    Two samples are compared up to the largest hash that both cover. Sets held whole are thus
    compared exactly, but for a rare collision of half hashes, which only adds to what they share.
    """
    own = hashes[starts[i] : starts[i + 1]]
    sizes = starts[others + 1] - starts[others]
    before = np.cumsum(sizes) - sizes
    theirs = hashes[np.repeat(starts[others] - before, sizes) + np.arange(sizes.sum())]
    covered = lambda size, last: np.where(size < SAMPLE, np.uint32(2**32 - 1), last)
    limit = np.minimum(covered(sizes, hashes[starts[others + 1] - 1]), covered(len(own), own[-1]))
    counted = theirs <= np.repeat(limit, sizes)
    shared = counted & (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs)
    common = np.add.reduceat(shared.astype(np.int64), before)
    union = np.add.reduceat(counted.astype(np.int64), before) + np.searchsorted(own, limit, "right") - common
    whole = (sizes < SAMPLE) & (len(own) < SAMPLE)
    similar = 100 * common >= np.where(whole, SIMILARITY_PERCENT, LEAST_SAMPLED_PERCENT) * union
    return similar, whole & (100 * (common - 1) >= SIMILARITY_PERCENT * (union + 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of similar sets in each block, from its members outside the largest group to all others."""
    for table in sorted_groups(batches, "block"):
        table = table.combine_chunks()
        block, ids, group, rest, every = (table.column(c).to_numpy() for c in ("block", "id", "component", "rest", "every"))
        group = group.copy()
        signatures = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        samples = table.column("sample").combine_chunks()
        hashes = samples.flatten().to_numpy().view(np.uint32)
        starts = np.concatenate([[0], np.cumsum(samples.value_lengths().to_numpy())])
        cuts = np.flatnonzero(np.diff(block)) + 1
        pairs = [np.zeros((2, 0), np.int64)]
        for start, end in zip([0, *cuts], [*cuts, len(block)], strict=True):
            mine = np.arange(start, end)
            everyone, inside = mine[every[start:end]], group[start:end]
            for i in mine[rest[start:end]]:
                other = everyone[group[everyone] != group[i]]
                other = other[_agreeing(signatures[other], signatures[i]) >= LEAST_ESTIMATE * COORDINATES]
                if len(other):
                    similar, surely = _sampled(hashes, starts, i, other)
                    pairs.append(np.stack([np.minimum(ids[i], ids[other[similar]]), np.maximum(ids[i], ids[other[similar]])]))
                    inside[np.isin(inside, group[other[surely]])] = group[i]
        a, b = np.unique(np.concatenate(pairs, 1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _outside_largest(inside: DataFrame, sets: DataFrame, samples: DataFrame) -> DataFrame:
    """Similar pairs in each node between a member outside its largest group and a member of another group."""
    parts = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    rows = written(inside, "inside").withColumns({"wide": parts("size"), "high": parts("rests")})
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    outside, alone = F.col("component") != F.col("lead"), (F.col("wide") == 1) & (F.col("high") == 1)
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # In a node of one block, a member's row stands on both sides.
    every = rows.select("node", "id", "component", (alone & outside).alias("rest"), F.lit(True).alias("every"), dealt("wide").alias("x"), upto("high").alias("y"))
    rest = rows.where(~alone & outside).select("node", "id", "component", F.lit(True).alias("rest"), F.lit(False).alias("every"), upto("wide").alias("x"), dealt("high").alias("y"))
    # One byte of each coordinate tells different ones apart well enough.
    short = F.transform("signature", lambda x: (x.bitwiseAND(F.lit(255)) - 128).cast("tinyint")).alias("signature")
    marks = written(sets.join(rows.select("id").distinct(), "id").join(samples, "id").select("id", short, "sample"), "marks")
    blocks = every.union(rest).select(F.xxhash64("node", "x", "y").alias("block"), "id", "component", "rest", "every").join(marks, "id")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep those of the written ``pairs`` whose full shingle sets are similar enough."""
    full = _full_sets(documents, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    own = lambda side: full.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = F.size("shingles_a") + F.size("shingles_b")
    return (
        pairs.join(own("a"), "a").join(own("b"), "b").select("a", "b", common.alias("common"), both.alias("both"))
        .where(100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("both") - F.col("common"))).select("a", "b").distinct()
    )


def _named(df: DataFrame, key: str, groups: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the group of the set in ``key``, which is its own id where no link reaches it."""
    groups = groups.select(F.col("id").alias("_id"), F.col("component").alias("_c"))
    return df.join(groups, F.col(key) == F.col("_id"), "left").withColumn(out, F.coalesce("_c", key)).drop("_id", "_c")


def _link_leaders(members: DataFrame, sets: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the members ``(node, id, size)`` of each node with its leader: the pairs compared, and those that are similar.

    The leader is the member that shares tokens with the most others. In a group of edited copies that
    is one near its middle, the same in most nodes, so few pairs link most of the group.
    """
    shared = members.groupBy("id").agg(F.sum("size").alias("shared"))
    first = F.max(F.struct("shared", (-F.col("id")).alias("id")))["id"]
    leaders = written(members.join(shared, "id").groupBy("node").agg((-first).alias("leader")), "leaders")
    led = members.join(leaders, "node").where("id <> leader")
    pairs = led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    tested = written(_estimated(pairs, sets), "pairs")
    return tested, written(_confirmed(tested, texts), "links")


def _descend(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Branch nodes until each has few members outside its largest group; returns the rows to compare.

    Members of one group are connected already, so a large group of near copies stays where it is.
    """
    small = []
    for level in range(1, LEVELS + 1):
        members = written(_named(members.select("node", "id"), "id", groups, "component"), "members")
        parts = members.groupBy("node", "component").agg(F.count("*").alias("n"))
        nodes = parts.groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("most"))
        nodes = nodes.select("node", "size", F.col("most.component").alias("lead"), (F.col("size") - F.col("most.n")).alias("rests"))
        nodes = written(nodes.where("rests > 0"), "nodes")
        large = F.col("rests") > (SMALL_NODE if level < LEVELS else float("inf"))
        small.append(members.join(nodes.where(~large), "node"))
        open_ = nodes.where(large).select("node")
        if open_.isEmpty():
            break
        # One coordinate more, and a second one in every third node.
        tries = F.when(F.pmod(F.xxhash64("node"), F.lit(3)) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        branch = members.join(open_, "node").select("node", "id", F.explode(tries).alias("try")).join(sets, "id")
        at = F.pmod(F.xxhash64("node", "try"), F.lit(COORDINATES)).cast("int")
        members = branch.select(F.xxhash64("node", "try", F.get("signature", at)).alias("node"), "id")
    return reduce(DataFrame.union, small)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 0.75 similar.

    Reads ``doc_id`` and ``text`` of every row; other columns are ignored. Returns one
    row per document: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest ``doc_id`` that links reach) and ``kept`` (whether that is its own).

    A text without words, or NULL, has an empty set and links with nothing. A row
    without a ``doc_id`` can't be linked: its ``component_id`` is NULL and it is kept.
    Rows that repeat a ``doc_id`` count as one document with several texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, sample array<int>"), "signatures"
    )
    # Documents with equal sets are one from here on, under their smallest id.
    same = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    same = written(same, "equal_sets")
    first = F.col("doc_id") == F.col("id")
    sets = written(described.join(same, ["set_a", "set_b"]).where(first).select("id", "signature").dropDuplicates(["id"]), "distinct_sets")

    tokens = [F.xxhash64(F.lit(tree), F.lit(k), F.get("signature", F.lit(k))) for tree, k in _roots()]
    roots = sets.select(F.explode(F.array(*tokens)).alias("node"), "id")
    roots = written(roots.join(roots.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node"), "roots")
    tested, links = _link_leaders(roots, sets, texts)
    inside = _descend(roots, connected_components(links), sets)
    # Pairs that were refused above meet again here; their full sets need no second look.
    samples = described.where("n_shingles > 0").select(F.col("doc_id").alias("id"), "sample")
    others = _outside_largest(inside, sets, samples).join(tested, ["a", "b"], "left_anti")
    groups = connected_components(links.union(_confirmed(written(others, "pairs"), texts)))

    reached = same.join(groups.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
    reached = reached.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        described.drop("signature", "sample").join(written(reached, "reached"), ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
