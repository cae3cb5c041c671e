"""Near-duplicate lines by a segment-partition edit join.

How many edits two lines may be apart grows with their length. If they differ by at most
``t`` edits and one is cut into ``t + 1`` segments, the other holds at least one of them
unchanged, near the same place. So every line is looked up under the substrings of its own
that could be such a segment. In long lines these are too many. There each window as long
as a segment is named by the piece in it with the smallest hash, which neighbouring
windows mostly share, so that keys grow with the line and not with the square of its edits.

Lines that meet under a key are compared by sketches first. An edit changes few bits of a
sketch, so no near line is lost, and only texts of likely pairs are brought together, to be
verified by a banded edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import first_bytes, mix, text_slices
from eventprep.llm.shared import id_filter, passing, sorted_groups, written

#: Edits (characters inserted, deleted or replaced) up to which lines of any length count as near duplicates.
EDITS = 1
#: Longer lines may be one edit apart for each so many characters of the shorter one.
CHARACTERS_PER_EDIT = 50
#: Shorter lines are only compared for equality.
LEAST_CHARACTERS = 20
#: From this length on, windows are named by their smallest piece.
LONG = 4 * CHARACTERS_PER_EDIT
#: Long lines only meet those of the same range of lengths, or of the next if they are near its end.
LENGTH_RANGE = 64
#: Bits of a sketch, and how many of them one edit can change: it takes away two pairs of neighbouring characters and adds two.
SKETCH_BITS = 256
BITS_PER_EDIT = 4
#: Pairs that are verified together, about; each of their texts is brought there once.
BLOCK_PAIRS = 20_000
#: Bytes of text handled at once; their hashes fit a processor's cache.
SLICE_BYTES = 200_000


def allowed_edits(length: Column, edits: int) -> Column:
    """Edits up to which a line counts as near to one of ``length`` characters that is no longer."""
    return F.greatest(F.lit(edits), F.floor(length / CHARACTERS_PER_EDIT).cast("int"))


def _class(length: Column) -> Column:
    """The least length of a line's class; all lines of a class have segments of one size."""
    per = CHARACTERS_PER_EDIT
    step = F.when(length < per, 1).when(length < 2 * per, per // 5).otherwise(per)
    return F.least(length - F.pmod(length, step), F.lit(LONG)).cast("int")


def _short_keys(line: Column, length: Column, edits: int, shortest: int) -> Column:
    """Keys of a line's own segments, and of the substrings that an equally long or shorter line near to it could hold as its segment."""

    def moved(least: Column) -> Column:
        most = allowed_edits(least, edits)
        size = F.floor(least / (most + 1)).cast("int")
        # Some segment i is unchanged with exactly i edits before it, and so with no more than the rest after it.
        starts = lambda i: F.sequence(i * size - F.least(i, most - i), i * size + i)
        key = lambda i, at: F.xxhash64(least, i, F.substring(line, at + 1, size))
        return F.flatten(F.transform(F.sequence(F.lit(0), most), lambda i: F.transform(starts(i), lambda at: key(i, at))))

    shorter = F.sequence(F.greatest(length - allowed_edits(length, edits), F.lit(shortest)), length)
    classes = F.filter(F.array_distinct(F.transform(shorter, _class)), lambda least: least < LONG)
    return F.flatten(F.transform(classes, moved))


def _long_keys(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """A row for each different smallest piece of a window, for each different long line of a batch."""
    size = LONG // (max(edits, LONG // CHARACTERS_PER_EDIT) + 1)
    piece = max(1, 2 * size // 5)
    windows = size - piece + 1
    for batch in batches:
        _, once = np.unique(batch.column("id").to_numpy(), return_index=True)
        batch = batch.take(pa.array(once))
        for first, last, data, offsets in text_slices(batch.column("line"), SLICE_BYTES):
            smallest = first_bytes(data, piece)
            reach = 1
            while reach < windows:
                step = min(reach, windows - reach)
                smallest = np.minimum(smallest[:-step], smallest[step:])
                reach += step
            new = np.append(True, smallest[1:] != smallest[:-1])
            new[offsets[:-1]] = True
            at = np.flatnonzero(new)
            line = np.searchsorted(offsets, at, "right") - 1
            inside = at + size <= offsets[line + 1]
            at, line = at[inside], line[inside]
            lengths = batch.column("length").to_numpy()[first:last]
            ranges = lengths // LENGTH_RANGE
            more = (lengths + np.maximum(edits, lengths // CHARACTERS_PER_EDIT)) // LENGTH_RANGE - ranges + 1
            copies = more[line]
            number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            at, line = np.repeat(at, copies), np.repeat(line, copies)
            keys = mix(smallest[at] + mix((ranges[line] + number + 1).astype(np.uint64))).view(np.int64)
            ids = batch.column("id").to_numpy()[first:last]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(lengths[line]), pa.array(ids[line])], ["key", "length", "id"])


def _sketches(column: pa.Array) -> np.ndarray:
    """For each text, whether the pairs of neighbouring characters that fall on each bit are odd in number."""
    out = [np.zeros((0, SKETCH_BITS // 8), np.uint8)]
    for first, last, data, _ in text_slices(column, SLICE_BYTES):
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = pc.utf8_length(column.slice(first, last - first)).to_numpy(zero_copy_only=False)
        line = np.repeat(np.arange(last - first), lengths)
        bits = (mix((characters[:-1] << np.uint64(32)) + characters[1:]) % np.uint64(SKETCH_BITS)).astype(np.int64)
        own = line[:-1] == line[1:]
        counts = np.bincount((line[:-1] * SKETCH_BITS + bits)[own], minlength=(last - first) * SKETCH_BITS)
        out.append(np.packbits((counts & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1))
    return np.concatenate(out)


def _alike(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Pairs of lines under one key whose lengths and sketches allow them to be near; rows are sorted by key and length."""
    for table in sorted_groups(batches, "key"):
        key, length, ids, least = (table[c].to_numpy() for c in ("key", "length", "id", "least"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(key), -1)
        most = np.maximum(edits, length // CHARACTERS_PER_EDIT)
        left, step = np.arange(len(key)), 1
        while len(left := left[left + step < len(key)]):
            right = left + step
            met = (key[left] == key[right]) & (length[right] - length[left] <= most[left])
            left, right = left[met], right[met]
            # Lines with the same least key meet there too.
            here = (least[left] != least[right]) | (least[left] == key[left])
            a, b = left[here], right[here]
            near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64) <= BITS_PER_EDIT * most[a]
            a, b = ids[a[near]], ids[b[near]]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(key[left[here][near]])], ["a", "b", "key"])
            step += 1


def _needed(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``lines`` whose ``id`` is in ``ids``, and a few others: a filter of fixed size, so that other texts are never shuffled."""
    shared = id_filter(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield passing(batch, shared.value)

    return lines.mapInArrow(run, lines.schema)


def within_edits(a: Column, b: Column, edits: Column | int) -> Column:
    """Whether two strings are at most ``edits`` edits apart."""
    return F.call_function("levenshtein", a, b, F.lit(edits)) >= 0


def duplicate_lines(documents: DataFrame, edits: int = EDITS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Find the lines of each document that repeat an earlier line of the corpus, exactly or nearly.

    Reads ``doc_id`` and ``text``. Lines end at line feeds; spaces around them don't count, and
    blank lines are never repeats. A line goes if it equals an earlier one, or if a line near to it
    first occurs earlier; documents are ordered by ``doc_id``. Lines are near if they are at most
    ``edits`` (below ``CHARACTERS_PER_EDIT``) edits apart, or one for each ``CHARACTERS_PER_EDIT``
    characters of the shorter line if that is more. Lines under ``least`` characters (at least
    ``edits + 1``) are only compared for equality.

    Returns one row per ``doc_id``: ``n_lines``, ``equal_lines`` and ``near_lines`` (numbers of the
    lines that go, from 0) and ``near_links`` (different lines near to one of its own). Texts
    that are NULL or empty have no lines. Rows that repeat a ``doc_id`` count as one document, and
    those without one go together.
    """
    split = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    lines = documents.select("doc_id", F.posexplode(split).alias("number", "line")).withColumn("line", F.trim("line")).where("line <> ''")
    lines = lines.withColumn("id", F.xxhash64("line"))
    size = F.length("line")

    places = written(lines.select("doc_id", "number", "id"), "lines")
    firsts = written(places.groupBy("id").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("copies")), "firsts")

    shortest = max(least, edits + 1)
    length = F.col("length")
    sized = lines.select("id", "line", size.alias("length")).where(length >= shortest)
    # Each short line once, however often it is repeated.
    short = sized.where(length - allowed_edits(length, edits) < LONG).groupBy("id").agg(F.min("line").alias("line"), F.min("length").alias("length"))
    # Arrays of keys may be empty, but a plain explode would first make them once more to test that.
    short = short.select(F.explode_outer(_short_keys(F.col("line"), length, edits, shortest)).alias("key"), "length", "id").where("key is not null")
    long = sized.where(length >= LONG).mapInArrow(lambda batches: _long_keys(batches, edits), "key long, length int, id long")

    # Most keys belong to one line only, and go before sketches are made.
    keys = short.union(long).repartition("key").dropDuplicates(["key", "length", "id"])
    order = Window.partitionBy("key").orderBy("length", "id")
    before, after = F.lag("length").over(order), F.lead("length").over(order)
    keys = keys.withColumns({"before": before, "after": after})
    met = (length - F.col("before") <= allowed_edits(F.col("before"), edits)) | (F.col("after") - length <= allowed_edits(length, edits))
    keys = written(keys.where(met).select("key", "length", "id"), "line_keys")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(map(bytes, _sketches(batch.column("line")))), pa.binary())], ["id", "sketch"])

    sketches = _needed(sized.select("id", "line"), keys).mapInArrow(sketch, "id long, sketch binary").dropDuplicates(["id"])
    # Joins are of one kind whatever the size, so that disk use stays in proportion to the input.
    members = keys.join(sketches.hint("merge"), "id").withColumn("least", F.min("key").over(Window.partitionBy("id")))
    members = members.repartition("key").sortWithinPartitions("key", "length")
    pairs = written(members.mapInArrow(lambda batches: _alike(batches, edits), "a long, b long, key long").groupBy("a", "b").agg(F.min("key").alias("key")), "line_pairs")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = written(_needed(sized.select("id", "line"), ends).groupBy("id").agg(F.min("line").alias("line")), "line_texts")
    # Pairs of one key have many lines in common. They are dealt to blocks by both their lines.
    slices = pairs.groupBy("key").agg(F.ceil(F.sqrt(F.count("*") / BLOCK_PAIRS)).alias("slices"))
    slice_of = lambda side: F.pmod(F.col(side), F.col("slices"))
    dealt = pairs.join(slices.hint("merge"), "key").select(F.struct("key", slice_of("a").alias("of_a"), slice_of("b").alias("of_b")).alias("block"), "a", "b")
    members = dealt.select("block", F.explode(F.array("a", "b")).alias("id")).distinct().join(texts.hint("merge"), "id")
    members = members.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("id", "line"))).alias("lines"))
    blocks = dealt.groupBy("block").agg(F.collect_list(F.struct("a", "b")).alias("pairs")).join(members.hint("merge"), "block")

    def verified(pair: Column) -> Column:
        a, b = F.col("lines")[pair["a"]], F.col("lines")[pair["b"]]
        return within_edits(a, b, allowed_edits(F.least(F.length(a), F.length(b)), edits))

    near = blocks.select(F.inline(F.filter("pairs", verified)))
    near = written(near, "near_lines")

    first = lambda side: firsts.select(F.col("id").alias(side), F.col("first").alias(f"first_{side}"))
    both = near.union(near.select("b", "a")).join(first("a"), "a").join(first("b"), "b")
    linked = written(both.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("links"), F.max(F.col("first_b") < F.col("first_a")).alias("later")), "linked")
    named = places.join(firsts, "id").join(linked, "id", "left")
    later = F.coalesce("later", F.lit(False))
    again = ~F.struct("doc_id", "number").eqNullSafe(F.col("first"))
    found = named.groupBy("doc_id").agg(
        F.count("*").alias("lines"), F.sort_array(F.collect_list(F.when(again, F.col("number")))).alias("equal"),
        F.sort_array(F.collect_list(F.when(~again & later, F.col("number")))).alias("near"), F.sum(F.coalesce("links", F.lit(0))).alias("links"),
    )
    none = F.array().cast("array<int>")
    every = documents.select("doc_id").distinct().withColumnRenamed("doc_id", "_doc")
    return every.join(found, F.col("_doc").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("_doc").alias("doc_id"), F.coalesce("lines", F.lit(0)).alias("n_lines"), F.coalesce("equal", none).alias("equal_lines"),
        F.coalesce("near", none).alias("near_lines"), F.coalesce("links", F.lit(0)).alias("near_links"),
    )


def remove_lines(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Take the lines named by :func:`duplicate_lines` out of ``text``; all other columns stay."""
    gone = found.select(F.col("doc_id").alias("_doc"), F.concat("equal_lines", "near_lines").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return documents.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn("text", F.when(F.size("_gone") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))).drop("_doc", "_gone")
