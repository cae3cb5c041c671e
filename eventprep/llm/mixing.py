"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

The mix is a row of slots, each worth one block of words. The multiples of the
golden ratio, modulo 1, are mapped through the sources' cumulative shares, so any
stretch of slots holds the sources nearly in proportion. The n-th slot of a source
takes the n-th block of its documents in shuffled order, and starts over when they
are used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventprep.llm.shared import hash_range, running_total, written

WEIGHTS = (5, 2, 1)
#: Times that a document may be taken at most.
REPEATS = 3
BLOCK_WORDS = 128
WORD = r"[^\x20\x09-\x0D]+"
#: The golden ratio's fraction, with the digits that a decimal product keeps exactly.
GOLDEN = "0.618033988749894848"
#: Equal cells of the unit interval, over which the sources' shares are laid for an equality join.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Words that each source should give: a share of all words by weight, at most ``repeats`` times its own.

    ``sizes`` has ``source`` and ``source_size``. Sources take the ``weights`` in turn, in
    code-point order with NULL last. What a source can't give is shared out again by
    weight. Adds ``number`` (the source's place in that order) and ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * repeats
    # Sources reach their limit in the order of limit per weight; `level` is what a unit of
    # weight gets if all before a source have reached theirs.
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), "number")
    used = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - used) / left
    final = F.max(F.when(F.col("most") / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return (
        sizes.withColumn("number", number).withColumns({"weight": weight, "most": most}).withColumn("level", level).withColumn("level", final)
        .select("number", "source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").cast("double").alias("target"))
    )


def _schedule(targets: DataFrame, block: int) -> DataFrame:
    """Slots ``(slot, number, place)``: which source each slot takes, and how many of its slots came before.

    Every source gets just the slots that its target needs: a partly filled block takes a
    whole slot, in each pass.
    """
    size, target = F.col("source_size"), F.round("target").cast("long")
    passes = F.floor(target / size)
    need = (passes * F.ceil(size / block) + F.ceil((target - passes * size) / block)).cast("long")
    needs = targets.where(target > 0).select("number", need.alias("need"))
    needed, sources = needs.agg(F.coalesce(F.sum("need"), F.lit(0)), F.count("*")).first()
    # In n slots, a source's count is off its share by at most 3 + 3.6 ln(n), a bound for multiples
    # of the golden ratio. With so many more drawn for each, none gets too few.
    spare = 16 + 4 * math.ceil(math.log(needed + 200 * sources + 1))
    slots = needed + spare * sources
    ends = F.sum("share").over(Window.partitionBy(F.lit(0)).orderBy("number"))
    shares = needs.withColumn("share", (F.col("need") + spare) / F.lit(max(1, slots))).withColumn("high", ends).withColumn("low", F.col("high") - F.col("share"))
    cell = lambda at: F.least(F.floor(at * CELLS), F.lit(CELLS)).cast("int")
    cells = shares.select("number", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    point = ((F.col("id") + 1).cast("decimal(18,0)") * F.lit(GOLDEN).cast("decimal(18,18)") % 1).cast("double")
    drawn = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", cell(F.col("point")))
    # Sums of shares round, so a point on an edge could match two sources or none; the half-open test gives one.
    chosen = written(drawn.join(cells, "cell").where("point >= low and point < high").select("slot", "number"), "slots")
    placed = running_total(chosen, "number", F.floor(F.col("slot") / 50_000), ["slot"], F.lit(1), "place")
    # Those that a source doesn't need are left out evenly, so that it lasts to the end of the mix.
    counted = placed.join(chosen.groupBy("number").agg(F.count("*").alias("drawn")).join(needs, "number"), "number")
    return counted.where("(place + 1) * need div drawn > place * need div drawn").select("slot", "number", F.expr("place * need div drawn").alias("place"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, block: int = BLOCK_WORDS) -> DataFrame:
    """Say how many words of each document the mix takes.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
    source's), ``taken`` (words, repeats counted, at most ``repeats`` times ``size``) and
    ``first_slot``, where the document first appears in the mix (NULL if never). A source
    gives its target, rounded to whole words. Documents without words, or NULL, have size
    0 and give nothing. A NULL source is a source of its own. Repeated rows are separate.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit("mix"), "doc_id").alias("order")), "sizes")
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "targets")
    rows = sized.count()

    own = targets.withColumnRenamed("source", "_source")
    named = sized.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    part = hash_range(F.col("order"), rows)
    placed = running_total(named.where("size > 0"), "number", part, ["order", "doc_id", "size"], F.col("size"), "start")

    # The n-th slot of a source covers block n of its words, counted on from pass to pass.
    blocks = F.ceil(F.col("source_size") / block)
    offset = F.col("block") * block
    first = F.col("pass") * F.col("source_size") + offset
    slots = (
        _schedule(targets, block).join(targets, "number")
        .withColumns({"block": F.pmod("place", blocks), "pass": F.floor(F.col("place") / blocks)})
        .where(F.col("pass") < repeats)
        .select("number", "block", "slot", F.least(F.lit(block), F.round("target").cast("long") - first).alias("words")).where("words > 0")
    )
    stop = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((stop - 1) / block))))
    part_of = lambda end: F.greatest(F.lit(0), F.least(stop, offset + end) - F.greatest("start", offset))
    taken = F.when(F.col("slot").isNotNull(), part_of(F.col("words")))
    document = ["doc_id", "source", "size", "source_size", "target"]
    mixed = (
        pieces.join(slots, ["number", "block"], "left")
        .select(*document, "number", "start", F.coalesce(taken, F.lit(0)).alias("taken"), F.when(taken > 0, F.col("slot")).alias("slot"))
        .groupBy(*document, "number", "start").agg(F.sum("taken").alias("taken"), F.min("slot").alias("first_slot"))
    )
    empty = named.where("size = 0").select(*document, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("first_slot"))
    return mixed.select(*document, "taken", "first_slot").union(empty)


def copies_taken(taken: Column, size: Column) -> Column:
    """Whole copies of a document in a mix that takes ``taken`` of its words; one if it has no words."""
    return F.when(size > 0, F.round(taken / size)).otherwise(1).cast("int")
