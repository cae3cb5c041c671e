"""Spelling variants: words one edit apart, grouped under the form that is most common.

Words form a trie by how often they hold each of a few letter groups, one group a level. One edit
adds a letter to at most one group and takes one from at most one, so a search may leave a word's
own path once upwards and once downwards. Words at the leaves it reaches are then compared.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import hash_slices
from eventprep.llm.shared import written

#: Letters that share a level of the trie; all others share one more.
LETTER_GROUPS = ("e", "a", "i", "n", "s", "t", "r", "o", "l", "u", "d", "h", "c", "m", "g", "bp", "fvw")
#: Words that one task may search; larger parts of the trie are cut a level further down.
WORDS_PER_TASK = 20_000
#: Search states handled at once; bounds the memory of a search.
BLOCK = 500_000

_GROUP_OF = np.full(0x101, len(LETTER_GROUPS))
for _group, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _group


def document_words(documents: DataFrame) -> DataFrame:
    """Every run of Latin letters in the whole texts, A to Z in lower case: ``doc_id`` and ``word``, a row for each occurrence."""
    found = documents.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))).alias("word"))
    word = F.col("word")
    plain = F.length(word) == F.octet_length(word)
    return found.withColumn("word", F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase)))


def _held(word: Column, letters: str) -> Column:
    return F.length(word) - F.length(F.translate(word, letters, ""))


def _part(word: Column, depth: int, change: tuple[int, ...] = ()) -> Column:
    """The part of the trie below a word's first ``depth`` levels, as text."""
    change = change or (0,) * depth
    return F.concat_ws(",", *[(_held(word, g) + c).cast("string") for g, c in zip(LETTER_GROUPS[:depth], change, strict=True)])


def _changes(depth: int) -> list[tuple[int, tuple[int, ...]]]:
    """How far a search has spent its budget, and how the counts of the first levels then differ."""
    unit = np.eye(depth, dtype=int).tolist()
    more = [(1, tuple(row)) for row in unit]
    both = [(2, tuple(np.subtract(unit[i], unit[j]).tolist())) for i in range(depth) for j in range(i + 1, depth)]
    return [(0, (0,) * depth), *more, *both]


class _Trie:
    """Rows of letter-group counts as a trie: on each level, sorted keys made of the parent's number and the count."""

    def __init__(self, counts: np.ndarray) -> None:
        self.width = int(counts.max(initial=0)) + 3
        self.order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for column in counts[self.order].T:
            keys, node = np.unique(node * self.width + column + 1, return_inverse=True)
            self.levels.append(keys)
        self.starts = np.searchsorted(node, np.arange(node.max(initial=-1) + 2))

    def search(self, counts: np.ndarray, spent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searching row and a row of the trie within its budget, a surplus before a deficit.

        Rows that differ in nothing are paired too. Of the rest, each pair is found from one side only.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), spent)]
        while stack:
            level, row, node, state = stack.pop()
            if len(row) > BLOCK:
                half = len(row) // 2
                stack += [(level, row[cut], node[cut], state[cut]) for cut in (slice(half), slice(half, None))]
            elif level == len(self.levels):
                sizes = self.starts[node + 1] - self.starts[node]
                before = np.cumsum(sizes) - sizes
                members = np.arange(sizes.sum()) + np.repeat(self.starts[node] - before, sizes)
                found.append((np.repeat(row, sizes), self.order[members]))
            elif len(row):
                keys, own = self.levels[level], counts[row, level]
                open_ = state < 2
                goals = np.concatenate([own, own[open_] + np.where(state[open_] == 0, 1, -1)])
                wanted = np.concatenate([node, node[open_]]) * self.width + np.minimum(goals, self.width - 2) + 1
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                rows, states = np.concatenate([row, row[open_]]), np.concatenate([state, state[open_] + 1])
                stack.append((level + 1, rows[hit], at[hit], states[hit]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class _Letters:
    """The words of a column by their letters: how many each has of every group, and hashes of their halves."""

    def __init__(self, words: pa.ChunkedArray) -> None:
        texts = words.to_pylist()
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        owner, size = np.repeat(np.arange(len(texts)), self.lengths), len(LETTER_GROUPS) + 1
        self.counts = np.bincount(owner * size + _GROUP_OF[np.minimum(codes, 0x100)], minlength=len(texts) * size).reshape(-1, size)
        ends = np.cumsum(self.lengths)
        starts, low = ends - self.lengths, codes.astype(np.uint8)
        # Halves of the word, and of a word with one letter less.
        self.halves = [(hash_slices(low, starts, starts + half), hash_slices(low, ends - half, ends)) for half in (self.lengths // 2, (self.lengths - 1) // 2)]

    def share_half(self, short: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether words begin or end alike up to half of the shorter, as all do that one edit makes equal."""
        longer = self.lengths[other] > self.lengths[short]
        heads, tails = (np.where(longer, self.halves[1][i][other], self.halves[0][i][other]) for i in (0, 1))
        return (heads == self.halves[0][0][short]) | (tails == self.halves[0][1][short])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that one inserted, deleted or replaced code point makes equal: ``word`` and ``near``, both ways round.

    ``words`` is read several times, so pass a written table.
    """
    word, depth = F.col("word"), 0
    while depth < len(LETTER_GROUPS):
        largest = words.groupBy(_part(word, depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= WORDS_PER_TASK:
            break
        depth += 1

    def search(part: pa.Table) -> pa.Table:
        spent = part["spent"].to_numpy()
        letters = _Letters(part["word"])
        counts = letters.counts[:, depth:]
        own = np.flatnonzero(spent == 0)
        if not len(own):
            return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string())})
        row, member = _Trie(counts[own]).search(counts, spent)
        member = own[member]
        alike = letters.share_half(row, member)
        row, member = row[alike], member[alike]
        # Words with equal counts meet from both sides, and each meets itself.
        once = (spent[row] > 0) | (row < member) | (counts[row] != counts[member]).any(axis=1)
        return pa.table([part["word"].take(pa.array(x[once])) for x in (row, member)], ["word", "near"])

    visits = F.explode(F.array(*[F.struct(F.lit(spent).alias("spent"), _part(word, depth, change).alias("part")) for spent, change in _changes(depth)]))
    met = words.select("word", visits.alias("visit")).select("word", "visit.*").where(~F.contains("part", F.lit("-")))
    pairs = met.groupBy("part").applyInArrow(search, "word string, near string").where(F.levenshtein("word", "near", 1) == 1)
    pairs = written(pairs, "near-words")
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last: ``word`` and ``root``. Each pass doubles the steps taken."""
    steps = written(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(steps.join(beyond, "root").select("word", "root", "next"), "roots")
        steps = further.select("word", F.col("next").alias("root"))
        if further.where("root <> next").isEmpty():
            return steps


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group rare spellings under common ones, from one row for each occurrence of a ``word``.

    Words of at least ``least_length`` code points and ``least_count`` occurrences take part. A
    word's ``form`` is the most common word one edit away (of equals the first by code point) if
    that has at least ``times`` its occurrences. ``root`` is where its forms end. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and ``form_n``. NULL words don't count.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts.where(F.col("n") >= least_count), "word-counts")
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(counts.select("word")).join(others, "near").groupBy("word")
    best = near.agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= times * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, -F.col("best.less")).alias("form_n")
    )
    forms = written(forms, "forms")
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
