"""Byte-level BPE: vectorised splitting, cached pair merging, and decoding.

Texts are split as by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression. Every code point becomes a symbol, every symbol
a transition function over the few states that a token can be in. Composing such
functions is associative, so a scan finds the state at every position, and with it
the positions where a token begins.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import hash_slices, text_slices

#: Pieces whose token ids each task remembers, about 40 bytes for each; the cache starts anew when it is full.
CACHED_PIECES = 500_000
#: Pieces with more bytes are merged one by one, in time that hardly grows faster than they do.
LONG_PIECE = 256
#: Tokens that are decoded at once, in whole texts.
DECODED_TOKENS = 500_000

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: what an open token takes next. SHORT and LONG are contractions that lack one or two letters.
FRESH, BLANKS, GLUE, LETTERS, NUMBERS, OTHERS, SHORT, LONG = range(8)
# Symbols besides the classes: white space before more of it or the end, the last one before
# other text (a space joins what follows, others stand alone), and an apostrophe before the
# letters of a contraction.
INNER, JOINING, ALONE, ONE_MORE, TWO_MORE = range(4, 9)


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The next state, and whether a token begins at the symbol."""
    own = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, ONE_MORE: OTHERS, TWO_MORE: OTHERS}.get(symbol)
    if symbol in (SPACE, INNER):
        return BLANKS, state != BLANKS
    if symbol in (JOINING, ALONE):
        return (GLUE if symbol == JOINING else FRESH), True
    if symbol == LETTER and state in (SHORT, LONG):
        return (FRESH if state == SHORT else SHORT), False
    if state in (GLUE, own):
        return own, False
    return {ONE_MORE: SHORT, TWO_MORE: LONG}.get(symbol, own), True


class _Automaton:
    """All functions that runs of symbols can have on the states, numbered, and how they compose."""

    def __init__(self) -> None:
        single = [tuple(_step(s, q)[0] for q in range(8)) for s in range(9)]
        restart = [(f[FRESH],) * 8 for f in single]
        known = {f: i for i, f in enumerate(dict.fromkeys([*single, *restart]))}
        todo = list(known)
        for f in todo:
            for g in [*single, *restart]:
                if (h := tuple(g[q] for q in f)) not in known:
                    known[h] = len(known)
                    todo.append(h)
        functions = list(known)
        self.after = np.array(functions, np.uint8)
        self.number = np.array([[known[f] for f in single], [known[f] for f in restart]], np.uint8)
        self.compose = np.array([[known[tuple(g[q] for q in f)] for g in functions] for f in functions], np.uint8)
        self.begins = np.array([[_step(s, q)[1] for q in range(8)] for s in range(9)])

    def scan(self, f: np.ndarray) -> np.ndarray:
        """The composition of all functions up to each position."""
        if len(f) < 2:
            return f
        pairs = self.compose[f[:-1:2], f[1::2]]
        upto = self.scan(pairs)
        out = f.copy()
        out[1::2] = upto
        out[2::2] = self.compose[upto[: len(out[2::2])], f[2::2]]
        return out


@lru_cache(1)
def _automaton() -> _Automaton:
    return _Automaton()


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point, from its general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def split_points(text: str, starts: np.ndarray) -> np.ndarray:
    """Positions in ``text`` where a piece begins. ``starts`` has those where a text of its own begins."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[points]
    fresh = np.zeros(len(points) + 3, bool)
    fresh[starts] = True
    fresh[len(points) :] = True
    later = np.concatenate([points, np.zeros(2, np.uint32)])
    one, two = later[1:-1], later[2:]
    symbols = kinds.copy()
    blank = kinds == SPACE
    followed = np.zeros(len(points), bool)
    followed[:-1] = ~blank[1:]
    followed &= ~fresh[1:-2]
    symbols[blank] = np.where(followed[blank], np.where(points[blank] == 0x20, JOINING, ALONE), INNER)
    quote = np.flatnonzero((points == ord("'")) & ~fresh[1:-2])
    symbols[quote[np.isin(one[quote], [ord(c) for c in "stmd"])]] = ONE_MORE
    quote = quote[~fresh[quote + 2]]
    for pair in ("re", "ve", "ll"):
        symbols[quote[(one[quote] == ord(pair[0])) & (two[quote] == ord(pair[1]))]] = TWO_MORE
    machine = _automaton()
    states = machine.after[machine.scan(machine.number[fresh[: len(points)].astype(np.uint8), symbols]), FRESH]
    before = np.concatenate([[FRESH], states[:-1]])
    return np.flatnonzero(machine.begins[symbols, before] | fresh[: len(points)])


class BytePairs:
    """Merges byte pairs of pieces by rank, and remembers the ids of the pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.never = max(ranks.values()) + 1
        # Every way to join two tokens into a third: the pairs in order, and what they give.
        joins = [
            (ranks[t[:i]] * self.never + ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        self.pairs, self.joined = np.array(sorted(joins) + [(np.iinfo(np.int64).max, self.never)], np.int64).T.copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.joins: dict[int, int] | None = None
        self._forget()

    def _forget(self) -> None:
        """Start the cache anew: sorted hashes of pieces, and where in ``ids`` the tokens of each begin and end."""
        self.hashes = np.zeros(0, np.uint64)
        self.ids = np.zeros(0, np.int32)
        self.spans = np.zeros((2, 0), np.int64)

    def _costs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair joined, or ``never``."""
        pairs = left * self.never + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.never)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of all pieces together: each round joins, in every piece, the first pair of lowest rank."""
        done: list[tuple[int, ...]] = [()] * len(pieces)
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        inner = owner[:-1] == owner[1:]
        costs = np.full(len(tokens), self.never)
        costs[:-1][inner] = self._costs(tokens[:-1][inner], tokens[1:][inner])
        while len(tokens):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(tokens)))
            least = np.minimum.reduceat(costs, starts)
            if (ended := least == self.never).any():
                flat = tokens.tolist()
                for start, size in zip(starts[ended].tolist(), sizes[ended].tolist(), strict=True):
                    done[owner[start]] = tuple(flat[start : start + size])
                open_ = np.repeat(~ended, sizes)
                tokens, owner, costs = tokens[open_], owner[open_], costs[open_]
                least, sizes = least[~ended], sizes[~ended]
                if not len(tokens):
                    break
            at = np.flatnonzero(costs == np.repeat(least, sizes))
            at = at[np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])]
            tokens[at] = costs[at]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            tokens, owner, costs = tokens[stay], owner[stay], costs[stay]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                same = (owner[left] == owner[right]) & (left != right)
                costs[left] = np.where(same, self._costs(tokens[left], tokens[right]), self.never)
        return done

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece. Pairs wait in a heap by rank and place, and tokens are linked to their neighbours."""
        tokens, size = self.bytes[np.frombuffer(piece, np.uint8)].tolist(), len(piece)
        if self.joins is None:
            self.joins = dict(zip(self.pairs[:-1].tolist(), self.joined[:-1].tolist(), strict=True))
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        cost = lambda i: self.joins.get(tokens[i] * self.never + tokens[after[i]]) if after[i] < size else None
        heap = [(c, i) for i in range(size - 1) if (c := cost(i)) is not None]
        heapify(heap)
        while heap:
            joined, i = heappop(heap)
            # Entries whose tokens have changed since are stale.
            if tokens[i] is None or cost(i) != joined:
                continue
            gone = after[i]
            tokens[i], tokens[gone], after[i] = joined, None, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and (c := cost(left)) is not None:
                    heappush(heap, (c, left))
        return tuple(t for t in tokens if t is not None)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each piece: whole tokens as they are, long pieces one by one, and all others together."""
        found = [(self.ranks[p],) if p in self.ranks else self.merge_long(p) if len(p) > LONG_PIECE else () for p in pieces]
        rest = [i for i, ids in enumerate(found) if not ids]
        for i, ids in zip(rest, self.merge([pieces[i] for i in rest]), strict=True):
            found[i] = ids
        return found

    def look_up(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the tokens of each piece ``data[start:stop]`` begin and end. ``hashes`` tell the pieces apart, in order."""
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        unseen = at == len(self.hashes)
        unseen[~unseen] = self.hashes[at[~unseen]] != hashes[~unseen]
        if unseen.any():
            raw = data.tobytes()
            found = self.encode([raw[start:stop] for start, stop in zip(starts[unseen].tolist(), stops[unseen].tolist(), strict=True)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ends = len(self.ids) + np.cumsum(sizes)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()))
            self.hashes = np.insert(self.hashes, at[unseen], hashes[unseen])
            self.spans = np.insert(self.spans, at[unseen], [ends - sizes, ends], axis=1)
            at += np.cumsum(unseen) - unseen
        return self.spans[0, at], self.spans[1, at]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base 64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def encode_texts(column: pa.Array, pairs: BytePairs) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, last row + 1, ids, offsets)`` for ranges of rows; ``offsets`` cut the ids by row."""
    for first, last, data, offsets in text_slices(column):
        raw = data.tobytes()
        # Continuation bytes begin no code point: count the others to turn byte offsets into positions.
        heads = (data & 0xC0) != 0x80
        positions = np.concatenate([[0], np.cumsum(heads)])[offsets]
        cuts = np.flatnonzero(heads)[split_points(raw.decode("utf-8"), positions[:-1][np.diff(positions) > 0])]
        stops = np.append(cuts[1:], len(raw)) if len(cuts) else cuts
        # Equal pieces are looked up once: 64-bit hashes tell them apart.
        hashes, one, which = np.unique(hash_slices(data, cuts, stops), return_index=True, return_inverse=True)
        begins, closes = pairs.look_up(data, hashes, cuts[one], stops[one])
        sizes = (closes - begins)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = pairs.ids[np.repeat(begins[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        yield first, last, ids, ends[np.searchsorted(cuts, offsets)]


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole ``text``: returns ``doc_id``, ``ids`` and ``ends``.

    ``ranks`` is the content of a rank file. ``ends`` has the byte offset in the text at
    which each token ends, so a token can be traced to its text. NULL and empty texts have
    no tokens. Other columns are ignored; repeated rows are encoded each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = parse_ranks(shared.value)
        pairs = BytePairs(table)
        widths = np.zeros(max(table.values()) + 1, np.int64)
        widths[list(table.values())] = [len(t) for t in table]
        for batch in batches:
            for first, last, ids, cuts in encode_texts(batch.column("text"), pairs):
                ends = np.concatenate([[0], np.cumsum(widths[ids])])
                ends = ends[1:] - np.repeat(ends[cuts[:-1]], np.diff(cuts))
                lists = [pa.ListArray.from_arrays(cuts.astype(np.int32), x) for x in (ids, ends.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), *lists], ["doc_id", "ids", "ends"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows of :func:`encode`. NULL ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = parse_ranks(shared.value)
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(t) for t in table]
        starts = np.cumsum(sizes) - sizes
        joined = np.frombuffer(b"".join(sorted(table, key=table.get)), np.uint8)
        for batch in batches:
            lengths = batch.column("ids").value_lengths().fill_null(0).to_numpy()
            rows = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(rows, rows[first] + DECODED_TOKENS, "right")) - 1)
                part = batch.slice(first, last - first)
                ids = part.column("ids").flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                data = joined[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])]
                offsets = ends[rows[first : last + 1] - rows[first]].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])
                first = last

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
