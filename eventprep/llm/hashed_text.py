"""Words of Arrow text columns as 64-bit hashes, computed on whole batches at once.

A word is a maximal run of bytes other than the space and U+0009 to U+000D.
All functions work on the UTF-8 bytes of many texts together, so no Python
object is made per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the memory of the arrays made per byte.
SLICE_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Masks that keep the first bytes of eight.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes of several texts in order; text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into ranges of rows of at most ``most`` bytes (or one row).

    Yields ``(first row, last row + 1, bytes, offsets)``, the offsets counted from
    the start of the yielded bytes. NULL texts have no bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, n + 1 + column.offset)[column.offset :]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``.

    Every eight bytes are scrambled together with their number in the slice before they are
    added up, so no regular pattern of letters makes different slices agree.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    chunks = np.maximum((lengths + 7) // 8, 1)
    before = np.cumsum(chunks) - chunks
    number = np.arange(before[-1] + chunks[-1]) - np.repeat(before, chunks)
    windows = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    values = windows[np.repeat(starts, chunks) + 8 * number] & _FIRST_BYTES[np.minimum(np.repeat(lengths, chunks) - 8 * number, 8)]
    scrambled = mix(values ^ mix((number + 1).astype(np.uint64)))
    return mix(np.add.reduceat(scrambled, before) + lengths.astype(np.uint64))


def first_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (at most 16) from each place on; past the end stand zeros."""
    windows = np.ndarray(len(data) + 9, "<u8", np.concatenate([data, np.zeros(16, np.uint8)]), strides=(1,))
    rest = windows[8 : len(data) + 8] & _FIRST_BYTES[max(size - 8, 0)]
    return mix((windows[: len(data)] & _FIRST_BYTES[min(size, 8)]) + mix(rest + np.uint64(1)))


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Hash every word of the texts that lie one after another in ``data``."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A word ends before the next space, or where the next text begins.
    closes = np.zeros(len(data) + 1, bool)
    closes[1:-1] = inside[:-1] & ~inside[1:]
    closes[-1] = inside[-1]
    cuts = edges[edges > 0]
    closes[cuts] |= inside[cuts - 1]
    ends = np.flatnonzero(closes)
    return Words(hash_slices(_LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, offsets))
