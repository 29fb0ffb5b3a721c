"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a maximal run of characters other than the ASCII white space bytes 9 to 13 and 32, and
A to Z count as a to z. Texts are read straight from an Arrow buffer, so that splitting and hashing
cost a few nanoseconds a byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 3 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_MULTIPLY = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass
class Words:
    """Words of some rows: `data` holds the lower-cased bytes, word i is data[start[i]:end[i]], and the
    words of row r are those from first[r] to first[r + 1]. `offsets` bound each row's bytes."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def release_memory() -> None:
    """Gives freed memory back to the system: Python workers live on between tasks, beside a JVM that needs it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches whose texts hold about `size` bytes; one longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(_offsets(batch.column(column))))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    release_memory()


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], kind) if column.buffers()[1] else np.zeros(1, kind)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes of the column in one array, and the offsets of its rows. A null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(column: pa.Array, in_word: np.ndarray = _IN_WORD, longest: int | None = None) -> Words:
    """The words of every row of a string column; `in_word` tells for each byte whether words hold it.

    Words of more than `longest` bytes are cut into pieces of that size, each a word of its own."""
    data, offsets = raw_bytes(column)
    data = _LOWER[data]
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= ~inside[:-1]
    closes[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & opens), np.flatnonzero(inside & closes) + 1
    if longest and len(start) and (end - start).max() > longest:
        pieces = -((start - end) // longest)
        which = np.repeat(np.arange(len(start)), pieces)
        start = start[which] + longest * (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(start + longest, end[which])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]] along the first axis, 0 where that is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads each bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * _MULTIPLY[1]
    x = (x ^ (x >> np.uint64(27))) * _MULTIPLY[2]
    return x ^ (x >> np.uint64(31))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process; eight bytes of all words are taken at a time."""
    length = words.end - words.start
    out = mix(length.astype(np.uint64) + _MULTIPLY[0])
    if not len(out):
        return out
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    rows, at, left = slice(None), words.start, length
    while len(at):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        out[rows] = mix((out[rows] ^ part) * _MULTIPLY[0])
        longer = np.flatnonzero(left > 8)
        rows = longer if isinstance(rows, slice) else rows[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return out
