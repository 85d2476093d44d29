"""Texts of an Arrow batch as flat byte arrays, with words and substring hashes found for all of them at once.

Operators that scan every byte of a corpus use these helpers inside `mapInArrow`. A batch is handled in blocks of a
few megabytes, so a task's memory follows the block (or the longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE_BYTES = [0x20, *range(0x09, 0x0E)]
# Bytes of words parted by white space, and of words made of ASCII digits, letters and all non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACE_BYTES] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the n + 1 offsets that part them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most `limit` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end, bytes, offsets) of each block of a column of texts."""
    data, offsets = utf8(column)
    for first, last in blocks(offsets, limit):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Start and end of every word (longest run of `word_bytes` inside one text), and per text the first word's index.

    The last result has n + 1 entries, so text i has the words from [i] up to [i + 1].
    """
    if len(data) == 0:
        nothing = np.empty(0, np.int64)
        return nothing, nothing, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    begins, ends = offsets[filled], offsets[filled + 1] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (one-to-one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        values = np.full(n, base, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)

    return series(_MULTIPLIER), series(pow(_MULTIPLIER, -1, 2**64))


class SubstringHash:
    """64-bit hashes of any substrings of one byte array; equal bytes have equal hashes in every task."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _powers(1 << max(10, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the `length` bytes from every position that has so many."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def sequence_hash(hashes: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the run of `length` consecutive word hashes from every position, or from those in `at`."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n if at is None else len(at), np.uint64)
    for k in range(length):
        total = mix(total + (hashes[k:k + n] if at is None else hashes[at + k]) * np.uint64(2 * k + 3))
    return total


def owners(offsets: np.ndarray) -> np.ndarray:
    """Index of the text that each entry between the offsets belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
