"""Text columns of an Arrow batch as flat numpy arrays.

A batch of texts is one byte buffer plus document offsets, so that words,
lines and rolling hashes of all its documents are found by a few array
operations instead of a Python loop over words. ``slices`` bounds the working
memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# ASCII white space: tab to carriage return, and the space.
WHITE = np.zeros(256, bool)
WHITE[[*range(0x09, 0x0E), 0x20]] = True

# For words of letters and digits: what stands between them in ASCII, and A-Z as a-z.
# Every byte of a character beyond ASCII belongs to a word.
BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the len + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def slices(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``size`` bytes; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown when a longer text comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", BASE), ("down", INVERSE)):
                factors = np.full(max(n, 1 << 20), base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 18) -> np.ndarray:
    """64-bit hash of the bytes data[start:end] of each span; spans are in order and do not overlap.

    Works through about ``piece`` bytes at a time; a longer span stands alone.
    """
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + piece, "right")))
        own = data[begin:ends[last - 1]]
        up, down = _Powers.to(len(own) + 1)
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[own] * up[:len(own)], out=sums[1:])
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[starts[first:last] - begin]) * down[starts[first:last] - begin]
        first = last
    return mix(hashes)


@dataclass
class Words:
    """Words of consecutive documents: byte spans, and each document's first word number."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than documents

    def per_document(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> Words:
    """Runs of bytes other than those marked in ``between``; none crosses a document's bounds."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edge] = inside[1:-1][edge]
    edge = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[edge] = inside[1:-1][edge]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))
