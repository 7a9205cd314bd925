"""Hashes of any byte span of a text in constant time, for whole Arrow batches.

A batch's texts lie in one UTF-8 buffer.  Prefix sums of `code[byte] * BASE**i`
(modulo 2**64) give the hash of every span by one subtraction and one product,
so windows of any length cost a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LENGTH = np.uint64(0xC2B2AE3D27D4EB4F)
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n+1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Spans:
    """Hashes of spans of one sequence of bytes or other 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        codes = CODES[codes] if codes.dtype == np.uint8 else codes
        size = 1 << max(16, int(len(codes)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def digest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of [start, end); equal contents have equal hashes wherever they lie."""
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + length * LENGTH)

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of `width` codes, by its first position."""
        if len(self.sums) <= width:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[: len(self.sums) - width])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, in linear time."""
    if len(values) < width:
        return values[:0]
    pad = -len(values) % width
    blocks = np.concatenate([values, np.full(pad, values.max(), values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def parts(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Successive parts of a batch with about `size` bytes of text each, with their bytes and offsets.
    Small parts keep the arrays in the processor's cache; a longer text is a part alone."""
    raw, offsets = utf8(batch[column])
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first), raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
