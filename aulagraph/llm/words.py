"""Words of whole Arrow batches as arrays: where they lie, whose they are, and their hashes."""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from aulagraph.llm.rolling import Spans, mix

# Byte that stands for each byte: A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Longer words are hashed one by one: strings can be made that share a hash of `Spans`, if they are long enough.
LONG = 64
#: Bytes between words if punctuation doesn't belong to them; other alphabets count as letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    start: np.ndarray  # first byte
    stop: np.ndarray  # byte after the last
    ends: np.ndarray  # by text: number of words up to its end
    hashes: np.ndarray


def words(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> Words:
    """Runs of bytes that don't lie between words, compared without regard to the case of A-Z."""
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~between[raw]
    first = solid[1:] & ~solid[:-1]
    last = solid[:-1] & ~solid[1:]
    # a text that starts right after another one's last letter starts a word
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(raw))]
    joints = joints[solid[joints] & solid[joints + 1]]
    first[joints] = last[joints] = True
    start, stop = np.flatnonzero(first), np.flatnonzero(last)
    lower = LOWER[raw]
    hashes = Spans(lower).digest(start, stop)
    for i in np.flatnonzero(stop - start > LONG).tolist():
        hashes[i] = int.from_bytes(blake2b(lower[start[i] : stop[i]], digest_size=8).digest(), "little")
    return Words(start, stop, np.searchsorted(start, offsets[1:]), hashes)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """By text, the sorted hashes of its distinct `size`-word shingles.  Fewer words are one shingle, none make an
    empty set."""
    found = words(raw, offsets)
    spans = Spans(found.hashes)
    every = spans.windows(size)
    sets, first = [], 0
    for last in found.ends.tolist():
        if last - first >= size:
            sets.append(np.unique(every[first : last - size + 1]))
        elif last > first:
            sets.append(mix(spans.digest(np.array([first]), np.array([last]))))
        else:
            sets.append(every[:0])
        first = last
    return sets
