"""Word shingles of whole texts and their min-max signatures, in numpy.

Words are runs of anything but the ASCII blanks (space, tab to carriage return), which
is exactly how ``bytes.split`` cuts; upper-case A-Z is folded to lower case.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hash a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 100_000
#: Shingles hashed at once; a longer text is hashed in blocks of this size.
BLOCK = 4096


class WordHashes(dict):
    """64-bit hash of every word looked up, the same on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any 32 of them order the values at random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting short arrays is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A text with fewer words is one shingle, the whole sequence; a text without words
    (or null) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    take = min(width, len(words))
    rolled = np.full(len(words) - take + 1, take, np.uint64)
    for i in range(take):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - take + 1 + i]
    return distinct(_mixed(rolled))


class MinMaxSignature:
    """Min-max hashing: every permutation gives its least and its greatest shingle.

    Two sets share either value with a chance equal to their Jaccard similarity, so one
    hash evaluation yields two signature values. ``bands`` bands of ``rows`` permutations
    (``2 * rows`` values) each are hashed to one 64-bit key; sets of similarity ``s`` share
    a given band with chance ``s ** (2 * rows)``.
    """

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(0, 2**32, (bands * rows, 1), np.uint32) | np.uint32(1)
        self.weights = draw.integers(0, 2**64, (bands, 2 * rows), np.uint64) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit key for each band; ``shingles`` must not be empty."""
        low = np.full(len(self.factors), 2**32 - 1, np.uint32)
        high = np.zeros(len(self.factors), np.uint32)
        for start in range(0, len(shingles), BLOCK):
            part = (shingles[start:start + BLOCK] >> np.uint64(32)).astype(np.uint32)
            permuted = part * self.factors
            np.minimum(low, permuted.min(axis=1), out=low)
            np.maximum(high, permuted.max(axis=1), out=high)
        values = np.concatenate([low.reshape(self.bands, -1), high.reshape(self.bands, -1)], axis=1)
        return _mixed((_mixed(values.astype(np.uint64) + np.uint64(1)) * self.weights).sum(axis=1)).view(np.int64)


def parity_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bitmap of ``64 * words`` bits in which every shingle flips one bit.

    Two sketches differ in at most as many bits as their sets differ in shingles, so a
    large difference proves that two sets are unlike.
    """
    counts = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view("<i8")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets reach a Jaccard similarity of ``percent`` hundredths, in integers."""
    both = shared(a, b)
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of shingles in both sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0
