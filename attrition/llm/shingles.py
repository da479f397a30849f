"""Hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: An odd multiplier that orders the words of a run.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; none if there are fewer."""

    def joined(k: int) -> np.ndarray:
        if k == 1:
            return hashes
        half = joined(k // 2)
        whole = half[: len(half) - k // 2] * np.uint64(pow(BASE, k // 2, 2**64)) + half[k // 2 :]
        return whole if k % 2 == 0 else whole[:-1] * np.uint64(BASE) + hashes[k - 1 :]

    return mix(joined(size)) if len(hashes) >= size else np.zeros(0, np.uint64)


def multiset(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of a text, by hash and in its order, and how often each occurs.

    A shorter text counts as one run of all its words, so that an empty text
    has one too.
    """
    hashes = word_hashes(text.split())
    if len(hashes) < size:
        hashes, size = np.r_[np.full(size - len(hashes), 1, np.uint64), hashes], size
    return np.unique(run_hashes(hashes, size), return_counts=True)
