"""A minimal perfect hash of a set of numbers: each gets its own index, from 0 without gaps."""

from __future__ import annotations

import numpy as np

#: Bits of a level for each number that is still without an index.
ROOM = 2


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Each key spread over 64 bits, differently at every level."""
    x = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Indexes for distinct non-negative integers, in about four bits each, and the keys to verify a look-up.

    At each level the keys without an index are spread over twice as many bits.
    One that has a bit to itself sets it; the others go on to the next level.
    The index of a key is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        left = keys.astype(np.uint64)
        self.sizes: list[int] = []
        bits = [np.zeros(0, bool)]
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            at = (mixed(left, len(self.sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            left = left[~alone[at]]
            self.sizes.append(size)
            bits.append(alone)
        self.words = np.packbits(np.concatenate(bits), bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._index(keys)] = keys

    def _index(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes):
            at = (mixed(keys[left].astype(np.uint64), level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            rank = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = self.before[at[hit] >> 6] + rank[hit]
            left = left[~hit]
            start += size
        return found

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of every key, -1 for one that is not in the set."""
        found = self._index(keys)
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found
