"""Minimal perfect hashing of integer keys: n keys to the numbers 0 to n - 1, in about 4 bits a key.

Each level has a bit for twice as many places as keys are left. Keys that fall alone on a place
set its bit and are done; the rest go to the next level. A key's number is how many bits stand
before its own. A key that was not in the set may get any number, so keep the keys in order of
their numbers and compare.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Each key as a 64-bit hash, another one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers distinct integer ``keys`` without gaps."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest = np.unique(keys)
        while len(rest):
            words = len(rest) // 32 + 1
            place = (mixed(rest, len(self.levels)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(place, minlength=words * 64) == 1
            self.levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[place]]
        before = np.cumsum([0, *(int(np.bitwise_count(level).sum()) for level in self.levels)])
        self.before = [
            start + np.concatenate([[0], np.cumsum(np.bitwise_count(level), dtype=np.int64)[:-1]])
            for start, level in zip(before, self.levels)
        ]
        self.size = int(before[-1])

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key outside the set."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for seed, (level, before) in enumerate(zip(self.levels, self.before)):
            place = mixed(keys[left], seed) % np.uint64(len(level) * 64)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            bits = level[word]
            here = (bits >> bit) & np.uint64(1) == 1
            below = bits & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[here]] = (before[word] + np.bitwise_count(below))[here]
            left = left[~here]
            if not len(left):
                break
        return out
