"""A minimal perfect hash of whole numbers, built in buckets and looked up in whole arrays.

Each bucket's keys are tried on bit sets of falling size: a key that meets no other at its
place keeps it, the others go on to the next set. The number of bits set before a key's
place is its slot, so the slots of all keys are 0 to n - 1, at about four bits a key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from visitlens.llm.near_duplicates import mix

BITS_PER_KEY = 1.7
WORD = np.uint64(64)


def places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    salt = mix(np.array([level + 1], dtype=np.uint64))
    return (mix(keys.astype(np.uint64) ^ salt) % np.asarray(sizes, dtype=np.uint64)).astype(np.int64)


def buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return places(keys, -1, count)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the bit sets, their 64-bit words, and the distinct `keys` in slot order."""
    sizes, words, ordered, left = [], [], [], keys
    while len(left):
        size = -(-int(len(left) * BITS_PER_KEY + 1) // 64) * 64
        at = places(left, len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, dtype=np.uint8)
        bits[at[alone]] = 1
        sizes.append(size)
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        ordered.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    return sizes, np.concatenate(words), np.concatenate(ordered)


class PairIndex:
    """Slots of keys in neighbouring buckets, the first of which is `first` of `total`."""

    def __init__(self, built: Sequence[tuple[list[int], np.ndarray, np.ndarray]], first: int = 0, total: int | None = None):
        self.first, self.total = first, total or len(built)
        self.levels = max(len(sizes) for sizes, _, _ in built)
        self.sizes = np.array([[*sizes, *[0] * (self.levels - len(sizes))] for sizes, _, _ in built], dtype=np.int64)
        self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        self.words = np.concatenate([words for _, words, _ in built])
        self.keys = np.concatenate([keys for _, _, keys in built])
        counts = np.bitwise_count(self.words).astype(np.uint32)
        self.before = np.cumsum(counts, dtype=np.uint32) - counts

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where its bucket is not here. Other unknown keys are an error."""
        found = np.full(len(keys), -1, dtype=np.int64)
        bucket = buckets(keys, self.total) - self.first
        left = np.flatnonzero((bucket >= 0) & (bucket < len(self.sizes)))
        for level in range(self.levels):
            size = self.sizes[bucket[left], level]
            left, size = left[size > 0], size[size > 0]
            at = places(keys[left], level, size) + self.starts[bucket[left], level]
            word, bit = self.words[at // 64], (at % 64).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[at // 64] + lower)[here]
            left = left[~here]
        known = found >= 0
        if len(left) or (self.keys[found[known]] != keys[known]).any():
            raise KeyError("a key was not among those that the index was built from")
        return found
