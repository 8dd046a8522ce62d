"""A minimal perfect hash over 128-bit keys, built and probed with NumPy.

Each level is a bit array in which every key has one position. Keys alone at their position
set its bit and are done; the others go on to the next level. A key's index is the number of
set bits before its own, so n keys get the indexes 0..n-1.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit positions of keys (n x 2, uint64) at a level."""
    odd = np.uint64(((2 * level + 1) * 0x9E3779B97F4A7C15) & (2 ** 64 - 1))
    x = keys[:, 0] * odd + (keys[:, 1] ^ (keys[:, 1] >> np.uint64(29 - level % 7)))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x % np.uint64(bits)


class PerfectHash:
    """``words``: the levels' bits, 64 to a word; ``level_bits``: bits of each level;
    ``before``: set bits before each word, counted here unless given."""

    def __init__(self, words: np.ndarray, level_bits: list[int], before: np.ndarray | None = None):
        self.words, self.level_bits = words, level_bits
        if before is None:
            counts = np.bitwise_count(words).astype(np.int64)
            before = np.cumsum(counts) - counts
        self.before = before

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct rows of an n x 2 array of uint64."""
        parts, level_bits = [], []
        while len(keys):
            bits = -(-len(keys) * BITS_PER_KEY // 64) * 64
            at = _positions(keys, len(level_bits), bits)
            alone = np.bincount(at.astype(np.int64), minlength=bits) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            level_bits.append(bits)
            keys = keys[~alone[at]]
        words = np.concatenate(parts) if parts else np.zeros(0, "<u8")
        return cls(words, level_bits)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; some index or -1 for keys that were not in the build."""
        out = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, bits in enumerate(self.level_bits):
            if not len(open_):
                break
            at = _positions(keys[open_], level, bits) + np.uint64(base)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            value = self.words[word]
            hit = (value >> bit) & np.uint64(1) == 1
            below = value & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_, base = open_[~hit], base + bits
        return out
