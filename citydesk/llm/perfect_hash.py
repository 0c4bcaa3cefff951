"""Minimal perfect hashing of 128-bit keys with multi-level bit arrays (BBHash, Limasset et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from citydesk.llm.batches import lengths_to_offsets
from citydesk.llm.words import mix64

_BITS_PER_KEY = 2


def _bit_index(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (mix64(mix64(high + level) ^ low) % (64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` using under four bits per key, without storing the keys.

    Each level sets the bits that exactly one remaining key hashes to and passes colliding keys to the next level.
    A key's slot is the rank of its bit: the number of set bits before it. Keys are pairs of unsigned 64-bit halves.
    """

    words: np.ndarray
    level_words: tuple[int, ...]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            n_words = len(high) * _BITS_PER_KEY // 64 + 1
            bit_idx = _bit_index(high, low, len(levels), n_words)
            is_unique = np.bincount(bit_idx, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[bit_idx]]
            low = low[~is_unique[bit_idx]]
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]), tuple(map(len, levels))
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set gets either -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        offset = 0
        for level, n_words in enumerate(self.level_words):
            word_idx, shift = np.divmod(
                _bit_index(high[pending], low[pending], level, n_words), 64
            )
            bits = self.words[offset + word_idx]
            mask = np.uint64(1) << shift.astype(np.uint64)
            found = bits & mask != 0
            slots[pending[found]] = (
                self._set_before[offset + word_idx]
                + np.bitwise_count(bits & (mask - 1))
            )[found]
            pending = pending[~found]
            offset = offset + n_words
        return slots
