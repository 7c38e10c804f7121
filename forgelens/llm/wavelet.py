"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized rank and select queries."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class _RankBitVector(NamedTuple):
    """A bit vector with one bit per symbol, packed into 64-bit blocks with prefix popcounts for rank queries."""

    blocks: np.ndarray
    ones_before: np.ndarray
    zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> _RankBitVector:
        packed = np.packbits(bits, bitorder="little")
        blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(blocks).astype(np.int64)
        return cls(
            blocks, np.cumsum(popcounts) - popcounts, len(bits) - int(popcounts.sum())
        )

    def descend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map the exclusive end ``positions`` to the next level, following the symbols with the given bit."""
        block_indices = positions >> 6
        prefix_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(
            1
        )
        rank1 = self.ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & prefix_masks
        )
        return self.zeros + rank1 if bit else positions - rank1


class WaveletMatrix(NamedTuple):
    """A sequence of small integers stored as one bit vector per bit position, most significant first.

    Symbols are stably partitioned between levels, with zero bits first. Equal symbols therefore end up
    contiguous, and a rank query takes one popcount per level.
    """

    levels: list[_RankBitVector]

    @classmethod
    def of(cls, symbols: np.ndarray, alphabet_size: int) -> WaveletMatrix:
        """Build a wavelet matrix from symbols in ``range(alphabet_size)``."""
        levels = []
        for bit_index in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << bit_index) != 0
            levels.append(_RankBitVector.of(bits))
            if bit_index:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])
        return cls(levels)

    def rank(self, symbols: Iterable[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        ranks = np.zeros(len(positions), np.int64)
        for symbol in symbols:
            ends = np.append(0, positions)
            for bit_index, level in zip(reversed(range(len(self.levels))), self.levels):
                ends = level.descend(ends, symbol >> bit_index & 1)
            ranks += ends[1:] - ends[0]
        return ranks

    def select(
        self,
        symbols: Iterable[int],
        skip_counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the next occurrence in each range after skipping ``skip_counts`` occurrences.

        Returns the range end if there is none. Occurrences of different symbols interleave, so the position
        is found by binary search on their summed ranks.
        """
        symbols = list(symbols)
        target_ranks = self.rank(symbols, starts) + skip_counts
        low = starts
        high = ends
        while np.any(low < high):
            mid = (low + high + 1) // 2
            within_target = self.rank(symbols, mid) <= target_ranks
            low = np.where(within_target, mid, low)
            high = np.where(within_target, high, mid - 1)
        return low
