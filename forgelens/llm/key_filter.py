"""Bounded-size Bloom filter that lets tasks drop keys that cannot match in a downstream join."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

KEYS_PER_BLOCK = 2
MAX_BLOCKS = 1 << 22

# The low 24 bits of a key select four bits within a 64-bit block; the remaining bits select the block.
_BIT_FIELDS, _BLOCK_SHIFT = (0, 6, 12, 18), 24


class KeyFilter(NamedTuple):
    """Blocked Bloom filter capped at 32 MB. No false negatives, but false positives rise past several million keys."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str, expected_count: int) -> KeyFilter:
        """Build the filter on Spark from about ``expected_count`` 64-bit hashes, collecting only its blocks."""
        blocks = np.zeros(
            min(expected_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS), np.int64
        )
        block_idx = shiftrightunsigned(key_col, _BLOCK_SHIFT) % len(blocks)
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
                for shift in _BIT_FIELDS
            )
        )
        block_masks = (
            df.groupBy(block_idx.alias("block"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test unsigned keys for membership. False means the key is definitely absent."""
        mask = reduce(
            operator.or_,
            (np.uint64(1) << (keys >> shift & 63) for shift in _BIT_FIELDS),
        )
        block_idx = (keys >> _BLOCK_SHIFT) % len(self.blocks)
        return self.blocks[block_idx.view(np.int64)] & mask == mask
