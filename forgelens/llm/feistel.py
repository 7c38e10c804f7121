"""Keyed permutations of integer ranges: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple

ROUNDS = 10


class Permutation(NamedTuple):
    """A permutation keyed by secret, domain name and size; ``step`` is 1 to apply it and -1 to invert it."""

    secret: bytes
    step: int = 1

    def of_number(self, value: int, size: int, domain: str) -> int:
        """Permute ``value`` within ``range(size)``.

        The value is encrypted, shifted by ``step`` and decrypted, so the permutation has no fixed points.
        """
        key = hashlib.blake2b(f"{domain}:{size}:".encode() + self.secret).digest()
        shifted = (_cycle_walk(key, value, size, forward=True) + self.step) % size
        return _cycle_walk(key, shifted, size, forward=False)

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Permute a sequence as a single mixed-radix number, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _cycle_walk(key: bytes, value: int, size: int, forward: bool) -> int:
    """Encrypt or decrypt over the smallest square domain covering ``size``, repeating until the result is in range."""
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_idx: int, half: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{round_idx}:{half}".encode(), key=key).digest()
        )

    while True:
        left, right = divmod(value, modulus)
        for round_idx in range(ROUNDS):
            if forward:
                left, right = right, (left + round_function(round_idx, right)) % modulus
            else:
                left, right = (
                    right - round_function(ROUNDS - 1 - round_idx, left)
                ) % modulus, left
        value = left * modulus + right
        if value < size:
            return value
