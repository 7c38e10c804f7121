"""Vectorized word tokenization and rolling hashes for batches of texts, backed by NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from a batch fit in the CPU cache.
BATCH_BYTES = 1 << 20

# Odd multipliers for two independent rolling hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


NON_SPACE = _build_translation_table(b" \t\n\v\f\r", fold_case=False)
NON_SPACE_FOLDED = _build_translation_table(b" \t\n\v\f\r", fold_case=True)
ALPHANUMERIC_FOLDED = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each has at most ``target_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(np.diff(row_offsets // target_bytes, prepend=-1))
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits by mixing its 8-byte lanes, summing them and mixing the sum."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_lanes(lane_starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (uint64_view[lane_starts] << excess_bits)
            + remaining_bytes.astype(np.uint64) * np.uint64(BASE)
        )

    hashes = hash_lanes(starts, lengths)
    multi_lane_indices = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[multi_lane_indices] - 1) // 8
    range_indices = np.repeat(multi_lane_indices, extra_lane_counts)
    lane_offsets = 8 * concat_ranges(1, extra_lane_counts)
    np.add.at(
        hashes,
        range_indices,
        hash_lanes(
            starts[range_indices] + lane_offsets, lengths[range_indices] - lane_offsets
        ),
    )
    return mix64(hashes)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ``hashes`` and ``counts`` as ``TokenizedTexts``, without the cost of joining the words."""
    concatenated = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    data = np.frombuffer(concatenated.translate(translation_table), np.uint8)
    starts, ends = np.flatnonzero(np.diff(data != _SPACE)).reshape(-1, 2).T.copy()
    bounds = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )
    return hash_ranges(data[1:], starts, ends - starts), np.diff(bounds)


def compute_rolling_hashes(
    hashes: np.ndarray, window_size: int, base: int = BASE
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window, indexed by start, by combining two half-size windows."""
    if window_size == 1:
        return hashes
    half_size = window_size // 2
    half_hashes = compute_rolling_hashes(hashes, half_size, base)
    combined = (
        half_hashes[:-half_size] * np.uint64(pow(base, half_size, 1 << 64))
        + half_hashes[half_size:]
    )
    return (
        combined[:-1] * np.uint64(base) + hashes[window_size - 1 :]
        if window_size % 2
        else combined
    )


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively from 0 across the batch.

    ``joined`` stores each word followed by one space. Word i starts at ``offsets[i]``, and text t
    contains the words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    joined: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Split non-null texts on the separators defined by ``translation_table``."""
        concatenated = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        data = np.frombuffer(concatenated.translate(translation_table), np.uint8)
        is_word_byte = data != _SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        joined = data[is_word_byte | is_word_end]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        offsets = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        return cls(
            joined, offsets, np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        )

    @property
    def total(self) -> int:
        """The total number of words across all texts."""
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def positions(self) -> np.ndarray:
        """Return the 0-based position of each word within its text."""
        return concat_ranges(0, self.counts())

    def characters(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuation_offsets = np.flatnonzero(self.joined & 0xC0 == 0x80)
        return (
            np.diff(self.offsets - np.searchsorted(continuation_offsets, self.offsets))
            - 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. The hash is fast but not collision-resistant."""
        return hash_ranges(self.joined, self.offsets[:-1], np.diff(self.offsets) - 1)

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, each including its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), self.total, buffers
        ).dictionary_encode()

    def digests(self, key: bytes) -> np.ndarray:
        """Return each word's keyed 128-bit BLAKE2 digest, as two rows of 64-bit halves."""
        encoded = self.coded()
        distinct_digests = b"".join(
            [
                blake2b(key + word, digest_size=16).digest()
                for word in encoded.dictionary.to_pylist()
            ]
        )
        return (
            np.frombuffer(distinct_digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - window_size + 1, 0)
        )

    def covered(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return a mask of the words covered by any window of ``window_size`` words beginning at ``starts``."""
        deltas = np.zeros(self.total + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + window_size] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each non-empty range, joined by single spaces."""
        joined = self.joined.tobytes()
        return (
            joined[start:end]
            for start, end in zip(
                self.offsets[starts].data, (self.offsets[ends] - 1).data
            )
        )
