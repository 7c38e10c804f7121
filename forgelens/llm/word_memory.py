"""A fixed-size cache mapping words to token ids, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelens.llm.words import lengths_to_offsets, hash_ranges

# At 12 bytes and 5 token ids per word, the cache takes 56 MB in total.
CAPACITY = 1 << 20


class _Arena:
    """A preallocated buffer that stores variable-length arrays contiguously."""

    def __init__(self, capacity: int, mean_length: int, dtype: type):
        self.values = np.empty(capacity * mean_length, dtype)
        self.bounds = np.zeros(capacity + 1, np.int32)

    def has_room(self, n_entries: int, lengths: np.ndarray) -> bool:
        return n_entries + len(lengths) < len(self.bounds) and self.bounds[
            n_entries
        ] + lengths.sum() <= len(self.values)

    def put(self, n_entries: int, values: np.ndarray, lengths: np.ndarray) -> None:
        start = self.bounds[n_entries]
        self.values[start : start + len(values)] = values
        self.bounds[n_entries : n_entries + len(lengths) + 1] = (
            start + lengths_to_offsets(lengths)
        )


class WordCache:
    """A direct-mapped cache indexed by word hash. Words are compared in full, so a collision is only a cache miss."""

    def __init__(self):
        self._entries = np.zeros(4 * CAPACITY, np.int32)
        self._words = _Arena(CAPACITY, 12, np.uint8)
        self._ids = _Arena(CAPACITY, 5, np.uint32)
        # Empty slots point to entry 0, the empty word.
        self._used = 1

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up non-empty words and return a cache hit mask and the token ids of the hits."""
        entries = self._entries[self._slots(*_get_word_bytes(words))]
        offset_slice = slice(self._used + 1)
        buffers = pa.py_buffer(self._words.bounds[offset_slice]), pa.py_buffer(
            self._words.values
        )
        is_hit = pc.equal(
            pa.StringArray.from_buffers(self._used, *buffers).take(entries), words
        )
        is_hit = is_hit.to_numpy(zero_copy_only=False)
        return is_hit, pa.ListArray.from_arrays(
            self._ids.bounds[offset_slice], self._ids.values
        ).take(entries[is_hit])

    def learn(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Insert words and their token ids, clearing the cache first if needed. Skip batches that can never fit."""
        (data, lengths), id_counts = (
            _get_word_bytes(words),
            ids.value_lengths().to_numpy(),
        )

        def has_capacity(n_entries: int) -> bool:
            return self._words.has_room(n_entries, lengths) and self._ids.has_room(
                n_entries, id_counts
            )

        if not has_capacity(1):
            return
        if not has_capacity(self._used):
            self._entries[:], self._used = 0, 1
        self._words.put(self._used, data, lengths)
        self._ids.put(self._used, ids.flatten().to_numpy(), id_counts)
        self._entries[self._slots(data, lengths)] = self._used + np.arange(len(words))
        self._used += len(words)

    def _slots(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return hash_ranges(data, lengths_to_offsets(lengths)[:-1], lengths) % len(
            self._entries
        )


def _get_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the byte length of each word."""
    concatenated = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ]
    return (
        np.frombuffer(concatenated.as_buffer(), np.uint8),
        pc.binary_length(words).to_numpy(),
    )
