"""Passage deduplication with difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover modulo v is a set of residues such that any two positions, shifted by the same
small offset, both fall in the set. An anchor is a short word n-gram that starts at such a position.
Two identical windows therefore contain an identical anchor at the same offset regardless of alignment,
even though only about sqrt(v) of every v positions are hashed.

The first pass finds duplicate anchors. The second expands each to its enclosing windows and compares only
those to find which also occur earlier. Both passes group hash occurrences and never generate pairs.

Anchors use a fast hash, since a collision only adds a few candidate windows. Windows are compared on over 96
bits of rolling hashes of their words' BLAKE2 digests, with a random key per run. Collisions cannot be
crafted, and the probability of any false match in 100 TB is below one in a million.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, xxhash64

from forgelens.llm.documents import limit_arrow_batch_size, total_bytes, text_or_empty
from forgelens.llm.sightings import LOCATION_COLUMNS, DuplicateSearch, HashOccurrences
from forgelens.llm.words import (
    NON_SPACE,
    OTHER_BASE,
    TokenizedTexts,
    mix64,
    compute_rolling_hashes,
    sum_segments,
    split_text_batches,
)

# Minimal difference covers keyed by period (Singer's perfect difference sets).
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 8


class _AnchorScheme(NamedTuple):
    window: int
    period: int
    key: bytes

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Return doc_id, n_words, n_removed, the ``removed`` word ranges (start, end) and the remaining ``text`` per row.

    Words are separated by ASCII whitespace. A word and its trailing whitespace are removed if the word is in a
    window of ``window_words`` words that also occurs earlier, either in a document with a smaller id or in
    the same document. Windows are matched against the original input. Texts shorter than a window, including
    null and empty ones, have nothing removed. Null ids sort after all ids below 2 ** 62, and distinct texts with
    the same id are ordered by hash. Rows with the same id and text count as one document, not as duplicates.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if window_words - period + 1 >= min(window_words, MIN_ANCHOR_WORDS)
    )
    scheme = _AnchorScheme(window_words, period, secrets.token_bytes(16))
    search = DuplicateSearch.over(docs, total_bytes(docs))

    doc_id = col("doc_id").cast("bigint")
    fallback_id = shiftrightunsigned(xxhash64(text_or_empty()), 2) + (1 << 62)
    key_columns = [
        coalesce(doc_id, fallback_id).alias("id"),
        F.hash(text_or_empty()).alias("tag"),
    ]
    texts = limit_arrow_batch_size(docs).select(
        doc_id, *key_columns, text_or_empty().alias("text")
    )

    # Both joins use the same columns and join keys, so Spark shuffles the texts only once.
    duplicate_anchors = search.repeated_positions(
        texts, partial(_extract_anchors, scheme), lanes=1, spare_first=False
    )
    with_anchors = texts.join(duplicate_anchors, LOCATION_COLUMNS, "left")
    duplicate_windows = search.repeated_positions(
        with_anchors,
        partial(_expand_anchors_to_windows, scheme),
        lanes=3,
        spare_first=True,
    )
    with_windows = texts.join(duplicate_windows, LOCATION_COLUMNS, "left")
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"
    return with_windows.mapInArrow(
        partial(_remove_marked_windows, scheme), schema
    ).withColumn("text", col("text").cast("string"))


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    *hashes: np.ndarray,
) -> HashOccurrences:
    text_indices = words.owners()[starts]
    ids, tags = (batch[name].to_numpy()[text_indices] for name in LOCATION_COLUMNS)
    return HashOccurrences(
        np.stack([mix64(part[starts]) for part in hashes], axis=1),
        ids,
        tags,
        starts - words.bounds[text_indices],
    )


def _get_marked_word_indices(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> np.ndarray:
    """Convert the batch's per-text ``positions`` to indices into ``words``."""
    positions = batch["positions"]
    return (
        np.repeat(words.bounds[:-1], positions.value_lengths().fill_null(0))
        + positions.flatten().to_numpy()
    )


def _extract_anchors(
    scheme: _AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[HashOccurrences]:
    in_cover = np.isin(np.arange(scheme.period), DIFFERENCE_COVERS[scheme.period])
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], NON_SPACE)
        starts = words.window_starts(scheme.anchor)
        starts = starts[in_cover[words.positions()[starts] % scheme.period]]
        yield _build_occurrences(
            batch, words, starts, compute_rolling_hashes(words.hashes(), scheme.anchor)
        )


def _expand_anchors_to_windows(
    scheme: _AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[HashOccurrences]:
    """Expand each duplicate anchor to all windows that contain it."""
    for batch in split_text_batches(
        batch.filter(batch["positions"].is_valid()) for batch in batches
    ):
        words = TokenizedTexts.of(batch["text"], NON_SPACE)
        anchor_prefix_sums = np.cumsum(
            np.bincount(
                _get_marked_word_indices(batch, words) + 1, minlength=words.total + 1
            )
        )
        starts, (low, high) = words.window_starts(scheme.window), words.digests(
            scheme.key
        )
        starts = starts[
            anchor_prefix_sums[starts + scheme.period] > anchor_prefix_sums[starts]
        ]
        hash_halves = compute_rolling_hashes(
            low, scheme.window
        ), compute_rolling_hashes(high, scheme.window, OTHER_BASE)
        yield _build_occurrences(batch, words, starts, *hash_halves)


def _remove_marked_windows(
    scheme: _AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], NON_SPACE)
        is_removed = words.covered(
            _get_marked_word_indices(batch, words), scheme.window
        )
        n_removed = sum_segments(is_removed, words.bounds)
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        removed_ranges = [[]] * batch.num_rows
        for row in np.flatnonzero(n_removed):
            row_mask = is_removed[words.bounds[row] : words.bounds[row + 1]]
            boundaries = np.flatnonzero(np.diff(row_mask, prepend=False, append=False))
            removed_ranges[row] = list(
                zip(boundaries[::2].tolist(), boundaries[1::2].tolist())
            )
            texts[row] = _remove_word_ranges(texts[row], boundaries)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "n_removed": n_removed,
            "removed": pa.array(
                removed_ranges,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "text": pa.array(texts, pa.binary()),
        }
        yield pa.record_batch(columns)


def _remove_word_ranges(text: bytes, boundaries: np.ndarray) -> bytes:
    """Remove word ranges from ``text``. ``boundaries`` alternates start and exclusive end word indices."""
    is_word_byte = np.frombuffer(text.translate(NON_SPACE), np.uint8) != ord(" ")
    word_starts = np.append(
        np.flatnonzero(np.diff(is_word_byte, prepend=False) & is_word_byte), len(text)
    )
    offsets = [0, *word_starts[boundaries].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
