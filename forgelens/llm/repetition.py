"""Repetition quality filters, based on the fraction of a text in duplicate n-grams and lines.

The metrics and thresholds come from Rae et al., "Scaling Language Models" (2021), table A1. Each
document is measured in the task that reads it, so there is no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from forgelens.llm.documents import DOC_KEY_SCHEMA, select_keyed_texts
from forgelens.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    sum_segments,
    split_text_batches,
)

# Maximum fraction allowed per document for each metric.
LIMITS = {
    "dup_lines": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
TOP_LENGTHS = range(2, 5)
DUPLICATE_LENGTHS = range(5, 11)
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_repetition(
    docs: DataFrame,
    limits: Mapping[str, float] = LIMITS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return doc_id, the metrics below, base_failed, kept, ``broken_rules`` and text_hash for each row.

    Words are separated by ASCII whitespace, and characters are the code points within words.

    - n_dup_lines: the number of non-blank lines that duplicate an earlier line. dup_lines is their
      fraction of all non-blank lines, and dup_line_chars their fraction of all characters.
    - top_Ngram_chars: the fraction of characters in the most frequent n-gram, provided it occurs at
      least twice. Ties are broken by first occurrence.
    - dup_Ngram_chars: the fraction of characters in any n-gram that occurs at least twice, including
      its first occurrence. n_repeat_words counts the words in such 8-grams.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. It is kept if it passes the base rules and no metric
    exceeds its limit. Null and empty texts score 0 on every metric and fail as too short.
    """
    if unknown_metrics := set(limits) - set(LIMITS):
        raise ValueError(f"no such measures: {', '.join(sorted(unknown_metrics))}")
    schema_fields = [
        DOC_KEY_SCHEMA,
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in LIMITS),
    ]
    metrics = select_keyed_texts(docs).mapInArrow(
        _measure_batches, ", ".join(schema_fields)
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    violations = array_compact(
        array(*(when(col(name) > limit, name) for name, limit in limits.items()))
    )
    return metrics.select(
        "doc.doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
        violations.cast("array<string>").alias("broken_rules"),
        *LIMITS,
        "doc.text_hash",
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], NON_SPACE)
        word_lengths = words.characters()
        text_indices = words.owners()
        word_chars = sum_segments(word_lengths, words.bounds)
        char_denominator = np.maximum(word_chars, 1)
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_lines, n_dup_lines, n_dup_line_chars = np.array(
            [_count_duplicate_lines(text) for text in texts]
        ).T
        metrics = {
            "doc": batch["doc"],
            "n_words": words.counts(),
            "word_chars": word_chars,
            "n_symbols": pc.count_substring_regex(batch["text"], SYMBOLS).cast(
                pa.int64()
            ),
            "n_dup_lines": n_dup_lines,
            "dup_lines": n_dup_lines / np.maximum(n_lines, 1),
            "dup_line_chars": n_dup_line_chars / char_denominator,
        }
        for length, starts, ngram_ids in _find_repeated_ngrams(words, text_indices):
            is_top = length in TOP_LENGTHS
            is_covered = words.covered(
                (
                    _find_top_ngram_starts(starts, ngram_ids, text_indices)
                    if is_top
                    else starts
                ),
                length,
            )
            fraction = (
                sum_segments(word_lengths * is_covered, words.bounds) / char_denominator
            )
            metrics[f"{'top' if is_top else 'dup'}_{length}gram_chars"] = fraction
            if length == REPEAT_WINDOW:
                metrics["n_repeat_words"] = sum_segments(is_covered, words.bounds)
        yield pa.record_batch(metrics).select(["doc", *_COUNT_COLUMNS, *LIMITS])


def _find_repeated_ngrams(
    words: TokenizedTexts, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start indices, ids) for n-grams repeated within a text. Equal n-grams in a text share an id.

    The ids are rolling hashes, seeded with the text index and extended by one word's dictionary code per step,
    with the dictionary size as base. They are re-encoded after each step, so they never overflow or collide.
    Only a repeated n-gram can be the prefix of a longer one, so most candidates are pruned in the first steps.
    """
    encoded = words.coded()
    text_ends = words.bounds[1:][text_indices]
    codes = encoded.indices.to_numpy()
    base = np.int64(len(encoded.dictionary))
    starts = np.arange(words.total)
    ngram_ids = text_indices
    for length in range(1, DUPLICATE_LENGTHS.stop):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_ids = (
            pa.array(ngram_ids[in_bounds] * base + codes[starts + length - 1])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length >= TOP_LENGTHS.start:
            yield length, starts, ngram_ids


def _find_top_ngram_starts(
    starts: np.ndarray, ngram_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the start indices of each text's most frequent n-gram."""
    order = np.lexsort((-np.bincount(ngram_ids)[ngram_ids], text_indices[starts]))
    _, top_indices = np.unique(text_indices[starts[order]], return_index=True)
    return starts[np.isin(ngram_ids, ngram_ids[order[top_indices]])]


def _count_duplicate_lines(text: bytes) -> tuple[int, int, int]:
    """Count the non-blank lines, those that duplicate an earlier line, and the word characters in the duplicates."""
    line_counts = Counter(filter(bytes.strip, text.split(b"\n")))
    duplicates = (
        (b"".join(line.split()), count - 1)
        for line, count in line_counts.items()
        if count > 1
    )
    n_dup_chars = sum(
        len(line.decode(errors="replace")) * count for line, count in duplicates
    )
    return line_counts.total(), line_counts.total() - len(line_counts), n_dup_chars
