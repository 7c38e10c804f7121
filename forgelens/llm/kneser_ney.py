"""Train an interpolated modified Kneser-Ney model per language (Chen and Goodman, 1998).

    P(word | context) = (count - discount(count)) / total(context) + backoff(context) * P(word | shorter context)

The highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding words).
Each language and order has three discounts, for counts of 1, 2 and 3+. Unigrams back off to a uniform
distribution over the vocabulary plus one unknown word. Each document is one sequence, with begin markers
padding the first context and an end marker that is predicted like a word.

There is no pruning: the model contains every n-gram in the text. All tables stay distributed, with n-grams
partitioned into cells by key. An n-gram's context and suffix are n-grams of the next lower order, so counts are
shuffled down one order at a time and probabilities back up. Each cell sends a context or suffix only once,
regardless of its frequency, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, xxhash64

from forgelens.llm.cells import MESSAGE_SCHEMA, Cell, apply_in_cells, filter_by_kind
from forgelens.llm.documents import (
    limit_arrow_batch_size,
    get_shuffle_partitions,
    text_or_empty,
)
from forgelens.llm.words import (
    NON_SPACE,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    split_text_batches,
    hash_words,
)
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import (
    materialize_blobs,
    materialize_with_metrics,
    short_lived,
)

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

MAX_ORDER = 8

# Weights are summed as integer multiples of this unit (fixed point), so sums are order-independent.
WEIGHT_UNIT = 2.0**-24

# Each language gets one cell per this many bytes of text. A task loads one cell at a time.
CELL_BYTES = 2 << 20

_BEGIN, _END = 1, 2

# An n-gram's key is the XOR of its tokens, each rotated by this many bits per following word.
_ROTATION = 7

# Per-cell statistics for a context; ``having`` is the number of following words with counts of 1, 2 and 3+.
_CONTEXT_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("total", np.int64),
        ("occurrences", np.int64),
        ("having", np.int32, (3,)),
    ]
)
_BACKOFF_DTYPE = np.dtype([("total", np.int64), ("backoff", np.float64)])

# An n-gram's count, and the indices of its suffix and context in the lower-order responses.
_LINK_DTYPE = np.dtype(
    [("count", np.int64), ("suffix", np.int32), ("context", np.int32)]
)
_ENTRY_DTYPE = np.dtype(
    [("key", np.int64), ("occurrences", np.int64), ("weight", np.float64)]
)


class Model(NamedTuple):
    """An n-gram language model in additive form.

    A text's log probability is the ``log_unknown`` of its language in ``languages`` for every predicted
    word, plus the ``weight`` in ``grams`` of every n-gram occurrence of any order. The weight is the log ratio
    of the n-gram's probability to its backoff estimate, plus its own log backoff as a context. Unseen n-grams
    have zero weight, so all lookups are independent and can run in different tasks.
    """

    order: int
    grams: DataFrame
    languages: DataFrame


def language_key() -> Column:
    """Hash ``lang`` into the non-null join key ``language``."""
    return xxhash64(col("lang").cast("string")).alias("language")


def tokenize_with_markers(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all (language, text) rows, including begin and end markers, and the token count per row.

    A token is the hash of a word (delimited by ASCII whitespace) and its language.
    """
    hashes, word_counts = hash_words(batch["text"], NON_SPACE)
    lengths = word_counts + order
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(offsets[-1], _BEGIN, np.uint64)
    tokens[concat_ranges(offsets[:-1] + order - 1, word_counts)] = hashes
    tokens[offsets[1:] - 1] = _END
    return (
        mix64(
            tokens + np.repeat(batch["language"].to_numpy().view(np.uint64), lengths)
        ),
        lengths,
    )


def ngram_keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return one row per token with the n-gram keys of every order ending at it, wrapping around at the start."""
    keys = [tokens]
    while len(keys) < order:
        keys.append(extended_keys(np.roll(keys[-1], 1), tokens))
    return np.stack(keys, axis=1)


def validate_order(order: int) -> None:
    """Raise ValueError if ``order`` is outside the range that n-gram keys support."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")


def train(texts: DataFrame, order: int = 3) -> Model:
    """Train the model on all (lang, text) rows, with no size limit. A null ``lang`` is treated as its own language."""
    validate_order(order)
    texts = limit_arrow_batch_size(texts).select(
        language_key(), text_or_empty().alias("text")
    )
    n_cells = (floor(F.sum(octet_length("text")) / CELL_BYTES) + 1).alias("cells")
    with short_lived(texts.sparkSession) as persist:
        sizes, metrics = materialize_with_metrics(
            texts.groupBy("language").agg(n_cells), cells=F.sum("cells")
        )
        n_partitions = min(get_shuffle_partitions(texts), 2 * (metrics["cells"] or 1))
        requests = skew_join(texts, sizes, ["language"]).mapInArrow(
            partial(_count_highest_order_ngrams, order), MESSAGE_SCHEMA
        )
        counts = {}
        for length in range(order, -1, -1):
            counts[length] = materialize_blobs(
                apply_in_cells(
                    requests, partial(_count_ngrams, length, order), n_partitions
                )
            )
            requests = filter_by_kind(counts[length], "grams", "contexts", "having")
        levels = [counts[0]]
        for length in range(1, order + 1):
            cell_state = filter_by_kind(
                counts[length], "entries", "links", "askers", "asked"
            )
            responses = filter_by_kind(
                counts[length - 1], "backoffs", "discounts"
            ).union(filter_by_kind(levels[-1], "probabilities"))
            level = apply_in_cells(
                cell_state.union(responses), _estimate_weights, n_partitions
            )
            levels.append(materialize_blobs(level) if length < order else level)
        unknown_weights = _entries(levels[0]).select(
            "language", col("weight").alias("log_unknown")
        )
        return Model(
            order,
            persist(_entries(reduce(DataFrame.union, levels[1:]))),
            persist(unknown_weights),
        )


def extended_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the n-gram keys after appending one token to each n-gram."""
    return (keys << _ROTATION | keys >> 64 - _ROTATION) ^ tokens


def row_keys(words: np.ndarray) -> np.ndarray:
    """Compute one key per row of tokens, consistent with ``ngram_keys``. The empty n-gram has key 0."""
    return reduce(extended_keys, words.T, np.zeros(len(words), np.uint64))


def _ngram_dtype(length: int) -> np.dtype:
    return np.dtype(
        [
            ("words", np.uint64, (length,)),
            ("count", np.int64),
            ("occurrences", np.int64),
        ]
    )


def _aggregate_ngrams(
    words: np.ndarray,
    counts: np.ndarray | None = None,
    occurrences: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical rows of ``words``, summing ``counts`` and ``occurrences`` (1 per row by default).

    Return the distinct n-grams, their keys and the group index of each input row.
    """
    group_idx, keys = pd.factorize(row_keys(words))
    ngrams = np.zeros(len(keys), _ngram_dtype(words.shape[1]))
    ngrams["words"][group_idx] = words
    ngrams["count"], ngrams["occurrences"] = np.bincount(
        group_idx, counts
    ), np.bincount(group_idx, occurrences)
    return ngrams, keys, group_idx


def _count_highest_order_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams in each batch and partition them across their language's cells."""
    for batch in split_text_batches(batches):
        tokens, lengths = tokenize_with_markers(batch, order)
        languages = batch["language"].to_numpy()
        doc_offsets = lengths_to_offsets(lengths)[:-1]
        for language, n_cells in set(
            zip(languages.tolist(), batch["cells"].to_pylist())
        ):
            starts = concat_ranges(
                doc_offsets[languages == language],
                lengths[languages == language] - order + 1,
            )
            ngrams, keys, _ = _aggregate_ngrams(
                tokens[starts[:, None] + np.arange(order)]
            )
            yield Cell(language, n_cells).deal("grams", ngrams, keys)[0]


def _count_ngrams(length: int, order: int, cell: Cell) -> Iterator[pa.RecordBatch]:
    """Aggregate a cell's n-gram counts and context statistics for one length. Length 0 is the uniform distribution."""
    received = cell.read("grams", _ngram_dtype(length))
    contexts = cell.read("contexts", _CONTEXT_DTYPE)
    ngrams, keys, request_idx = _aggregate_ngrams(
        received["words"], received["count"], received["occurrences"]
    )
    # Begin markers occur as contexts but are never predicted. Their entries follow the n-gram entries.
    entry_idx, keys = pd.factorize(np.concatenate([keys, contexts["key"]]))
    entries = np.zeros(len(keys), _ENTRY_DTYPE)
    context_idx = entry_idx[len(ngrams) :]
    if length < order:
        discounts = compute_discounts(
            cell.read("having", np.int64).reshape(-1, 4).sum(axis=0)
        )
        discount_mass = sum(
            discount * np.bincount(context_idx, n_words)
            for discount, n_words in zip(discounts, contexts["having"].T)
        )
        backoffs = np.zeros(len(contexts), _BACKOFF_DTYPE)
        backoffs["total"] = np.bincount(context_idx, contexts["total"])[context_idx]
        backoffs["backoff"] = discount_mass[context_idx] / backoffs["total"]
        entries["weight"][context_idx] = np.log(backoffs["backoff"])
        entries["occurrences"] = np.bincount(
            context_idx, contexts["occurrences"], len(keys)
        )
        yield cell.send("backoffs", backoffs, *cell.senders("contexts", _CONTEXT_DTYPE))
        yield cell.keep("discounts", discounts)
        yield cell.keep("askers", cell.senders("grams", received.dtype))
        yield cell.keep("asked", request_idx.astype(np.int32))
    if length:
        yield from _request_lower_order(ngrams, cell)
    else:
        uniform = 1 / (ngrams["count"] + 1)
        entries["weight"] += np.log(uniform)
        yield cell.send(
            "probabilities",
            uniform[request_idx],
            *cell.senders("grams", received.dtype),
        )
    entries["key"], entries["occurrences"][: len(ngrams)] = (
        keys.view(np.int64),
        ngrams["occurrences"],
    )
    yield cell.keep("entries", entries)


def _request_lower_order(ngrams: np.ndarray, cell: Cell) -> Iterator[pa.RecordBatch]:
    """Send suffix and context aggregates to their cells, and the counts of counts (1 to 4) to every cell."""
    counts = ngrams["count"]
    links = np.zeros(len(ngrams), _LINK_DTYPE)
    suffixes, keys, group_idx = _aggregate_ngrams(
        ngrams["words"][:, 1:], occurrences=ngrams["occurrences"]
    )
    messages, response_idx = cell.deal("grams", suffixes, keys)
    links["count"], links["suffix"] = counts, response_idx[group_idx]
    yield messages

    group_idx, keys = pd.factorize(row_keys(ngrams["words"][:, :-1]))
    contexts = np.zeros(len(keys), _CONTEXT_DTYPE)
    contexts["key"], contexts["total"] = keys, np.bincount(group_idx, counts)
    contexts["occurrences"] = np.bincount(group_idx, ngrams["occurrences"])
    contexts["having"] = np.bincount(
        3 * group_idx + np.minimum(counts, 3) - 1, minlength=3 * len(keys)
    ).reshape(-1, 3)
    messages, response_idx = cell.deal("contexts", contexts, keys)
    links["context"] = response_idx[group_idx]
    yield messages
    yield cell.keep("links", links)

    histogram = np.array(
        [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)], np.int64
    )
    yield cell.send(
        "having",
        np.tile(histogram, cell.cells),
        range(cell.cells),
        [len(histogram)] * cell.cells,
    )


def compute_discounts(having: np.ndarray) -> np.ndarray:
    """Estimate the three discounts from ``having``, the number of n-grams with each count from 1 to 4."""
    if having.all():
        counts = np.arange(1, 4)
        ratio = having[0] / (having[0] + 2 * having[1])
        estimates = counts - (counts + 1) * ratio * (having[1:] / having[:-1])
        if estimates.min() > 0:
            return estimates
    return np.array(FALLBACK_DISCOUNTS)


def _estimate_weights(cell: Cell) -> Iterator[pa.RecordBatch]:
    """Add log(probability / backoff estimate) to each weight and send the probabilities to the next higher order."""
    entries = cell.read("entries", _ENTRY_DTYPE)
    links = cell.read("links", _LINK_DTYPE)
    contexts = cell.read("backoffs", _BACKOFF_DTYPE).take(links["context"])
    backoff_estimates = (
        contexts["backoff"] * cell.read("probabilities", np.float64)[links["suffix"]]
    )
    discounts = cell.read("discounts", np.float64)[np.minimum(links["count"], 3) - 1]
    probabilities = (links["count"] - discounts) / contexts["total"] + backoff_estimates
    entries["weight"][: len(links)] += np.log(probabilities / backoff_estimates)
    yield cell.keep("entries", entries)
    requesters = cell.read("askers", np.int64).reshape(2, -1)
    yield cell.send(
        "probabilities", probabilities[cell.read("asked", np.int32)], *requesters
    )


def _entries(messages: DataFrame) -> DataFrame:
    """Deserialize entry messages into one (language, key, occurrences, weight) row per entry."""

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (message for batch in batches for message in batch.to_pylist()):
            entries = np.frombuffer(message["data"], _ENTRY_DTYPE)
            columns = {name: entries[name] for name in _ENTRY_DTYPE.names}
            yield pa.record_batch(
                {
                    "language": np.full(len(entries), message["language"], np.int64),
                    **columns,
                }
            )

    entry_messages = filter_by_kind(messages, "entries").select("language", "data")
    return entry_messages.mapInArrow(
        deserialize, "language bigint, key bigint, occurrences bigint, weight double"
    )
