"""Train per-fold and combined Kneser-Ney models and score texts with them, without materializing the full models.

These are the ``kneser_ney`` models with no pruning. Storing them would take several times the size of the training
text, so each cell (see ``context_cells``) computes its own share of the counts and immediately scores the n-grams
routed to it. N-grams are shuffled in multiple passes, so only one pass's n-grams are on disk at a time.

Counts that span cells are precomputed. N-grams with a shared context, including unigrams, are aggregated in the
cell that owns their last word, and other cells request their probabilities from it. The shared-context totals and
the statistics used for each language's discounts are broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    octet_length,
    when,
    xxhash64,
)

from forgelens.llm.broadcasting import broadcast
from forgelens.llm.cells import (
    MESSAGE_SCHEMA,
    Cell,
    apply_in_cells,
    filter_by_kind,
    apply_with_responses,
)
from forgelens.llm.context_cells import (
    TEXT,
    PartitionLayout,
    NgramOccurrences,
    deal_occurrences,
)
from forgelens.llm.documents import (
    limit_arrow_batch_size,
    expand_to_input_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from forgelens.llm.kneser_ney import (
    WEIGHT_UNIT,
    validate_order,
    compute_discounts,
    extended_keys,
    language_key,
    row_keys,
)
from forgelens.llm.words import lengths_to_offsets, sum_segments
from forgelens.sources.scratch import (
    create_small_dataframe,
    materialize,
    materialize_blobs,
    short_lived,
    short_lived_shuffles,
)

# Bytes of text per pass, with at most MAX_TURNS passes. Every pass rereads the input, so more passes use less
# disk space but take longer.
TURN_BYTES = 32 << 20
MAX_TURNS = 8

# Model f is trained on all folds except f. Texts without a fold use the index of the model trained on both folds.
_MODELS, _NO_FOLD = np.arange(3), 2

_REQUEST_DTYPE = np.dtype([("word", np.uint64), ("context", np.int32)])
_SHARED_NGRAM_DTYPE = np.dtype(
    [*_REQUEST_DTYPE.descr, ("counts", np.int64, (len(_MODELS),))]
)

# Four values per model. If entry is a shared context's index: its total count, and the number of words following it
# with counts 1, 2 and 3+. If entry is a negated n-gram length: the number of such n-grams with counts 1 to 4.
_STATS_DTYPE = np.dtype([("entry", np.int64), ("values", np.int64, (len(_MODELS), 4))])

# A text's summed log probabilities under the combined model (weight) and the other fold's model (held_out).
_SUM_DTYPE = np.dtype(
    [("text", np.int32), ("weight", np.int64), ("held_out", np.int64)]
)
_SUMS_SCHEMA = "id bigint, tag bigint, grams bigint, weight bigint, held_out bigint"


class _NgramLevel(NamedTuple):
    """Distinct n-grams of one length: their keys, their context keys, and one row of counts per model."""

    length: int
    keys: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


def cross_score(texts: DataFrame, order: int = 3) -> DataFrame:
    """Return doc_id, lang, n_words, perplexity, held_out and text_hash for each (doc_id, text, lang, fold) row.

    Rows in folds 0 and 1 are the training data; all other rows have a null fold. ``perplexity`` uses the model
    trained on both folds, and ``held_out`` is a training row's perplexity under the other fold's model. Each is null
    if the text has no words or its model has no training data for the language. ``texts`` is scanned several times.
    """
    validate_order(order)
    spark = texts.sparkSession
    fold = coalesce(col("fold").cast("int"), lit(_NO_FOLD)).alias("fold")
    columns = (
        col("doc_id").cast("bigint"),
        col("lang").cast("string"),
        fold,
        text_or_empty().alias("text"),
    )
    df = limit_arrow_batch_size(texts).select(
        *columns, language_key(), xxhash64(text_or_empty()).alias("text_hash")
    )
    row_hash = xxhash64("doc_id", "text_hash", "language", "fold")
    df = df.withColumns({"id": coalesce("doc_id", lit(0)), "tag": row_hash})
    fold_sizes = (
        df.groupBy("language", "fold").agg(F.sum(octet_length("text") + 1)).collect()
    )
    n_folds = Counter(
        language for language, fold_id, _ in fold_sizes if fold_id != _NO_FOLD
    )
    n_folds = create_small_dataframe(
        spark, n_folds.items(), "language bigint, folds int"
    )

    def compute_perplexity(weight_col: str, has_model: Column) -> Column:
        return when(
            has_model & (col("n_words") > 0),
            exp(-col(weight_col) * WEIGHT_UNIT / col("grams")),
        )

    combined_ppl = compute_perplexity("weight", col("folds") > 0).alias("perplexity")
    held_out_ppl = compute_perplexity(
        "held_out", (col("folds") > 1) & (col("fold") != _NO_FOLD)
    ).alias("held_out")
    with short_lived(spark) as persist, short_lived_shuffles(spark):
        log_probs = _log_probabilities(
            df.select("id", "tag", "fold", "language", "text"), fold_sizes, order
        )
        row_counts = df.groupBy(
            "id", "tag", "doc_id", "lang", "language", "fold", "text_hash"
        ).count()
        scored = row_counts.join(log_probs, ["id", "tag"]).join(
            F.broadcast(n_folds), "language", "left"
        )
        scored = expand_to_input_rows(
            scored.withColumn("n_words", expr("grams div count - 1")), "count"
        )
        return persist(
            scored.select(
                "doc_id", "lang", "n_words", combined_ppl, held_out_ppl, "text_hash"
            )
        )


def _log_probabilities(
    texts: DataFrame, fold_sizes: list[tuple[int, int, int]], order: int
) -> DataFrame:
    """Sum log probabilities per (id, tag) into ``_SUMS_SCHEMA`` rows. ``fold_sizes`` lists (language, fold, bytes)."""
    spark, lang_bytes = texts.sparkSession, Counter()
    for language, _, size in fold_sizes:
        lang_bytes[language] += size
    n_passes = min(lang_bytes.total() // TURN_BYTES + 1, MAX_TURNS)
    n_train_passes = (
        n_passes
        * sum(size for _, fold, size in fold_sizes if fold != _NO_FOLD)
        // (lang_bytes.total() + 1)
        + 1
    )
    layout = PartitionLayout.of(texts, lang_bytes, order, n_passes)
    partitions, layout = min(
        get_shuffle_partitions(texts), 2 * sum(layout.cells.values()) + 1
    ), broadcast(spark, layout)

    def iter_passes(df: DataFrame, count: int) -> Iterator[DataFrame]:
        return (
            df.mapInArrow(
                partial(deal_occurrences, layout, pass_idx, count), MESSAGE_SCHEMA
            )
            for pass_idx in range(count)
        )

    with short_lived(spark) as persist:
        training = iter_passes(texts.where(col("fold") != _NO_FOLD), n_train_passes)
        partials = [
            materialize_blobs(
                apply_in_cells(
                    ngrams, partial(_emit_partial_counts, layout), partitions
                )
            )
            for ngrams in training
        ]
        counts = apply_in_cells(
            reduce(DataFrame.union, partials),
            partial(_count_shared_ngrams, layout),
            partitions,
        )
        counts = persist(counts, blobs=True)
    stats = defaultdict(bytes)
    for message in apply_in_cells(
        filter_by_kind(counts, "figures"), _aggregate_stats, partitions
    ).collect():
        stats[message.language] += message.data
    stats, pass_sums = broadcast(spark, stats), []
    # Messages refer to texts by position, so a retried task must read its rows in the same order.
    for ngrams in iter_passes(texts.sortWithinPartitions("tag", "id"), n_passes):
        requests = apply_in_cells(ngrams, partial(_send_requests, layout), partitions)
        responses = apply_in_cells(
            requests.union(filter_by_kind(counts, "shared")),
            partial(_answer_requests, layout, stats),
            partitions,
        )
        scored = apply_with_responses(
            ngrams, responses, partial(_score_cell, layout, stats), partitions
        )
        pass_sums.append(
            materialize(
                apply_in_cells(scored, _aggregate_sums, partitions, _SUMS_SCHEMA)
            )
        )
    totals = (F.sum(name).alias(name) for name in ("grams", "weight", "held_out"))
    return reduce(DataFrame.union, pass_sums).groupBy("id", "tag").agg(*totals)


def _factorize_keys(
    keys: np.ndarray, sort: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index for each distinct key, and each row's index into the distinct keys."""
    inverse, unique_keys = pd.factorize(keys, sort=sort, size_hint=len(keys) // 8 + 1)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[inverse] = np.arange(len(keys))
    return unique_idx, inverse


def _sum_by_group(counts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum each row of ``counts`` by group id."""
    return np.array([np.bincount(group_ids, row) for row in counts], np.int64)


def _compute_context_stats(counts: np.ndarray, context_idx: np.ndarray) -> np.ndarray:
    """Compute per-context statistics from the counts and context indices of distinct n-grams."""
    return np.stack(
        [
            _sum_by_group(values, context_idx).T
            for values in (counts, counts == 1, counts == 2, counts > 2)
        ],
        axis=2,
    )


def _compute_order_stats(length: int, counts: np.ndarray) -> np.ndarray:
    """Compute the count-of-counts statistics for the distinct n-grams of one length."""
    return np.array(
        [
            (
                -length,
                [np.bincount(np.minimum(row, 5), minlength=5)[1:5] for row in counts],
            )
        ],
        _STATS_DTYPE,
    )


def _get_language_stats(
    cell: Cell, layout: PartitionLayout, figures: dict[int, bytes]
) -> np.ndarray:
    """Deserialize the statistics for the cell's language into an array indexed by entry."""
    records = np.frombuffer(figures[cell.language], _STATS_DTYPE)
    values = np.zeros(
        (len(layout.keys) + layout.order, *_STATS_DTYPE["values"].shape), np.int64
    )
    values[records["entry"]] = records["values"]
    return values


def _vocabulary_sizes(figures: np.ndarray) -> np.ndarray:
    """Return the vocabulary size of each model."""
    return figures[0, :, 1:].sum(axis=1)


def _interpolation_terms(
    counts: np.ndarray,
    context_idx: np.ndarray,
    context_stats: np.ndarray,
    having: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's discounted n-gram probabilities and context backoff weights; index -1 is for unseen ones."""
    discounted = np.zeros((len(_MODELS), len(context_idx) + 1))
    backoffs = np.ones((len(_MODELS), len(context_stats) + 1))
    for model, model_counts in enumerate(counts):
        discounts, totals = (
            np.append(0, compute_discounts(having[model])),
            context_stats[:, model, 0],
        )
        discounted[model, :-1] = (
            model_counts - discounts[np.minimum(model_counts, 3)]
        ) / np.maximum(totals, 1)[context_idx]
        backoff_mass = sum(
            discounts[count] * context_stats[:, model, count] for count in (1, 2, 3)
        )
        np.divide(backoff_mass, totals, out=backoffs[model, :-1], where=totals > 0)
    return discounted, backoffs


def _count_ngram_levels(
    occurrences: NgramOccurrences, layout: PartitionLayout
) -> Iterator[tuple[_NgramLevel, np.ndarray]]:
    """Yield, per length from longest to shortest, full counts for cell-local contexts and partial counts for shared ones."""
    folds = occurrences.folds()
    row_idx = np.flatnonzero(folds != _NO_FOLD)
    words = occurrences.words.take(row_idx, axis=0)
    shared = occurrences.shared[row_idx]
    counts = folds[row_idx] != _MODELS[:, None]
    for length in range(layout.order, 0, -1):
        row_idx, inverse = _factorize_keys(row_keys(words))
        counts = _sum_by_group(counts, inverse)
        is_shared = layout.lengths[shared[row_idx]] == length - 1
        shared_ngrams = np.empty(np.count_nonzero(is_shared), _SHARED_NGRAM_DTYPE)
        shared_ngrams["word"], shared_ngrams["context"] = (
            words[row_idx[is_shared], -1],
            shared[row_idx[is_shared]],
        )
        shared_ngrams["counts"] = counts.compress(is_shared, axis=1).T
        row_idx = row_idx[~is_shared]
        counts = counts.compress(~is_shared, axis=1)
        words = words.take(row_idx, axis=0)
        shared = shared[row_idx]
        yield _NgramLevel(
            length, row_keys(words), row_keys(words[:, :-1]), counts
        ), shared_ngrams
        words, counts = words[:, 1:], counts > 0


def _shared_keys(
    layout: PartitionLayout, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    return extended_keys(layout.keys.to_numpy()[contexts], words)


def _emit_partial_counts(
    layout: Broadcast[PartitionLayout], cell: Cell
) -> Iterator[pa.RecordBatch]:
    """Emit partial shared-context counts and discount statistics from the cell's training data."""
    levels, shared_ngrams = zip(
        *_count_ngram_levels(NgramOccurrences.of(cell, layout.value), layout.value)
    )
    ngrams = np.concatenate(shared_ngrams)
    yield cell.deal("shared", ngrams, ngrams["word"])[0]
    yield cell.keep(
        "figures",
        np.concatenate(
            [_compute_order_stats(level.length, level.counts) for level in levels]
        ),
    )


def _count_shared_ngrams(
    layout: Broadcast[PartitionLayout], cell: Cell
) -> Iterator[pa.RecordBatch]:
    """Aggregate shared-context n-grams ending in the cell's words. Each adds one to its suffix's continuation count."""
    pending = cell.read("shared", _SHARED_NGRAM_DTYPE)
    stats = [cell.read("figures", _STATS_DTYPE)]
    for length in range(layout.value.order, 0, -1):
        is_current = layout.value.lengths[pending["context"]] == length - 1
        current = pending[is_current]
        unique_idx, inverse = _factorize_keys(
            _shared_keys(layout.value, current["context"], current["word"])
        )
        ngrams = current.take(unique_idx)
        counts = _sum_by_group(current["counts"].T, inverse)
        ngrams["counts"] = counts.T
        if len(ngrams):
            yield cell.keep("shared", ngrams)
        unique_idx, inverse = _factorize_keys(ngrams["context"])
        context_stats = np.empty(len(unique_idx), _STATS_DTYPE)
        context_stats["entry"], context_stats["values"] = ngrams["context"][
            unique_idx
        ], _compute_context_stats(counts, inverse)
        stats += [context_stats, _compute_order_stats(length, counts)]
        ngrams["context"], ngrams["counts"] = (
            layout.value.suffixes[ngrams["context"]],
            counts.T > 0,
        )
        pending = np.concatenate([pending[~is_current], ngrams])
    stats = np.concatenate(stats)
    yield cell.deal("figures", stats, stats["entry"])[0]


def _aggregate_stats(cell: Cell) -> Iterator[pa.RecordBatch]:
    partial_stats = cell.read("figures", _STATS_DTYPE)
    unique_idx, inverse = _factorize_keys(partial_stats["entry"])
    stats = np.zeros(len(unique_idx), _STATS_DTYPE)
    stats["entry"] = partial_stats["entry"][unique_idx]
    np.add.at(stats["values"], inverse, partial_stats["values"])
    yield cell.keep("figures", stats)


def _build_requests(
    cell: Cell, occurrences: NgramOccurrences, layout: PartitionLayout
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return request messages deduplicated by (shared context, word), and the index of each n-gram's response.

    Requests are sorted, so the indices do not depend on the order in which the n-grams arrived.
    """
    unique_idx, inverse = _factorize_keys(
        _shared_keys(layout, occurrences.shared, occurrences.words[:, -1]), sort=True
    )
    requests = np.empty(len(unique_idx), _REQUEST_DTYPE)
    requests["word"], requests["context"] = (
        occurrences.words[unique_idx, -1],
        occurrences.shared[unique_idx],
    )
    messages, response_idx = cell.deal("questions", requests, requests["word"])
    return messages, response_idx[inverse]


def _send_requests(
    layout: Broadcast[PartitionLayout], cell: Cell
) -> Iterator[pa.RecordBatch]:
    yield _build_requests(cell, NgramOccurrences.of(cell, layout.value), layout.value)[
        0
    ]


def _answer_requests(
    layout: Broadcast[PartitionLayout], figures: Broadcast[dict[int, bytes]], cell: Cell
) -> Iterator[pa.RecordBatch]:
    """Respond with each model's probability for every requested (shared context, word) pair, including unseen pairs."""
    layout, figures = layout.value, _get_language_stats(
        cell, layout.value, figures.value
    )
    known = cell.read("shared", _SHARED_NGRAM_DTYPE)
    requests = cell.read("questions", _REQUEST_DTYPE)
    unique_idx, inverse = _factorize_keys(
        _shared_keys(layout, requests["context"], requests["word"])
    )
    contexts = requests["context"][unique_idx]
    words = requests["word"][unique_idx]
    probs = np.zeros((len(_MODELS), len(unique_idx)))
    backoff_product = np.ones((len(_MODELS), len(unique_idx)))
    for length in range(layout.order, 0, -1):
        ngrams = known[layout.lengths[known["context"]] == length - 1]
        is_current = layout.lengths[contexts] == length - 1
        discounted, backoffs = _interpolation_terms(
            ngrams["counts"].T, ngrams["context"], figures, figures[-length]
        )
        known_keys = pd.Index(_shared_keys(layout, ngrams["context"], ngrams["word"]))
        probs += backoff_product * discounted.take(
            known_keys.get_indexer(_shared_keys(layout, contexts, words)), axis=1
        )
        backoff_product *= backoffs.take(np.where(is_current, contexts, -1), axis=1)
        contexts = np.where(is_current, layout.suffixes[contexts], contexts)
    probs += backoff_product / (_vocabulary_sizes(figures)[:, None] + 1)
    requesters, sizes = cell.senders("questions", _REQUEST_DTYPE)
    yield cell.send(
        "answers", probs.T.take(inverse, axis=0), requesters, sizes * len(_MODELS)
    )


def _score_cell(
    layout: Broadcast[PartitionLayout], figures: Broadcast[dict[int, bytes]], cell: Cell
) -> Iterator[pa.RecordBatch]:
    """Interpolate the responses with the cell-local contexts and send back each text's summed log probabilities."""
    layout, figures = layout.value, _get_language_stats(
        cell, layout.value, figures.value
    )
    occurrences = NgramOccurrences.of(cell, layout)
    folds = occurrences.folds()
    words = occurrences.words
    runs = occurrences.runs
    responses, inverse = (
        cell.read("answers", np.float64).reshape(-1, len(_MODELS)),
        _build_requests(cell, occurrences, layout)[1],
    )
    train_idx = np.flatnonzero(folds != _NO_FOLD)
    selectors = {
        "weight": (_NO_FOLD, slice(None)),
        "held_out": (folds[train_idx], train_idx),
    }
    probs = {
        name: responses[inverse[row_idx], models]
        for name, (models, row_idx) in selectors.items()
    }
    levels = [
        level
        for level, _ in _count_ngram_levels(occurrences, layout)
        if len(level.keys)
    ]
    for length, keys, contexts, counts in reversed(levels):
        unique_idx, inverse = _factorize_keys(contexts)
        discounted, backoffs = _interpolation_terms(
            counts, inverse, _compute_context_stats(counts, inverse), figures[-length]
        )
        context_keys = row_keys(words[:, -length:-1])
        context_idx = pd.Index(contexts[unique_idx]).get_indexer(context_keys)
        ngram_idx = pd.Index(keys).get_indexer(
            extended_keys(context_keys, words[:, -1])
        )
        for name, (models, row_idx) in selectors.items():
            probs[name] = (
                discounted[models, ngram_idx[row_idx]]
                + backoffs[models, context_idx[row_idx]] * probs[name]
            )

    sums = np.empty(len(runs), _SUM_DTYPE)
    sums["text"] = runs["text"]
    for name, (_, row_idx) in selectors.items():
        weights = np.zeros(len(words), np.int64)
        weights[row_idx] = np.rint(np.log(probs[name]) / WEIGHT_UNIT)
        sums[name] = sum_segments(weights, lengths_to_offsets(runs["grams"]))
    yield cell.send("sums", sums, *occurrences.senders)
    yield cell.send("texts", cell.read("texts", TEXT), *cell.senders("texts", TEXT))


def _aggregate_sums(cell: Cell) -> Iterator[pa.RecordBatch]:
    """Aggregate one sender's partial sums. Senders with identical text lists are merged; the first list gets all sums."""
    texts = cell.read("texts", TEXT)
    sums = cell.read("sums", _SUM_DTYPE)
    columns = {name: texts[name].copy() for name in ("id", "tag", "grams")}
    for name in ("weight", "held_out"):
        columns[name] = np.zeros(len(texts), np.int64)
        np.add.at(columns[name], sums["text"].astype(np.int64), sums[name].copy())
    yield pa.record_batch(columns)
