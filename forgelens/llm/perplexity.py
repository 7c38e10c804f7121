"""Classify document quality by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    rint,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from forgelens.llm.broadcasting import broadcast
from forgelens.llm.cross_scoring import cross_score
from forgelens.llm.documents import (
    DOC_KEY_SCHEMA,
    document_key,
    limit_arrow_batch_size,
    expand_to_input_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from forgelens.llm.key_filter import KeyFilter
from forgelens.llm.kneser_ney import (
    WEIGHT_UNIT,
    Model,
    ngram_keys,
    language_key,
    tokenize_with_markers,
)
from forgelens.llm.numbering import with_slots
from forgelens.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    split_text_batches,
)
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived,
    short_lived_shuffles,
)

# The most frequent 25% of n-grams are hot join keys. Up to this many (4 MB) are broadcast instead of joined.
HOT_NGRAMS = 1 << 18

# Above this many n-grams the Bloom filter saturates and costs more than it saves, so every key is looked up.
FILTERED_GRAMS = 1 << 25

# A model has at least SHARDS shards, with more added to keep each near SHARD_GRAMS n-grams per language.
SHARDS = 8
SHARD_GRAMS = 1 << 21

# Bytes of text served by one replica of a language's model, per SHARDS shards.
SLICE_BYTES = 256 << 20

# Maximum number of 64-bit blocks in the broadcast bitmap of trusted IDs.
ID_BITMAP_BLOCKS = 1 << 20

# Bin width of the log-perplexity histogram used to compute quantiles.
BIN_WIDTH = 0.001

_TOTALS_SCHEMA = f"{DOC_KEY_SCHEMA}, lang string, n_words bigint, weight bigint"


class _Router(NamedTuple):
    """Broadcast state used to resolve hot n-grams map-side and drop n-grams that are not in the model."""

    order: int
    known: KeyFilter | None
    hot: pd.Series


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    margin: float = 1.25,
) -> DataFrame:
    """Return doc_id, lang, n_words, perplexity, threshold, kept and text_hash for each (doc_id, text, lang) row.

    ``trusted_ids`` holds the doc_ids of known high-quality documents. The model contains all their n-grams, so
    their perplexities are biased low. Each language's threshold is therefore cross-validated: it is ``margin``
    times the ``quantile`` of the held-out perplexities of all its trusted documents.
    Documents are scored without truncation and kept unless they exceed the threshold.

    A null lang is treated as its own language. A language without trusted text has null perplexities
    or a null threshold, and its documents are kept. A text with no words has a null perplexity and is not kept.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    with short_lived(docs.sparkSession) as persist, short_lived_shuffles(
        docs.sparkSession
    ):
        texts_with_folds = _with_folds(texts, split_trusted(texts, trusted_ids))
        scored = persist(
            cross_score(texts_with_folds, order).withColumn("language", language_key())
        )
        thresholds = persist(_compute_thresholds(scored, quantile, margin))
    is_kept = (col("n_words") > 0) & coalesce(
        col("perplexity") <= col("threshold"), lit(True)
    )
    joined = skew_join(scored, thresholds, ["language"], "left")
    return joined.select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        is_kept.alias("kept"),
        "text_hash",
    )


def split_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return one (doc_id, language, fold) row per trusted ID and language. Null IDs are never trusted.

    Documents alternate between folds 0 and 1 per language in a fixed pseudo-random order, so even rare languages have both.
    """
    trusted = (
        docs.select("doc_id", "lang")
        .join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    return with_slots(trusted, "lang", ["doc_id"]).select(
        "doc_id", language_key(), (col("slot") % 2).alias("fold")
    )


def _with_folds(texts: DataFrame, folds: DataFrame) -> DataFrame:
    """Add ``fold`` to ``texts`` (null if untrusted). An ID bitmap prefilter lets most untrusted rows skip the shuffle."""
    folds, metrics = materialize_with_metrics(folds, ids=count("*"))
    bit_index = pmod(
        xxhash64("doc_id"), lit(64 * min(metrics["ids"] // 2 + 1, ID_BITMAP_BLOCKS))
    )
    block = shiftright(bit_index, 6).alias("block")
    bit_mask = call_function("shiftleft", expr("1L"), bit_index.cast("int") % 64)
    bitmap = materialize(folds.groupBy(block).agg(bit_or(bit_mask).alias("bits")))
    texts_with_bits = texts.select("*", block).join(
        F.broadcast(bitmap), "block", "left"
    )
    may_be_trusted = coalesce(col("bits").bitwiseAND(bit_mask), lit(0)) != 0
    candidates = texts_with_bits.where(may_be_trusted).select(
        *texts.columns, language_key()
    )
    candidates = materialize(
        candidates.join(folds.hint("merge"), ["doc_id", "language"], "left").drop(
            "language"
        )
    )
    return (
        texts_with_bits.where(~may_be_trusted)
        .select(*texts.columns)
        .unionByName(candidates, allowMissingColumns=True)
    )


def _compute_thresholds(scored: DataFrame, quantile: float, margin: float) -> DataFrame:
    """Compute (language, threshold) from the ``held_out`` perplexities of all trusted rows."""
    # Partial aggregation emits one count per bin, so even a large language does not become a hot key.
    quantile_bin = expr(
        f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY ceil(ln(held_out) / {BIN_WIDTH}D))"
    )
    return scored.groupBy("language").agg(
        (margin * exp(quantile_bin * BIN_WIDTH)).alias("threshold")
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, lang, n_words, perplexity and text_hash for each (doc_id, text, lang) row.

    Each language's model is sharded by n-gram, and its documents are split into slices by size. Lookups are
    partitioned by ``cell``, a (language, shard, slice) key. A task loads the shard and streams the lookups against
    it, so neither the model nor the corpus has to fit in memory. Larger models use more shards and larger slices,
    so the total size of the model replicas grows no faster than the text.
    """
    shards = shard_count(model)
    slice_counts = (
        floor(F.sum(octet_length(text_or_empty())) / (SLICE_BYTES * shards // SHARDS))
        + 1
    ).alias("slices")
    languages = materialize(
        docs.groupBy(language_key())
        .agg(slice_counts)
        .join(model.languages, "language", "left")
    )
    slice_counts = languages.select("language", "slices")

    lookups = build_shard_lookups(docs, model, shards).withColumn(
        "language", language_key()
    )
    lookups = skew_join(
        lookups, slice_counts, ["language"], counted_in=docs.select(language_key())
    )
    lookups = lookups.withColumn("slice", pmod(F.hash("doc"), "slices"))
    weights = _quantize_weights(model).select(
        "language", pmod("key", lit(shards)).alias("shard"), "key", "weight"
    )
    model_shards = weights.mapInArrow(
        _pack_shards,
        "language bigint, shard bigint, keys array<bigint>, weights array<bigint>",
    )
    model_shards = skew_join(
        model_shards, slice_counts, ["language"], counted_in=weights
    )
    model_shards = model_shards.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    cell_key = xxhash64("language", "shard", "slice").alias("cell")
    combined = lookups.unionByName(model_shards, allowMissingColumns=True)
    combined = combined.select(
        cell_key, "doc", "lang", "n_words", "weight", "keys", "weights"
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(docs), "cell"
    ).sortWithinPartitions("cell", isnull("weights"))

    num_copies = count("n_words")
    aggregations = (
        F.max("n_words").alias("n_words"),
        (F.sum("weight") / num_copies).alias("weight"),
        num_copies.alias("copies"),
    )
    doc_totals = (
        partitioned.mapInArrow(_resolve_lookups, _TOTALS_SCHEMA)
        .groupBy("doc", "lang")
        .agg(*aggregations)
    )
    doc_totals = skew_join(
        doc_totals.withColumn("language", language_key()), languages, ["language"]
    )
    mean_log_prob = col("log_unknown") + col("weight") * WEIGHT_UNIT / (
        col("n_words") + 1
    )
    perplexity = when(col("n_words") > 0, exp(-mean_log_prob)).alias("perplexity")
    return expand_to_input_rows(doc_totals, "copies").select(
        "doc.doc_id", "lang", "n_words", perplexity, "doc.text_hash"
    )


def shard_count(model: Model) -> int:
    """Return the number of model shards, based on the n-gram count of the largest language."""
    max_ngrams = (
        model.grams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    )
    return max(SHARDS, max_ngrams // SHARD_GRAMS + 1)


def build_shard_lookups(
    docs: DataFrame, model: Model, shards: int = SHARDS
) -> DataFrame:
    """Return up to ``shards`` rows per document, each with the ``keys`` to look up in one ``shard``.

    One row per document also carries its n_words and the total ``weight`` of its hot n-grams.
    """
    weights = _quantize_weights(model)
    num_ngrams = model.grams.count()
    hot_weights = (
        weights.where("occurrences > 1")
        .orderBy(desc("occurrences"), "key")
        .limit(min(HOT_NGRAMS, num_ngrams // 4 + 1))
    )
    hot_weights = (
        hot_weights.select("key", "weight")
        .toArrow()
        .to_pandas()
        .set_index("key")["weight"]
    )
    bloom_filter = (
        KeyFilter.of(weights, "key", num_ngrams)
        if num_ngrams <= FILTERED_GRAMS
        else None
    )
    router = broadcast(
        docs.sparkSession, _Router(model.order, bloom_filter, hot_weights)
    )
    columns = (
        document_key().alias("doc"),
        col("lang").cast("string"),
        language_key(),
        text_or_empty().alias("text"),
    )
    texts = limit_arrow_batch_size(docs).select(*columns)
    return texts.mapInArrow(
        partial(_route_lookups, router, shards),
        f"{_TOTALS_SCHEMA}, shard bigint, keys array<bigint>",
    )


def _quantize_weights(model: Model) -> DataFrame:
    return model.grams.withColumn(
        "weight", rint(col("weight") / WEIGHT_UNIT).cast("bigint")
    )


def _extract_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and document index of each n-gram ending at the last begin marker, a word or the end marker.

    The longest n-gram ending at a begin marker extends back to an end marker, so it never matches the model.
    """
    num_skipped = max(order - 2, 0)
    keys = ngram_keys(tokens, order).take(
        concat_ranges(
            lengths_to_offsets(lengths)[:-1] + num_skipped, lengths - num_skipped
        ),
        axis=0,
    )
    return keys.ravel(), np.repeat(
        np.arange(len(lengths)), order * (lengths - num_skipped)
    )


def _route_lookups(
    shared: Broadcast[_Router], shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        order, bloom_filter, hot_weights = shared.value
        tokens, lengths = tokenize_with_markers(batch, order)
        keys, doc_indices = _extract_ngram_keys(tokens, lengths, order)
        may_be_in_model = (
            slice(None) if bloom_filter is None else bloom_filter.may_hold(keys)
        )
        keys = keys[may_be_in_model].view(np.int64)
        doc_indices = doc_indices[may_be_in_model]

        hot_indices = hot_weights.index.get_indexer(keys)
        row_bounds = np.arange(batch.num_rows + 1)
        is_hot = hot_indices >= 0
        hot_sums = sum_segments(
            hot_weights.to_numpy()[hot_indices[is_hot]],
            np.searchsorted(doc_indices[is_hot], row_bounds),
        )
        keys, lookup_ids = (
            keys[~is_hot],
            doc_indices[~is_hot] * shards + keys[~is_hot] % shards,
        )
        # Every document emits a row for a primary shard, chosen by its length, even if it has no keys to look up.
        primary_ids = row_bounds[:-1] * shards + lengths % shards
        output_ids = np.union1d(lookup_ids, primary_ids)
        sort_order = np.argsort(lookup_ids, kind="stable")
        offsets = np.append(
            np.searchsorted(lookup_ids[sort_order], output_ids), len(lookup_ids)
        )
        row_indices = output_ids // shards
        is_primary = np.isin(output_ids, primary_ids)
        columns = {
            "doc": batch["doc"].take(row_indices),
            "lang": batch["lang"].take(row_indices),
            "n_words": pa.array(lengths[row_indices] - order, mask=~is_primary),
            "weight": hot_sums[row_indices] * is_primary,
            "shard": output_ids % shards,
            "keys": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), keys[sort_order]
            ),
        }
        yield pa.record_batch(columns)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's n-grams into one row of key and weight arrays per (language, shard) for the shuffle."""
    for batch in batches:
        shards = pa.table(batch).group_by(["language", "shard"], use_threads=False)
        packed = shards.aggregate([("key", "list"), ("weight", "list")])
        yield from packed.rename_columns(
            {"key_list": "keys", "weight_list": "weights"}
        ).to_batches()


def _resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve a partition's lookups. Rows must be sorted by ``cell``, with model rows before lookup rows."""

    def split_by_cell_and_side(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_keys = [
            batch["cell"].to_numpy(),
            batch["weights"].is_valid().to_numpy(zero_copy_only=False),
        ]
        boundaries = np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (
        chunk
        for batch in filter(len, batches)
        for chunk in split_by_cell_and_side(batch)
    )
    for _, cell_chunks in groupby(chunks, lambda chunk: chunk["cell"][0].as_py()):
        shard = pd.Series([], pd.Index([], np.int64), np.int64)
        for is_model, side_chunks in groupby(
            cell_chunks, lambda chunk: chunk["weights"][0].is_valid
        ):
            if is_model:
                shard = _unpack_shard(pa.Table.from_batches(side_chunks))
            else:
                yield from (
                    _add_lookup_weights(lookups, shard) for lookups in side_chunks
                )


def _unpack_shard(shard: pa.Table) -> pd.Series:
    """Return a shard's weights, indexed by n-gram key."""
    keys, weights = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "weights")
    )
    return pd.Series(weights, keys)


def _add_lookup_weights(lookups: pa.RecordBatch, shard: pd.Series) -> pa.RecordBatch:
    """Look up each row's keys in ``shard`` and add their weights to the row's ``weight``."""
    indices = shard.index.get_indexer(lookups["keys"].flatten().to_numpy())
    weights = np.zeros(len(indices), np.int64)
    weights[indices >= 0] = shard.to_numpy()[indices[indices >= 0]]
    totals = lookups["weight"].to_numpy() + sum_segments(
        weights, lengths_to_offsets(lookups["keys"].value_lengths())
    )
    return lookups.select(["doc", "lang", "n_words"]).append_column(
        "weight", pa.array(totals)
    )
