"""Detect benchmark passages in training text using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share a
fingerprint, so each text has few of them, yet two texts that share a window always share that
window's fingerprint. Tasks probe a filter of benchmark fingerprints with each document's fingerprints
and expand every hit into candidate windows. A join on fingerprint and phrase then verifies the
candidates exactly, and adjacent or overlapping windows are merged into spans.

The corpus is scanned once and only candidate windows are shuffled. The benchmark can be of any size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from forgelens.llm.broadcasting import broadcast
from forgelens.llm.documents import DOC_KEY_SCHEMA, select_keyed_texts, text_or_empty
from forgelens.llm.key_filter import KeyFilter
from forgelens.llm.words import (
    ALPHANUMERIC_FOLDED,
    TokenizedTexts,
    mix64,
    concat_ranges,
    compute_rolling_hashes,
    split_text_batches,
)
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize, materialize_with_metrics

_WINDOW_SCHEMA = "fingerprint bigint, phrase binary, length bigint"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Return doc_id, n_words, n_hit, ``items``, ``spans``, contaminated and text_hash for each input row.

    ``benchmark`` has the columns item_id and text. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. Words are runs of ASCII letters (case-insensitive),
    digits and non-ASCII characters. ``spans`` holds the maximal (start, end) word ranges covered by
    matching windows, n_hit is the number of words in them, and ``items`` lists the matched item ids,
    sorted as strings. Null and empty texts in either input have no words. An item with a null id
    still produces hits but is omitted from ``items``.
    """
    if not 0 < gram_words <= window_words:
        raise ValueError("gram_words must lie between 1 and window_words")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    windows = items.mapInArrow(
        partial(_extract_item_windows, window_words, gram_words),
        f"item_id string, {_WINDOW_SCHEMA}",
    )
    windows = windows.groupBy("fingerprint", "phrase", "length").agg(
        collect_set("item_id").alias("items")
    )
    windows = windows.withColumn("item_list", unhex(sha2(to_json("items"), 256)))
    windows, metrics = materialize_with_metrics(
        windows, count=count("*"), lengths=to_json(collect_set("length"))
    )
    fingerprint_filter = broadcast(
        docs.sparkSession, KeyFilter.of(windows, "fingerprint", metrics["count"])
    )

    scan = partial(
        _scan_documents, fingerprint_filter, json.loads(metrics["lengths"]), gram_words
    )
    scanned = materialize(
        select_keyed_texts(docs).mapInArrow(
            scan, f"{DOC_KEY_SCHEMA}, n_words bigint, start bigint, {_WINDOW_SCHEMA}"
        )
    )
    candidates = scanned.filter(col("n_words").isNull()).drop("n_words")
    hits = skew_join(
        candidates, windows.drop("length", "items"), ["fingerprint", "phrase"]
    )
    hits = materialize(_merge_hit_spans(hits))
    word_counts = scanned.filter(col("n_words").isNotNull()).select("doc", "n_words")
    return (
        word_counts.join(hits, "doc", "left")
        .join(_collect_matched_items(hits, windows), "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
            coalesce("spans", array()).alias("spans"),
            col("n_hit").isNotNull().alias("contaminated"),
            "doc.text_hash",
        )
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matched windows into spans, with the total matched word count and item list digests."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = matches.select(
        "doc", "start", (col("start") + col("length")).alias("end"), "item_list"
    )
    intervals = intervals.withColumn("opens", col("start") > prev_max_end).withColumn(
        "span", count_if("opens").over(window_spec)
    )
    item_lists = collect_set("item_list").alias("item_lists")
    spans = intervals.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_lists
    )
    return spans.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        flatten(collect_set("item_lists")).alias("item_lists"),
    )


def _collect_matched_items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect each document's matched ``items``, joining each item list once even if many of its windows share it."""
    doc_digests = hits.select(
        "doc", explode("item_lists").alias("item_list")
    ).distinct()
    item_lists = windows.select("item_list", "items").distinct()
    items = skew_join(doc_digests, item_lists, ["item_list"]).select(
        "doc", explode("items").alias("item")
    )
    return items.groupBy("doc").agg(sort_array(collect_set("item")).alias("items"))


def _window_minima(hashes: np.ndarray, length: int, gram_words: int) -> np.ndarray:
    """Return the minimum k-gram hash of each window of ``length`` words, indexed by window start."""
    gram_words = min(gram_words, length)
    gram_hashes = mix64(compute_rolling_hashes(hashes, gram_words) + np.uint64(length))
    n_windows = max(len(hashes) - length + 1, 0)
    return reduce(
        np.minimum,
        (
            gram_hashes[offset : offset + n_windows]
            for offset in range(length - gram_words + 1)
        ),
    )


def _window_columns(
    words: TokenizedTexts, starts: np.ndarray, fingerprints: np.ndarray, length: int
) -> dict[str, pa.Array]:
    return {
        "fingerprint": pa.array(fingerprints[starts].view(np.int64)),
        "phrase": pa.array(words.phrases(starts, starts + length), pa.binary()),
        "length": pa.array(np.full(len(starts), length, np.int64)),
    }


def _extract_item_windows(
    window_words: int, gram_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_FOLDED)
        hashes = words.hashes()
        text_idx = words.owners()
        lengths = np.minimum(words.counts(), window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = words.window_starts(length)
            starts = starts[lengths[text_idx[starts]] == length]
            columns = _window_columns(
                words, starts, _window_minima(hashes, length, gram_words), length
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(text_idx[starts]), **columns}
            )


def _scan_documents(
    known: Broadcast[KeyFilter],
    lengths: Sequence[int],
    gram_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row with n_words per document, and one with null n_words per window whose fingerprint passes the filter."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_FOLDED)
        hashes = words.hashes()
        nulls = pa.nulls(batch.num_rows, pa.int64())
        null_columns = {
            "start": nulls,
            "fingerprint": nulls,
            "phrase": pa.nulls(batch.num_rows, pa.binary()),
        }
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": words.counts(),
                **null_columns,
                "length": nulls,
            }
        )
        for length in lengths:
            fingerprints = _window_minima(hashes, length, gram_words)
            run_starts = np.flatnonzero(
                np.diff(fingerprints, prepend=~fingerprints[:1])
            )
            is_hit = known.value.may_hold(fingerprints[run_starts])
            starts = concat_ranges(
                run_starts[is_hit],
                np.diff(run_starts, append=len(fingerprints))[is_hit],
            )
            text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + length <= words.bounds[text_idx + 1]
            starts = starts[in_bounds]
            text_idx = text_idx[in_bounds]
            position_columns = {
                "doc": batch["doc"].take(text_idx),
                "n_words": pa.nulls(len(starts), pa.int64()),
                "start": starts - words.bounds[text_idx],
            }
            yield pa.record_batch(
                {
                    **position_columns,
                    **_window_columns(words, starts, fingerprints, length),
                }
            )
