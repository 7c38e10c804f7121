"""Exact token counts for documents of any size, using overlapping chunks.

Tokenizing a text runs on a single core and needs about 100 times the text's size in memory. Long
documents are therefore split into overlapping chunks, which Spark distributes across tasks. Each chunk
is encoded with offsets, and adjacent chunks are spliced at a shared pre-token boundary away from
either chunk's edge.

Splicing there is exact: pre-tokens are matched left to right without lookbehind, and no token spans
two pre-tokens. The left chunk matches the full-text encoding up to the boundary, so the full text also
starts a pre-token there and must match the right chunk from that point on. If an overlap has no shared
boundary, it is widened and only the two adjacent chunks are re-encoded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    map_from_entries,
    max_by,
    octet_length,
    sequence,
    try_element_at,
    when,
)
from tokenizers import Encoding

from forgelens.functions.values import all_not_null
from forgelens.llm.documents import (
    DOC_KEY_SCHEMA,
    document_key,
    limit_arrow_batch_size,
    expand_to_input_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from forgelens.llm.encoding import Encoder, broadcast_encoder
from forgelens.llm.words import split_text_batches
from forgelens.sources.scratch import (
    materialize,
    materialize_large_rows,
    materialize_with_metrics,
)

OVERLAP_GROWTH_FACTOR = 8

# Characters a split pattern can look past a boundary. A truncated special token adds its own length.
_LOOKAHEAD = 4

_TEXTS_PER_SCRATCH_FILE = 64

# Seam k is the chunk boundary at offset k * chunk size. A chunk spans two consecutive seams plus their overlaps.
_EXTENT_COLUMNS = ("seam", "next_seam", "overlap", "next_overlap")
_CHUNK_SCHEMA = f"{DOC_KEY_SCHEMA}, n_bytes bigint, {', '.join(f'{name} bigint' for name in _EXTENT_COLUMNS)}"
_BOUNDARIES_TYPE = pa.list_(pa.struct({"offset": pa.int64(), "surplus": pa.int64()}))
_BOUNDARIES_DDL = "array<struct<offset: bigint, surplus: bigint>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_characters: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Count the tokens in each document using the ``tokenizers`` file at ``tokenizer_path``.

    Returns doc_id, n_bytes, n_tokens, n_chunks and text_hash for every input row.

    Counts match encoding the full text in one call without adding special tokens. Special-token strings
    in the text count as one token each, and null or empty texts have zero tokens. Each chunk extends
    ``overlap`` characters into its neighbours. Two chunks are merged once their overlap exceeds half a
    chunk, so in the worst case a text consisting of one very long word becomes a single chunk.
    """
    if not 0 < 2 * overlap <= chunk_characters:
        raise ValueError("the overlap must be positive and at most half a chunk")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = limit_arrow_batch_size(docs).select(
        document_key().alias("doc"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_single_chunk = col("n_bytes") <= chunk_characters
    token_counts = texts.filter(is_single_chunk).mapInArrow(
        partial(_count_batch_tokens, encoder),
        f"{DOC_KEY_SCHEMA}, n_bytes long, n_tokens long",
    )
    token_counts = token_counts.withColumn("n_chunks", lit(1))
    for seams in _splice_chunks(
        texts.filter(~is_single_chunk), encoder, chunk_characters, overlap
    ):
        doc_totals = seams.groupBy("doc", "n_bytes").agg(
            F.sum(col("n_tokens") - col("surplus")).alias("n_tokens"),
            count("*").alias("n_chunks"),
            F.max("copies").alias("copies"),
        )
        token_counts = token_counts.unionByName(
            expand_to_input_rows(doc_totals, "copies")
        )
    return token_counts.select(
        "doc.doc_id", "n_bytes", "n_tokens", "n_chunks", "doc.text_hash"
    )


def _count_batch_tokens(
    encoder: Broadcast[Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(encoder.value.count(batch["text"]))
        )


def _splice_chunks(
    texts: DataFrame, encoder: Broadcast[Encoder], size: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield all seams of the documents completed in each attempt. ``texts`` is re-read once if any splice fails."""
    pending = texts.withColumn("failures", array().cast("array<array<bigint>>"))
    resolved_seams = None
    current_overlap = overlap
    while True:
        sides = _sides(pending, encoder, size, overlap).withColumn("is_new", lit(True))
        sides = (
            sides
            if resolved_seams is None
            else sides.unionByName(resolved_seams.withColumn("is_new", lit(False)))
        )
        seams, metrics = materialize_with_metrics(
            _with_surplus_tokens(sides), failed=count_if(isnull("surplus"))
        )
        if not metrics["failed"]:
            yield seams
            return
        # An overlap wider than a chunk also covers the following seams, so a long run of failures needs few retries.
        current_overlap *= OVERLAP_GROWTH_FACTOR
        covered_seam = explode(
            sequence("seam", col("seam") + current_overlap // size)
        ).alias("seam")
        failed_seams = seams.filter(isnull("surplus")).select("doc", covered_seam)
        failed_seams = materialize(
            failed_seams.groupBy("doc").agg(collect_set("seam").alias("failed"))
        )
        yield seams.join(failed_seams, "doc", "left_anti")
        retry_seams = failed_seams.select("doc", explode("failed").alias("seam"))
        resolved_seams = seams.join(failed_seams, "doc", "left_semi").join(
            retry_seams, ["doc", "seam"], "left_anti"
        )
        resolved_seams = resolved_seams.drop("copies", "surplus")
        pending = pending.join(failed_seams, "doc").withColumn(
            "failures", array_append("failures", col("failed"))
        )
        pending, _ = materialize_large_rows(
            pending.drop("failed"), _TEXTS_PER_SCRATCH_FILE
        )


def _sides(
    texts: DataFrame, encoder: Broadcast[Encoder], size: int, overlap: int
) -> DataFrame:
    """Encode the pending chunks and return one row per chunk and adjacent seam.

    The row for the preceding seam holds the token count and head; the row for the next seam holds the tail.
    """
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, size, overlap), f"{_CHUNK_SCHEMA}, text string"
    )
    encoded = chunks.repartition(
        get_shuffle_partitions(texts), "doc", "seam"
    ).mapInArrow(
        partial(_encode_chunks, encoder, size),
        f"{_CHUNK_SCHEMA}, n_tokens bigint, head {_BOUNDARIES_DDL}, tail {_BOUNDARIES_DDL}",
    )
    stack_expr = "stack(2, seam, n_tokens, head, null, next_seam, null, null, tail) AS (seam, n_tokens, head, tail)"
    return encoded.selectExpr("doc", "n_bytes", stack_expr).filter(all_not_null("seam"))


def _with_surplus_tokens(sides: DataFrame) -> DataFrame:
    """Keep the latest head and tail for each seam and add a ``surplus`` column.

    ``surplus`` counts the tokens in both chunks beyond the splice point, or is null if there is no splice point.
    """
    is_new = col("is_new")
    latest_aggs = (
        max_by(name, when(all_not_null(name), is_new)).alias(name)
        for name in ("n_tokens", "head", "tail")
    )
    copy_count = count_if(is_new & all_not_null("head")).alias("copies")
    splice_offset = array_min(array_intersect("head.offset", "tail.offset"))
    surplus = try_element_at(map_from_entries("head"), splice_offset) + try_element_at(
        map_from_entries("tail"), splice_offset
    )
    seams = sides.groupBy("doc", "n_bytes", "seam").agg(copy_count, *latest_aggs)
    return seams.withColumn("surplus", when(col("seam") == 0, 0).otherwise(surplus))


def _iter_chunk_extents(
    length: int, size: int, overlap: int, failures: list[list[int]]
) -> Iterator[tuple]:
    """Yield ``_EXTENT_COLUMNS`` values for chunks affected by the latest failures (all chunks on the first attempt)."""
    n_seams = len(range(0, max(length - overlap, 1), size))
    overlaps = dict.fromkeys(range(n_seams), overlap)
    for attempt, failed_seams in enumerate(failures, 1):
        overlaps |= dict.fromkeys(
            overlaps.keys() & failed_seams, overlap * OVERLAP_GROWTH_FACTOR**attempt
        )
    affected_seams = overlaps.keys() & (failures[-1] if failures else overlaps)
    for seam, next_seam in pairwise(
        [*(seam for seam, width in overlaps.items() if 2 * width <= size), n_seams]
    ):
        if not affected_seams.isdisjoint(range(seam, next_seam + 1)):
            yield seam, next_seam if next_seam < n_seams else None, overlaps[
                seam
            ], overlaps.get(next_seam)


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        chunks = []
        for row_index, (text, failures) in enumerate(
            zip(batch["text"].to_pylist(), batch["failures"].to_pylist())
        ):
            for seam, next_seam, left_overlap, right_overlap in _iter_chunk_extents(
                len(text), size, overlap, failures
            ):
                chunk = text[
                    max(seam * size - left_overlap, 0) : next_seam
                    and next_seam * size + right_overlap
                ]
                chunks.append(
                    (row_index, seam, next_seam, left_overlap, right_overlap, chunk)
                )
        row_indices, *extents, texts = map(list, zip(*chunks))
        doc_metadata = batch.select(["doc", "n_bytes"]).take(row_indices)
        extent_arrays = (pa.array(values, pa.int64()) for values in extents)
        yield pa.record_batch(
            [*doc_metadata.columns, *extent_arrays, texts],
            names=[*doc_metadata.column_names, *_EXTENT_COLUMNS, "text"],
        )


def _encode_chunks(
    encoder: Broadcast[Encoder], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's token count and the pre-token boundaries in its two overlaps.

    Each boundary is paired with the number of tokens that splicing there would drop.
    """
    for batch in split_text_batches(batches):
        tokenizer = encoder.value.tokenizer
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        margin = (
            max((len(token.content) for token in special_tokens), default=0)
            + _LOOKAHEAD
        )
        counts, heads, tails = [], [], []
        for seam, next_seam, left_overlap, right_overlap, text in zip(
            *(batch[name].to_pylist() for name in (*_EXTENT_COLUMNS, "text"))
        ):
            encoding, chunk_start = tokenizer.encode(
                text, add_special_tokens=False
            ), max(seam * size - left_overlap, 0)
            head = _find_pretoken_boundaries(
                encoding, seam * size - chunk_start, left_overlap - margin
            )
            tail = (
                _find_pretoken_boundaries(
                    encoding, next_seam * size - chunk_start, right_overlap - margin
                )
                if next_seam
                else []
            )
            counts.append(len(encoding))
            heads.append(
                [(chunk_start + offset, token_index) for offset, token_index in head]
            )
            tails.append(
                [
                    (chunk_start + offset, len(encoding) - token_index)
                    for offset, token_index in tail
                ]
            )
        chunks = batch.drop_columns("text")
        columns = [
            *chunks.columns,
            counts,
            pa.array(heads, _BOUNDARIES_TYPE),
            pa.array(tails, _BOUNDARIES_TYPE),
        ]
        yield pa.record_batch(
            columns, names=[*chunks.column_names, "n_tokens", "head", "tail"]
        )


def _find_pretoken_boundaries(
    encoding: Encoding, seam: int, radius: int
) -> list[tuple[int, int]]:
    """Return (offset, token index) for each character-aligned pre-token start within ``radius`` of ``seam``."""
    char_span = encoding.token_to_chars
    word_index = encoding.token_to_word
    token_indices = range(len(encoding))
    start, end = (
        bisect_left(token_indices, seam + delta, key=lambda index: char_span(index)[0])
        for delta in (-radius, radius)
    )
    return [
        (char_span(index)[0], index)
        for index in range(max(start, 1), end)
        if word_index(index) != word_index(index - 1)
        and char_span(index)[0] >= char_span(index - 1)[1]
    ]
