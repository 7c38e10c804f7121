"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into as many maximum-length chunks as fit, and the remainder is split by the binary
representation of its length. Each chunk is a separate sequence, and sequences of equal length form a
bucket from which batches are drawn. Sequences never cross document boundaries or need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, make_valid_utf8

from forgelens.llm.documents import (
    limit_arrow_batch_size,
    unique_column_name,
    text_or_empty,
)
from forgelens.llm.encoding import Encoder, broadcast_encoder
from forgelens.llm.numbering import with_serials
from forgelens.llm.words import lengths_to_offsets, split_text_batches

MAX_LENGTH = 4096


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Pack documents into numbered token sequences by running ``decompose``, then ``assign_sequences``."""
    return assign_sequences(decompose(docs, tokenizer, end_id, max_length), max_length)


def decompose(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one row per chunk: doc_id, start, length, doc_tokens and ``ids`` (little-endian uint32 token IDs).

    Each text is encoded with the ``tokenizers`` file at ``tokenizer`` and terminated with ``end_id``; a
    null or empty text yields only ``end_id``. Longer chunks come first. Input is not deduplicated, so
    duplicate rows produce duplicate chunks. No shuffle is required.
    """
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    split_into_chunks = partial(
        _pieces,
        broadcast_encoder(docs.sparkSession, tokenizer),
        end_id,
        _bucket_lengths(max_length)[::-1],
    )
    return texts.mapInArrow(
        split_into_chunks,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_sequences(chunks: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Bucket the chunks from ``decompose`` by length and give each bucket a deterministic pseudo-random order.

    Adds ``bucket`` (log2 of the length), ``slot`` (the index within the bucket), ``batch`` (consecutive
    slots totaling ``max_length`` tokens), ``sequence_id`` (contiguous and zero-based across
    buckets) and ``offset`` (the chunk's position in its sequence, always 0). Ties between different
    texts that share a doc_id are broken by content. Chunks are shuffled once and not otherwise materialized.
    """
    batch_tokens = max(_bucket_lengths(max_length))
    serial_col = unique_column_name(chunks, "serial")
    bucketed = chunks.withColumn("bucket", bit_count(col("length") - 1))
    columns = {
        "batch": expr(f"slot * length div {batch_tokens}"),
        "sequence_id": col(serial_col),
        "offset": lit(0).cast("bigint"),
    }
    return (
        with_serials(bucketed, "bucket", ["doc_id", "start", "doc_tokens"], serial_col)
        .withColumns(columns)
        .drop(serial_col)
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by length. Reading files in name order gives slot order."""
    sorted_sequences = sequences.repartitionByRange("sequence_id").sortWithinPartitions(
        "length", "slot"
    )
    sorted_sequences.write.partitionBy("length").parquet(output_dir)


def _bucket_lengths(max_length: int) -> list[int]:
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    return [1 << power for power in range(max_length.bit_length())]


def _pieces(
    encoder: Broadcast[Encoder],
    end_id: int,
    lengths: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids, token_counts = encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        doc_tokens = token_counts + 1
        # Matrix of chunk counts, with one row per document and one column per chunk length.
        chunk_counts = doc_tokens[:, None] // lengths
        chunk_counts[:, 1:] &= 1
        doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts.sum(axis=1))
        chunk_offsets = lengths_to_offsets(
            np.repeat(np.tile(lengths, batch.num_rows), chunk_counts.ravel())
        )
        buffers = [None, pa.py_buffer(chunk_offsets * ids.itemsize), pa.py_buffer(ids)]
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_indices],
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
        yield pa.record_batch(columns)
