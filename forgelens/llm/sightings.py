"""Locate duplicate hashes in a corpus at a bounded cost per occurrence.

Hashes are distributed into buckets of bounded size, and a bounded number of partitions process their buckets
sequentially. Each task buffers occurrences and emits one shuffle block of packed records per bucket. Duplicates
within a buffer are resolved map-side, so even a hash in a third of all documents reaches its bucket once per flush.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from forgelens.llm.documents import get_shuffle_partitions
from forgelens.llm.words import mix64

# Composite key of a text in the corpus: its id, plus a tag that distinguishes texts with the same id.
LOCATION_COLUMNS = ["id", "tag"]

# Bytes of input text per hash bucket. A task holds one bucket in memory at a time.
BUCKET_BYTES = 32 << 20
ROUND_SIGHTINGS = 1 << 20
MAX_PARTITIONS = 1 << 15


class HashOccurrences(NamedTuple):
    """Hashes, each a row of unsigned 64-bit integers, and the locations where they occur."""

    hashes: np.ndarray
    id: np.ndarray
    tag: np.ndarray
    position: np.ndarray


OccurrenceExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[HashOccurrences]]


class DuplicateSearch(NamedTuple):
    """Bucket and partition counts for a duplicate hash search. Neither affects the results."""

    buckets: int
    partitions: int

    @classmethod
    def over(cls, texts: DataFrame, n_bytes: int) -> DuplicateSearch:
        """Choose the bucket and partition counts for ``n_bytes`` of text."""
        buckets = max(math.ceil(n_bytes / BUCKET_BYTES), get_shuffle_partitions(texts))
        return cls(
            buckets, min(buckets, max(get_shuffle_partitions(texts), MAX_PARTITIONS))
        )

    def repeated_positions(
        self,
        texts: DataFrame,
        sight: OccurrenceExtractor,
        lanes: int,
        spare_first: bool,
    ) -> DataFrame:
        """Return the ``positions`` of duplicate hashes per text, excluding first occurrences if ``spare_first`` is set.

        The first 32 bits of a hash select its bucket, and the next ``lanes`` * 32 bits are compared.
        """

        def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
            is_resolved = blocks["settled"].to_numpy()
            resolved, unresolved = (
                _unpack_records(blocks["records"].filter(mask), lanes)
                for mask in (is_resolved, ~is_resolved)
            )
            duplicates = np.concatenate(
                [
                    resolved,
                    unresolved.take(_find_duplicates(unresolved, spare_first)[0]),
                ]
            )
            return pa.table(
                {
                    name: np.ascontiguousarray(duplicates[name])
                    for name in (*LOCATION_COLUMNS, "position")
                }
            )

        build_blocks = partial(
            _build_shuffle_blocks, sight, self.buckets, lanes, spare_first
        )
        by_bucket = texts.mapInArrow(
            build_blocks, "bucket int, settled boolean, records binary"
        )
        by_bucket = by_bucket.repartitionById(self.partitions, "bucket").groupBy(
            "bucket"
        )
        duplicates = by_bucket.applyInArrow(
            find_bucket_duplicates, "id long, tag int, position int"
        )
        return (
            duplicates.repartition(*LOCATION_COLUMNS)
            .groupBy(*LOCATION_COLUMNS)
            .agg(collect_list("position").alias("positions"))
        )


def _record_dtype(lanes: int) -> np.dtype:
    hash_fields = [(f"lane_{lane}", "<u4") for lane in reversed(range(lanes))]
    return np.dtype([*hash_fields, ("id", "<i8"), ("tag", "<i4"), ("position", "<i4")])


def _view_as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _buffer_occurrences(
    occurrences: Iterator[HashOccurrences], lanes: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in occurrences:
        records = np.empty(len(batch.id), _record_dtype(lanes))
        for name, column in zip(
            records.dtype.names,
            (*batch.hashes.view("<u4").T[:lanes], *batch[1:]),
            strict=True,
        ):
            records[name] = column
        buffer.append(records)
        if sum(map(len, buffer)) >= ROUND_SIGHTINGS:
            flushed, buffer = np.concatenate(buffer), []
            yield flushed
    if buffer:
        yield np.concatenate(buffer)


def _build_shuffle_blocks(
    sight: OccurrenceExtractor,
    buckets: int,
    lanes: int,
    spare_first: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket shuffle blocks. Duplicates resolved map-side no longer need a hash and are bucketed by text id."""
    for records in _buffer_occurrences(sight(batches), lanes + 1):
        duplicate_indices, is_earliest = _find_duplicates(records, spare_first)
        resolved = records.take(duplicate_indices)
        unresolved = records.compress(is_earliest)
        _view_as_bytes(resolved)[:, : 4 * (lanes + 1)] = 0
        yield _pack_records(
            unresolved, unresolved[f"lane_{lanes}"] % buckets, settled=False
        )
        yield _pack_records(
            resolved, mix64(resolved["id"].astype(np.uint64)) % buckets, settled=True
        )


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize one block per bucket, dropping the bucketing bits and transposing so unused bytes compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    blocks = [
        part.T.tobytes()
        for part in np.split(_view_as_bytes(records.take(order))[:, 4:], bucket_starts)[
            1:
        ]
    ]
    columns = {
        "bucket": buckets[bucket_starts],
        "settled": np.full(len(bucket_starts), settled),
    }
    return pa.record_batch({**columns, "records": pa.array(blocks, pa.binary())})


def _unpack_records(blocks: pa.ChunkedArray, lanes: int) -> np.ndarray:
    dtype = _record_dtype(lanes)
    parts = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in [b"", *blocks.to_pylist()]
    ]
    return np.concatenate(parts, axis=1).T.ravel().view(dtype)


def _find_duplicates(
    seen: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate records in input order, and a mask selecting one earliest record per hash."""
    *lane_fields, _, _, _ = seen.dtype.names
    candidates = np.arange(len(seen))
    group_ids = np.zeros(len(seen), np.int64)
    for lane in lane_fields:
        group_ids = (
            pa.array(group_ids << 32 | seen[lane][candidates])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        candidates = candidates[is_repeated]
        group_ids = group_ids[is_repeated]
    earliest = candidates
    earliest_groups = group_ids
    n_groups = group_ids.max(initial=0) + 1
    for name in (*LOCATION_COLUMNS, "position"):
        values = seen[name][earliest].astype(np.int64)
        minima = np.full(n_groups, np.iinfo(np.int64).max)
        np.minimum.at(minima, earliest_groups, values)
        earliest = earliest[values == minima[earliest_groups]]
        earliest_groups = earliest_groups[values == minima[earliest_groups]]
    is_duplicate = np.zeros(len(seen), bool)
    is_duplicate[candidates] = True
    is_earliest = ~is_duplicate
    is_earliest[earliest[np.unique(earliest_groups, return_index=True)[1]]] = True
    is_duplicate[earliest] = not spare_first
    return np.flatnonzero(is_duplicate), is_earliest
