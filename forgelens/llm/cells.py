"""Shuffle many small records by packing them into a few rows.

Each language's keys are hash-partitioned into buckets called cells. A message is a single row containing
all the NumPy records of one kind that one cell sends to another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from forgelens.llm.words import lengths_to_offsets

MESSAGE_SCHEMA = "language bigint, cells bigint, cell bigint, sender bigint, kind string, data binary"


class Cell:
    """One of a language's ``cells`` hash buckets, holding its received messages as (sender, kind, data)."""

    def __init__(
        self,
        language: int,
        cells: int,
        number: int = 0,
        received: Iterable[tuple[int, str, bytes]] = (),
    ):
        self.language = language
        self.cells = cells
        self.number = number
        self._received = defaultdict(list)
        for sender, kind, payload in sorted(received):
            self._received[kind].append((sender, payload))

    def parcels(self, kind: str) -> list[bytes]:
        """Return the payloads of the received messages of this kind, ordered by sender."""
        return [payload for _, payload in self._received[kind]]

    def read(self, kind: str, dtype: np.dtype | type) -> np.ndarray:
        """Deserialize the received records of this kind, ordered by sender."""
        return np.frombuffer(bytearray().join(self.parcels(kind)), dtype)

    def senders(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return a two-row array of sender IDs and record counts, in the same order as ``read``."""
        sender_counts = [
            (sender, len(payload) // dtype.itemsize)
            for sender, payload in self._received[kind]
        ]
        return np.array(sender_counts, np.int64).reshape(-1, 2).T

    def send(
        self,
        kind: str,
        records: np.ndarray,
        receivers: Sequence[int],
        sizes: Sequence[int],
    ) -> pa.RecordBatch:
        """Build one message per receiver from consecutive slices of ``records`` with the given ``sizes``."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes) * records.itemsize),
            pa.py_buffer(records.tobytes()),
        ]
        columns = {
            "language": np.full(len(sizes), self.language, np.int64),
            "cells": np.full(len(sizes), self.cells, np.int64),
            "cell": np.array(receivers, np.int64),
            "sender": np.full(len(sizes), self.number, np.int64),
            "kind": pa.repeat(kind, len(sizes)),
            "data": pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
                pa.binary()
            ),
        }
        return pa.record_batch(columns)

    def keep(self, kind: str, records: np.ndarray) -> pa.RecordBatch:
        """Build a message addressed to this cell, to carry records over to a later step."""
        return self.send(kind, records, [self.number], [records.size])

    def deal(
        self, kind: str, records: np.ndarray, keys: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Partition records by key. Return the messages and the index of each record's response in ``read``."""
        receivers = (keys % self.cells).astype(np.min_scalar_type(self.cells))
        sort_order = np.argsort(receivers, kind="stable")
        sizes = np.bincount(receivers)
        response_indices = np.empty_like(sort_order)
        response_indices[sort_order] = np.arange(len(sort_order))
        return (
            self.send(
                kind, records.take(sort_order), np.flatnonzero(sizes), sizes[sizes > 0]
            ),
            response_indices,
        )


Step = Callable[[Cell], Iterable[pa.RecordBatch]]


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(col("kind").isin(*kinds))


def apply_in_cells(
    messages: DataFrame, step: Step, n_partitions: int, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Shuffle messages to their cells, apply ``step`` to each cell, and return the messages or other rows it emits."""

    def apply_step(table: pa.Table) -> pa.Table:
        return _run_step(step, table)

    return _group_by_cell(messages, n_partitions).applyInArrow(apply_step, schema)


def apply_with_responses(
    messages: DataFrame, responses: DataFrame, step: Step, n_partitions: int
) -> DataFrame:
    """Cogroup messages and responses by cell and apply ``step``, shuffling the messages only once.

    ``responses`` answers the requests emitted by an earlier ``apply_in_cells`` over the same messages.
    """

    def apply_step(message_table: pa.Table, response_table: pa.Table) -> pa.Table:
        return _run_step(step, pa.concat_tables([message_table, response_table]))

    return (
        _group_by_cell(messages, n_partitions)
        .cogroup(_group_by_cell(responses, n_partitions))
        .applyInArrow(apply_step, MESSAGE_SCHEMA)
    )


def _group_by_cell(messages: DataFrame, n_partitions: int) -> GroupedData:
    return messages.repartition(n_partitions, "language", "cell").groupBy(
        "language", "cell"
    )


def _run_step(step: Step, messages: pa.Table) -> pa.Table:
    cell_key = (messages[name][0].as_py() for name in ("language", "cells", "cell"))
    received = zip(*(messages[name].to_pylist() for name in ("sender", "kind", "data")))
    output_batches = list(step(Cell(*cell_key, received)))
    return pa.Table.from_batches(filter(len, output_batches), output_batches[0].schema)
