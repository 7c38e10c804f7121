"""Read text files of any size in parallel, one task per input split, as separator-terminated chunks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from forgelens.sources.scratch import materialize_large_rows

PART_BYTES = 1 << 20

# Target amount of text per scratch file. A downstream task reads the whole file at once.
_SCRATCH_FILE_BYTES = 8 << 20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextParts(NamedTuple):
    """File chunks as ``rows`` of (file_name, position, text). Concatenating them by position rebuilds each file.

    A chunk holds at most about ``size`` bytes, unless the next separator is further away.
    Positions are approximate byte offsets.
    """

    rows: DataFrame
    size: int
    last_position: int

    @classmethod
    def written(cls, rows: DataFrame, size: int) -> TextParts:
        """Materialize the chunks to a table, because input splits may differ between reads."""
        if size < 1:
            raise ValueError("a part needs a byte")
        rows, metrics = materialize_large_rows(
            rows, max(_SCRATCH_FILE_BYTES // size, 1), last=F.max("position")
        )
        return cls(rows, size, metrics["last"] or 0)


def source() -> Column:
    """Return a hash of the row's source file path, as a compact file ID."""
    return xxhash64("_metadata.file_path").alias("source")


def concatenate_lines(lines: DataFrame, separator: str, size: int) -> DataFrame:
    """Concatenate the lines of a text source into (source, position, content) chunks, restoring each separator."""
    lines = lines.select(
        source(), "_metadata.file_block_start", col("value").cast("binary")
    )
    return lines.mapInArrow(
        partial(_runs, separator.encode(), size),
        "source bigint, position bigint, content binary",
    )


def _runs(
    separator: bytes, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split, position = None, 0
    for batch in filter(len, batches):
        sources = batch["source"].to_numpy()
        split_starts = batch["file_block_start"].to_numpy()
        lines = batch["value"]
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // size
        boundaries = (
            np.flatnonzero(np.diff([sources, split_starts, chunk_ids]).any(axis=0)) + 1
        )
        chunks = []
        for start, end in pairwise([0, *boundaries.tolist(), len(lines)]):
            if split != (sources[start], split_starts[start]):
                split = int(sources[start]), int(split_starts[start])
                # A line that starts exactly on a split boundary belongs to the previous split.
                position = split[1] + (split[1] > 0)
            content = separator.join([*lines[start:end].to_pylist(), b""])
            chunks.append(
                {"source": split[0], "position": position, "content": content}
            )
            position += len(content)
        yield pa.RecordBatch.from_pylist(chunks)
