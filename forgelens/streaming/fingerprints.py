"""A deduplication index of stored events, with lookup cost proportional to the batch size.

A duplicate has the same event time and fingerprint as its original, however late it arrives. The index is therefore
bucketed into *cells* by event hour and fingerprint prefix, and a batch only needs to read its own cells.
Each run appends files sorted by cell and records the cell ranges they cover. Lookups prune non-overlapping
runs without listing their files, and use Parquet statistics to skip other cells in the files they open.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, conv, lit, substring, unix_micros

from forgelens.functions.times import HOUR, floor_div
from forgelens.sources.outputs import Output, Run

CELLS_PER_HOUR = 16

# Above these limits, the closest ranges are merged. This reads more data but never misses a match.
NOTED_RANGES, SEARCHED_RANGES = 64, 256

Ranges = Sequence[Sequence[int]]


def cell() -> Column:
    """Compute a record's index cell from its ``created_at`` and ``fingerprint``."""
    first_byte = conv(F.hex(substring("fingerprint", 1, 1)), 16, 10).cast("bigint")
    return floor_div(unix_micros("created_at"), HOUR) * CELLS_PER_HOUR + floor_div(
        first_byte, 256 // CELLS_PER_HOUR
    )


@dataclass(frozen=True)
class FingerprintIndex:
    """A fingerprint index stored as the table ``name`` in an output directory."""

    output: Output
    name: str

    def add(self, run: Run, records: DataFrame) -> None:
        """Index newly stored records. The entries are published in the same run as the records."""
        entries = records.select(cell().alias("cell"), "fingerprint")
        run.append(self.name, entries, sort_by=["cell", "fingerprint"])
        cells = run.written(self.name).agg(collect_set("cell")).first()[0]
        run.note(self.name, compute_covering_ranges(cells, NOTED_RANGES))

    def near(self, cells: Iterable[int]) -> DataFrame:
        """Return the stored ``fingerprint`` values in the given cells, possibly including some from other cells."""
        lookup_ranges = compute_covering_ranges(cells, SEARCHED_RANGES)
        return self.output.read(
            self.name,
            _build_range_predicate(lookup_ranges),
            noted=lambda run_ranges: _ranges_overlap(run_ranges, lookup_ranges),
        ).drop("cell")


def compute_covering_ranges(cells: Iterable[int], limit: int) -> Ranges:
    """Return at most ``limit`` sorted, inclusive ranges that cover the cells, splitting at the widest gaps."""
    cells = sorted(cells)
    gaps = sorted(
        (current - previous, idx)
        for idx, (previous, current) in enumerate(pairwise(cells), 1)
    )
    boundaries = sorted(idx for width, idx in gaps[:-limit:-1] if width > 1)
    return [
        (cells[start], cells[end - 1])
        for start, end in pairwise([0, *boundaries, len(cells)])
        if cells
    ]


def _ranges_overlap(left: Ranges, right: Ranges) -> bool:
    for lower, upper in left:
        idx = bisect_left(right, lower, key=lambda bounds: bounds[1])
        if idx < len(right) and right[idx][0] <= upper:
            return True
    return False


def _build_range_predicate(ranges: Ranges) -> Column:
    """Build a cell range filter as a balanced OR tree, because Spark and Parquet traverse predicates recursively."""
    if len(ranges) > 1:
        return _build_range_predicate(
            ranges[: len(ranges) // 2]
        ) | _build_range_predicate(ranges[len(ranges) // 2 :])
    return col("cell").between(*ranges[0]) if ranges else lit(False)
