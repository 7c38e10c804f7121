"""Running totals, ranks and lag values over groups of any size.

A regular window processes each group in a single task. Here rows are first range-partitioned into slices of
similar size. Windows run within each slice, and one summary row carries over the state from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from forgelens.functions.times import floor_div
from forgelens.functions.values import named
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize, materialize_with_metrics

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_KEY = "_whole_table"


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``, with a function that combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which must be non-null."""
    return RunningAggregate(
        value, F.sum, lambda local_sum, carry: local_sum + coalesce(carry, lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted within groups of non-null ``keys``; ``order`` must be unique within a group."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into slices, materializing the result to keep the sampled boundaries stable."""
        if not keys:
            df = df.withColumn(_GLOBAL_GROUP_KEY, lit(True))
            keys = [_GLOBAL_GROUP_KEY]
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        sliced, metrics = materialize_with_metrics(
            sliced, several=F.min(_SLICE_COLUMN) < F.max(_SLICE_COLUMN)
        )
        return cls(sliced, tuple(keys), tuple(order), is_cut=bool(metrics["several"]))

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Skip range partitioning for groups known to fit in one task. Co-located groups need no shuffle."""
        return cls(
            df.withColumn(_SLICE_COLUMN, lit(0)),
            tuple(keys),
            tuple(order),
            is_cut=False,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self.sliced.drop(_SLICE_COLUMN, _GLOBAL_GROUP_KEY)

    def up_to_here(self, **columns: RunningAggregate) -> OrderedRows:
        """Add running aggregates over the current row and all preceding rows."""
        return self._accumulate(columns, asc)

    def from_here_on(self, **columns: RunningAggregate) -> OrderedRows:
        """Add running aggregates over the current row and all following rows."""
        return self._accumulate(columns, desc)

    def previous(self, **columns: str) -> OrderedRows:
        """Add lag columns holding the previous row's values, or null for the first row of a group."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        values = struct(*(col(source).alias(name) for name, source in columns.items()))
        last_values = max_by(values, struct(*self.order))
        df = self._with_carried(
            {"_last": last_values}, {"_last": lag("_last").over(group_window)}, asc
        )
        lagged = coalesce(lag(values).over(slice_window), "_last")
        return replace(
            self,
            sliced=df.withColumn("_last", lagged).select(
                *self.sliced.columns, "_last.*"
            ),
        )

    def _accumulate(
        self,
        columns: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedRows:
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = self._with_carried(
            {
                f"_carried_{name}": agg.aggregate(agg.value)
                for name, agg in columns.items()
            },
            {
                f"_carried_{name}": agg.aggregate(f"_carried_{name}").over(carry_window)
                for name, agg in columns.items()
            },
            direction,
        )
        results = (
            agg.combine(
                agg.aggregate(agg.value).over(running_window), col(f"_carried_{name}")
            ).alias(name)
            for name, agg in columns.items()
        )
        return replace(self, sliced=df.select(*self.sliced.columns, *results))

    def _with_carried(
        self,
        summary_exprs: dict[str, Column],
        carry_exprs: dict[str, Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate by group and slice, then join each slice to the values carried over from preceding slices.

        Only one group can span each boundary, so the broadcast has fewer rows than there are slices.
        With a single slice it is known to be empty, and Spark optimizes the join away.
        """
        slice_keys = [*self.keys, _SLICE_COLUMN]
        slice_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))
        )
        summaries = self.sliced.groupBy(*slice_keys).agg(*named(summary_exprs))
        needs_carry = (col("_place") > 1) & self.is_cut
        carry_df = (
            summaries.withColumns({**carry_exprs, "_place": slice_rank})
            .filter(needs_carry)
            .drop("_place")
        )
        return self.sliced.join(broadcast(carry_df), slice_keys, "left")


def with_rank(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Add a global 0-based row number in the given order."""
    numbered = (
        OrderedRows.of(df, [], order).up_to_here(**{rank_col: running_sum(lit(1))}).rows
    )
    return numbered.withColumn(rank_col, col(rank_col) - 1)


def with_batches(df: DataFrame, order: Sequence[str], batch_size: int) -> DataFrame:
    """Add a 0-based ``batch`` number for every ``batch_size`` consecutive rows in the given order."""
    return with_rank(df, order, "batch").withColumn(
        "batch", floor_div(col("batch"), batch_size)
    )


def with_grouped_batches(
    df: DataFrame, group_col: str, order: Sequence[str], batch_size: int
) -> DataFrame:
    """Add a 0-based ``batch`` number, splitting a group only if it exceeds ``batch_size`` rows.

    An oversized group is split, in the given order, into full batches and a remainder. Groups and remainders that
    fit k times into a batch are packed k at a time, so all but a few batches are more than half full.
    """
    row_number = {"_place": running_sum(lit(1))}
    chunked = OrderedRows.of(df, [group_col], order).up_to_here(**row_number).rows
    chunked = materialize(
        chunked.withColumn("_part", floor_div(col("_place") - 1, batch_size)).drop(
            "_place"
        )
    )
    chunks = chunked.groupBy(group_col, "_part").agg(
        floor(batch_size / count("*")).alias("_fitting")
    )
    ranked_chunks = (
        OrderedRows.of(chunks, ["_fitting"], [group_col, "_part"])
        .up_to_here(**row_number)
        .rows
    )
    is_batch_start = ((col("_place") - 1) % col("_fitting") == 0).cast("long")
    numbered = (
        OrderedRows.of(ranked_chunks, [], ["_fitting", "_place"])
        .up_to_here(batch=running_sum(is_batch_start))
        .rows
    )
    batches = numbered.select(group_col, "_part", (col("batch") - 1).alias("batch"))
    return chunked.join(batches, [group_col, "_part"]).select(*df.columns, "batch")


def with_serial_ids(
    df: DataFrame, file_col: str, position_col: str, id_col: str, after: int = 0
) -> DataFrame:
    """Add increasing ids greater than ``after``, ordered by file name and then by 1-based position in the file.

    Only one row per file is sorted; each id is the file's offset plus the row's position.
    """
    lengths = df.groupBy(file_col).agg(F.max(position_col).alias("_length"))
    end_offsets = (
        OrderedRows.of(lengths, [], [file_col])
        .up_to_here(_end=running_sum("_length"))
        .rows
    )
    offsets = materialize(
        end_offsets.select(
            file_col, (col("_end") - col("_length") + after).alias("_offset")
        )
    )
    return skew_join(df, offsets, [file_col]).select(
        (col("_offset") + col(position_col)).alias(id_col), *df.columns
    )
