"""Assign row numbers within arbitrarily large groups in a deterministic pseudo-random order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from forgelens.llm.documents import get_shuffle_partitions, unique_column_name

# Buckets (lanes) are hash-partitioned, so several per partition are needed to keep partitions balanced.
LANES_PER_PARTITION = 4


def with_slots(
    rows: DataFrame, group: str, order: Sequence[str | Column], name: str = "slot"
) -> DataFrame:
    """Add a contiguous, zero-based row number within each group, ordered by the hash of the ``order`` columns.

    Each group is bucketed by the hash's leading bits. Rows are numbered within their bucket and offset by
    the sizes of the preceding buckets, so no task holds a whole group and the result is independent of the
    bucket count. Nulls form their own group. Rows that tie on ``order`` get adjacent numbers, ordered
    by the hash of all columns. ``rows`` is scanned twice, the first time only for ``group`` and ``order``.
    """
    bucket_col = unique_column_name(rows, "lane")
    offset_col = unique_column_name(rows, "before")
    bucketed = rows.withColumn(bucket_col, _hash_bucket(rows, group, order))
    group_window = Window.partitionBy(f"{bucket_col}.of").orderBy(
        f"{bucket_col}.number"
    )
    offsets = (
        bucketed.groupBy(bucket_col)
        .count()
        .select(bucket_col, _bucket_offset(group_window).alias(offset_col))
    )
    local_index = _index_in_bucket(rows, bucket_col, order)
    return (
        bucketed.join(offsets, bucket_col)
        .withColumn(name, col(offset_col) + local_index)
        .drop(bucket_col, offset_col)
    )


def with_serials(
    rows: DataFrame, group: str, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add ``slot`` as in ``with_slots``, plus a zero-based global row number ``name``, ordered by group and slot.

    Intended for a few groups whose rows are large and expensive to compute. Rows are computed and written to disk
    once, in a shuffle reused for both counting and numbering. Only the bucket sizes go to a single task.
    """
    bucket_col = unique_column_name(rows, "lane")
    offset_col = unique_column_name(rows, "before")
    bucketed = rows.withColumn(
        bucket_col, _hash_bucket(rows, group, order)
    ).repartition(bucket_col)
    # Always true. Prevents column pruning, which would give the count its own shuffle and recompute the rows.
    always_true = _content_hash(rows).bitwiseOR(1) != 0
    bucket_sizes = bucketed.groupBy(bucket_col).agg(
        count_if(always_true).alias("count")
    )
    global_offset = _bucket_offset(Window.orderBy(bucket_col)).alias("in_all")
    group_offset = _bucket_offset(
        Window.partitionBy(f"{bucket_col}.of").orderBy(f"{bucket_col}.number")
    ).alias("in_group")
    offsets = bucket_sizes.select(
        bucket_col, struct(global_offset, group_offset).alias(offset_col)
    )
    indexed = bucketed.withColumn(
        "slot", _index_in_bucket(rows, bucket_col, order)
    ).join(offsets, bucket_col, "left")
    row_numbers = {
        "slot": col(f"{offset_col}.in_group") + col("slot"),
        name: col(f"{offset_col}.in_all") + col("slot"),
    }
    return indexed.withColumns(row_numbers).drop(bucket_col, offset_col)


def _hash_bucket(rows: DataFrame, group: str, order: Sequence[str | Column]) -> Column:
    bucket_bits = (LANES_PER_PARTITION * get_shuffle_partitions(rows)).bit_length()
    return struct(
        col(group).alias("of"),
        shiftright(xxhash64(*order), 64 - bucket_bits).alias("number"),
    )


def _bucket_offset(lanes: WindowSpec) -> Column:
    return F.sum("count").over(lanes) - col("count")


def _index_in_bucket(
    rows: DataFrame, bucket_col: str, order: Sequence[str | Column]
) -> Column:
    return (
        row_number().over(
            Window.partitionBy(bucket_col).orderBy(
                xxhash64(*order), *order, _content_hash(rows)
            )
        )
        - 1
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns, casting maps and variants to strings because Spark cannot hash them."""
    columns = (
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    )
    return xxhash64(
        *(
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
            for column, dtype in columns
        )
    )
