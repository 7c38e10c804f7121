"""Assign rows to tasks by output partition, so that a grouping and the subsequent write share one shuffle.

A rebalance cannot do this because it breaks up groups when it splits large partitions. Range partitioning can,
but it reads every column a second time to compute its bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, when, xxhash64

from forgelens.sources.scratch import create_small_dataframe

TASK_COLUMN = "_task"

# Row size varies between output partitions, so each task gets only half the rows of a shuffle partition.
TASKS_PER_PARTITION = 2

# Prevents a small table from being split into tiny files.
MIN_ROWS_PER_TASK = 10_000

# Output partitions and keys are counted in hash buckets, so the data collected and broadcast is bounded by config.
BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class PartitionLayout:
    """A mapping of a table's output partitions to contiguous row ranges, divided evenly among tasks.

    ``is_crowded`` is true for skewed keys with more than ``rows_per_task`` rows, and for other keys in their hash buckets.
    """

    folder: Column
    keys: Sequence[str]
    spans: DataFrame
    tasks: int
    rows_per_task: int
    is_crowded: Column

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: Sequence[str], keys: Sequence[str]
    ) -> PartitionLayout:
        """Build a layout by counting rows per output partition and per key in one scan, reading no other columns."""
        spark = df.sparkSession
        max_tasks = TASKS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        partition_bucket, key_bucket = (
            pmod(xxhash64(*columns), BUCKETS_PER_TASK * max_tasks)
            for columns in (partition_by, keys)
        )
        buckets = df.select(partition_bucket.alias("folder"), key_bucket.alias("key"))
        counts = (
            buckets.groupingSets([["folder"], ["key"]], "folder", "key")
            .agg(count("*").alias("n"))
            .collect()
        )

        partition_sizes = dict(
            sorted((bucket.folder, bucket.n) for bucket in counts if bucket.key is None)
        )
        total_rows = sum(partition_sizes.values())
        rows_per_task = max(math.ceil(total_rows / max_tasks), MIN_ROWS_PER_TASK)
        row_ranges = zip(
            partition_sizes,
            accumulate(partition_sizes.values(), initial=0),
            partition_sizes.values(),
        )
        skewed_buckets = [
            bucket.key
            for bucket in counts
            if bucket.folder is None and bucket.n > rows_per_task
        ]
        return cls(
            folder=partition_bucket,
            keys=keys,
            spans=create_small_dataframe(
                spark, row_ranges, "_folder bigint, _start bigint, _size bigint"
            ),
            tasks=max(math.ceil(total_rows / rows_per_task), 1),
            rows_per_task=rows_per_task,
            is_crowded=key_bucket.isin(skewed_buckets),
        )

    def deal(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Repartition by output partition, adding ``TASK_COLUMN``. A key's rows stay together, but skewed keys are salted."""
        row_offset = col("_start") + pmod(
            xxhash64(*self.keys, when(self.is_crowded, col(row_id_col))), "_size"
        )
        with_ranges = df.join(
            broadcast(self.spans), self.folder == col("_folder"), "left"
        )
        task_id = (row_offset / self.rows_per_task).cast("int").alias(TASK_COLUMN)
        return with_ranges.select(*df.columns, task_id).repartitionById(
            self.tasks, TASK_COLUMN
        )
