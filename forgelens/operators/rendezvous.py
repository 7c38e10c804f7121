"""Stable batch assignment for a changing set of items, using rendezvous hashing with bounded loads.

Each (item, batch) pair is scored by a hash, and the item goes to the highest-scoring batch (Thaler and
Ravishankar, 1998), independently of other items. Selection descends a tree of batch groups, so its cost is
logarithmic in the number of batches. Items that overflow a batch are rehashed in another round
(Mirrokni, Thorup and Zadimoghaddam, 2018). Only these few items can be reassigned when others are removed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count_if,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from forgelens.sources.scratch import materialize_with_metrics

FAN_OUT = 8

# The initial average load factor, and the load factor above which more batches are added.
FRESH_LOAD, MAX_LOAD = 0.8, 0.9


def compute_batch_count(num_items: int, batch_size: int, present: int = 0) -> int:
    """Return the number of batches needed, keeping the current count (``present``) until ``MAX_LOAD`` is exceeded."""
    if batch_size < 1:
        raise ValueError("a batch needs room for an item")
    return max(
        (
            present
            if num_items <= MAX_LOAD * batch_size * present
            else math.ceil(num_items / (FRESH_LOAD * batch_size))
        ),
        1,
    )


def with_stable_batches(
    items: DataFrame, keys: Sequence[str], batch_size: int, num_batches: int
) -> DataFrame:
    """Add a ``batch`` index below ``num_batches`` to items with unique keys, with at most ``batch_size`` per batch.

    Total capacity must cover all items, as ``compute_batch_count`` ensures. Later rounds only process overflow items.
    """
    assigned_dfs = []
    pending = items
    fits = col("_fits")
    rank_in_batch = row_number().over(
        Window.partitionBy("batch").orderBy(xxhash64(*keys), *keys)
    )
    for attempt in count():
        candidates = pending.withColumn(
            "batch", _select_batch(xxhash64(*keys, lit(attempt)), num_batches)
        )
        current_load = lit(0)
        if assigned_dfs:
            batch_loads = (
                reduce(DataFrame.union, assigned_dfs)
                .groupBy("batch")
                .agg(F.count("*").alias("_load"))
            )
            candidates = candidates.join(batch_loads, "batch", "left")
            current_load = coalesce("_load", current_load)
        flagged = candidates.select(
            *items.columns,
            "batch",
            (current_load + rank_in_batch <= batch_size).alias("_fits"),
        )
        flagged, metrics = materialize_with_metrics(
            flagged, items=F.count("*"), turned_away=count_if(~fits)
        )
        if metrics["items"] > batch_size * num_batches:
            raise ValueError(
                f"{metrics['items']} items do not fit into {num_batches} batches of {batch_size}"
            )
        assigned_dfs.append(flagged.filter(fits).drop("_fits"))
        pending = flagged.filter(~fits).select(*items.columns)
        if not metrics["turned_away"]:
            return reduce(DataFrame.union, assigned_dfs)


def _select_batch(item_hash: Column, num_batches: int) -> Column:
    """Select a batch by top score at each level. Groups are identified by their first batch and weighted by size."""

    def select_subgroup(group_start: Column, width: Column) -> Column:
        def score_subgroup(subgroup_start: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(item_hash, width, subgroup_start), 12) + 0.5
            ) / 2**52
            return struct(
                (ln(uniform) / least(width, num_batches - subgroup_start)).alias("bid"),
                subgroup_start.alias("part"),
            )

        subgroup_starts = sequence(
            group_start,
            least(group_start + FAN_OUT * width, lit(num_batches)) - 1,
            width,
        )
        return array_max(transform(subgroup_starts, score_subgroup)).part

    widths = [
        *takewhile(
            lambda width: width < num_batches, (FAN_OUT**level for level in count())
        )
    ]
    return aggregate(
        lit(widths[::-1]).cast("array<bigint>"), lit(0).cast("bigint"), select_subgroup
    )
