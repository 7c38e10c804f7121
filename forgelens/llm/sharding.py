"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from forgelens.llm.numbering import with_slots

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key. Each key takes about ln(n_shards) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def compute_shard_id(key: str | Column, n_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by the hash of ``doc_id``, which shuffles each shard deterministically and balances
    the work even if the key is heavily skewed. All rows and columns are preserved, except that existing
    ``shard`` and ``slot`` columns are replaced. Duplicate rows share a shard and get adjacent slots. So do
    distinct rows with the same id or a null id, in an order determined by their content.
    """
    return with_slots(
        df.withColumn("shard", compute_shard_id(key, n_shards)), "shard", ["doc_id"]
    )


def find_rows_to_reshard(
    sharded: DataFrame, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows from ``assign_shards`` that move when resharding to ``n_shards``, with their ``new_shard``."""
    return sharded.withColumn("new_shard", compute_shard_id(key, n_shards)).filter(
        col("new_shard") != col("shard")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard. Each shard's files, sorted by name, are in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
