"""Join per-key metric tables into one wide table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_join_all(
    tables: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join ``tables`` using one union and one aggregation. Each table must have one row per key."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return unioned.groupBy(*join_keys).agg(
        *(F.max(name).alias(name) for name in unioned.drop(*join_keys).columns)
    )
