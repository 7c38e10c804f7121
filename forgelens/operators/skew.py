"""Joins and row expansions that keep partitions balanced when keys are skewed.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. That
excludes the common case here, a join with an aggregate, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from forgelens.functions.values import all_not_null
from forgelens.sources.scratch import materialize

ROWS_PER_SALT = 1000

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _size(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class BroadcastBudget:
    """Keeps the tables that a loop broadcasts, all steps together, within ``spark.sql.autoBroadcastJoinThreshold``.

    Every broadcast passes through the driver, so a table that is small enough once need not be so in every step.
    """

    def __init__(self) -> None:
        self._spent = 0

    def grants(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` fits in the remaining budget, and deduct its estimated size if so."""
        threshold = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        total_bytes = self._spent + _size(rows)
        if total_bytes <= threshold:
            self._spent = total_bytes
        return total_bytes <= threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return BroadcastBudget().grants(rows)


def prefilter_by_join_keys(
    table: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``table`` with a broadcast semi join if the materialized ``filter_df`` is small enough."""
    if fits_broadcast(filter_df):
        return table.join(broadcast(filter_df), list(keys), "left_semi")
    return table


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys and the number of salts assigned to each.

    With P shuffle partitions, only the top P keys can exceed the average partition size. The list is
    therefore bounded by configuration and safe to broadcast; all other keys use a single salt.
    """

    salts: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting ``rows`` per key; only the key columns are read."""
        row_count = col("_rows")
        num_partitions = _get_shuffle_partitions(rows)
        key_counts = (
            rows.filter(all_not_null(*keys))
            .groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
        )
        top_keys = (
            key_counts.filter(row_count > ROWS_PER_SALT)
            .orderBy(row_count.desc(), *keys)
            .limit(num_partitions)
        )
        num_salts = least(
            ceil(row_count / ROWS_PER_SALT), lit(SALTS_PER_PARTITION * num_partitions)
        )
        return cls(top_keys.select(*keys, num_salts.alias("_salts")), list(keys))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (rows with hot keys, remaining rows)."""
        hot_keys = broadcast(self.salts.select(*self.keys))
        return rows.join(hot_keys, self.keys, "left_semi"), rows.join(
            hot_keys, self.keys, "left_anti"
        )

    def spread(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salts. Null keys never match, so their rows can go to any partition.

        The salt is a hash of the row, which keeps task retries deterministic.
        Duplicate rows get the same salt, so pre-aggregate them into counts or include a unique id.
        """
        null_key_salts = when(
            ~all_not_null(*self.keys),
            SALTS_PER_PARTITION * _get_shuffle_partitions(rows),
        )
        hashable_cols = (
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, VariantType)
        )
        salt = pmod(
            xxhash64(*hashable_cols), coalesce("_salts", null_key_salts, lit(1))
        )
        return (
            rows.join(broadcast(self.salts), self.keys, "left")
            .withColumn(salt_col, salt)
            .drop("_salts")
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        return (
            df.join(broadcast(self.salts), self.keys, "left")
            .withColumn(salt_col, exploded_salts)
            .drop("_salts")
        )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
    budget: BroadcastBudget | None = None,
) -> DataFrame:
    """Join (inner, left, semi or anti) potentially skewed ``rows`` to a ``lookup`` with few rows per key.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``counted_in``.
    In a loop, the shared ``budget`` alone determines whether ``lookup`` is broadcast.
    """
    if (budget or BroadcastBudget()).grants(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    hot_keys = HotKeys.of(rows if counted_in is None else counted_in, keys)
    replicated_lookup = hot_keys.replicate(lookup, "_salt")
    if budget:
        replicated_lookup = replicated_lookup.hint("merge")
    return (
        hot_keys.spread(rows, "_salt")
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    salts: int,
    how: str = "inner",
) -> DataFrame:
    """Join like ``skew_join`` with a fixed number of ``salts`` per key, as a stream's hot keys cannot be precomputed."""
    if salts < 1:
        raise ValueError("a key needs at least one salt")
    if not lookup.isStreaming and fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(row_id_col), lit(salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with skew on either or both sides, salting both to split each hot key into a grid of tiles.

    The number of partitions is fixed because a small input can produce a very large output.
    """
    left_hot_keys = HotKeys.of(left, keys)
    right_hot_keys = HotKeys.of(right, keys)
    tile_keys = [*keys, "_row", "_column"]
    num_partitions = _get_shuffle_partitions(left)
    left = right_hot_keys.replicate(
        left_hot_keys.spread(left, "_row"), "_column"
    ).repartition(num_partitions, *tile_keys)
    right = left_hot_keys.replicate(
        right_hot_keys.spread(right, "_column"), "_row"
    ).repartition(num_partitions, *tile_keys)
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")


class RepeatedJoin:
    """Context manager for an iterative ``skew_join`` that salts, shuffles, sorts and caches ``rows`` at most once.

    Lookups are broadcast until ``budget`` is exhausted, then shuffled. Other joins in the loop can share the budget.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, list(keys)
        self.budget = BroadcastBudget()
        self._hot: HotKeys | None = None
        self._cached: DataFrame | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def join(self, lookup: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
        """Inner join to ``lookup``. If Spark cannot estimate its size, pass a table at least as large as ``sized_like=``."""
        if self.budget.grants(lookup if sized_like is None else sized_like):
            return self._rows.join(broadcast(lookup), self._keys)
        salted_keys = [*self._keys, "_salt"]
        if self._hot is None:
            hot_keys = HotKeys.of(self._rows, self._keys)
            self._hot = replace(hot_keys, salts=materialize(hot_keys.salts))
            salted_rows = self._hot.spread(self._rows, "_salt")
            self._cached = (
                salted_rows.repartition(*salted_keys)
                .sortWithinPartitions(*salted_keys)
                .persist()
            )
        return self._cached.join(
            self._hot.replicate(lookup, "_salt").hint("merge"), salted_keys
        ).drop("_salt")


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the group sum of ``value_col`` to each row, avoiding a window that would put a whole group in one task."""
    rows = materialize(rows)
    totals = rows.groupBy(*keys).agg(F.sum(value_col).alias(name))
    return skew_join(rows, totals, keys).select(*rows.columns, name)


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value in its ``count`` column, distributing large counts across multiple tasks."""
    chunk_starts = explode(sequence(lit(0), col(count) - 1, lit(ROWS_PER_SALT)))
    chunks = rows.withColumn("_start", chunk_starts).repartition(
        _get_shuffle_partitions(rows), *rows.columns, "_start"
    )
    copy_indices = sequence(
        lit(1), least(col(count) - col("_start"), lit(ROWS_PER_SALT))
    )
    return chunks.withColumn("_copy", explode(copy_indices)).drop(
        count, "_start", "_copy"
    )
