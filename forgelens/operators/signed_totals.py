"""Maintain totals incrementally from signed deltas, without re-aggregating the underlying rows.

A row count is the sum of the signs. A distinct count only changes when a value's first row is inserted or
its last row is deleted, so it requires *support counts*: the number of rows per value in each group
(the counting algorithm of Gupta, Mumick and Subrahmanian, 1993).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from forgelens.functions.values import all_not_null, sum_or_zero


@dataclass(frozen=True)
class SignedTotals:
    """A row count (named by ``count``) and distinct counts of non-null string values, grouped by non-null ``keys``.

    ``distinct`` maps each distinct count's name to its source column. Changes are rows with a ``sign`` of 1 or -1.
    """

    keys: Sequence[str]
    count: str
    distinct: Mapping[str, str]

    def support_changes(self, changes: DataFrame) -> DataFrame:
        """Return (keys, total, value, support) with each value's net row count delta, to append to the support counts."""
        stack_args = (
            arg
            for total_name, column in self.distinct.items()
            for arg in (lit(total_name), col(column))
        )
        unpivoted = changes.select(
            *self.keys,
            "sign",
            stack(lit(len(self.distinct)), *stack_args).alias("total", "value"),
        )
        deltas = (
            unpivoted.filter(all_not_null("value"))
            .groupBy(*self._value)
            .agg(F.sum("sign").alias("support"))
        )
        return deltas.filter(col("support") != 0)

    def updated(
        self,
        changes: DataFrame,
        support_changes: DataFrame,
        totals: DataFrame | None,
        supports: DataFrame | None,
    ) -> DataFrame:
        """Return ``totals`` with the changes applied. Existing ``supports`` are only aggregated for changed values."""
        support_rows = support_changes.withColumn("before", lit(0))
        if supports is not None:
            affected_supports = supports.join(support_changes, self._value, "left_semi")
            support_rows = support_rows.unionByName(
                affected_supports.withColumn("before", col("support"))
            )
        distinct_delta = (F.sum("support") > 0).cast("bigint") - (
            F.sum("before") > 0
        ).cast("bigint")
        delta_cols = (
            when(col("total") == total_name, distinct_delta).alias(total_name)
            for total_name in self.distinct
        )
        combined = (
            support_rows.groupBy(*self._value).agg(*delta_cols).drop("total", "value")
        )
        for df in (changes.select(*self.keys, col("sign").alias(self.count)), totals):
            combined = (
                combined
                if df is None
                else combined.unionByName(df, allowMissingColumns=True)
            )
        sum_cols = (
            sum_or_zero(name).alias(name) for name in (self.count, *self.distinct)
        )
        return combined.groupBy(*self.keys).agg(*sum_cols).filter(col(self.count) > 0)

    @property
    def _value(self) -> list[str]:
        return [*self.keys, "total", "value"]
