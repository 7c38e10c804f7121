"""An as-of join over contiguous validity periods that compares each row with at most one period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from forgelens.operators.ordered import OrderedRows, running_max
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize


def join_as_of(
    df: DataFrame, periods: DataFrame, join_key: str, time_col: str, id_col: str
) -> DataFrame:
    """Left-join each row to the period valid for its key at ``time_col``; keys without periods get nulls.

    A period runs from its ``valid_from`` until the next period's. Each key's first period has a null ``valid_from``.
    Most keys have only that period and are resolved by an equi-join. Rows of the other keys are sorted together
    with the period starts, splitting keys into chunks, and forward-filled from the latest preceding start.
    """
    period = struct("valid_from", *periods.drop(join_key, "valid_from").columns)
    first_periods = periods.groupBy(join_key).agg(
        F.min(period).alias("_period"), (count("*") > 1).alias("_changes")
    )
    joined = skew_join(df, materialize(first_periods), [join_key], "left")
    period_starts = periods.filter(col("valid_from").isNotNull())
    period_starts = period_starts.select(
        join_key, col("valid_from").alias(time_col), period.alias("_period")
    )
    merged = joined.filter("_changes").unionByName(
        period_starts, allowMissingColumns=True
    )
    # Period starts have a null row ID, so they sort before rows with the same timestamp.
    forward_filled = (
        OrderedRows.of(merged, [join_key], [time_col, id_col])
        .up_to_here(_current=running_max("_period"))
        .rows
    )
    static_rows = joined.filter(~col("_changes").eqNullSafe(True)).select(
        *df.columns, "_period.*"
    )
    return static_rows.unionByName(
        forward_filled.filter("_changes").select(*df.columns, "_current.*")
    ).drop("valid_from")
