"""Scalable summary statistics with exact quartiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from forgelens.operators.ordered import OrderedRows, running_sum
from forgelens.sources.scratch import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def summarize(
    df: DataFrame, measures: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute counts, min, max, mean and interpolated quartiles per measure, given as (value, filter condition).

    Spark's ``percentile`` collects all distinct values in a single task. This ranks them across partitions
    instead, and interpolates each quartile from the values at the adjacent ranks.
    """
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            value.cast("double").alias("value"),
            condition.alias("applies"),
        )
        for name, (value, condition) in measures.items()
    )
    histogram = (
        df.select(inline(array(*measure_structs)))
        .filter("applies")
        .groupBy("measure", "value")
        .agg(count("value").alias("times"), count_if(isnull("value")).alias("nulls"))
    )
    ranked = (
        OrderedRows.of(histogram, ["measure"], ["value"])
        .up_to_here(up_to=running_sum("times"))
        .rows
    )
    # One row per measure, so it can be broadcast.
    totals = ranked.groupBy("measure").agg(F.sum("times").alias("n"))
    quartile_exprs = {
        name: _quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    }
    statistics = (
        ranked.join(broadcast(totals), "measure")
        .groupBy("measure", "n")
        .agg(
            F.sum("nulls").alias("n_null"),
            F.min("value").alias("minimum"),
            quartile_exprs["q1"],
            quartile_exprs["median"],
            try_divide(F.sum(col("value") * col("times")), "n").alias("mean"),
            quartile_exprs["q3"],
            F.max("value").alias("maximum"),
        )
    )
    measure_names = create_small_dataframe(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return measure_names.join(statistics, "measure", "left").fillna(0, ["n", "n_null"])


def _quantile(probability: float) -> Column:
    position = probability * (col("n") - 1)
    lower, upper = (
        F.min(when(col("up_to") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (position - floor(position)) * (upper - lower)
