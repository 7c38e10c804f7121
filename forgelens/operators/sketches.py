"""Approximate aggregations using mergeable sketches, for dashboards where exact counts are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_micros,
    when,
)

from forgelens.functions.text import extract_repo_owner
from forgelens.functions.times import SECOND, STUDY_PERIODS, Periods
from forgelens.functions.values import all_not_null
from forgelens.operators.events import assign_periods
from forgelens.operators.quality import ALL_REPOS
from forgelens.operators.timing import dated_pushes, compute_push_gaps

# HyperLogLog with 2^14 registers has a standard error of 0.8% and is nearly exact at low cardinalities.
LOG2_REGISTERS = 14

GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def _login_sketch() -> Column:
    return hll_sketch_agg("login", LOG2_REGISTERS).alias("people")


def active_developers(events: DataFrame, periods: Periods = STUDY_PERIODS) -> DataFrame:
    """Return each period's event count and approximate active and cumulative distinct developer counts."""
    period_events = assign_periods(events.filter(all_not_null("login")), periods)
    monthly = period_events.groupBy("month_idx").agg(
        count("*").alias("n_events"), _login_sketch()
    )
    # An unpartitioned window is safe here because there is only one sketch per period.
    cumulative_sketch = hll_union_agg("people").over(Window.orderBy("month_idx"))
    return monthly.select(
        "month_idx",
        "n_events",
        hll_sketch_estimate("people").alias("active_developers"),
        hll_sketch_estimate(cumulative_sketch).alias("developers_so_far"),
    )


def estimate_repo_audiences(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per repository and across each owner's repositories (``*``)."""
    exploded_events = events.filter(all_not_null("login", "repo")).select(
        "login",
        extract_repo_owner("repo").alias("owner"),
        explode(array("repo", lit(ALL_REPOS))).alias("repo"),
    )
    audiences = exploded_events.groupBy("owner", "repo").agg(
        count("*").alias("n_events"), _login_sketch()
    )
    return audiences.withColumn("audience", hll_sketch_estimate("people")).drop(
        "people"
    )


def estimate_push_gap_quantiles(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Estimate quantiles of the seconds between a developer's pushes per period, within 0.1% rank error.

    Simultaneous pushes produce gaps of 0, which are counted separately instead of being added to the sketch.
    """
    push_gaps = compute_push_gaps(
        dated_pushes(events).filter(periods.covers("created_at"))
    )
    probabilities = expr(
        f"array({', '.join(f'{step / _QUANTILE_ACCURACY}D' for step in range(_QUANTILE_ACCURACY + 1))})"
    )
    monthly = push_gaps.groupBy(
        periods.index(timestamp_micros("at")).alias("month_idx")
    ).agg(
        F.sum(col("pushes") - 1).alias("zeros"),
        count("gap").alias("positives"),
        percentile_approx(col("gap") / SECOND, probabilities).alias("steps"),
    )
    gap_count = col("zeros") + col("positives")

    def estimate_quantile(probability: float) -> Column:
        rank = probability * gap_count - col("zeros")
        index = floor(rank / col("positives") * _QUANTILE_ACCURACY + 0.5).cast("int")
        return when(rank > 0, get("steps", index)).otherwise(0.0)

    quantiles = (
        estimate_quantile(probability).alias(name)
        for name, probability in GAP_QUANTILES.items()
    )
    return monthly.filter(gap_count > 0).select(
        "month_idx", gap_count.alias("n_gaps"), *quantiles
    )
