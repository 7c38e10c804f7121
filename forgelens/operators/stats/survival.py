"""Kaplan-Meier estimates of how long issues stay open.

Inputs have one row per issue, with ``duration_us`` and ``closed`` (false if censored: still open when last observed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from forgelens.functions.times import DAY
from forgelens.functions.values import sum_or_zero
from forgelens.operators.ordered import OrderedRows, running_sum

# The 97.5th percentile of the standard normal distribution, for 95% confidence intervals.
Z_95 = 1.959964

# Decimal sums are independent of summation order, which keeps the curve monotonic across partition boundaries.
_EXACT = "decimal(38, 28)"


def _build_risk_table(durations: DataFrame, group_keys: Sequence[str]) -> OrderedRows:
    """Count closed, censored and at-risk issues at each distinct duration."""
    duration_counts = durations.groupBy(*group_keys, "duration_us").agg(
        count_if("closed").alias("n_event"), count_if(~col("closed")).alias("n_censor")
    )
    return OrderedRows.of(duration_counts, group_keys, ["duration_us"]).from_here_on(
        n_risk=running_sum(col("n_event") + col("n_censor"))
    )


def _kaplan_meier_terms() -> dict[str, Column]:
    """Return each duration's log-survival and Greenwood terms; ``extinct`` is 1 if all at-risk issues close."""
    n_event = col("n_event")
    n_risk = col("n_risk")
    has_survivors = n_event < n_risk
    return {
        "log_survival": when(has_survivors, log1p(-n_event / n_risk))
        .otherwise(0)
        .cast(_EXACT),
        "greenwood": when(has_survivors, n_event / n_risk / (n_risk - n_event))
        .otherwise(0)
        .cast(_EXACT),
        "extinct": (~has_survivors).cast("int"),
    }


def _survival_estimates() -> list[Column]:
    """Derive survival, standard error and log-scale confidence interval from the summed ``_kaplan_meier_terms``."""
    survival = when(col("extinct") == 0, exp("log_survival"))
    log_survival_se = sqrt("greenwood")
    ci_upper = survival * exp(Z_95 * log_survival_se)
    return [
        coalesce(survival, lit(0.0)).alias("survival"),
        (survival * log_survival_se).alias("std_err"),
        (survival / exp(Z_95 * log_survival_se)).alias("ci_lower"),
        when(ci_upper > 1, 1.0).otherwise(ci_upper).alias("ci_upper"),
    ]


def survival_curve(durations: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's full survival curve, with one row per distinct duration."""
    cumulative = _build_risk_table(durations, group_keys).up_to_here(
        **{name: running_sum(term) for name, term in _kaplan_meier_terms().items()}
    )
    days = (col("duration_us") / DAY).alias("days")
    return cumulative.rows.select(
        *group_keys,
        "duration_us",
        days,
        "n_risk",
        "n_event",
        "n_censor",
        *_survival_estimates(),
    )


def survival_at(
    durations: DataFrame, days: Sequence[int], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each group's survival curve at the given ``days``, omitting those beyond its longest duration.

    ``n_event`` counts the issues closed since the previous requested day.
    """
    days = sorted(set(days))
    intervals = (
        struct(lit(day).alias("days"), lit(prev_day).alias("before"))
        for prev_day, day in zip([-1, *days], days)
    )
    duration = col("duration_us")
    end_us, start_us = (col(name).cast("long") * DAY for name in ("days", "before"))
    aggregated = (
        _build_risk_table(durations, group_keys)
        .rows.select("*", inline(array(*intervals)))
        .groupBy(*group_keys, "days")
        .agg(
            F.max(when(duration >= end_us, col("n_risk"))).alias("n_risk"),
            sum_or_zero(
                when((duration > start_us) & (duration <= end_us), col("n_event"))
            ).alias("n_event"),
            *(
                sum_or_zero(when(duration <= end_us, term)).alias(name)
                for name, term in _kaplan_meier_terms().items()
            ),
        )
    )
    return aggregated.filter(col("n_risk") > 0).select(
        *group_keys, "days", "n_risk", "n_event", *_survival_estimates()
    )
