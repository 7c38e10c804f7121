"""Push timing metrics: sessions, gaps between pushes and peak hours.

Pushes are skewed by login: a single bot can account for a third of them. No window here runs over a hot key's
raw events. They are first aggregated into time intervals, whose count is bounded by the time range rather
than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    max_by,
    median,
    stack,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from forgelens.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_div,
    timestamp_literal,
    micros_between,
    utc_hour,
)
from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.events import PUSH, of_type
from forgelens.operators.skew import HotKeys

SESSION_GAP_MINUTES = 30

# Reference date for measuring the time since the first and last push.
AS_OF = "2014-02-01"


def dated_pushes(events: DataFrame) -> DataFrame:
    """Return push events that have a timestamp and login."""
    return of_type(events, PUSH, having=["created_at", "login"])


def time_bucket(
    timestamp: Column | str, gap_minutes: int = SESSION_GAP_MINUTES
) -> Column:
    """Assign a timestamp to a bucket ``gap_minutes`` wide. Pushes in the same bucket share a session."""
    return floor_div(unix_micros(timestamp), gap_minutes * MINUTE).alias("slot")


def aggregate_push_bursts(
    pushes: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Aggregate pushes by ``keys`` and ``time_bucket``."""
    bursts = pushes.groupBy(*keys, time_bucket("created_at", gap_minutes)).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("pushes"),
        sum_or_zero("payload.size").alias("commits"),
    )
    return bursts.drop("slot")


def with_active_time(
    bursts: DataFrame, keys: Sequence[str], gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add ``continues`` (whether a burst extends a session) and ``active`` (microseconds it adds to its session)."""
    gap = micros_between(
        lag("ended_at").over(Window.partitionBy(*keys).orderBy("started_at")),
        "started_at",
    )
    continues_session = (col("pause") <= gap_minutes * MINUTE).eqNullSafe(True)
    active_micros = micros_between("started_at", "ended_at") + when(
        continues_session, col("pause")
    ).otherwise(0)
    return bursts.withColumn("pause", gap).withColumns(
        {"continues": continues_session, "active": active_micros}
    )


def merge_into_sessions(
    bursts: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge bursts or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_max_end.isNull() | (
        micros_between(previous_max_end, "started_at") > gap_minutes * MINUTE
    )
    return (
        bursts.withColumn("opens", when(is_new_session, col("started_at")))
        .withColumn("started_at", F.max("opens").over(window))
        .groupBy(*keys, "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("pushes").alias("pushes"),
            F.sum("commits").alias("commits"),
        )
    )


def compute_time_in_repos(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute the span from first to last push, session count and active time per developer and repository."""
    keys = ("login", "repo")
    bursts = aggregate_push_bursts(
        dated_pushes(events).filter(all_not_null("repo")), keys, gap_minutes
    )
    return (
        with_active_time(bursts, keys, gap_minutes)
        .groupBy(*keys)
        .agg(
            (micros_between(F.min("started_at"), F.max("ended_at")) / SECOND).alias(
                "span_seconds"
            ),
            count_if(~col("continues")).alias("n_sessions"),
            (F.sum("active") / SECOND).alias("active_seconds"),
        )
    )


def compute_push_gaps(pushes: DataFrame) -> DataFrame:
    """Return one row per login and timestamp ``at``, with its push count and the ``gap`` since the previous one.

    Timestamps and gaps are in microseconds. The first window is partitioned by login and day; the second
    runs over one row per day and computes the gaps that cross day boundaries.
    """
    push_counts = pushes.groupBy("login", unix_micros("created_at").alias("at")).agg(
        count("*").alias("pushes")
    )
    day_window = Window.partitionBy("login", "day").orderBy("at")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = push_counts.withColumn("day", floor_div(col("at"), DAY)).withColumns(
        {
            "before": lag("at").over(day_window),
            "day_end": F.max("at").over(full_day_window),
        }
    )
    previous_day_end = lag("day_end").over(Window.partitionBy("login").orderBy("at"))
    day_starts = lagged.filter(isnull("before")).withColumn("before", previous_day_end)
    gap = (col("at") - col("before")).alias("gap")
    return (
        lagged.filter(all_not_null("before"))
        .unionByName(day_starts)
        .select("login", "at", "pushes", gap)
    )


def compute_commit_timing(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Compute each developer's days since first and last push, and the mean and exact median gap between pushes.

    Only hot keys incur the extra shuffles that spread their pushes across tasks. Other logins need one shuffle.
    """
    pushes = dated_pushes(events)
    skewed, unskewed = HotKeys.of(pushes, ["login"]).split(pushes)
    return _compute_unskewed_timing(unskewed, as_of).unionByName(
        _compute_skewed_timing(skewed, as_of)
    )


def _compute_unskewed_timing(pushes: DataFrame, as_of: str) -> DataFrame:
    """Implement ``compute_commit_timing`` for logins whose pushes fit in a single task.

    Each task both sorts its pushes and buffers their gaps, so the partition count is doubled to halve its rows.
    An explicit count also prevents adaptive query execution from coalescing partitions of these narrow rows.
    """
    n_partitions = 2 * int(pushes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    previous_push_at = lag("created_at").over(
        Window.partitionBy("login").orderBy("created_at")
    )
    push_count = count("*")
    return (
        pushes.repartition(n_partitions, "login")
        .withColumn("gap", micros_between(previous_push_at, "created_at"))
        .groupBy("login")
        .agg(
            push_count.alias("pushes"),
            *push_recency_columns(
                F.min("created_at"), F.max("created_at"), push_count, as_of
            ),
            (median("gap") / SECOND).alias("median_gap_seconds"),
        )
    )


def _compute_skewed_timing(pushes: DataFrame, as_of: str) -> DataFrame:
    """Implement ``compute_commit_timing`` for logins with any number of pushes.

    The median is computed from a histogram of gap lengths. Distinct gaps sum to at most the observed
    time span, so a login's histogram size is bounded by roughly the square root of that span.
    """
    # When pushes share a timestamp, all but the first have a gap of 0.
    gaps = stack(
        lit(2),
        "gap",
        all_not_null("gap").cast("long"),
        lit(0).cast("long"),
        col("pushes") - 1,
    )
    histogram = (
        compute_push_gaps(pushes)
        .select("login", timestamp_micros("at").alias("at"), gaps.alias("gap", "times"))
        .groupBy("login", "gap")
        .agg(
            F.sum("times").alias("times"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    frequency = col("times")
    running_total = F.sum(frequency).over(Window.partitionBy("login").orderBy("gap"))
    total = F.sum(frequency).over(Window.partitionBy("login"))
    median_candidate = when(
        (frequency > 0)
        & (2 * running_total >= total)
        & (2 * (running_total - frequency) <= total),
        col("gap"),
    )
    push_count = F.sum(frequency) + 1
    return (
        histogram.withColumn("middle", median_candidate)
        .groupBy("login")
        .agg(
            push_count.alias("pushes"),
            *push_recency_columns(F.min("first"), F.max("last"), push_count, as_of),
            (avg("middle") / SECOND).alias("median_gap_seconds"),
        )
    )


def push_recency_columns(
    first_at: Column, last_at: Column, push_count: Column, as_of: str
) -> list[Column]:
    """Build columns for the days since the first and last push, and the mean gap between pushes."""
    return [
        (micros_between(first_at, timestamp_literal(as_of)) / DAY).alias(
            "days_since_first"
        ),
        (micros_between(last_at, timestamp_literal(as_of)) / DAY).alias(
            "days_since_last"
        ),
        try_divide(micros_between(first_at, last_at) / SECOND, push_count - 1).alias(
            "mean_gap_seconds"
        ),
    ]


def get_peak_push_hours(events: DataFrame) -> DataFrame:
    """Return the UTC hour with the most pushes for each developer, breaking ties by the earliest hour."""
    hourly_counts = (
        dated_pushes(events)
        .groupBy("login", utc_hour("created_at").alias("hour"))
        .agg(count("*").alias("n"))
    )
    return hourly_counts.groupBy("login").agg(
        max_by("hour", col("n") * 24 - col("hour")).alias("usual_hour"),
        F.max("n").alias("pushes_in_hour"),
        F.sum("n").alias("pushes"),
    )
