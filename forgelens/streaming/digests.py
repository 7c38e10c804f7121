"""Publish each repository's daily activity once, after the day's window closes.

Days are tumbling windows with Spark's event-time watermark, in append mode. A window is evicted from state when
it is emitted, so state holds only the open days regardless of how long the stream runs.

Spark's aggregation drops events that arrive after that. The stream therefore also emits the individual events, and
the sink stores those of a closed day as corrections, unless the same batch publishes a digest that includes them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    unix_date,
    unix_micros,
    when,
    window,
)

from forgelens.functions.times import DAY, HOUR, floor_div, utc_date
from forgelens.functions.values import named, all_not_null
from forgelens.operators.events import ISSUES, PULL_REQUEST, PUSH, WATCH, of_type
from forgelens.operators.skew import skew_join
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize
from forgelens.streaming.events import run_event_stream
from forgelens.streaming.runner import FILES_PER_BATCH, Sink

DIGESTS = "daily_digests"
CORRECTIONS = "daily_corrections"

EVENT_TYPES = (PUSH, PULL_REQUEST, ISSUES, WATCH)
COUNT_COLUMNS = (
    "n_events",
    "pushes",
    "commits",
    "pull_requests",
    "issues_opened",
    "issues_closed",
    "stars",
)

# Report key for the first day the watermark has not passed, in days since the Unix epoch (Spark's initial watermark).
_FIRST_OPEN_DAY = f"{DIGESTS}_first_open_day"


def stream_daily_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wait_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish push, pull request, issue and star counts per repository and UTC day, once the day closes.

    A day closes after an event dated at least ``wait_hours`` past its end; this delay is fixed by the first run.
    Its rows are appended to ``daily_digests`` and are immutable. All late events go to ``daily_corrections``.
    Returns the closed days with corrections applied, along with their late event counts.
    Only events of these four types with a non-null timestamp and repository are counted. An erroneous far-future
    timestamp closes all earlier days, whose events are then treated as corrections.
    """
    if wait_hours < 0:
        raise ValueError("the waiting time cannot be negative")
    sink = Sink(Output(spark, out_dir), DIGESTS, poll_seconds, mode="append")
    settings = sink.output.fixed(DIGESTS, wait_hours=wait_hours)

    def write_batch(batch: DataFrame, run: Run) -> None:
        _publish_batch(sink, wait_hours, batch, run)
        run.report(**settings)

    digests = run_event_stream(
        sink,
        data_dir,
        files_per_batch,
        partial(_build_digests_and_events, wait_hours),
        write_batch,
    )
    with_corrections = digests.unionByName(
        sink.output.read(CORRECTIONS), allowMissingColumns=True
    )
    return with_corrections.groupBy("repo", "day").agg(
        *_count_aggregates(), count("event_id").alias("n_late")
    )


def _build_digests_and_events(wait_hours: int, events: DataFrame) -> DataFrame:
    """Union the finalized daily digests (null event_id) with the individual events and their count increments."""
    increments = named(
        {
            name: coalesce(value.cast("bigint"), lit(0))
            for name, value in zip(COUNT_COLUMNS, _count_increments())
        }
    )
    event_rows = of_type(events, EVENT_TYPES, having=["repo", "created_at"]).select(
        "event_id", "repo", "created_at", *increments
    )
    windowed = event_rows.withWatermark("created_at", f"{wait_hours} hours").groupBy(
        "repo", window("created_at", "1 day")
    )
    digests = windowed.agg(*_count_aggregates()).select(
        "repo", utc_date("window.start").alias("day"), *COUNT_COLUMNS
    )
    return digests.unionByName(
        event_rows.withColumn("day", utc_date("created_at")), allowMissingColumns=True
    )


def _count_increments() -> list[Column]:
    """Return the per-event increment for each of the ``COUNT_COLUMNS``."""
    event_type = col("type")
    action = col("payload.action")
    issue_flags = [
        (event_type == ISSUES) & (action == issue_action)
        for issue_action in ("opened", "closed")
    ]
    commits = when(event_type == PUSH, col("payload.size"))
    return [
        lit(1),
        event_type == PUSH,
        commits,
        event_type == PULL_REQUEST,
        *issue_flags,
        event_type == WATCH,
    ]


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _publish_batch(sink: Sink, wait_hours: int, batch: DataFrame, run: Run) -> None:
    """Append digests and corrections using the watermark from previous batches, and advance it for the next batch."""
    first_open_day = sink.output.report().get(_FIRST_OPEN_DAY, 0)
    watermark_day = floor_div(unix_micros(F.max("created_at")) - wait_hours * HOUR, DAY)
    metrics = {
        _FIRST_OPEN_DAY: greatest(watermark_day, lit(first_open_day)),
        **sink.farthest("created_at"),
    }
    with run.measuring(batch, **metrics) as rows:
        closed_rows = materialize(
            rows.filter(isnull("event_id") | (unix_date("day") < first_open_day))
        )
    digests = closed_rows.filter(isnull("event_id")).select(
        "repo", "day", *COUNT_COLUMNS
    )
    late_events = skew_join(
        closed_rows.filter(all_not_null("event_id")),
        digests.select("repo", "day"),
        ["repo", "day"],
        "left_anti",
    )
    run.append(DIGESTS, digests, sort_by=["day", "repo"])
    run.append(CORRECTIONS, late_events.select(*closed_rows.columns))
