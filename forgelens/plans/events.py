"""Jobs that operate on the entire event store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from forgelens.functions.times import STUDY_START, Periods
from forgelens.functions.values import all_not_null
from forgelens.operators import events, sketches
from forgelens.sources.events import read_events, read_event_store
from forgelens.sources.outputs import Output
from forgelens.sources.tables import read_table


def event_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the actor, action and repository of every event, regardless of archive format.

    Writes ``events``, partitioned by type and calendar month for ``operators.events.between``, and
    ``rejected_events`` for those that cannot be attributed. Returns both accepted and rejected events.
    """
    resolved = events.attribute_events(read_events(spark, data_dir))
    accepted = resolved.filter(isnull("reject_reason")).drop("reject_reason")
    with Output(spark, out_dir).run() as run:
        run.replace(
            "events", events.with_partition_columns(accepted), events.EVENT_PARTITIONS
        )
        run.replace("rejected_events", resolved.filter(all_not_null("reject_reason")))
    return resolved


def dedupe_event_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove the duplicates that repeated imports left in the event store.

    Writes the deduplicated rows with all their columns to ``archive_events``, partitioned by type and
    calendar month. Each row records its number of copies before deduplication.
    """
    stored = read_table(spark, data_dir, "archive_events")
    columns = [*stored.columns, "n_copies", "last_loaded_at", *events.EVENT_PARTITIONS]
    deduplicated = events.deduplicate_events(
        events.with_partition_columns(stored)
    ).select(*columns)
    with Output(spark, out_dir).run() as run:
        run.replace(
            "archive_events", deduplicated, events.EVENT_PARTITIONS, is_grouped=True
        )
    return run.written("archive_events").select(
        "event_id", "type", "created_at", "n_copies", "last_loaded_at"
    )


def replay_monthly_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    types: Sequence[str] = events.STUDY_TYPES,
    since: str | None = None,
    until: str | None = None,
    start: str = STUDY_START,
) -> DataFrame:
    """Write the events of each type and monthly period to ``event_slices`` in chronological order.

    Reads events from ``since`` (inclusive) to ``until`` (exclusive), scanning only the partitions for those
    types and months. An unpartitioned store is first copied to a partitioned ``archive_events`` table. Each slice
    is written to its own partition; reading its files in name order yields rows in ``seq`` order.
    """
    store = read_event_store(spark, data_dir)
    with Output(spark, out_dir).run() as run:
        if not events.is_partitioned(store):
            run.replace(
                "archive_events",
                events.with_partition_columns(store),
                events.EVENT_PARTITIONS,
            )
            store = run.written("archive_events")
        requested = events.between(
            events.of_type(events.resolve_events(store), types), since or start, until
        )
        run.replace(
            "event_slices",
            events.rank_events_by_period(requested, Periods(start)),
            ["type", "month_idx"],
            sort_by=["seq"],
        )
    return run.written("event_slices")


def monthly_event_counts(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Count the events of each type per monthly period, and report the data's time coverage."""
    return events.count_events_by_period(read_events(spark, data_dir), Periods(start))


def approx_active_developers(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Estimate the number of distinct active developers, per period and cumulatively."""
    return sketches.active_developers(read_events(spark, data_dir), Periods(start))


def approx_repo_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors per repository and across each owner's repositories."""
    return sketches.estimate_repo_audiences(read_events(spark, data_dir))


def approx_push_gap_quantiles(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Estimate the median and tail quantiles of the time between a developer's pushes, per period."""
    return sketches.estimate_push_gap_quantiles(
        read_events(spark, data_dir), Periods(start)
    )
