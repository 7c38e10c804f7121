"""A bucketed store of full events for point lookups by issue or repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forgelens.functions.times import timestamp_literal
from forgelens.functions.values import all_not_null
from forgelens.operators import issues
from forgelens.operators.events import resolve_events
from forgelens.sources.buckets import BucketSpec
from forgelens.sources.outputs import Output
from forgelens.sources.tables import read_table

BY_ISSUE = "events_by_issue"
BY_REPOSITORY = "events_by_repository"


def issue_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
    loaded_since: str | None = None,
) -> DataFrame:
    """Store events in bucketed tables for lookups, and return each issue's history with its status after each event.

    Appends events that are not yet stored, optionally only those loaded at or after ``loaded_since``, to
    ``events_by_issue`` if they reference an issue and to ``events_by_repository`` if they have a repository.url.
    A load is deduplicated only against runs with overlapping ID ranges, so a new load scans no stored events.
    The first run fixes the number of ``buckets``, which defaults to the session's shuffle partition count.
    Given ``archive_events=OUT_DIR/events_by_issue``, other jobs group events by issue without a shuffle.
    """
    store = Output(spark, out_dir)
    events = read_table(spark, data_dir, "archive_events")
    if loaded_since is not None:
        events = events.filter(col("loaded_at") >= timestamp_literal(loaded_since))
    num_buckets = store.bucket_count(BY_ISSUE, buckets)
    table_specs = {
        BY_ISSUE: (events, "payload_issue"),
        BY_REPOSITORY: (
            events.withColumn("repository_url", col("repository.url")),
            "repository_url",
        ),
    }
    incoming_range = _get_id_range(events) if store.has(BY_ISSUE) else []
    with store.run() as run:
        for table, (df, bucket_key) in table_specs.items():
            new_events = df.filter(all_not_null(bucket_key))
            if incoming_range:
                new_events = new_events.join(
                    read_stored_ids(store, table, *incoming_range),
                    "event_id",
                    "left_anti",
                )
            run.append_bucketed(
                table,
                new_events,
                BucketSpec(bucket_key, num_buckets),
                sort_by=["created_at", "event_id"],
            )
            run.note(table, _get_id_range(run.written(table)))
    return issues.build_issue_histories(
        resolve_events(store.read(BY_ISSUE)), fit_tasks=store.has_even_buckets(BY_ISSUE)
    )


def issue_history(store: Output, issue: int) -> DataFrame:
    """Return the ``issue_histories`` rows for one issue, reading only its bucket."""
    events = resolve_events(store.read(BY_ISSUE, col("payload_issue") == issue))
    return issues.build_issue_histories(
        events, fit_tasks=store.has_even_buckets(BY_ISSUE)
    )


def repository_events(store: Output, url: str) -> DataFrame:
    """The whole events with one repository.url, read from its bucket alone."""
    return store.read(BY_REPOSITORY, col("repository_url") == url).drop(
        "repository_url"
    )


def repository_issues(store: Output, url: str) -> DataFrame:
    """Return the event count and the first and last event times per issue in ``repository_events``."""
    events = repository_events(store, url).filter(all_not_null("payload_issue"))
    return events.groupBy(col("payload_issue").alias("issue")).agg(
        count("*").alias("n_events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def read_stored_ids(store: Output, table: str, min_id: int, max_id: int) -> DataFrame:
    """Read the stored ``event_id`` values in ``[min_id, max_id]``, scanning only runs with overlapping ID ranges."""

    def overlaps(id_range: list[int]) -> bool:
        return bool(id_range) and id_range[0] <= max_id and min_id <= id_range[1]

    return store.read(
        table, col("event_id").between(min_id, max_id), noted=overlaps
    ).select("event_id")


def _get_id_range(events: DataFrame) -> list[int]:
    """Return the minimum and maximum ``event_id``, or an empty list if there are no events."""
    return [
        bound
        for bound in events.agg(F.min("event_id"), F.max("event_id")).first()
        if bound is not None
    ]
