"""Load archives into event tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from forgelens.operators import archive
from forgelens.operators.events import (
    EVENT_PARTITIONS,
    ISSUES,
    PUSH,
    WATCH,
    of_type,
    with_partition_columns,
)
from forgelens.operators.tracking import tracked_urls, with_tracked_flag
from forgelens.operators.whole_documents import with_documents
from forgelens.sources.archives import split_into_records
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize


class EventCollection(NamedTuple):
    """A target table for events of one type or all types, with an optional transform to filter or flag them.

    If ``whole`` is set, events keep all their fields, including undeclared ones, in the VARIANT column ``document``.
    """

    table: str
    event_type: str | None = None
    pick: Callable[[DataFrame], DataFrame] | None = None
    whole: bool = False

    def among(self, records: DataFrame) -> DataFrame:
        """Extract this collection's events from the parsed records of numbered archive files."""
        events = archive.build_stored_events(records)
        events = of_type(events, self.event_type) if self.event_type else events
        events = self.pick(events) if self.pick else events
        return with_partition_columns(
            with_documents(events) if self.whole else events.drop("source_text")
        )


def require_same_storage_format(output: Output, table: str, whole: bool) -> None:
    """Raise ``ValueError`` if the table would mix events with and without full documents."""
    if output.has(table) and ("document" in output.columns(table).names) != whole:
        existing_format = "without" if whole else "with"
        raise ValueError(
            f"{output.folder}/{table} was started {existing_format} whole documents; go on so, or use a new out_dir"
        )


def tracked_issues(tracked_repos: DataFrame) -> EventCollection:
    """Return the collection of issue events for tracked repositories."""
    return EventCollection(
        "issues",
        ISSUES,
        lambda events: archive.tracked_events(events, tracked_repos, "/issues"),
    )


def tracked_pushes(tracked_repos: DataFrame) -> EventCollection:
    """Return the collection of push events for tracked repositories."""
    return EventCollection(
        "pushes",
        PUSH,
        lambda events: archive.tracked_events(events, tracked_repos, "/compare"),
    )


def tracked_watches(
    tracked_repos: DataFrame, table: str = "stargazing"
) -> EventCollection:
    """Return the collection of watch (star) events for tracked repositories."""
    return EventCollection(
        table,
        WATCH,
        lambda events: with_tracked_flag(events, tracked_repos, "url").filter(
            "tracked"
        ),
    )


def load(
    files: DataFrame,
    output: Output,
    name: str,
    collections: Sequence[EventCollection],
    tracked_repos: DataFrame | None = None,
) -> None:
    """Append the events from new files to the collections, which have all columns of the event store.

    Events are published together with ``<name>_quarantine`` and the file manifest ``<name>_files``, so each
    file is loaded exactly once even if the job is interrupted or rerun. If the collections depend on
    ``tracked_repos``, that list is stored as ``<name>_urls``. When repositories are added to it, previously
    loaded files are rescanned to backfill the missing events. When repositories are removed, their events
    are deleted from the collections without reading any archive.
    """
    for collection in collections:
        require_same_storage_format(output, collection.table, collection.whole)
    manifest_table = f"{name}_files"
    urls_table = f"{name}_urls"
    load_attempts = output.read(manifest_table) if output.has(manifest_table) else None
    records = _parse_archives(
        collections, archive.find_pending_files(files, load_attempts)
    )
    backfill_records = None
    if (
        output.has(urls_table)
        and not output.unseen(
            urls_table, tracked_urls(tracked_repos), ["repository_url"]
        ).isEmpty()
    ):
        backfill_records = _parse_archives(
            collections,
            files.join(
                load_attempts.filter("readable").select("path", "file_no"), "path"
            ),
        )
    has_removed_repos = (
        output.has(urls_table)
        and not output.read(urls_table)
        .join(tracked_repos, "repository_url", "left_anti")
        .isEmpty()
    )
    with output.run() as run:
        for collection in collections:
            events = collection.among(records)
            if backfill_records is not None:
                events = events.unionByName(
                    output.unseen(
                        collection.table,
                        collection.among(backfill_records),
                        ["event_id"],
                    )
                )
            if has_removed_repos:
                events = events.unionByName(
                    collection.pick(output.read(collection.table).drop("tracked"))
                )
            (run.replace if has_removed_repos else run.append)(
                collection.table, events, EVENT_PARTITIONS
            )
        run.append(f"{name}_quarantine", archive.get_rejected_records(records))
        run.append(manifest_table, archive.summarize_load_attempts(files, records))
        if tracked_repos is not None:
            run.replace(urls_table, tracked_urls(tracked_repos))


def _parse_archives(
    collections: Sequence[EventCollection], files: DataFrame
) -> DataFrame:
    """Parse the files once, keeping events of the requested types and all non-event records."""
    types = [collection.event_type for collection in collections]
    keep_documents = any(collection.whole for collection in collections)
    if None in types:
        return materialize(
            split_into_records(files, whole=keep_documents).drop("fingerprint")
        )
    should_keep = col("type").isin(types) | isnull("created_at")
    return materialize(
        split_into_records(files, types, keep_documents)
        .filter(should_keep)
        .drop("fingerprint")
    )
