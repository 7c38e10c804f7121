"""Jobs that ingest hourly archives and repository lists into tables.

The archive jobs read the gzip files under ``archive_dir``, or the ``archive_files`` table if it is not set.
Each output table can serve as another job's event store, as in ``archive_events=imports/issues``.
With ``whole``, an import also retains fields outside the declared schema, which ``read_field`` can query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from forgelens.functions import identity
from forgelens.functions.values import all_not_null
from forgelens.operators import archive, tracking, whole_documents
from forgelens.operators.events import EVENT_PARTITIONS, WATCH, of_type
from forgelens.plans.loading import (
    EventCollection,
    load,
    tracked_issues,
    tracked_pushes,
    tracked_watches,
)
from forgelens.sources.archives import (
    read_nonempty_archives,
    read_archives,
    split_into_records,
)
from forgelens.sources.outputs import Output
from forgelens.sources.tables import read_table, read_table_or_empty

DOCUMENTS_TABLE = "archive_documents"


def _load_collection(
    files: DataFrame,
    output: Output,
    collection: EventCollection,
    whole: bool,
    tracked: DataFrame | None = None,
) -> DataFrame:
    load(files, output, collection.table, [collection._replace(whole=whole)], tracked)
    return output.read(collection.table)


def import_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    table: str = "archive_events",
    whole: bool = False,
) -> DataFrame:
    """Load all events from the hourly archives into a table partitioned by type and calendar month.

    Each event is assigned an ID and a load timestamp, so other jobs can use the table as their event store.
    Unreadable files, malformed values and records without a timestamp go to ``<table>_quarantine``.
    """
    loaded = _load_collection(
        read_archives(spark, data_dir, archive_dir),
        Output(spark, out_dir),
        EventCollection(table),
        whole,
    )
    return loaded.select(
        "path",
        "pos",
        "type",
        "created_at",
        identity.login().alias("login"),
        identity.repo().alias("repo"),
    )


def archive_field_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    table: str = DOCUMENTS_TABLE,
) -> DataFrame:
    """Store full event documents and list every JSON field with its types and first and last month seen.

    Loads events like ``import_archive``, but also retains all fields, declared or not, in the VARIANT column
    ``document``. The catalog is built from the stored table alone, and ``read_field`` can query any path in it.
    """
    loaded = _load_collection(
        read_archives(spark, data_dir, archive_dir),
        Output(spark, out_dir),
        EventCollection(table),
        whole=True,
    )
    return whole_documents.build_field_catalog(loaded)


def archive_format_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    table: str = DOCUMENTS_TABLE,
    min_jump: float = 0.5,
    penalty: float = 20.0,
) -> DataFrame:
    """Detect schema drift in the archive: days on which a field was added, was removed or changed JSON type.

    Reads and appends to the same table as ``archive_field_catalog``. First and last months are not enough, because
    a few outlier events still contain obsolete fields. A change is reported when the share of a type's events with
    the field shifts by at least ``min_jump``; a higher ``penalty`` requires stronger evidence. Review any jobs that
    read an affected field.
    """
    loaded = _load_collection(
        read_archives(spark, data_dir, archive_dir),
        Output(spark, out_dir),
        EventCollection(table),
        whole=True,
    )
    return whole_documents.detect_schema_changes(loaded, min_jump, penalty)


def read_field(
    store: Output,
    field_path: str,
    event_type: str | None = None,
    table: str = DOCUMENTS_TABLE,
) -> DataFrame:
    """Return (event_id, type, created_at, value) per value at a catalog path, optionally filtered by event type."""
    events = (
        store.read(table)
        if event_type is None
        else of_type(store.read(table), event_type)
    )
    if "document" not in events.columns:
        raise ValueError(f"{table} was imported without whole documents")
    return whole_documents.extract_values_at_path(
        events, field_path, "event_id", "type", "created_at"
    )


def import_tracked_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    whole: bool = False,
) -> DataFrame:
    """Load issue events for tracked repositories from the hourly archives into ``issues``."""
    files = read_archives(spark, data_dir, archive_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    loaded = _load_collection(
        files, Output(spark, out_dir), tracked_issues(tracked), whole, tracked
    )
    issue = col("payload_issue").alias("issue")
    return loaded.select(
        "path",
        "pos",
        "repository_url",
        "created_at",
        issue,
        "payload.number",
        "payload.action",
    )


def import_tracked_pushes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    whole: bool = False,
) -> DataFrame:
    """Load push events for tracked repositories from the hourly archives into ``pushes``."""
    files = read_archives(spark, data_dir, archive_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    loaded = _load_collection(
        files, Output(spark, out_dir), tracked_pushes(tracked), whole, tracked
    )
    return loaded.select(
        "path",
        "pos",
        "repository_url",
        col("url").alias("push_url"),
        "created_at",
        col("payload.size").alias("commits_size"),
        col("payload.head").alias("head_sha1"),
    )


def import_watch_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    tracked_only: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Load watch (star) events from the hourly archives into ``stargazing``.

    The ``tracked`` flag always reflects the current list. With ``tracked_only``, only events for tracked
    repositories are loaded, into ``tracked_stargazing``.
    """
    files = read_archives(spark, data_dir, archive_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    output = Output(spark, out_dir)
    if tracked_only:
        loaded = _load_collection(
            files,
            output,
            tracked_watches(tracked, "tracked_stargazing"),
            whole,
            tracked,
        )
    else:
        watches = EventCollection(
            "stargazing",
            WATCH,
            lambda events: tracking.with_tracked_flag(events, tracked, "url"),
        )
        _refresh_tracked_flags(output, watches)
        loaded = _load_collection(files, output, watches, whole)
    login = identity.login().alias("login")
    return loaded.select(
        "path", "pos", "created_at", "url", login, "repository.stargazers", "tracked"
    )


def _refresh_tracked_flags(output: Output, watches: EventCollection) -> None:
    """Recompute the ``tracked`` flag and overwrite the table if it changed for any event."""
    if output.has(watches.table):
        flagged = watches.pick(
            output.read(watches.table).withColumnRenamed("tracked", "was_tracked")
        )
        if not flagged.filter(col("tracked") != col("was_tracked")).isEmpty():
            with output.run() as run:
                run.replace(
                    watches.table, flagged.drop("was_tracked"), EVENT_PARTITIONS
                )


def archive_file_audit(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Report whether each archive is readable and how many events and malformed values it contains."""
    return archive.audit_files(
        split_into_records(read_archives(spark, data_dir, archive_dir), types=[])
    )


def archive_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """List the missing hourly files for one month or for all partially downloaded months.

    Writes the file names to ``download_list``, one per line. Zero-byte files in ``archive_dir`` count as missing.
    """
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    first_day = None if year is None else date(year, month, 1)
    files = (
        read_archives(spark, data_dir)
        if archive_dir is None
        else read_nonempty_archives(spark, archive_dir)
    )
    gaps = archive.find_missing_hours(files, first_day)
    with Output(spark, out_dir).run() as run:
        gaps.sortWithinPartitions("hour_start").select("file_name").write.text(
            run.export_path("download_list")
        )
    return gaps


def import_repository_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming semicolon-delimited lists to ``tracked_repos``, a copy of the existing list (if any).

    Malformed records go to ``tracked_repos_quarantine``. The load is idempotent: no record is added twice.
    """
    output = Output(spark, out_dir)
    table = "tracked_repos"
    existing = tracking.get_existing_entries(
        read_table_or_empty(spark, data_dir, table)
    )
    incoming = tracking.parse_incoming_entries(
        read_table(spark, data_dir, "csv_records")
    )
    entries = existing.unionByName(
        incoming.filter(isnull("reason")).select(*existing.columns)
    )
    invalid_records = incoming.filter(all_not_null("reason")).select(
        "file_name", "record_no", "raw_text", "reason"
    )
    with output.run() as run:
        run.append(table, output.unseen(table, entries, ["list_id"]))
        run.replace(f"{table}_quarantine", invalid_records)
    return output.read(table).drop("list_id")
