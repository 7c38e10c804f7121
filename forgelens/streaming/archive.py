"""Streaming ingestion of archive files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit

from forgelens.functions.times import utc_date
from forgelens.functions.values import all_not_null
from forgelens.operators import archive, teams
from forgelens.operators.events import (
    EVENT_PARTITIONS,
    UNKNOWN_TYPE,
    with_partition_columns,
)
from forgelens.operators.ordered import with_serial_ids
from forgelens.operators.whole_documents import with_documents
from forgelens.plans.loading import require_same_storage_format
from forgelens.sources.archives import (
    list_empty_archives,
    split_into_records,
    stream_archives,
)
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize, materialize_with_metrics
from forgelens.sources.tables import read_table
from forgelens.streaming.events import run_event_stream
from forgelens.streaming.fingerprints import FingerprintIndex, cell
from forgelens.streaming.runner import FILES_PER_BATCH, Sink


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    whole: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append events from incoming archives to ``ingested_events``, deduplicating across overlapping files.

    Monitors the gzip files under ``archive_dir``, or the ``archive_files`` table if it is not set. Rejected
    records go to ``ingested_events_quarantine``. Reports the maximum event time seen so far and returns
    stored event counts by UTC day and type. Other jobs can use the table as their event store.
    If ``whole`` is set, all event fields, including undeclared ones, are kept in the VARIANT column ``document``.
    """
    sink = Sink(Output(spark, out_dir), "ingested_events", poll_seconds)
    require_same_storage_format(sink.output, sink.table, whole)
    _backfill_fingerprint_index(sink)
    archive_stream = stream_archives(spark, data_dir, archive_dir, files_per_batch)
    sink.consume(archive_stream, partial(_ingest, sink, archive_dir, whole=whole))
    group_keys = utc_date("created_at").alias("day"), coalesce(
        "type", lit(UNKNOWN_TYPE)
    ).alias("type")
    events = sink.output.read(sink.table)
    return events.groupBy(*group_keys).agg(
        count("*").alias("n_events"), F.max("created_at").alias("latest_at")
    )


def stream_extend_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest incoming archives into a copy of the event store and incrementally update ``contributions`` from it.

    The first run copies the store to ``archive_events``. Archives are then ingested as in ``stream_archive_ingest``;
    their events are not deduplicated against the copied ones. After each batch, a second stream reads the newly
    stored events and upserts each developer's push, pull request and commit counts per repository.
    """
    event_sink = Sink(Output(spark, out_dir), "archive_events", poll_seconds)
    output = event_sink.output
    totals_sink = Sink(event_sink.output, "contributions")
    if not output.has(event_sink.table):
        with output.run() as run:
            run.append(
                event_sink.table,
                with_partition_columns(read_table(spark, data_dir, "archive_events")),
                EVENT_PARTITIONS,
            )
            last_id = (
                run.written(event_sink.table).agg(F.max("event_id")).first()[0] or 0
            )
            run.report(last_copied_id=last_id, archive_events_last_id=last_id)
    if "last_copied_id" not in output.report():
        raise ValueError(
            f"another job wrote {event_sink.table} to {output.folder}; use a new out_dir"
        )
    query = partial(
        teams.contribution_totals, gained_after=output.report()["last_copied_id"]
    )

    def update_contributions() -> DataFrame:
        return run_event_stream(
            totals_sink,
            output.folder,
            FILES_PER_BATCH,
            query,
            totals_sink.upserting("repo", "login"),
        )

    _backfill_fingerprint_index(event_sink)
    archive_stream = stream_archives(spark, data_dir, archive_dir, files_per_batch)
    event_sink.consume(
        archive_stream,
        partial(_ingest, event_sink, archive_dir),
        afterwards=update_contributions,
    )
    return update_contributions()


def _ingest(
    sink: Sink, archive_dir: str | None, files: DataFrame, run: Run, whole: bool = False
) -> None:
    """Ingest one batch, deduplicating against the ``<table>_fingerprints`` index to avoid rescanning stored events."""
    output = sink.output
    quarantine_table = f"{sink.table}_quarantine"
    last_id_key = f"{sink.table}_last_id"
    index = FingerprintIndex(output, f"{sink.table}_fingerprints")
    id_offset = output.report().get(last_id_key, 0)
    records, metrics = materialize_with_metrics(
        split_into_records(files, whole=whole),
        cells=collect_set(cell()),
        **{last_id_key: id_offset + count_if(col("kind") == "object")},
        **sink.farthest("created_at"),
    )
    cells = metrics.pop("cells")
    new_events = archive.deduplicate_objects(records)
    rejects = archive.get_rejected_records(records)
    if f"{sink.table}_batch" in output.report():
        new_events = new_events.join(index.near(cells), "fingerprint", "left_anti")
    if archive_dir is not None:
        new_empty_files = output.unseen(
            quarantine_table,
            list_empty_archives(files.sparkSession, archive_dir),
            ["path"],
        )
        rejects = rejects.union(
            archive.get_rejected_records(split_into_records(new_empty_files))
        )
    new_events = materialize(new_events)
    events_with_ids = with_serial_ids(
        new_events, "path", "pos", "event_id", after=id_offset
    )
    run.append(
        sink.table,
        with_partition_columns(
            with_documents(events_with_ids) if whole else events_with_ids
        ),
        EVENT_PARTITIONS,
    )
    index.add(run, new_events)
    run.append(quarantine_table, rejects)
    run.report(**metrics)


def _backfill_fingerprint_index(sink: Sink) -> None:
    """Run a one-time backfill of the fingerprint index if the table was ingested without one."""
    output = sink.output
    index = FingerprintIndex(sink.output, f"{sink.table}_fingerprints")
    if f"{sink.table}_batch" in output.report() and not output.has(index.name):
        with output.run() as run:
            index.add(run, output.read(sink.table, all_not_null("fingerprint")))
