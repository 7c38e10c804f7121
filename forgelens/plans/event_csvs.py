"""Jobs that validate the event CSVs, normalise them in stages, and join them with repository creation events."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from forgelens.functions.text import URL_PREFIXES
from forgelens.functions.values import first_matching_reason, all_not_null
from forgelens.operators import csv_cutting, event_csvs, reconciling
from forgelens.operators.event_csvs import ACTIVITY_KINDS, COLUMNS_BY_KIND, STAGE_SCHEMA
from forgelens.operators.ordered import with_serial_ids
from forgelens.operators.skew import skew_join
from forgelens.sources.csv_files import CsvFiles
from forgelens.sources.events import read_events
from forgelens.sources.exports import CsvFormat
from forgelens.sources.outputs import Output, metrics_to_json
from forgelens.sources.scratch import materialize, materialize_with_metrics
from forgelens.sources.tables import read_table, read_table_or_empty
from forgelens.sources.text_parts import PART_BYTES

STAGE_CSV = CsvFormat(quote_all=False)
PREVIEW_ROWS = 20
MAX_RECORD_BYTES = 16 << 20
OVERSIZE_RECORDS_TABLE = "oversize_csv_records"


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    part_bytes: int = PART_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Append each CSV file exactly once to a copy of ``csv_records`` (if any), for downstream CSV jobs.

    Reads files of any size from ``csv_dir`` if given, otherwise from the ``csv_files`` table. Files are split
    into records in parallel, in parts of about ``part_bytes``. The kind is inferred from the file name, as
    in ``member-adds.csv`` or ``repositories-07.csv``. Files that add no records in this run are listed with the
    reason in ``skipped_csv_files``. Returns all records added to the copy so far.

    An unterminated quote turns the rest of its file into one record. If a record from ``csv_dir`` spans several
    parts and exceeds ``max_record_bytes``, it keeps its record number but is written in full to
    ``oversize_csv_records``, as short fragments ordered by ``seam``.
    """
    output = Output(spark, out_dir)
    table = "csv_records"
    input_records = read_table_or_empty(spark, data_dir, table)
    files = CsvFiles(spark, data_dir, csv_dir)
    listing = files.listing()
    kind = event_csvs.infer_file_kind(col("file_name"))
    if not output.has(table):
        with output.run() as run:
            run.append(table, input_records)
    stored = output.read(table)
    if output.has(OVERSIZE_RECORDS_TABLE):
        stored = stored.unionByName(
            output.read(OVERSIZE_RECORDS_TABLE), allowMissingColumns=True
        )
    loaded_files = stored.groupBy("file_name").agg(
        F.max("record_id").alias("last_id"), count("*").alias("n_rows")
    )
    loaded_files, metrics = materialize_with_metrics(
        loaded_files, last_id=F.max("last_id")
    )
    reason = first_matching_reason(
        already_loaded=all_not_null("n_rows"),
        unknown_kind=kind.isNull(),
        zero_bytes=col("size") == 0,
    )
    listing = materialize(
        listing.join(loaded_files, "file_name", "left").withColumn("reason", reason)
    )

    parts = files.parts(listing.filter(isnull("reason")), part_bytes)
    fragments = csv_cutting.split_into_fragments(parts, event_csvs.get_separator(kind))
    within_limit, oversize = (
        (fragments, None)
        if csv_dir is None
        else csv_cutting.split_by_size(fragments, max_record_bytes)
    )
    records = csv_cutting.reassemble_records(within_limit)
    numbered = with_serial_ids(
        records, "file_name", "record_no", "record_id", after=metrics["last_id"] or 0
    )
    imported_files = (
        fragments.filter(col("record_no") == 1).select("file_name").distinct()
    )
    skipped_files = listing.join(imported_files, "file_name", "left_anti")
    with output.run() as run:
        run.append(
            table, numbered.withColumn("kind", kind).select(*input_records.columns)
        )
        if oversize is not None:
            run.append(OVERSIZE_RECORDS_TABLE, oversize)
            run.report(
                oversize_records=run.written(OVERSIZE_RECORDS_TABLE)
                .select("file_name", "record_no")
                .distinct()
                .count()
            )
        run.replace(
            "skipped_csv_files",
            skipped_files.select("file_name", "reason").fillna(
                {"reason": "no_records"}
            ),
        )
    added = skew_join(
        output.read(table),
        input_records.select("file_name").distinct(),
        ["file_name"],
        "left_anti",
    )
    return added.select(*input_records.columns)


def _stages_from(stage: str | None) -> list[str]:
    stages = list(COLUMNS_BY_KIND)
    if stage is not None and stage not in stages:
        raise ValueError(f"unknown stage {stage!r}; choose one of {', '.join(stages)}")
    return stages[stages.index(stage) :] if stage else stages


def _read_normalized_records(
    spark: SparkSession, data_dir: str, url_prefixes: Sequence[str]
) -> DataFrame:
    return event_csvs.normalize(
        event_csvs.parse_records(read_table(spark, data_dir, "csv_records")),
        url_prefixes,
    )


def _write_stage(
    output: Output, kind: str, normalized: DataFrame, preview: dict | None = None
) -> None:
    """Publish the table for one kind and report its row count, null counts, column types and optional ``preview``."""
    metrics = struct(
        count("*").alias("rows"),
        *(
            count_if(isnull(name)).alias(f"missing_{name}")
            for name in event_csvs.get_normalized_fields(kind)
        ),
        lit(STAGE_SCHEMA).alias("column_types"),
    )
    with output.run() as run:
        with run.measuring(
            event_csvs.filter_valid_records(normalized, [kind]), **{kind: metrics}
        ) as observed:
            STAGE_CSV.write(observed, run.export_path(kind))
        run.report(**{kind: run.figures[kind] | (preview or {})})


def _read_stages(output: Output, kinds: Sequence[str]) -> DataFrame:
    return STAGE_CSV.read(
        output.spark, [output.export_path(kind) for kind in kinds], STAGE_SCHEMA
    )


def normalize_event_csvs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resume_from: str | None = None,
    url_prefixes: Sequence[str] = URL_PREFIXES,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Normalise each of the seven kinds of event CSV into its own semicolon-delimited CSV table.

    The stages run in the order team-adds, member-adds, created, pulls, follows, issues, pushes;
    ``resume_from`` reuses the tables of earlier stages. Malformed records go to ``malformed_records``.
    Each stage reports its first and last ``preview_rows`` rows.
    """
    output = Output(spark, out_dir)
    stages = _stages_from(resume_from)
    reused_stages = [kind for kind in COLUMNS_BY_KIND if kind not in stages]
    missing_stages = [kind for kind in reused_stages if not output.has(kind)]
    if missing_stages:
        raise ValueError(
            f"cannot resume from {resume_from}: {output.folder} lacks {', '.join(missing_stages)}"
        )
    normalized = materialize(
        _read_normalized_records(spark, data_dir, url_prefixes).filter(
            col("kind").isin(stages)
        ),
        ["kind"],
    )
    records = event_csvs.filter_valid_records(normalized)
    malformed = event_csvs.filter_malformed_records(normalized)
    head_and_tail = event_csvs.get_head_and_tail_rows(records, preview_rows)
    previews = dict(
        head_and_tail.select(
            "kind", metrics_to_json(struct("first_rows", "last_rows"))
        ).collect()
    )
    if reused_stages:
        records = records.union(_read_stages(output, reused_stages))
        malformed = malformed.union(
            output.read("malformed_records", col("kind").isin(reused_stages))
        )
    with output.run() as run:
        run.replace("malformed_records", malformed)
    for kind in stages:
        _write_stage(
            output,
            kind,
            normalized,
            json.loads(previews.get(kind, '{"first_rows": [], "last_rows": []}')),
        )
    return records


def repo_creation_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "inner",
    resume_from: str | None = None,
    url_prefixes: Sequence[str] = URL_PREFIXES,
) -> DataFrame:
    """Join member adds, pulls, issues and pushes with their repository's creation time.

    Mode ``inner`` keeps only repositories with a creation event; ``left`` keeps all. Writes the
    semicolon-delimited CSV export ``with_creation``, partitioned by kind. When resumed from a stage after
    ``created``, reads the creation events from that stage's existing table.
    """
    event_csvs.validate_join_mode(mode)
    output = Output(spark, out_dir)
    stages = _stages_from(resume_from)
    normalized = _read_normalized_records(spark, data_dir, url_prefixes)
    if "created" in stages:
        _write_stage(output, "created", normalized)
    activities = event_csvs.filter_valid_records(normalized, ACTIVITY_KINDS)
    joined = materialize(
        event_csvs.with_repo_creation(
            activities, _read_stages(output, ["created"]), mode
        )
    )
    with output.run() as run:
        STAGE_CSV.write(joined, run.export_path("with_creation"), ["kind"])
    return joined


def repo_creation_join_left(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``repo_creation_join`` as a left join, keeping activities whose repository has no creation time."""
    return repo_creation_join(spark, data_dir, out_dir, mode="left")


def csv_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the type, nulls and distinct values of every column in the event CSVs.

    Files whose header does not match the expected columns for their kind are listed in ``unexpected_headers``.
    """
    records = read_table(spark, data_dir, "csv_records")
    with Output(spark, out_dir).run() as run:
        with run.measuring(
            event_csvs.unexpected_headers(records), unexpected_headers=count("*")
        ) as headers:
            run.replace("unexpected_headers", headers)
    return event_csvs.profile_columns(event_csvs.parse_records(records))


def csv_quality_report(
    spark: SparkSession, data_dir: str, *, url_prefixes: Sequence[str] = URL_PREFIXES
) -> DataFrame:
    """Count the malformed, incomplete and inconsistent records in each kind of event CSV."""
    return event_csvs.build_quality_report(
        event_csvs.parse_records(read_table(spark, data_dir, "csv_records")),
        url_prefixes,
    )


def reconcile_csv_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    url_prefixes: Sequence[str] = URL_PREFIXES,
) -> DataFrame:
    """Reconcile the event CSVs with the event store, counting each side's unmatched events per kind and month.

    Events are matched on a signature of kind, time, person and subject. Signatures with unmatched rows
    are listed in ``unmatched_events``, with their count on each side.
    """
    exported = event_csvs.filter_valid_records(
        _read_normalized_records(spark, data_dir, url_prefixes)
    )
    counts = materialize(
        reconciling.count_by_signature(exported, read_events(spark, data_dir))
    )
    with Output(spark, out_dir).run() as run:
        run.replace("unmatched_events", reconciling.filter_unmatched(counts))
    return reconciling.summarize_monthly_reconciliation(counts)
