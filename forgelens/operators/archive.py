"""Derive events, rejected records, file audits and missing hours from parsed archive files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    dayofmonth,
    explode,
    format_string,
    isnull,
    last_day,
    lit,
    min_by,
    regexp_extract,
    sequence,
    shiftleft,
    struct,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
)

from forgelens.functions.times import HOUR, utc_date, utc_hour, utc_midnight
from forgelens.functions.values import first_matching_reason, all_not_null
from forgelens.operators.ordered import with_rank
from forgelens.operators.tracking import filter_tracked
from forgelens.sources.scratch import materialize_with_metrics

# Hourly files are named yyyy-MM-dd-H.json.gz, where H is the UTC hour without zero padding.
HOURLY_FILE_PATTERN = r"(?:^|/)((?!0000)\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz\z"

_POSITION_BITS = 32


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _filter_timestamped_objects(records: DataFrame) -> DataFrame:
    return (
        records.filter(all_not_null("created_at"))
        .drop("kind", "text")
        .withColumn("loaded_at", current_timestamp())
    )


def build_stored_events(records: DataFrame) -> DataFrame:
    """Return objects that have a valid timestamp, with ``path``, ``pos`` and all event store columns.

    The event ID is derived from the file number and position, so it needs no shuffle and is stable across reads.
    """
    event_id = shiftleft("file_no", _POSITION_BITS) + col("pos")
    return (
        _filter_timestamped_objects(records)
        .withColumn("event_id", event_id)
        .drop("file_no")
    )


def deduplicate_objects(records: DataFrame) -> DataFrame:
    """Deduplicate timestamped objects by fingerprint, keeping the first occurrence. No ``event_id`` is assigned."""
    objects = _filter_timestamped_objects(records).drop("file_no")
    first_occurrence = min_by(
        struct(*objects.drop("fingerprint").columns), struct("path", "pos")
    ).alias("first")
    return (
        objects.groupBy("fingerprint")
        .agg(first_occurrence)
        .select("fingerprint", "first.*")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return unreadable files, malformed values and objects without a valid timestamp, with raw text if available."""
    reason = first_matching_reason(
        unreadable_file=_is_kind("unreadable"),
        broken_value=_is_kind("broken"),
        undated_object=_is_kind("object"),
    )
    rejected = records.filter(isnull("created_at") & ~_is_kind("readable"))
    return rejected.select("path", "pos", reason.alias("reason"), "text")


def summarize_load_attempts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per processed download, with a ``readable`` flag and its object count."""
    file_statuses = records.filter(_is_kind("readable") | _is_kind("unreadable"))
    return file_statuses.join(files, "path").select(
        "path",
        "file_no",
        "fetched_at",
        _is_kind("readable").alias("readable"),
        col("pos").alias("n_objects"),
    )


def find_pending_files(files: DataFrame, load_attempts: DataFrame | None) -> DataFrame:
    """Return files that are new, or were unreadable and have been re-downloaded, with a ``file_no`` in path order.

    Files are selected from listing metadata only. Their earliest download time is then pushed down to the scan,
    so older files are never opened.
    """
    pending = files.select("path", "fetched_at")
    file_no_offset = 0
    if load_attempts is not None:
        same_file = col("path") == col("tried_path")
        already_processed = same_file & (
            col("readable") | (col("fetched_at") == col("tried_at"))
        )
        previous_attempts = load_attempts.withColumnsRenamed(
            {"path": "tried_path", "fetched_at": "tried_at"}
        )
        pending = pending.join(previous_attempts, already_processed, "left_anti")
        pending, earliest_fetch = materialize_with_metrics(
            pending, micros=unix_micros(F.min("fetched_at"))
        )
        files = files.filter(
            col("fetched_at")
            >= timestamp_micros(lit(earliest_fetch["micros"]).cast("long"))
        )
        file_no_offset = load_attempts.count()
    numbered = with_rank(pending.select("path"), ["path"], "file_no")
    return files.join(
        numbered.withColumn("file_no", col("file_no") + file_no_offset), "path"
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Return each file's state, counts of objects and invalid values, and event time range."""
    object_count = count_if(_is_kind("object"))
    malformed_count = count_if(_is_kind("broken"))
    state = first_matching_reason(
        unreadable=bool_or(_is_kind("unreadable")),
        damaged=malformed_count > 0,
        empty=object_count == 0,
        ok=object_count > 0,
    )
    return records.groupBy("path").agg(
        state.alias("state"),
        object_count.alias("n_objects"),
        malformed_count.alias("n_broken"),
        (object_count - count("created_at")).alias("n_undated"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def tracked_events(events: DataFrame, tracked: DataFrame, delimiter: str) -> DataFrame:
    """Add ``repository_url``, the part of ``url`` before ``delimiter``, and keep events for tracked repositories."""
    return filter_tracked(
        events.withColumn("repository_url", substring_index("url", delimiter, 1)),
        tracked,
    )


def find_missing_hours(files: DataFrame, month: date | None = None) -> DataFrame:
    """Return the hours with no archive file in ``month``, or by default in every month with at least one file."""
    day = regexp_extract("path", HOURLY_FILE_PATTERN, 1).try_cast("date")
    hour_of_month = (dayofmonth(day) - 1) * 24 + regexp_extract(
        "path", HOURLY_FILE_PATTERN, 2
    ).try_cast("int")
    file_hours = files.select(
        trunc(day, "month").alias("month"), hour_of_month.alias("hour")
    ).filter(all_not_null("month"))
    # The collected set is bounded: a month has at most 744 hours, regardless of the number of feeds.
    hours = collect_set("hour").alias("hours")
    if month is None:
        months = file_hours.groupBy("month").agg(hours)
    else:
        months = file_hours.filter(col("month") == month).agg(
            lit(month).alias("month"), hours
        )
    all_hours = sequence(lit(0), dayofmonth(last_day("month")) * 24 - 1)
    missing_hours = months.select(
        "month", explode(array_except(all_hours, "hours")).alias("hour")
    )
    hour_start = timestamp_micros(
        unix_micros(utc_midnight("month")) + col("hour") * HOUR
    )
    file_name = format_string(
        "%s-%d.json.gz", utc_date(hour_start).cast("string"), utc_hour(hour_start)
    )
    return missing_hours.select(
        hour_start.alias("hour_start"), file_name.alias("file_name")
    )
