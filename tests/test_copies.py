"""Tests that event store deduplication keeps the correct rows and uses a single shuffle, even on skewed data."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, spark_partition_id

from forgelens.operators.events import (
    EVENT_PARTITIONS,
    with_partition_columns,
    deduplicate_events,
)
from forgelens.plans.events import dedupe_event_store
from forgelens.sources.tables import read_table
from tests.building import at, event, push, reimported
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.running import get_physical_plan, count_shuffled_rows

ROWS = 2000


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the minimum rows per task so that small inputs use as many tasks as a large store."""
    monkeypatch.setattr("forgelens.operators.folders.MIN_ROWS_PER_TASK", 1)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written by the job under test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


def pushes(count, interval=timedelta(minutes=1)):
    return [push(at("2012-01-01") + i * interval) for i in range(count)]


def reference_deduplicate(events_df):
    deduplicated_df = events_df.groupBy(
        *events_df.drop("event_id", "loaded_at").columns
    ).agg(
        F.min("event_id").alias("event_id"),
        min_by("loaded_at", "event_id").alias("loaded_at"),
        F.count("*").alias("n_copies"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return deduplicated_df.select(*events_df.columns, "n_copies", "last_loaded_at")


def max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    )


def test_deduplication_shuffles_and_sorts_once(spark, tables, written):
    event_rows = pushes(ROWS, timedelta(hours=1))
    assert dedupe_event_store(spark, tables(archive_events=event_rows)).count() == ROWS
    (deduplicated_df,) = written
    plan = get_physical_plan(deduplicated_df)
    assert count_shuffled_rows(deduplicated_df) == ROWS
    assert plan.count("Sort [") == plan.count("Sort [event_type") == 1


def test_splits_large_partitions_evenly_and_keeps_small_partitions_intact(
    spark, tables, output, written, small_tasks
):
    event_rows = pushes(ROWS) + [
        event(f"Type{n % 10}", "2012-01-01", f"user{n}") for n in range(100)
    ]
    tables(archive_events=event_rows)
    result_df = dedupe_event_store(
        spark, tables(archive_events=[*map(reimported, event_rows)]), output.folder
    )
    assert collect_sorted_rows(result_df.select("event_id", "n_copies")) == [
        (row["event_id"], 2) for row in event_rows
    ]
    assert max_partition_size(written[0]) < ROWS / 5
    num_partition_dirs, num_tasks = 11, 8
    assert (
        len(list(Path(output.folder).rglob("*.parquet")))
        < num_partition_dirs + num_tasks
    )


def test_hot_key_duplicates_are_aggregated_before_shuffle(
    spark, tables, written, small_tasks
):
    event_rows = pushes(ROWS // 2)
    result_df = dedupe_event_store(
        spark,
        tables(
            archive_events=event_rows + [reimported(event_rows[0]) for _ in event_rows]
        ),
    )
    assert collect_sorted_rows(result_df.select("event_id", "n_copies"))[0] == (
        event_rows[0]["event_id"],
        ROWS // 2 + 1,
    )
    assert count_shuffled_rows(written[0]) < ROWS * 0.6


@pytest.mark.parametrize("when", [None, "2012-01-01"])
def test_distinct_events_with_same_timestamp_are_distributed_across_tasks(
    spark, tables, written, small_tasks, when
):
    event_rows = [push(when, f"user{n}") for n in range(ROWS)]
    assert dedupe_event_store(spark, tables(archive_events=event_rows)).count() == ROWS
    assert max_partition_size(written[0]) < ROWS / 5


@pytest.mark.parametrize("undated", [0, 200])
def test_deduplication_matches_group_by_reference_on_edge_cases(
    spark, tables, output, small_tasks, undated
):
    # Synthetic bad data: null IDs, timestamps and types, duplicate IDs, and types that are invalid directory names.
    duplicate_row = push("2012-02-01")
    null_id_row = push("2012-02-02", event_id=None)
    edge_case_rows = [
        *(
            event(event_type, created_at)
            for event_type in (None, "", "unknown", "a/b")
            for created_at in (None, "1969-12-31T23:59:59")
        ),
        *(push(None, login) for login in (None, "", "ann", "Ann", "ann ")),
        *(push(None, head=head) for head in ({}, {"repo": {}}, {"repo": {"url": ""}})),
        *(push(None, f"user{n}") for n in range(undated)),
        push("2012-02-03", loaded_at=None),
        push("2012-02-04", event_id=None),
        push("2012-02-05", event_id=duplicate_row["event_id"]),
        {"event_id": -1},
    ]
    tables(
        archive_events=[
            *edge_case_rows,
            duplicate_row,
            duplicate_row,
            null_id_row,
            null_id_row,
            *pushes(400),
        ]
    )
    data_dir = tables(
        archive_events=[
            {**reimported(row), "loaded_at": at("2013-01-01")} for row in edge_case_rows
        ]
    )
    events_df = read_table(spark, data_dir, "archive_events")
    expected_df = reference_deduplicate(events_df)
    dedupe_event_store(spark, data_dir, output.folder)
    assert_same_rows(output.read("archive_events"), with_partition_columns(expected_df))
    assert_same_rows(deduplicate_events(events_df), expected_df)


def test_empty_store_preserves_schema(spark, tables, output):
    assert dedupe_event_store(spark, tables(), output.folder).count() == 0
    assert output.read("archive_events").columns[-4:] == [
        "n_copies",
        "last_loaded_at",
        *EVENT_PARTITIONS,
    ]
