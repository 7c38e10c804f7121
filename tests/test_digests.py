"""Tests for the watermarked daily digest stream, covering multiple micro-batches, late events and crash recovery."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from forgelens.operators.events import EVENT_PARTITIONS, with_partition_columns
from forgelens.sources.outputs import Output, Run
from forgelens.sources.tables import read_table
from forgelens.streaming.digests import CORRECTIONS, DIGESTS, stream_daily_digests
from tests.building import push, read_rows, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_dumps_and_enrichment import run_equivalent_sql


def march(day):
    return date(2012, 3, day)


def test_daily_window_is_emitted_once_and_evicted_from_state(spark, tables, output):
    def process_batches(*batches):
        for batch in batches:
            data_dir = tables(archive_events=batch)
        result_df = stream_daily_digests(
            spark, data_dir, output.folder, wait_hours=6, files_per_batch=1
        )
        return collect_sorted_rows(result_df.select("repo", "day", "commits", "n_late"))

    ignored_events = [push(None), push("2013-01-01", repo=None)]
    assert (
        process_batches(
            [
                push("2012-03-01", size=1),
                push("2012-03-02T05:59:59.999999"),
                *ignored_events,
            ]
        )
        == []
    )
    # The first event closes the window. The second is still on time because it arrives in the batch that emits it.
    closing_events = [push("2012-03-02T06:00")]
    on_time_events = [push("2012-03-01T23:59:59", size=2)]
    late_events = [
        push("2012-03-01", size=4),
        push("2012-03-01", repo="bob/lib", size=None),
        push("1969-07-21", size=8),
    ]
    assert process_batches(closing_events, on_time_events, late_events) == [
        ("ann/app", date(1969, 7, 21), 8, 1),
        ("ann/app", march(1), 7, 1),
        ("bob/lib", march(1), 0, 1),
    ]
    assert collect_sorted_rows(
        output.read(DIGESTS).select("repo", "day", "commits")
    ) == [("ann/app", march(1), 3)]
    assert collect_sorted_rows(output.read(CORRECTIONS).select("event_id")) == [
        (row["event_id"],) for row in late_events
    ]
    assert (
        spark.read.load(f"{output.folder}/_checkpoints/{DIGESTS}", "statestore").count()
        == 1
    )
    with pytest.raises(ValueError, match="wait_hours 6"):
        stream_daily_digests(spark, tables(), output.folder)


def test_digests_plus_corrections_match_batch_result(spark, sample_dir, tables, output):
    event_rows = sorted(
        read_rows(sample_dir, "archive_events"), key=lambda row: row["event_id"]
    )
    for offset in range(0, len(event_rows), 2500):
        tables(archive_events=event_rows[offset : offset + 2400])
    data_dir = tables(
        archive_events=[
            row for index, row in enumerate(event_rows) if index % 2500 >= 2400
        ]
    )
    result_df = stream_daily_digests(spark, data_dir, output.folder, files_per_batch=1)
    assert_same_rows(
        result_df.drop("n_late"),
        run_equivalent_sql(data_dir, "stream_daily_digests").drop_columns("n_late"),
    )
    assert (
        result_df.groupBy().sum("n_late").first()[0]
        == output.read(CORRECTIONS).count()
        > 0
    )
    assert (
        output.read(DIGESTS).count()
        == output.read(DIGESTS).select("repo", "day").distinct().count()
    )


def test_stream_reads_appends_to_initially_empty_store(spark, tmp_path, output):
    store = Output(spark, str(tmp_path / "store"))
    batches = {
        "none": [],
        "first": [push("2012-03-01"), push("2012-03-03")],
        "late": [push("2012-03-01")],
    }
    results = []
    for name, event_rows in batches.items():
        events_df = read_table(
            spark,
            write_tables(tmp_path / name, archive_events=event_rows),
            "archive_events",
        )
        with store.run() as run:
            run.append(
                "archive_events", with_partition_columns(events_df), EVENT_PARTITIONS
            )
        results.append(
            collect_sorted_rows(
                stream_daily_digests(spark, store.folder, output.folder).select(
                    "pushes", "n_late"
                )
            )
        )
    assert results == [[], [(1, 0)], [(2, 1)]]


@pytest.mark.parametrize(
    "step", [(Run, "append"), (Output, "_tidy_after")], ids=["unpublished", "published"]
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, tables, output, monkeypatch, step
):
    def crash(*_, **__):
        raise RuntimeError("made-up crash")

    data_dir = tables(archive_events=[push("2012-03-01"), push("2012-03-03")])
    stream_daily_digests(spark, data_dir, output.folder)
    tables(archive_events=[push("2012-03-01"), push("2012-03-03"), push("2012-03-09")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(*step, crash)
        stream_daily_digests(spark, data_dir, output.folder)
    result_df = stream_daily_digests(spark, data_dir, output.folder)
    assert collect_sorted_rows(result_df.select("day", "pushes", "n_late")) == [
        (march(1), 2, 1),
        (march(3), 2, 0),
    ]
