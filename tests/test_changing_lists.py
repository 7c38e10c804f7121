"""Tests for jobs driven by a changing list: the tracked event sync and the fetch queue."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgelens.operators.rendezvous import compute_batch_count, with_stable_batches
from forgelens.plans import syncing, worklists
from forgelens.sources.outputs import MissingTableError, Output, Run
from tests.building import (
    SITE_URL,
    make_http_capture,
    csv_records,
    event,
    push,
    read_rows,
    tracked,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def assign_batches(items_df, batch_size, num_batches):
    return dict(
        collect_sorted_rows(
            with_stable_batches(items_df, ["id"], batch_size, num_batches)
        )
    )


def test_list_change_is_applied_exactly_once_after_interruption(
    spark, tables, output, monkeypatch
):
    event_rows = [
        push("2011-03-01", *pair)
        for pair in [("ann", "a/stays"), ("ann", "a/goes"), ("bob", "a/goes")]
    ]
    event_rows += [
        push("2011-03-02", None, "a/comes"),
        push("2011-02-11", repo="a/comes"),
        push(None, repo="a/comes"),
    ]
    event_rows += [
        event("WatchEvent", "2011-03-12", repo="a/goes"),
        event("ForkEvent", "2011-03-12", repo="a/stays"),
    ]
    responses = [
        make_http_capture(404, full_name="a/stays"),
        make_http_capture(500, full_name="a/stays"),
        make_http_capture(404, full_name="a/goes"),
    ]
    data_dir = tables(
        archive_events=event_rows,
        tracked_repos=tracked("a/stays", "a/goes", "a/goes"),
        csv_records=csv_records(
            "repositories", "owner;url;name", f"a;{SITE_URL}/a/comes;comes"
        ),
        language_responses=responses,
    )
    original_report = Run.report

    def interrupt_second_run(run, **metrics):
        if run.number == 2:
            raise KeyboardInterrupt
        original_report(run, **metrics)

    monkeypatch.setattr(Run, "report", interrupt_second_run)
    with pytest.raises(KeyboardInterrupt):
        syncing.sync_tracked_events(spark, data_dir, output.folder)
    for _ in range(2):
        result_df = syncing.sync_tracked_events(spark, data_dir, output.folder)
        assert collect_sorted_rows(result_df) == [
            ("PushEvent", 0, 1, 2, 2, 2, 1),
            ("WatchEvent", 1, 0, 1, 0, 0, 0),
        ]
    assert collect_sorted_rows(output.read(syncing.EVENTS).select("event_id")) == [
        (event_rows[i]["event_id"],) for i in (0, 3, 4)
    ]
    _, delta_path = output.paths(syncing.EVENTS)
    assert f"{SITE_URL}/a/stays" not in {
        url
        for (url,) in collect_sorted_rows(
            spark.read.parquet(delta_path).select("repository_url")
        )
    }
    with pytest.raises(ValueError, match="start 2011-02-12"):
        syncing.sync_tracked_events(spark, data_dir, output.folder, start="2011-03-01")


def test_sync_matches_fresh_run_after_multiple_list_changes(
    spark, tiny_dir, tmp_path, tables, output
):
    event_rows = sorted(
        read_rows(tiny_dir, "archive_events"), key=lambda row: row["event_id"]
    )
    urls = sorted({(row["repository"] or {}).get("url") or "" for row in event_rows})
    repo_rows = [
        {"list_id": index, "repository_url": url} for index, url in enumerate(urls)
    ]
    subset_list_dir, overlapping_list_dir = (
        write_tables(tmp_path / str(step), tracked_repos=repo_rows[::step])
        for step in (4, 3)
    )
    data_dir = tables(archive_events=event_rows[:700], tracked_repos=repo_rows[::2])
    syncing.sync_tracked_events(spark, data_dir, output.folder)

    summary_df = syncing.sync_tracked_events(
        spark, "no tables here", output.folder, list_dir=subset_list_dir
    )
    assert summary_df.agg(F.sum("n_removed") > F.sum("n_added")).first()[0]
    with pytest.raises(MissingTableError, match="event store"):
        syncing.sync_tracked_events(
            spark, "no tables here", output.folder, list_dir=overlapping_list_dir
        )

    syncing.sync_tracked_events(
        spark,
        tables(archive_events=event_rows[700:]),
        output.folder,
        list_dir=overlapping_list_dir,
    )
    fresh_output = Output(spark)
    syncing.sync_tracked_events(
        spark,
        f"tracked_repos={overlapping_list_dir}/tracked_repos,{data_dir}",
        fresh_output.folder,
    )
    for table in (syncing.EVENTS, syncing.TOTALS):
        assert fresh_output.read(table).count() > 10
        assert_same_rows(output.read(table), fresh_output.read(table))


def test_removing_ten_percent_of_items_causes_few_reassignments(spark):
    items_df = spark.range(20_000)
    num_batches = compute_batch_count(20_000, 20)
    before, after = (
        assign_batches(df, 20, num_batches)
        for df in (items_df, items_df.filter("id % 10 > 0").repartition(7))
    )
    batch_sizes = Counter(before.values())
    assert (
        len(before) == 20_000
        and set(batch_sizes) == set(range(num_batches))
        and max(batch_sizes.values()) == 20
    )
    assert compute_batch_count(len(after), 20, num_batches) == num_batches
    assert (
        0
        < sum(before[item] != batch for item, batch in after.items())
        < 0.025 * len(after)
    )


def test_new_batches_receive_proportional_share_of_items(spark):
    before, after = (
        assign_batches(spark.range(20_000), 1000, num_batches)
        for num_batches in (64, 70)
    )
    reassignments = [batch for item, batch in after.items() if before[item] != batch]
    assert set(reassignments) == set(range(64, 70)) and len(
        reassignments
    ) == pytest.approx(20_000 * 6 / 70, rel=0.1)


def test_batches_never_exceed_capacity(spark):
    assert (
        len(
            set(assign_batches(spark.range(12), 1, compute_batch_count(12, 1)).values())
        )
        == 12
    )
    assert (
        compute_batch_count(0, 5) == 1
        and compute_batch_count(100, 10, present=11) == 13
    )
    with pytest.raises(ValueError, match="do not fit"):
        assign_batches(spark.range(3), 2, 1)


def test_fetch_queue_combines_worklists_and_keeps_batches_stable(
    spark, sample_dir, tables, output
):
    queue_rows = collect_sorted_rows(
        worklists.fetch_queue(spark, sample_dir, output.folder, batch_size=40)
    )
    worklist_dfs = {
        "labels": worklists.label_fetch_worklist(spark, sample_dir).select("url"),
        "page": worklists.page_fetch_worklist(spark, sample_dir).select("url"),
        "push": worklists.push_fetch_worklist(spark, sample_dir).select("push_url"),
        "profile": worklists.profile_fetch_worklist(spark, sample_dir).select(
            "user_name"
        ),
    }
    assert [row[:2] for row in queue_rows] == sorted(
        {
            (kind, *row)
            for kind in worklist_dfs
            for row in collect_sorted_rows(worklist_dfs[kind])
        }
    )
    assert collect_sorted_rows(worklists.read_batch(output, "fetch_queue", 2)) == [
        row for row in queue_rows if row[2] == 2
    ]

    completed_fetches = [
        make_http_capture(push_url=url)
        for kind, url, _ in queue_rows[::2]
        if kind == "push"
    ]
    fetched_dir = tables(
        push_files=read_rows(sample_dir, "push_files") + completed_fetches
    )
    input_dirs = f"push_files={fetched_dir}/push_files,{sample_dir}"
    remaining_df = worklists.fetch_queue(
        spark, input_dirs, output.folder, batch_size=40
    )
    assert (
        remaining_df.count()
        == len(queue_rows) - len(completed_fetches)
        < 0.9 * len(queue_rows)
    )
    assert len(set(collect_sorted_rows(remaining_df)) - set(queue_rows)) < 0.02 * len(
        queue_rows
    )
