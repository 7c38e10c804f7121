"""Tests for the bucketed store: bucket pruning, shuffle avoidance and incremental loads."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgelens import cli
from forgelens.operators import issues as issue_operators
from forgelens.plans import issues, lookups
from forgelens.sources import buckets
from forgelens.sources.events import read_events
from forgelens.sources.outputs import Output, Run
from forgelens.sources.tables import read_table
from tests.building import (
    SITE_URL,
    event,
    make_issue_event,
    push,
    read_rows,
    reimported,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.running import get_physical_plan


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    """Load the sample events into a bucketed store in two batches, later events first."""
    store_dir = tmp_path_factory.mktemp("it's a store")
    events = read_rows(sample_dir, "archive_events")
    for batch in (events[5000:], events[:5000]):
        lookups.issue_histories(
            spark,
            write_tables(store_dir / "data", archive_events=batch),
            str(store_dir),
            buckets=16,
        )
    return Output(spark, str(store_dir))


def test_incremental_load_and_reload_match_full_load(spark, sample_dir, store):
    full_load = lookups.issue_histories(spark, sample_dir)
    assert_same_rows(
        lookups.issue_histories(spark, sample_dir, store.folder), full_load
    )
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="16 buckets"):
        lookups.issue_histories(spark, sample_dir, store.folder, buckets=3)


def test_lifecycles_and_histories_do_not_shuffle_events(spark, sample_dir, store):
    data_dirs = f"archive_events={store.folder}/events_by_issue,{sample_dir}"
    assert_same_rows(
        issues.issue_lifecycles(spark, data_dirs),
        issues.issue_lifecycles(spark, sample_dir),
    )
    lifecycles = issue_operators.build_lifecycles(
        read_events(spark, data_dirs), read_table(spark, data_dirs, "tracked_repos")
    )
    # Only the tracked repositories table still needs a shuffle.
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(lifecycles)
    ) == ["repository_url"]
    assert "Exchange" not in get_physical_plan(
        lookups.issue_histories(spark, sample_dir, store.folder)
    )


def test_non_broadcast_join_shuffles_only_unbucketed_side(
    spark, sample_dir, store, as_if_large
):
    joined = store.read(lookups.BY_REPOSITORY).join(
        read_table(spark, sample_dir, "tracked_repos"), "repository_url"
    )
    plan = get_physical_plan(joined)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_lookup_reads_only_one_bucket(spark, tables, output, capsys):
    opened = make_issue_event(7, "opened", "2012-01-01")
    issue_events = [
        make_issue_event(7, "closed", "2012-01-03", "ann/moved"),
        make_issue_event(7, None, None),
        event(
            "IssueCommentEvent",
            "2012-01-02",
            payload_issue=7,
            payload={"action": "created"},
        ),
        event(None, "2011-12-31", payload_issue=7),
        opened,
        reimported(opened),
    ]
    other_events = [
        make_issue_event(issue, "opened", "2012-01-01", f"bob/{issue}")
        for issue in range(8, 60)
    ]
    lookups.issue_histories(
        spark,
        tables(archive_events=[*issue_events, *other_events, push(None)]),
        output.folder,
        buckets=8,
    )
    for table, key, value in [
        ("issue", "payload_issue", 7),
        ("repository", "repository_url", f"{SITE_URL}/ann/app"),
    ]:
        files = list(Path(output.folder, f"events_by_{table}").glob("*/*.parquet"))
        prunable_files = [
            file for file in files if value not in pq.read_table(file)[key].to_pylist()
        ]
        assert len(prunable_files) == len(files) - 1 == 7
        for file in prunable_files:
            file.write_text("made-up damage, which shows if the file is opened")

    assert collect_sorted_rows(
        lookups.issue_history(output, 7).select("seq", "action", "repo", "status")
    ) == [
        (1, None, "ann/app", None),
        (2, "opened", "ann/app", "opened"),
        (3, "opened", "ann/app", "opened"),
        (4, "created", "ann/app", "opened"),
        (5, "closed", "ann/moved", "closed"),
        (6, None, "ann/app", None),
    ]
    actual = lookups.repository_events(output, f"{SITE_URL}/ann/app")
    assert (
        actual.count() == 6
        and actual.columns == read_table(spark, tables(), "archive_events").columns
    )
    assert collect_sorted_rows(
        lookups.repository_issues(output, f"{SITE_URL}/ann/app").select(
            "issue", "n_events"
        )
    ) == [(7, 5)]
    cli.main(["lookup", "--issue", "7", "--out-dir", output.folder])
    assert "ann/moved" in capsys.readouterr().out


def test_hot_issue_key_is_spread_across_tasks(
    spark, tables, output, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "SPARE_ROWS", 0)
    events = [
        make_issue_event(max(n, 300), ("opened", "closed")[n % 2], "2012-01-01")
        for n in range(400)
    ]
    histories = lookups.issue_histories(
        spark, tables(archive_events=events), output.folder, buckets=16
    )
    assert not output.has_even_buckets(lookups.BY_ISSUE)
    hot_key_events = output.read(lookups.BY_ISSUE).filter("payload_issue = 300")
    assert hot_key_events.selectExpr("input_file_name()").distinct().count() > 2
    expected = [(n + 1, ("opened", "closed")[n % 2]) for n in range(301)]
    assert (
        collect_sorted_rows(histories.filter("issue = 300").select("seq", "status"))
        == expected
    )
    assert (
        collect_sorted_rows(lookups.issue_history(output, 300).select("seq", "status"))
        == expected
    )


def test_retry_after_interrupt_between_table_writes_adds_no_duplicates(
    spark, tables, output, monkeypatch
):
    data_dir = tables(archive_events=[make_issue_event(1, "opened", "2012-01-01")])
    original_append = Run.append_bucketed

    def append_then_interrupt(run, *args, **kwargs):
        original_append(run, *args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Run, "append_bucketed", append_then_interrupt)
        lookups.issue_histories(spark, data_dir, output.folder)
    assert lookups.issue_histories(spark, data_dir, output.folder).count() == 1
    assert output.read(lookups.BY_REPOSITORY).count() == 1


def test_load_deduplicates_only_against_overlapping_runs(spark, tmp_path, output):
    def load_events(name, events):
        return lookups.issue_histories(
            spark, write_tables(tmp_path / name, archive_events=events), output.folder
        )

    old, recent, new = (
        [make_issue_event(issue, "opened", "2012-01-01") for issue in range(5)]
        for _ in range(3)
    )
    for name, events in {"old": old, "none": [], "recent": recent}.items():
        load_events(name, events)
    backups = {
        file: file.read_bytes()
        for file in Path(output.folder).glob("events_by_*/run=1/*.parquet")
    }
    for file in backups:
        file.write_text("made-up damage, which shows if the file is opened")
    load_events("overlapping", recent[-2:] + new)
    for file, content in backups.items():
        file.write_bytes(content)

    output.compact(lookups.BY_ISSUE)
    expected_ids = [(row["event_id"],) for row in old + recent + new]
    assert (
        backups
        and collect_sorted_rows(
            load_events("all again", old + recent + new).select("event_id")
        )
        == expected_ids
    )
    assert (
        collect_sorted_rows(output.read(lookups.BY_REPOSITORY).select("event_id"))
        == expected_ids
    )
