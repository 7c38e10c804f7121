"""Tests for jobs that read upstream job outputs: imported collections, the partitioned store and page attributes."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgelens.jobs import all_jobs
from forgelens.plans import archive, enrichment, events, issues, repos, study
from forgelens.sources.outputs import Output
from forgelens.streaming import events as streams
from forgelens.streaming.archive import stream_archive_ingest, stream_extend_event_store
from tests.building import (
    SITE_URL,
    at,
    event,
    make_archive_file_rows,
    follow,
    make_gzip_archive,
    make_issue_event,
    page,
    push,
    read_rows,
    tracked,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_records_by_key,
    collect_sorted_rows,
)
from tests.running import run_concurrently


def document(event_type, day, repo="ann/app", login="ann", stars=None, **payload):
    """Build a raw archive event for the given day in March 2012."""
    path = {"IssuesEvent": "/issues/1", "PushEvent": "/compare/a...b"}.get(
        event_type, ""
    )
    repository = dict(
        zip(("owner", "name"), repo.split("/")),
        url=f"{SITE_URL}/{repo}",
        stargazers=stars,
    )
    fields = {
        "type": event_type,
        "created_at": f"2012-03-{day:02}T00:00:00Z",
        "actor": login,
        "url": f"{SITE_URL}/{repo}{path}",
    }
    return {**fields, "repository": repository, "payload": payload}


def make_activity_events(repo, issue):
    return [
        document("IssuesEvent", 1, repo, issue=issue, action="opened"),
        document("PushEvent", 2, repo, size=3, stars=7),
        document("WatchEvent", 2, repo, stars=8),
        document("IssuesEvent", 4, repo, issue=issue, action="closed"),
    ]


def test_enrichment_snapshot_and_streaming_jobs_prune_event_type_partitions(
    spark, tables, output
):
    event_rows = [
        make_issue_event(1, "opened", "2012-03-01"),
        push("2012-03-02"),
        event("ForkEvent", "2012-03-03"),
    ]
    data_dir = tables(
        archive_events=event_rows,
        issue_pages=[page(1, ("ann", "2012-03-01T00:00:00Z"))],
    )
    events.dedupe_event_store(spark, data_dir, output.folder)
    (fork_file,) = Path(output.folder).glob(
        "archive_events/*/event_type=ForkEvent/*/*.parquet"
    )
    fork_file.write_text("made-up damage, which shows if the file is opened")
    job_names = [
        "enrich_issue_opening",
        "enrich_issue_closing",
        "issue_handovers",
        "repo_latest_attributes",
    ]
    job_names += [
        name for name in all_jobs() if re.match("stream_(?!archive|extend)", name)
    ]

    def run_on_both_stores(name):
        return [
            all_jobs()[name](spark, input_dirs).toArrow()
            for input_dirs in (f"{output.folder},{data_dir}", data_dir)
        ]

    for future in run_concurrently(run_on_both_stores, job_names).values():
        assert_same_rows(*future.result())


def test_replay_exports_ordered_slices_for_requested_months(
    spark, tables, tmp_path, output
):
    timestamps = ["2012-03-12", "2012-03-11T23:59:59", "2012-02-20", "2012-02-20"]
    timestamps += ["2012-04-01", "2012-01-31", "2011-02-11", None]
    event_rows = [
        *map(push, timestamps),
        follow("2012-03-01", "ann", "bob"),
        event("WatchEvent", "2012-03-01"),
    ]
    assert (
        events.replay_monthly_events(
            spark, tables(archive_events=event_rows), str(tmp_path / "store")
        ).count()
        == 7
    )
    for file in (tmp_path / "store" / "archive_events").rglob("*.parquet"):
        if not re.search("event_type=PushEvent/month=2012-0[23]", str(file)):
            file.write_text("made-up damage, which shows if the file is opened")
    filters = {"types": ["PushEvent"], "since": "2012-02-01", "until": "2012-04-01"}
    slices_df = events.replay_monthly_events(
        spark, str(tmp_path / "store"), output.folder, **filters
    )
    event_ids = [row["event_id"] for row in event_rows]
    assert collect_sorted_rows(slices_df.select("month_idx", "seq", "event_id")) == [
        (12, 1, event_ids[2]),
        (12, 2, event_ids[3]),
        (12, 3, event_ids[1]),
        (13, 1, event_ids[0]),
    ]
    files = sorted(
        Path(output.export_path("event_slices"), "type=PushEvent", "month_idx=12").glob(
            "*.parquet"
        )
    )
    assert [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ] == [1, 2, 3]


@pytest.mark.parametrize(
    "name", ["import_tracked_issues", "import_tracked_pushes", "import_watch_events"]
)
def test_rerun_matches_fresh_run_after_adding_tracked_repo(spark, tables, output, name):
    job = all_jobs()[name]
    content = make_gzip_archive(
        *make_activity_events("ann/app", 1),
        *make_activity_events("bob/lib", 2),
        "broken",
    )
    job(
        spark,
        tables(
            archive_files=make_archive_file_rows(b=content),
            tracked_repos=tracked("ann/app"),
        ),
        output.folder,
    )
    data_dir = tables(
        archive_files=make_archive_file_rows(a=content),
        tracked_repos=tracked("ann/app", "bob/lib")[1:],
    )
    fresh_rows = collect_sorted_rows(job(spark, data_dir))
    assert len(fresh_rows) == (8 if "issues" in name else 4)
    assert (
        collect_sorted_rows(job(spark, data_dir, output.folder))
        == fresh_rows
        == collect_sorted_rows(job(spark, data_dir, output.folder))
    )


def test_rerun_without_archives_matches_fresh_run_after_removing_tracked_repo(
    spark, tmp_path, output
):
    files = make_archive_file_rows(
        a=make_gzip_archive(
            *make_activity_events("ann/app", 1), *make_activity_events("bob/lib", 2)
        )
    )
    two_repos_dir = write_tables(
        tmp_path / "both",
        archive_files=files,
        tracked_repos=tracked("ann/app", "bob/lib"),
    )
    one_repo_dir = write_tables(
        tmp_path / "one", archive_files=files, tracked_repos=tracked("bob/lib")
    )
    list_only_dir = write_tables(
        tmp_path / "list alone", tracked_repos=tracked("bob/lib")
    )
    fresh_output = Output(spark)
    for data_dir, out_dir in (
        (two_repos_dir, output.folder),
        (list_only_dir, output.folder),
        (one_repo_dir, fresh_output.folder),
    ):
        study.tracked_archive_study(spark, data_dir, out_dir)
    for table, expected_count in {"issues": 2, "pushes": 1, "stargazing": 1}.items():
        assert fresh_output.read(table).count() == expected_count
        assert_same_rows(
            output.read(table).drop("loaded_at"),
            fresh_output.read(table).drop("loaded_at"),
        )


def test_imported_collections_can_be_read_as_event_stores(
    spark, tables, tmp_path, output
):
    data_dir = tables(
        archive_files=make_archive_file_rows(
            f=make_gzip_archive(*make_activity_events("ann/app", 1))
        ),
        tracked_repos=tracked("ann/app"),
    )
    for job in (
        archive.import_tracked_issues,
        archive.import_tracked_pushes,
        stream_archive_ingest,
    ):
        job(spark, data_dir, output.folder)
    issues_source, pushes_source, ingested_source = (
        f"archive_events={output.folder}/{table},{data_dir}"
        for table in ("issues", "pushes", "ingested_events")
    )
    assert collect_sorted_rows(
        issues.issue_lifecycles(spark, issues_source).select("status", "diff_in_days")
    ) == [("closed", 3.0)]
    assert collect_sorted_rows(
        repos.export_pushes(spark, pushes_source).select("push_author", "commits_size")
    ) == [("ann", 3)]

    def compute_monthly_commits():
        monthly_df = streams.stream_monthly_repo_activity(
            spark, ingested_source, str(tmp_path / "monthly")
        )
        return collect_sorted_rows(monthly_df.select("commit_count"))

    assert compute_monthly_commits() == [(3,)]
    with pytest.raises(KeyboardInterrupt), output.run() as aborted_run:
        aborted_run.append("ingested_events", output.read("ingested_events"))
        raise KeyboardInterrupt
    tables(
        archive_files=make_archive_file_rows(
            g=make_gzip_archive(document("PushEvent", 5, size=4))
        )
    )
    stream_archive_ingest(spark, data_dir, output.folder)
    assert compute_monthly_commits() == [(7,)]
    with output.run() as run:
        run.replace("ingested_events", output.read("ingested_events"))
    with pytest.raises(ValueError, match="was replaced"):
        compute_monthly_commits()


def test_study_is_independent_of_arrival_order(spark, tables, output):
    later_archive = make_gzip_archive(
        *make_activity_events("ann/app", 1),
        *make_activity_events("bob/lib", 2),
        *make_activity_events("cy/kit", 3),
        "broken",
    )
    data_dir = tables(
        archive_files=make_archive_file_rows(b=later_archive),
        tracked_repos=tracked("ann/app"),
    )
    study.tracked_archive_study(spark, data_dir, output.folder)
    earlier_archive = make_gzip_archive(
        document("IssuesEvent", 4, issue=1, action="reopened"),
        document("PushEvent", 1, login="dee"),
    )
    tables(
        archive_files=make_archive_file_rows(a=earlier_archive),
        tracked_repos=tracked("ann/app", "bob/lib")[1:],
    )
    expected = [
        (f"{SITE_URL}/ann/app", 1, 1, 3.0, 2, 2, 3, 2, 8),
        (f"{SITE_URL}/bob/lib", 1, 1, 3.0, 1, 1, 3, 2, 8),
    ]
    fresh_output = Output(spark)
    for out_dir in (output.folder, fresh_output.folder):
        assert (
            collect_sorted_rows(study.tracked_archive_study(spark, data_dir, out_dir))
            == expected
        )
    for export in ("issue_lifecycles", "pushes_csv", "star_history"):
        incremental_lines, fresh_lines = (
            set(collect_sorted_rows(spark.read.text(job_output.export_path(export))))
            for job_output in (output, fresh_output)
        )
        assert incremental_lines == fresh_lines and len(incremental_lines) >= 3
    assert collect_sorted_rows(
        output.read("study_quarantine").select("path", "reason")
    ) == [("b", "broken_value")]


def test_extending_event_store_updates_contributions_incrementally(
    spark, tables, output
):
    new_push = document("PushEvent", 2, size=3)
    initial_events = [push("2012-03-02", size=3), push("2012-03-02", size=3)]
    initial_events += [push(None), event("PullRequestEvent", "2011-01-01")]
    tables(
        archive_events=initial_events,
        archive_files=make_archive_file_rows(a=make_gzip_archive(new_push, new_push)),
    )
    data_dir = tables(
        archive_files=make_archive_file_rows(
            b=make_gzip_archive(new_push, document("WatchEvent", 3)), c=b"not gzip"
        )
    )
    stream_extend_event_store(spark, data_dir, output.folder, files_per_batch=1)
    tables(
        archive_files=make_archive_file_rows(
            d=make_gzip_archive(
                new_push, document("PullRequestEvent", 9, login="bob", size=5)
            )
        )
    )
    assert collect_sorted_rows(
        stream_extend_event_store(spark, data_dir, output.folder)
    ) == [
        ("ann/app", "ann", at("2011-01-01"), at("2012-03-02"), 3, 1, 9, 1),
        ("ann/app", "bob", at("2012-03-09"), at("2012-03-09"), 0, 1, 0, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(output.paths("contributions")[-1]).select("login")
    ) == [("bob",)]
    assert len(collect_records_by_key(output.read("archive_events"), "event_id")) == 7
    assert collect_sorted_rows(repos.repo_activity(spark, output.folder)) == [
        ("ann/app", "ann", 4, 10)
    ]
    assert collect_sorted_rows(
        output.read("archive_events_quarantine").select("path")
    ) == [("c",)]


def test_stored_page_attributes_give_same_results_as_raw_pages(
    spark, tiny_dir, tmp_path, output
):
    enrichment.issue_handovers(spark, tiny_dir, output.folder)
    rows_by_table = {
        name: read_rows(tiny_dir, name)
        for name in ("archive_events", "tracked_repos", "issue_labels")
    }
    no_pages_dir = write_tables(tmp_path / "without pages", **rows_by_table)

    def run_with_and_without_pages(name):
        job = all_jobs()[name]
        return (
            job(spark, no_pages_dir, enriched_dir=output.folder).toArrow(),
            job(spark, tiny_dir).toArrow(),
        )

    job_names = [
        "issue_handovers",
        "issue_lifecycles_enriched",
        "closed_bug_issues",
        "closed_feature_issues",
    ]
    for future in run_concurrently(run_with_and_without_pages, job_names).values():
        assert_same_rows(*future.result())
