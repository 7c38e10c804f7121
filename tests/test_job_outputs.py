"""Tests for job outputs and for job behavior on rerun and resume."""

from __future__ import annotations

import csv
import json
from fnmatch import fnmatchcase
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import size

from forgelens.operators.event_csvs import COLUMNS_BY_KIND
from forgelens.operators.events import between, of_type
from forgelens.operators.graph.monthly import FOLLOWS
from forgelens.operators.skills import build_skill_maps
from forgelens.plans import (
    archive,
    enrichment,
    event_csvs,
    events,
    graphs,
    hours,
    issues,
    projects,
    repos,
    worklists,
)
from forgelens.sources.outputs import MissingTableError, Run
from tests.building import (
    SITE_URL,
    at,
    make_http_capture,
    csv_records,
    event,
    follow,
    make_issue_event,
    issue_url,
    push,
    read_rows,
    tracked,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def read_exported_text(export_dir):
    return "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(Path(export_dir).glob("part-*"))
    )


@pytest.mark.parametrize(
    "job",
    [enrichment.import_api_labels, enrichment.scrape_issue_labels],
    ids=lambda job: job.__name__,
)
def test_label_import_is_idempotent_and_preserves_existing_documents(
    spark, sample_dir, output, job
):
    inserted = {
        issue
        for issue, *_ in collect_sorted_rows(job(spark, sample_dir, output.folder))
    }
    assert job(spark, sample_dir, output.folder).count() == 0
    existing = [
        row
        for row in read_rows(sample_dir, "issue_labels")
        if job is enrichment.scrape_issue_labels or not row["url"]
    ]
    stored = output.read("issue_labels").orderBy("label_doc_id").toArrow().to_pylist()
    assert [row for row in stored if row["issue"] not in inserted] == sorted(
        existing, key=lambda row: row["label_doc_id"]
    )
    assert len({row["label_doc_id"] for row in stored}) == len(existing) + len(inserted)


def test_enrichment_rerun_processes_only_unenriched_events(spark, tables, output):
    def make_page(issue, author, status=200):
        return make_http_capture(
            status, url=issue_url(issue), html=f'<a class="author">{author}</a>'
        )

    data_dir = tables(
        archive_events=[make_issue_event(n, "opened", None) for n in (1, 2, 3)],
        issue_pages=[make_page(1, "ann"), make_page(2, "", 404)],
    )
    enrichment.enrich_issue_opening(spark, data_dir, output.folder)
    enrichment.enrich_issue_closing(spark, data_dir, output.folder)
    tables(
        issue_pages=[make_page(1, "changed"), make_page(2, "bob")],
        archive_events=[make_issue_event(4, "opened", None)],
    )
    enrichment.enrich_issue_closing(spark, data_dir, output.folder)
    assert output.report() == {"events_written": 2}
    enrichment.enrich_issue_opening(spark, data_dir, output.folder)
    assert output.report() == {"events_written": 1}
    assert collect_sorted_rows(
        output.read("issue_events").select(
            "payload.number", "web_opened_author", "web_fetched"
        )
    ) == [
        (1, "ann", True),
        (2, "bob", True),
        (3, None, False),
        (4, None, False),
    ]


def test_late_arriving_snapshot_does_not_overwrite_newer_one(spark, tables, output):
    repos.repo_latest_attributes(
        spark,
        tables(archive_events=[push("2013-01-01", repository={"forks": 2})]),
        output.folder,
    )
    late_events = [
        push(
            "2012-01-01", repo=repo, repository={"forks": 1}, loaded_at=at("2014-03-01")
        )
        for repo in ("ann/app", "bob/lib")
    ]
    actual = repos.repo_latest_attributes(
        spark,
        tables(archive_events=late_events),
        output.folder,
        loaded_since="2014-02-01",
    )
    assert collect_sorted_rows(actual.select("name", "forks")) == [
        ("app", 2),
        ("lib", 1),
    ]


def test_lifecycle_export_is_partitioned_by_repository(spark, tables, output):
    issue_events = [
        make_issue_event(1, "opened", "2012-01-01"),
        make_issue_event(2, "closed", "2012-01-02", "bob/lib"),
    ]
    data_dir = tables(
        archive_events=issue_events, tracked_repos=tracked("ann/app", "bob/lib")
    )
    issues.issue_lifecycles(spark, data_dir, output.folder, per_repository=True)
    first_partition, _ = sorted(
        Path(output.export_path("issue_lifecycles")).glob("repository=*")
    )
    assert read_exported_text(first_partition).splitlines() == [
        '"issue";"repository_owner";"repository_url";"repository_name";"status";"opened_at";"closed_at";'
        '"diff_in_minutes";"diff_in_hours";"diff_in_days"',
        f'"1";"ann";"{SITE_URL}/ann/app";"app";"opened";"2012-01-01 00:00:00";"None";"None";"None";"None"',
    ]


def test_issue_time_summary_can_read_previous_export(spark, tiny_dir, output):
    expected = issues.issue_time_summary(spark, tiny_dir, output.folder)
    assert_same_rows(
        issues.issue_time_summary(
            spark, "unused", export=output.export_path("issue_lifecycles")
        ),
        expected,
    )


def test_issue_closers_are_exported_in_rank_order(spark, sample_dir, output):
    ranking = sorted(
        collect_sorted_rows(issues.closed_bug_issues(spark, sample_dir, output.folder)),
        key=lambda row: (-row[1], row[0]),
    )
    lines = read_exported_text(output.export_path("closed_bug_issues")).splitlines()
    assert lines == [
        '"user_name";"closed_issues_count"',
        *(f'"{name}";"{count}"' for name, count in ranking),
    ]


def test_labels_resembling_null_marker_round_trip(spark, tables, output):
    labels = ["\\N", "\\\\N", "N", "\\", "", None]
    data_dir = tables(
        issue_labels=[{"label_doc_id": 1, "owner": "\\N", "labels": labels}]
    )
    exported = enrichment.export_issue_labels(spark, data_dir, output.folder)
    actual = enrichment.LABEL_CSV.read(
        spark, output.export_path("issue_labels_csv"), exported.schema
    )
    assert_same_rows(actual, [("\\N", None, None, None, label) for label in labels])


def test_label_export_round_trips(spark, sample_dir, output):
    exported = enrichment.export_issue_labels(spark, sample_dir, output.folder)
    assert_same_rows(
        enrichment.LABEL_CSV.read(
            spark, output.export_path("issue_labels_csv"), exported.schema
        ),
        exported,
    )


def test_push_and_star_exports(spark, tables, output):
    input_events = [
        push("2012-01-01", repository={"stargazers": 0, "name": 'a"p'}),
        push(None, repo="bob/lib"),
        event(None, None),
    ]
    data_dir = tables(archive_events=input_events, tracked_repos=tracked("ann/app"))
    repos.export_pushes(spark, data_dir, output.folder)
    repos.star_history(spark, data_dir, output.folder)
    pushes = list(
        csv.reader(
            read_exported_text(output.export_path("pushes_csv")).splitlines(),
            delimiter=";",
        )
    )
    assert pushes == [
        ["ann", f"{SITE_URL}/ann/app", 'a"p', "ann", "2012-01-01 00:00:00", "", "1", ""]
    ]
    stars = read_exported_text(output.export_path("star_history")).splitlines()
    assert stars[1:] == [
        f'"{SITE_URL}/ann/app";"ann";"a\\"p";"0";"2012-01-01 00:00:00"'
    ]
    assert output.report() == {
        "pushes": {"processed": 2, "skipped": 1},
        "watch_events": {"processed": 0, "skipped": 0},
        "other_events": {"processed": 1, "skipped": 1},
    }


def test_builds_one_skill_map_per_developer_regardless_of_size(spark):
    counts = spark.range(100_250).selectExpr(
        "'bot' AS login", "string(id) AS extension", "1 AS n_files"
    )
    assert collect_sorted_rows(
        build_skill_maps(counts).select("login", size("skills"))
    ) == [("bot", 100_250)]


def test_export_hours_accepts_json_input_files(spark, tmp_path):
    json_path = tmp_path / "hours.json"
    json_path.write_text(
        json.dumps({"a.b": {"hour": 0, "timezone": None}, "idle": {}}, indent=2)
    )
    actual = hours.export_hours(
        spark, "unused", working_json=str(json_path), commit_json=str(json_path)
    )
    assert collect_sorted_rows(actual) == [
        ("commit", "a.b", 0, None),
        ("working", "a.b", 0, None),
    ]


def test_accepted_events_can_be_filtered_by_type_and_time(spark, tables, output):
    timestamps = ["2012-01-31T23:59:59", "2012-02-01", "2012-03-14", "2012-03-15"]
    data_dir = tables(
        archive_events=[
            *map(push, timestamps),
            event("WatchEvent", "2012-02-02"),
            push("2012-02-02", ""),
        ]
    )
    events.event_identities(spark, data_dir, output.folder)
    actual = between(
        of_type(output.read("events"), "PushEvent"), "2012-02-01", "2012-03-15"
    )
    assert collect_sorted_rows(actual.select("created_at")) == [
        (at("2012-02-01"),),
        (at("2012-03-14"),),
    ]
    assert collect_sorted_rows(
        output.read("rejected_events").select("reject_reason")
    ) == [("no_login",)]


def test_read_batch_returns_single_worklist_batch(
    spark, sample_dir, output, monkeypatch
):
    monkeypatch.setattr(worklists, "ROWS_PER_FOLDER", 50)
    worklist = worklists.page_fetch_worklist(
        spark, sample_dir, output.folder, batch_size=20
    )
    assert (
        collect_sorted_rows(worklists.read_batch(output, "page_worklist", 3))
        == collect_sorted_rows(worklist)[60:80]
    )


def test_commit_is_reported_as_failed_until_a_run_succeeds(spark, tables, output):
    def make_report(report_id, file_reports):
        return {
            "report_id": report_id,
            "repository_url": f"{SITE_URL}/ann/app",
            "sha1": "s",
            "clone_dir": "/c.",
            "reports": file_reports,
        }

    push_event = push(
        None, repository={"language": "JavaScript"}, payload={"head": "s"}
    )
    data_dir = tables(
        archive_events=[push_event], quality_reports=[make_report(1, None)]
    )
    assert repos.import_code_quality(spark, data_dir, output.folder).count() == 0
    assert output.report() == {"failed_commits": 1}
    tables(
        quality_reports=[
            make_report(2, [None, {"path": "/c./cx/a.js"}]),
            make_report(3, None),
        ]
    )
    assert collect_sorted_rows(
        repos.import_code_quality(spark, data_dir, output.folder).select(
            "file_no", "path"
        )
    ) == [(2, "cx/a.js")]
    assert (
        output.read("commit_quality").count(),
        output.read("failed_commits").count(),
    ) == (1, 0)


def test_language_import_excludes_deleted_projects_from_failures(spark, tables, output):
    data_dir = tables(
        project_sample=[{"repo_id": n} for n in (1, 2, 2, 3, None)],
        projects=[{"id": 1, "url": "a/gone"}, {"id": 2, "url": "a/broken"}],
        language_responses=[
            make_http_capture(404, full_name="a/gone"),
            make_http_capture(full_name="a/broken", final_url="a/b", body='{"C":'),
        ],
    )
    projects.import_project_languages(spark, data_dir, output.folder, table="languages")
    assert collect_sorted_rows(output.read("languages_failed")) == [(2, "a/broken")]
    assert output.report() == {"sampled_ids": 3}
    with pytest.raises(MissingTableError, match="other_sample"):
        projects.import_project_languages(spark, data_dir, sample_table="other_sample")


def test_interrupted_graph_job_resumes_after_last_completed_period(
    spark, tiny_dir, output, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Run, "append", interrupt)
        graphs.contribution_graph_monthly(
            spark, tiny_dir, output.folder, periods_per_run=20
        )
    committed_paths = output.paths("contribution_edges")
    assert output.report()["contribution"] == {"through_period": 19, "complete": False}
    empty_data_dir = write_tables(Path(output.folder).with_name("empty"))
    resumed = graphs.contribution_graph_monthly(spark, empty_data_dir, output.folder)
    assert_same_rows(resumed, graphs.contribution_graph_monthly(spark, tiny_dir))
    assert output.paths("contribution_edges")[:1] == committed_paths


def test_graph_exports_are_cumulative_through_requested_period(spark, tables, output):
    follows = [
        follow("2011-02-12", "ann", "<b&b>"),
        follow("2011-04-01", "cy", "ann"),
        follow("2011-05-01", "dee", "ann"),
    ]
    data_dir = tables(
        archive_events=[
            *follows,
            follow(None, "ann", "cy"),
            follow("2012-01-01", "ann", ""),
        ]
    )
    graphs.follow_graph_monthly(spark, data_dir, output.folder, export_period=0)
    edges = spark.read.csv(output.export_path("follow_edges_as_of_0"), header=True)
    assert collect_sorted_rows(edges.select("Source", "Target", "Type")) == [
        ("developer:ann", "developer:<b&b>", "Directed")
    ]
    graphs.export_graph(output, FOLLOWS, period=1, gexf=True)
    document = ElementTree.fromstring(
        read_exported_text(output.export_path("follow_gexf_as_of_1"))
    )
    nodes = {
        node.get("label"): node.get("start") for node in document.iterfind(".//{*}node")
    }
    assert nodes == {"ann": "0", "<b&b>": "0", "cy": "1"}
    assert len(document.findall(".//{*}edges/{*}edge")) == 2
    assert collect_sorted_rows(output.read("follow_quarantine").select("reason")) == [
        ("no_target",),
        ("no_time",),
    ]


def test_contribution_graph_applies_time_zone_and_start_date(spark, tables, output):
    data_dir = tables(
        archive_events=[
            push("2012-02-01T03:00"),
            event("PullRequestEvent", "2013-01-01"),
        ]
    )
    actual = graphs.contribution_graph_monthly(
        spark, data_dir, output.folder, start="2012-01-01", zone="Asia/Tokyo"
    )
    assert collect_sorted_rows(actual) == [
        ("ann", "ann/app", at("2012-01-31T18:00"), 0, 1)
    ]
    assert output.report()["farthest_push_at"] == "2012-01-31T18:00:00Z"


def test_csv_normalization_resumes_from_stage(spark, tiny_dir, output):
    with pytest.raises(ValueError, match="lacks team-adds, member-adds, created"):
        event_csvs.normalize_event_csvs(
            spark, tiny_dir, output.folder, resume_from="pulls"
        )
    expected = collect_sorted_rows(
        event_csvs.normalize_event_csvs(spark, tiny_dir, output.folder)
    )
    assert list(output.report()) == list(COLUMNS_BY_KIND)
    initial_paths = {kind: output.export_path(kind) for kind in COLUMNS_BY_KIND}
    assert (
        collect_sorted_rows(
            event_csvs.normalize_event_csvs(
                spark, tiny_dir, output.folder, resume_from="issues"
            )
        )
        == expected
    )
    joined = event_csvs.repo_creation_join(
        spark, tiny_dir, output.folder, resume_from="pulls"
    )
    assert [
        kind
        for kind in COLUMNS_BY_KIND
        if output.export_path(kind) != initial_paths[kind]
    ] == ["issues", "pushes"]
    assert_same_rows(joined, event_csvs.repo_creation_join(spark, tiny_dir))
    assert len(list(Path(output.export_path("with_creation")).glob("kind=*"))) == 4
    with pytest.raises(ValueError, match="unknown join mode"):
        event_csvs.repo_creation_join(spark, tiny_dir, mode="outer")


def test_malformed_records_and_unexpected_headers_are_quarantined(
    spark, tables, output
):
    # Synthetic malformed input: an unexpected header, too few fields, too many fields and an unclosed quote.
    data_dir = tables(
        csv_records=csv_records(
            "pulls", "who,when", "null", ",,,,,", '"ann,,,,', ",,,,a/b"
        )
    )
    normalized = event_csvs.normalize_event_csvs(spark, data_dir, output.folder)
    event_csvs.csv_column_profile(spark, data_dir, output.folder)
    assert collect_sorted_rows(
        normalized.select("record_id", "username", "repository")
    ) == [(2, "null", None), (5, None, "a/b")]
    assert collect_sorted_rows(
        output.read("malformed_records").select("record_id", "reason")
    ) == [
        (3, "too_many_cells"),
        (4, "unclosed_quote"),
    ]
    assert collect_sorted_rows(output.read("unexpected_headers")) == [
        ("pulls", "pulls.csv", "who,when")
    ]
    report = output.report()["pulls"]
    assert (
        report["rows"],
        report["missing_username"],
        report["last_rows"][-1]["repository"],
    ) == (2, 1, "a/b")


def test_incremental_csv_import_round_trips_records(
    spark, sample_dir, tmp_path, output
):
    expected = sorted(
        (row["kind"], row["file_name"], row["record_no"], row["raw_text"])
        for row in read_rows(sample_dir, "csv_records")
    )
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()
    for kinds in (COLUMNS_BY_KIND, ["repositories"]):
        for _, name, _, record in (row for row in expected if row[0] in kinds):
            with (csv_dir / name).open("a", encoding="utf-8") as file:
                file.write(record + "\n")
        loaded = event_csvs.import_csv_files(
            spark, "unused", output.folder, csv_dir=str(csv_dir)
        )
    assert collect_sorted_rows(loaded.drop("record_id")) == expected
    assert collect_sorted_rows(loaded.select("record_id")) == [
        (n + 1,) for n in range(len(expected))
    ]
    first_run = collect_sorted_rows(
        archive.import_repository_list(spark, output.folder, output.folder)
    )
    assert (
        first_run
        and collect_sorted_rows(
            archive.import_repository_list(spark, output.folder, output.folder)
        )
        == first_run
    )


def test_csv_files_are_split_only_on_unquoted_newlines(spark, tables, output):
    # Synthetic files, some intentionally malformed.
    contents = {
        "pulls-1.csv": b'\xef\xbb\xbf"a\nb",c\r\n\r\n \nx"y,"z""\r\n"tail"\nlone\rreturn\xe2\x80\xa8\xff\n,"cut\noff\n',
        "repositories.csv": b'a;"b\nc"\na,"b\nc"',
        "pulls.csv": b"loaded before",
        "Pulls-2.csv": b"wrong case",
        "pushes-0.csv": b"",
        "pushes-1.csv": b"\xef\xbb\xbf\n\r\n",
    }
    files = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    data_dir = tables(csv_files=files, csv_records=csv_records("pulls", "old"))
    imported = collect_sorted_rows(
        event_csvs.import_csv_files(spark, data_dir, output.folder)
    )
    pulls = [
        '"a\nb",c',
        " ",
        'x"y,"z""\r\n"tail"',
        "lone\rreturn\u2028\ufffd",
        ',"cut\noff\n',
    ]
    assert [row[1:] for row in imported] == [
        *(
            ("pulls", "pulls-1.csv", record_no, text)
            for record_no, text in enumerate(pulls, 1)
        ),
        *(
            ("repositories", "repositories.csv", *record)
            for record in enumerate(['a;"b\nc"', 'a,"b', 'c"'], 1)
        ),
    ]
    assert dict(collect_sorted_rows(output.read("skipped_csv_files"))) == {
        "pulls.csv": "already_loaded",
        "Pulls-2.csv": "unknown_kind",
        "pushes-0.csv": "zero_bytes",
        "pushes-1.csv": "no_records",
    }
    assert (
        collect_sorted_rows(event_csvs.import_csv_files(spark, data_dir, output.folder))
        == imported
    )
    assert collect_sorted_rows(output.read("csv_records").select("record_id")) == [
        (n,) for n in range(1, 10)
    ]


def reference_split_csv(text, delimiter):
    """Split CSV text into non-empty records using a character-level state machine."""
    records, state = [""], "cell start"
    for char in text:
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char == "\n":
            records[-1:], state = [records[-1].removesuffix("\r"), ""], "cell start"
            continue
        else:
            opens_quote = char == '"' and state != "plain"
            state = (
                "quoted"
                if opens_quote
                else "cell start" if char == delimiter else "plain"
            )
        records[-1] += char
    return filter(None, records)


def test_sample_csv_import_matches_reference_parser(spark, sample_dir):
    loaded_files = {row["file_name"] for row in read_rows(sample_dir, "csv_records")}
    expected = []
    for file in read_rows(sample_dir, "csv_files"):
        name, text = file["file_name"], file["content"].decode("utf-8-sig", "replace")
        for kind in [*COLUMNS_BY_KIND, "repositories"]:
            if name not in loaded_files and (
                name == f"{kind}.csv" or fnmatchcase(name, f"{kind}-*.csv")
            ):
                records = reference_split_csv(
                    text, ";" if kind == "repositories" else ","
                )
                expected += [(kind, name, *record) for record in enumerate(records, 1)]
    assert_same_rows(
        event_csvs.import_csv_files(spark, sample_dir).drop("record_id"), expected
    )


def test_stage_reports_preview_first_and_last_rows(spark, tables, output):
    data_dir = tables(csv_records=csv_records("pulls", "header", *"abcde"))
    event_csvs.normalize_event_csvs(spark, data_dir, output.folder, preview_rows=2)
    pulls = output.report()["pulls"]
    pushes = output.report()["pushes"]
    assert [
        row["username"] for row in pulls["first_rows"] + pulls["last_rows"]
    ] == list("abde")
    assert (pushes["rows"], pushes["first_rows"], pushes["last_rows"]) == (0, [], [])
