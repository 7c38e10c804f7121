"""Tests for reports and worklists against hand-computed results, covering ties, nulls and re-imported rows."""

from __future__ import annotations

from collections import Counter

from forgelens.plans import event_csvs, events, projects, worklists
from tests.building import (
    SITE_URL,
    at,
    make_http_capture,
    csv_records,
    event,
    make_issue_event,
    issue_url,
    make_javascript_push,
    push,
    make_quality_run,
    reimported,
)
from tests.comparing import collect_sorted_rows


def languages(full_name, body, redirect_to=None):
    return make_http_capture(
        full_name=full_name,
        final_url=f"{SITE_URL}/{redirect_to or full_name}",
        body=body,
    )


def test_monthly_event_counts(spark, tables):
    month_end_push = push("2011-03-11T23:59:59")
    event_rows = [
        push("2011-02-12"),
        month_end_push,
        reimported(month_end_push),
        event(None, "2011-03-12"),
        push("2011-02-11"),
        push(None),
    ]
    assert collect_sorted_rows(
        events.monthly_event_counts(spark, tables(archive_events=event_rows))
    ) == [
        (
            0,
            "PushEvent",
            at("2011-02-12"),
            at("2011-03-12"),
            3,
            at("2011-03-11T23:59:59"),
        ),
        (1, "unknown", at("2011-03-12"), at("2011-04-12"), 1, at("2011-03-12")),
    ]


def test_csv_quality_report(spark, tables):
    # Synthetic records: valid, duplicate, case mismatch, too few fields, too many fields and unclosed quote.
    valid_line = f"ann,2012-01-01T00:00:00Z,ann,{SITE_URL}/a/b,https://api.forge.example/repos/a/b"
    records = csv_records(
        "pulls",
        "header",
        valid_line,
        valid_line,
        "ann,soon,Ann,a/b,",
        ",2012-01-01T00:00:00Z",
        ",,,,,",
        '"a',
    )
    records += csv_records("follows", "header", "ann", first_id=20) + csv_records(
        "pushes", "header", first_id=30
    )
    assert collect_sorted_rows(
        event_csvs.csv_quality_report(spark, tables(csv_records=records))
    ) == [
        ("follows", 1, 0, 1, 1, 0, 0, 0, 1, 0),
        ("pulls", 6, 2, 1, 1, 1, 1, 0, 0, 1),
    ]


def test_repo_creation_join_left(spark, tables):
    creation_lines = [
        ",repository,,a/b,,2012-01-01T00:00:00Z",
        ",,repository,,a/b,",
        ",branch,,c/d,,",
        ",repository,,,,",
    ]
    pull_records = csv_records("pulls", "header", "ann,,,a/b", "bob,,,c/d", "cy")
    data_dir = tables(
        csv_records=pull_records
        + csv_records("created", "header", *creation_lines, first_id=10)
    )
    assert collect_sorted_rows(event_csvs.repo_creation_join_left(spark, data_dir)) == [
        (2, "pulls", None, "ann", "a/b", None, True),
        (2, "pulls", None, "ann", "a/b", at("2012-01-01"), True),
        (3, "pulls", None, "bob", "c/d", None, False),
        (4, "pulls", None, "cy", None, None, False),
    ]


def test_language_shares(spark, tables):
    data_dir = tables(
        project_sample=[{"repo_id": repo_id} for repo_id in (1, 1, 2, None)],
        projects=[{"id": 1, "url": "a/one"}, {"id": 2, "url": "a/two"}],
        language_responses=[
            languages("a/one", '{"c": 5, "Go": 5, "R": 0}'),
            languages("a/two", '{"c": 30, "Go": 10}'),
        ],
    )
    assert collect_sorted_rows(projects.language_shares(spark, data_dir)) == [
        ("Go", 2, 1, 15, 0.375),
        ("c", 2, 1, 35, 0.625),
    ]


def test_language_fetch_outcomes(spark, tables):
    urls = ["a/kept", "a/moved", "a/gone", "a/broken", "a/unasked", "no slash"]
    responses = [
        languages("a/kept", "{}"),
        make_http_capture(404, full_name="a/kept"),
        languages("a/moved", "{}", "b/moved"),
    ]
    responses += [
        make_http_capture(404, full_name="a/gone"),
        make_http_capture(404, full_name="a/broken"),
    ]
    responses += [languages("a/broken", '{"C": 1.5}')]
    data_dir = tables(
        project_sample=[{"repo_id": repo_id} for repo_id in (0, *range(7), None)],
        projects=[{"id": repo_id, "url": url} for repo_id, url in enumerate(urls)],
        language_responses=responses,
    )
    assert collect_sorted_rows(projects.language_fetch_outcomes(spark, data_dir)) == [
        (0, "a/kept", "fetched", 2),
        (1, "a/moved", "redirected", 1),
        (2, "a/gone", "deleted", 1),
        (3, "a/broken", "failed", 2),
        (4, "a/unasked", "failed", 0),
        (5, None, "failed", 0),
        (6, None, "unknown", 0),
    ]


def test_label_fetch_worklist(spark, tables):
    event_rows = [
        make_issue_event(9, None, "2012-01-02", "a/first"),
        make_issue_event(9, None, "2012-01-01"),
    ]
    event_rows += [make_issue_event(issue, None, None) for issue in (7, 7, 3, 1)]
    event_rows.append({**make_issue_event(2, None, None), "url": None})
    data_dir = tables(
        archive_events=event_rows,
        issue_labels=[{"label_doc_id": 1, "issue": 1}, {"label_doc_id": 2}],
    )
    assert collect_sorted_rows(
        worklists.label_fetch_worklist(spark, data_dir, batch_size=2)
    ) == [
        (3, issue_url(3), 0),
        (7, issue_url(7), 0),
        (9, issue_url(9, "a/first"), 1),
    ]


def make_fetch_attempts(key_column):
    failed_attempt = make_http_capture(500, **{key_column: "b"})
    fetched_key_attempts = [
        make_http_capture(status, **{key_column: "a"}) for status in (200, 404)
    ]
    return [
        *fetched_key_attempts,
        failed_attempt,
        failed_attempt,
        make_http_capture(403, **{key_column: "b"}),
    ]


def test_push_fetch_worklist(spark, tables):
    event_rows = [push(None, url=url) for url in ("a", "b", "b", "c", "D", None)] + [
        push(None, None, url="e")
    ]
    data_dir = tables(
        archive_events=event_rows, push_files=make_fetch_attempts("push_url")
    )
    worklist_df = worklists.push_fetch_worklist(spark, data_dir, batch_size=2)
    assert collect_sorted_rows(worklist_df) == [
        ("D", 1, 0, None, 0),
        ("b", 2, 2, 403, 0),
        ("c", 1, 0, None, 1),
    ]


def test_profile_fetch_worklist(spark, tables):
    event_rows = [push(None, login) for login in ("a", "b", "b", "null", "", None)] + [
        event("WatchEvent", None, "c")
    ]
    data_dir = tables(
        archive_events=event_rows, usage_profiles=make_fetch_attempts("user_name")
    )
    worklist_df = worklists.profile_fetch_worklist(spark, data_dir, batch_size=1)
    assert collect_sorted_rows(worklist_df) == [
        ("b", 2, 2, 403, 0),
        ("null", 1, 0, None, 1),
    ]


def test_commit_measure_worklist_splits_only_repos_exceeding_batch_size(
    spark, tables, as_if_large
):
    commit_counts = {"a/a": 3, "a/b": 2, "a/c": 3, "a/d": 9, "a/e": 1, "a/f": 3}
    event_rows = [
        make_javascript_push(None, f"c{i}", repo=repo)
        for repo, count in commit_counts.items()
        for i in range(count)
    ]
    event_rows += [
        reimported(event_rows[0]),
        make_javascript_push(None, None, repo="a/a"),
        push(None, payload={"head": "other"}),
    ]
    runs = [
        make_quality_run("c0", repo="a/e"),
        make_quality_run("c0", repo="a/e"),
        make_quality_run("c2", (1, 1.0, 1.0), repo="a/f"),
    ]
    data_dir = tables(archive_events=event_rows, quality_reports=runs)
    worklist_rows = collect_sorted_rows(
        worklists.commit_measure_worklist(spark, data_dir, batch_size=4)
    )
    assert Counter((batch, url[-1]) for url, _, _, batch in worklist_rows) == {
        **{(0, "a"): 3, (1, "c"): 3, (2, "d"): 4, (3, "d"): 4},
        **{(4, "b"): 2, (4, "f"): 2, (5, "d"): 1, (5, "e"): 1},
    }
    assert [row for row in worklist_rows if row[2]] == [(f"{SITE_URL}/a/e", "c0", 2, 5)]
