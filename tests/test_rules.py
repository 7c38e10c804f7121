"""Edge-case tests for the business rules of individual jobs, using hand-written events."""

from __future__ import annotations

from datetime import timedelta

from forgelens.plans import events, issues, repos, teams
from tests.building import (
    SITE_URL,
    at,
    make_http_capture,
    event,
    follow,
    make_issue_event,
    issue_url,
    push,
    tracked,
)
from tests.comparing import collect_sorted_rows

FIRST = at("2012-01-01")
LAST = at("2012-01-02T12:00")

# Maps actions in chronological order to the expected (opened_at, closed_at), or None if the issue is excluded.
LIFECYCLES = {
    ("opened",): (FIRST, None),
    ("closed",): (None, FIRST),
    ("reopened",): (None, None),
    ("opened", "closed"): (FIRST, LAST),
    ("opened", "labeled", "closed"): (FIRST, LAST),
    ("opened", "closed", "reopened"): (FIRST, None),
    ("reopened", "reopened"): (None, None),
    ("reopened", "closed"): (None, LAST),
    ("closed", "reopened"): (None, None),
    ("closed", "closed"): (None, LAST),
    ("opened", "opened"): None,
    ("closed", "opened"): None,
    ("labeled", "closed"): None,
    ("opened", None): None,
    (None,): None,
}


def closed_by(login):
    time_html = '<time class="js-relative-date" datetime="2012-01-01T00:00:00Z"></time>'
    return f'<div class="discussion-event-status-closed"><a class="author">{login}</a>{time_html}</div>'


def test_lifecycle_depends_only_on_first_and_last_action(spark, tables):
    event_rows = [
        make_issue_event(issue, action, LAST if position else FIRST)
        for issue, actions in enumerate(LIFECYCLES)
        for position, action in enumerate(actions)
    ]
    data_dir = tables(archive_events=event_rows[::-1], tracked_repos=tracked("ann/app"))
    result_df = issues.issue_lifecycles(spark, data_dir).select(
        "issue", "status", "opened_at", "closed_at", "diff_in_days"
    )
    assert collect_sorted_rows(result_df) == [
        (issue, actions[-1], *timestamps, 1.5 if all(timestamps) else None)
        for issue, (actions, timestamps) in enumerate(LIFECYCLES.items())
        if timestamps
    ]


def test_moved_issue_is_assigned_to_first_listed_tracked_repo(spark, tables):
    event_rows = [
        make_issue_event(1, "opened", FIRST, "x/untracked"),
        make_issue_event(1, "closed", LAST),
        make_issue_event(1, "closed", LAST, "bob/lib"),
    ]
    data_dir = tables(
        archive_events=event_rows,
        tracked_repos=tracked("bob/lib", "ann/app", "bob/lib"),
    )
    result_df = issues.issue_lifecycles(spark, data_dir).select(
        "repository_name", "n_events", "opened_at"
    )
    assert collect_sorted_rows(result_df) == [("lib", 3, FIRST)]


def test_closed_issues_use_first_event_with_closer_and_first_label_document(
    spark, tables
):
    data_dir = tables(
        archive_events=[
            make_issue_event(1, "closed", created_at, repo)
            for created_at, repo in ((None, "a/a"), (FIRST, "b/b"), (LAST, "c/c"))
        ],
        issue_pages=[
            make_http_capture(url=issue_url(1, "a/a"), html=closed_by("undated")),
            make_http_capture(url=issue_url(1, "b/b"), html=closed_by("superseded")),
            make_http_capture(url=issue_url(1, "b/b"), html=None),
            make_http_capture(url=issue_url(1, "c/c"), html=closed_by("cy")),
            make_http_capture(500, url=issue_url(1, "c/c"), html=closed_by("failed")),
        ],
        issue_labels=[
            {
                "label_doc_id": 1,
                "issue": 1,
                "labels": [None, "defect", "bug", "Enhancement"],
            },
            {"label_doc_id": 2, "issue": 1, "labels": ["enhancement"]},
        ],
    )
    assert collect_sorted_rows(issues.closed_bug_issues(spark, data_dir)) == [("cy", 1)]
    assert collect_sorted_rows(issues.closed_feature_issues(spark, data_dir)) == []


def test_team_growth_bucket_boundaries(spark, tables, output):
    repo_created_at = at("2012-01-31T12:00")
    one_microsecond = timedelta(microseconds=1)
    first_push_times = [
        repo_created_at + timedelta(days=days) + offset
        for days in (0, 2, 3, 4, 8, 15)
        for offset in (-one_microsecond, timedelta())
    ]
    first_push_times += [
        at(day) + timedelta(hours=12) + offset
        for day in ("2012-02-29", "2013-01-31")
        for offset in (timedelta(), one_microsecond)
    ]
    event_rows = [
        push(pushed_at, f"p{i}") for i, pushed_at in enumerate(first_push_times)
    ] + [push(repo_created_at, None), push(repo_created_at, repo=None)]
    event_rows += [
        event("CreateEvent", created_at)
        for created_at in ("2011-06-01", repo_created_at)
    ]
    event_rows += [
        event("CreateEvent", "2013-01-01", payload=payload)
        for payload in ({"ref_type": "branch"}, None)
    ]
    growth_df = teams.team_growth(
        spark, tables(archive_events=event_rows), output.folder
    )
    assert collect_sorted_rows(growth_df) == [
        ("ann/app", repo_created_at, 2, 2, 2, 2, 2, 2, 1, 0, 0, 1)
    ]
    reasons = collect_sorted_rows(
        output.read("team_growth_quarantine").select("reason")
    )
    assert reasons == [
        ("before_creation",),
        ("no_login",),
        ("no_payload",),
        ("no_repo",),
    ]


def test_reused_repo_name_starts_new_history_interval(spark, tables):
    observations = [
        ("ann/a", FIRST),
        ("ann/a", FIRST),
        ("ann/b", FIRST),
        ("ann/a", LAST),
    ]
    data_dir = tables(
        archive_events=[
            push(created_at, repo=repo, repository={"id": 7})
            for repo, created_at in observations
        ]
    )
    assert collect_sorted_rows(repos.repo_name_history(spark, data_dir)) == [
        (7, 1, f"{SITE_URL}/ann/a", FIRST, FIRST, 2),
        (7, 2, f"{SITE_URL}/ann/b", FIRST, LAST, 1),
        (7, 3, f"{SITE_URL}/ann/a", LAST, None, 1),
    ]


def test_followers_at_joining_includes_follows_at_same_timestamp(spark, tables):
    follows = [
        follow("2011-01-01", "bob", "ann", 5),
        follow("2012-01-01", "bob", "ann", 6),
        follow("2012-01-01", "ann", "ann"),
    ]
    pushes = [
        push("2010-01-01", repo="a/a"),
        push("2011-06-01", repo="b/b"),
        push("2012-01-01", repo="c/c"),
    ]
    data_dir = tables(
        archive_events=[*pushes, *follows, follow("2013-01-01", "cy", "ann", 9)]
    )
    result_df = teams.followers_at_joining(spark, data_dir).select(
        "repo", "followers_seen", "reported_followers"
    )
    assert collect_sorted_rows(result_df) == [
        ("a/a", 0, None),
        ("b/b", 1, 5),
        ("c/c", 2, None),
    ]


def test_deduplication_distinguishes_null_struct_from_struct_of_nulls(
    spark, tables, output
):
    event_rows = [
        push(None, head=None),
        push(None, head={}),
        push(None, head={}, loaded_at=at("2014-02-02")),
    ]
    deduplicated_df = events.dedupe_event_store(
        spark, tables(archive_events=event_rows), output.folder
    )
    assert collect_sorted_rows(
        deduplicated_df.select("event_id", "n_copies", "last_loaded_at")
    ) == [
        (event_rows[0]["event_id"], 1, at("2014-01-20")),
        (event_rows[1]["event_id"], 2, at("2014-02-02")),
    ]
    assert collect_sorted_rows(
        events.dedupe_event_store(spark, output.folder).select("n_copies")
    ) == [(1,), (1,)]
