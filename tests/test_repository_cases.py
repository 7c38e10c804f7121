"""Tests for issue and repository jobs against hand-computed results, covering ties, nulls and re-imported rows."""

from __future__ import annotations

from forgelens.plans import issues, repos
from forgelens.plans.enrichment import issue_handovers
from tests.building import (
    SITE_URL,
    at,
    event,
    make_issue_event,
    make_javascript_push,
    make_member_added_event,
    page,
    push,
    make_quality_run,
    reimported,
    tracked,
)
from tests.comparing import (
    assert_same_rows,
    collect_records_by_key,
    collect_sorted_rows,
)

APP_URL = f"{SITE_URL}/ann/app"


def january_timestamp(day):
    return f"2012-01-{day:02}T00:00:00Z"


def test_issue_lifecycles_enriched(spark, tables):
    event_rows = [
        make_issue_event(1, "closed", "2012-01-05"),
        make_issue_event(2, "opened", "2012-01-03T00:07:12"),
    ]
    event_rows += [
        make_issue_event(3, "opened", "2012-01-01"),
        make_issue_event(3, "closed", "2012-01-01", "ann/renamed"),
    ]
    event_rows += [
        make_issue_event(4, "opened", "2012-01-01"),
        make_issue_event(5, "opened", "2012-01-01"),
    ]
    pages = [
        page(issue, ("bob", january_timestamp(2)), ("cy", january_timestamp(3)))
        for issue in (1, 2)
    ] + [page(3, ("dee", january_timestamp(9)))]
    pages.append(
        page(
            3,
            ("eve", january_timestamp(9)),
            ("eve", january_timestamp(9)),
            "ann/renamed",
        )
    )
    data_dir = tables(
        archive_events=[*event_rows, reimported(event_rows[-1])],
        issue_pages=pages,
        tracked_repos=tracked("ann/app"),
    )
    result_df = issues.issue_lifecycles_enriched(spark, data_dir).drop(
        "repository_owner", "repository_url", "repository_name"
    )
    assert collect_sorted_rows(result_df) == [
        (
            1,
            "closed",
            "bob",
            "cy",
            at("2012-01-02"),
            at("2012-01-05"),
            4320.0,
            72.0,
            3.0,
        ),
        (
            2,
            "closed",
            "bob",
            "cy",
            at("2012-01-03T00:07:12"),
            at("2012-01-03"),
            -7.2,
            -0.12,
            -0.01,
        ),
        (3, "closed", "dee", None, at("2012-01-01"), at("2012-01-01"), 0.0, 0.0, 0.0),
        (4, "opened", None, None, at("2012-01-01"), None, None, None, None),
    ]


def test_issue_handovers(spark, tables):
    close_day_by_issue = {1: 11, 2: 11, 3: 13, 4: 20, 5: 9}
    pages = [
        page(issue, ("ann", january_timestamp(10)), ("bob", january_timestamp(day)))
        for issue, day in close_day_by_issue.items()
    ]
    pages += [
        page(6, ("cy", "soon"), ("cy", january_timestamp(2))),
        page(7, ("ann", january_timestamp(1))),
    ]
    pages += [page(1, ("x", january_timestamp(1)), ("y", january_timestamp(2)), "a/b")]
    event_rows = [make_issue_event(1, None, None, "a/b")]
    event_rows += [
        make_issue_event(issue, None, "2012-01-01") for issue in (1, *range(1, 8))
    ]
    assert collect_sorted_rows(
        issue_handovers(spark, tables(archive_events=event_rows, issue_pages=pages * 2))
    ) == [
        ("ann", "bob", 5, 4, 2.0, at("2012-01-20")),
        ("cy", "cy", 1, 0, None, at("2012-01-02")),
    ]


def test_issue_first_response(spark, tables):
    def make_comment_event(issue, created_at, login):
        return event("IssueCommentEvent", created_at, login, payload_issue=issue)

    event_rows = [
        make_comment_event(1, "2012-01-01", "early"),
        make_comment_event(2, "2012-01-02", "cy"),
    ]
    event_rows += [
        make_issue_event(issue, "opened", "2012-01-02") for issue in (1, 2, 3)
    ]
    event_rows += [
        make_issue_event(1, "opened", "2012-01-02", login="dee"),
        make_comment_event(1, "2012-01-02T01:00", "ann"),
    ]
    event_rows += [
        make_issue_event(1, "closed", "2012-01-02T01:30", login="bob"),
        make_comment_event(1, "2012-01-02T01:30", "abe"),
    ]
    event_rows += [
        reimported(event_rows[-1]),
        make_comment_event(3, None, "bob"),
        make_comment_event(4, "2012-01-03", "bob"),
    ]
    opening_fields = ("ann/app", at("2012-01-02"), "ann")
    assert collect_sorted_rows(
        issues.issue_first_response(spark, tables(archive_events=event_rows))
    ) == [
        (1, *opening_fields, at("2012-01-02T01:30"), "bob", "closed", 1.5, 2),
        (2, *opening_fields, at("2012-01-02"), "cy", "comment", 0.0, 1),
        (3, *opening_fields, None, None, None, None, 0),
    ]


def test_issue_backlog_by_month(spark, tables):
    event_rows = [
        make_issue_event(1, "opened", "2011-01-01"),
        make_issue_event(2, "closed", "2011-02-12"),
    ]
    event_rows += [
        make_issue_event(3, "opened", "2011-02-12"),
        make_issue_event(3, "labeled", "2011-03-12"),
    ]
    event_rows += [make_issue_event(4, "opened", None)]
    event_rows += [
        make_issue_event(1, action, "2011-04-12", "ann/renamed")
        for action in ("reopened", "closed")
    ]
    assert collect_sorted_rows(
        issues.issue_backlog_by_month(
            spark, tables(archive_events=[*event_rows, reimported(event_rows[2])])
        )
    ) == [
        ("ann/app", 0, 2, 1, 0, 2),
        ("ann/app", 2, 0, 1, 1, 1),
    ]


def test_issue_survival_by_label(spark, tables):
    event_rows = [
        make_issue_event(issue, "opened", "2013-12-30") for issue in (1, 2, 3, 4, 4)
    ]
    event_rows += [
        make_issue_event(1, "closed", "2013-12-31"),
        make_issue_event(5, "opened", "2014-01-02"),
    ]
    label_docs = [
        (1, ["bug", "features"]),
        (2, ["defect"]),
        (3, ["Bug", None]),
        (3, ["bug"]),
        (4, ["bug"]),
    ]
    label_rows = [
        {"label_doc_id": doc_id, "issue": issue, "labels": labels}
        for doc_id, (issue, labels) in enumerate(label_docs)
    ]
    assert_same_rows(
        issues.issue_survival_by_label(
            spark, tables(archive_events=event_rows, issue_labels=label_rows)
        ),
        [
            ("bug", 1, 2, 0.5),
            ("bug", 2, 1, 0.5),
            ("feature", 1, 1, 0.0),
            ("other", 1, 1, 1.0),
            ("other", 2, 1, 1.0),
        ],
    )


def test_repo_attributes(spark, tables):
    first_push = push(
        "2012-01-05", size=2, repository={"stargazers": 1, "language": "C"}
    )
    event_rows = [first_push, reimported(first_push)]
    event_rows += [
        event(
            "WatchEvent", "2012-01-05", "cy", repository={"stargazers": 3, "forks": 2}
        )
    ]
    ref_types = ("repository", "branch", "tag")
    event_rows += [
        event("CreateEvent", "2012-01-01", payload={"ref_type": ref_type})
        for ref_type in ref_types
    ]
    event_rows += [
        make_issue_event(1, action, "2012-01-09", login="bob")
        for action in ("opened", "closed")
    ]
    event_rows += [
        make_member_added_event(None, "bob"),
        make_member_added_event(None, "bob"),
        push(None, None, "bob/lib", None),
    ]
    attributes_by_repo = collect_records_by_key(
        repos.repo_attributes(spark, tables(archive_events=event_rows)), "repo"
    )
    assert {
        repo: {column: value for column, value in row.items() if value}
        for repo, row in attributes_by_repo.items()
    } == {
        "ann/app": {
            **{
                "repo": "ann/app",
                "owner": "ann",
                "contributors": 2,
                "collaborators": 1,
                "commits": 4,
                "pushes": 2,
            },
            **{
                "created_at": at("2012-01-01"),
                "first_event_at": at("2012-01-01"),
                "last_event_at": at("2012-01-09"),
            },
            **{
                "issues_opened": 1,
                "branches_created": 1,
                "tags_created": 1,
                "stargazers": 3,
                "forks": 2,
            },
        },
        "bob/lib": {"repo": "bob/lib", "owner": "bob", "pushes": 1},
    }


def test_repo_creation_dates(spark, tables):
    def make_create_event(day, repo="ann/app", **payload):
        return event(
            "CreateEvent", day and f"2012-01-{day:02}", repo=repo, payload=payload
        )

    event_rows = [
        make_create_event(1),
        make_create_event(2, object="repository", ref_type="tag"),
        make_create_event(2, ref_type="repository"),
    ]
    event_rows += [
        make_create_event(3, object="branch", ref_type="repository"),
        make_create_event(None),
        {**make_create_event(4), "payload": None},
    ]
    event_rows += [
        make_create_event(5, None),
        {**make_create_event(6, "bob/lib"), "repo": {"url": f"{SITE_URL}/other/name"}},
    ]
    assert collect_sorted_rows(
        repos.repo_creation_dates(spark, tables(archive_events=event_rows))
    ) == [
        ("ann/app", "ann", at("2012-01-02"), 2),
        ("bob/lib", "bob", at("2012-01-06"), 1),
    ]


def test_pull_request_activity(spark, tables):
    def make_pull_request_event(login, action, commits):
        return event(
            "PullRequestEvent",
            None,
            login,
            payload={"action": action, "pull_request": {"commits": commits}},
        )

    event_rows = [
        make_pull_request_event("ann", "opened", 3),
        make_pull_request_event("ann", "opened", None),
        make_pull_request_event("ann", "closed", 9),
        make_pull_request_event("bob", None, 9),
    ]
    data_dir = tables(
        archive_events=[
            *event_rows,
            reimported(event_rows[0]),
            make_pull_request_event("", "opened", 1),
        ]
    )
    assert collect_sorted_rows(repos.pull_request_activity(spark, data_dir)) == [
        ("ann", "ann/app", 4, 3, 6),
        ("bob", "ann/app", 1, 0, 0),
    ]


def test_star_growth_by_month(spark, tables):
    observations = [
        ("WatchEvent", "2011-02-20", 9),
        ("WatchEvent", "2011-02-20", 9),
        (None, "2011-02-20", 7),
    ]
    observations += [
        ("WatchEvent", "2011-03-20", None),
        ("ForkEvent", "2011-06-12", 4),
        ("WatchEvent", "2011-01-01", 1),
    ]
    data_dir = tables(
        archive_events=[
            event(event_type, created_at, repository={"stargazers": stars})
            for event_type, created_at, stars in observations
        ]
    )
    assert collect_sorted_rows(repos.star_growth_by_month(spark, data_dir)) == [
        (APP_URL, 0, 7, None, 2),
        (APP_URL, 4, 4, -3, 0),
    ]


def test_code_quality_trend(spark, tables):
    commits = [
        ("2012-01-01", "b"),
        ("2012-01-09", "a"),
        ("2012-01-01", "a"),
        ("2012-01-02", "c"),
        ("2012-01-03", "d"),
    ]
    runs = [
        make_quality_run("a", (10, None, 50.0), (30, None, 90.0)),
        make_quality_run("b", (1, 1.0, 1.0)),
    ]
    runs += [make_quality_run("b", (5, 1.0, 60.0)), make_quality_run("b")]
    runs += [make_quality_run("c", (0, 1.0, 1.0), (3, 1.0, float("inf")))]
    runs += [
        make_quality_run("d", (7, 1.0, 70.0)),
        make_quality_run("e", (7, 1.0, 70.0)),
    ]
    data_dir = tables(
        archive_events=[
            make_javascript_push(*commit) for commit in [*commits, (None, "e")]
        ],
        quality_reports=runs,
    )
    assert collect_sorted_rows(repos.code_quality_trend(spark, data_dir)) == [
        (APP_URL, "a", at("2012-01-01"), 40, None, 80.0, None),
        (APP_URL, "b", at("2012-01-01"), 5, 40, 60.0, 80.0),
        (APP_URL, "d", at("2012-01-03"), 7, 5, 70.0, 60.0),
    ]
