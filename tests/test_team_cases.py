"""Tests for team and graph jobs against hand-computed results, covering ties, nulls and re-imports."""

from __future__ import annotations

from forgelens.plans import graphs, teams
from tests.building import event, follow, make_member_added_event, push, reimported
from tests.comparing import assert_same_rows, collect_sorted_rows

CONTRIBUTIONS = [
    *(
        push(None),
        push("2012-01-01", "bob"),
        event("GollumEvent", None, "bob"),
        event("WatchEvent", None, "cy"),
    ),
    *(
        event("IssuesEvent", None, "bob", "ann/kit"),
        event("PullRequestEvent", None, "Bob", "bob/lib"),
    ),
    *(push(None, None, "dee/solo"), push(None, "dee", None)),
]


def test_collaborator_counts(spark, tables):
    members = [
        "bob",
        "bob",
        '{"id": 1, "login": "bob"}',
        "ann",
        "",
        '{"id": 1, "login": "cut',
    ]
    events = [
        *(make_member_added_event(None, member) for member in members),
        make_member_added_event(None, "bob", "ann/kit"),
    ]
    events.append(event("TeamAddEvent", None, payload={"member": "cy"}))
    assert collect_sorted_rows(
        teams.collaborator_counts(spark, tables(archive_events=events))
    ) == [("ann", 3, 0), ("bob", 0, 2)]


def test_developers_in_own_repos(spark, tables):
    data_dir = tables(archive_events=[*CONTRIBUTIONS, *map(reimported, CONTRIBUTIONS)])
    assert collect_sorted_rows(teams.developers_in_own_repos(spark, data_dir)) == [
        ("ann", 2, 3),
        ("bob", 1, 1),
    ]


def test_foreign_repo_contributions(spark, tables):
    data_dir = tables(archive_events=[*CONTRIBUTIONS, *map(reimported, CONTRIBUTIONS)])
    assert collect_sorted_rows(teams.foreign_repo_contributions(spark, data_dir)) == [
        ("Bob", 1),
        ("ann", 0),
        ("bob", 2),
    ]


def test_team_size_history(spark, tables):
    events = [
        push("2011-02-12"),
        push("2011-03-11T23:59:59"),
        push("2011-03-12"),
        push("2011-01-01", "bob"),
    ]
    events += [
        event("GollumEvent", "2011-04-12", "bob"),
        push(None, "cy"),
        push("2011-05-12", None),
    ]
    events += [
        make_member_added_event("2011-04-12", "ann"),
        make_member_added_event("2011-06-12", "ann"),
        make_member_added_event("2011-07-12", "cy"),
    ]
    assert collect_sorted_rows(
        teams.team_size_history(spark, tables(archive_events=events))
    ) == [
        ("ann/app", 0, 1, 0, 1, 0),
        ("ann/app", 2, 1, 1, 2, 1),
        ("ann/app", 5, 0, 1, 2, 2),
    ]


def test_contributor_retention(spark, tables):
    events = [
        push("2011-02-12"),
        push("2011-02-13"),
        push("2011-02-12", repo="bob/lib"),
    ]
    events += [
        event("PullRequestEvent", "2011-04-12"),
        push("2011-01-01", "bob"),
        push("2011-03-12", "bob"),
    ]
    events += [event("IssuesEvent", "2011-04-12", "bob"), push(None, "cy")]
    assert collect_sorted_rows(
        teams.contributor_retention(spark, tables(archive_events=events))
    ) == [
        (0, 0, 2, 2, 1.0),
        (0, 2, 2, 1, 0.5),
        (1, 0, 1, 1, 1.0),
    ]


def test_team_follow_density(spark, tables):
    logins_by_repo = {
        "ann/app": ["ann", "ann", "bob", "cy"],
        "bob/lib": ["bob", "dee"],
        "cy/solo": ["cy", None],
    }
    pushes = [
        push(None, login, repo)
        for repo, logins in logins_by_repo.items()
        for login in logins
    ]
    edges = [
        ("ann", "bob"),
        ("ann", "bob"),
        ("bob", "ann"),
        ("cy", "ann"),
        ("cy", "cy"),
        ("ann", "dee"),
    ]
    data_dir = tables(archive_events=pushes + [follow(None, *edge) for edge in edges])
    assert collect_sorted_rows(teams.team_follow_density(spark, data_dir)) == [
        ("ann/app", 3, 3, 0.5),
        ("bob/lib", 2, 0, 0.0),
    ]


def test_repo_bus_factor(spark, tables):
    first_push = push(None, "cy", size=2)
    events = [first_push, reimported(first_push), push(None, "bob", size=4)]
    events += [push(None, "dee", size=None), push(None, "eve", size=0)]
    events += [
        push(None, login, "bob/lib", size)
        for login, size in [("a", 5), ("b", 2), ("c", 2), ("d", 1)]
    ]
    events += [push(None, repo="cy/solo"), push(None, repo="dee/idle", size=0)]
    assert_same_rows(
        teams.repo_bus_factor(spark, tables(archive_events=events)),
        [
            ("ann/app", 2, 8, "bob", 0.5, 2, 0.0),
            ("bob/lib", 4, 10, "a", 0.5, 2, 0.3),
            ("cy/solo", 1, 1, "ann", 1.0, 1, 0.0),
        ],
    )


def test_follow_clustering(spark, tables):
    edges = [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")]
    edges += [("d", "a"), ("d", "d"), ("e", "e"), ("e", None)]
    assert_same_rows(
        graphs.follow_clustering(
            spark, tables(archive_events=[follow(None, *edge) for edge in edges])
        ),
        [
            ("a", 3, 1, 1, 1 / 3),
            ("b", 2, 1, 1, 1.0),
            ("c", 2, 0, 1, 1.0),
            ("d", 1, 0, 0, 0.0),
        ],
    )


def test_graph_growth_by_month(spark, tables):
    events = [
        follow("2011-03-12", "ann", "bob"),
        follow("2011-06-12", "ann", "bob"),
        follow("2011-05-12", "cy", "ann"),
    ]
    events += [
        follow(None, "dee", "ann"),
        push("2011-02-12", "ann/app"),
        push("2011-02-11", "bob"),
    ]
    assert collect_sorted_rows(
        graphs.graph_growth_by_month(spark, tables(archive_events=events))
    ) == [
        ("contributions", 0, 2, 1, 2, 1),
        ("follows", 0, 0, 0, 0, 0),
        ("follows", 1, 2, 1, 2, 1),
        ("follows", 2, 0, 0, 2, 1),
        ("follows", 3, 1, 1, 3, 2),
    ]
