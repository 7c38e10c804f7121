"""Tests for repository renames, temporal paths in the follow graph, and multi-table checks and models."""

from __future__ import annotations

import heapq
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pandas as pd
import pytest

from forgelens.operators.graph import distances, temporal
from forgelens.operators.stats.correlation import compute_rank_correlations
from forgelens.plans import event_csvs, graphs, repos, teams
from forgelens.sources.scratch import create_small_dataframe
from forgelens.sources.tables import read_table
from forgelens.streaming.events import stream_first_contributions
from tests.building import (
    SITE_URL,
    at,
    make_http_capture,
    csv_records,
    event,
    follow,
    push,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_repo_observation(created_at, repo, repo_id):
    return push(created_at, repo=repo, repository={"id": repo_id})


def make_redirect(name, target, status=200):
    return make_http_capture(status, full_name=name, final_url=f"{SITE_URL}/{target}")


def test_merges_renamed_repos_and_separates_reused_names(
    spark, tables, output, as_if_large
):
    observations = [
        make_repo_observation("2012-03-01", "a/old", 1),
        make_repo_observation("2012-05-01", "a/new", 1),
    ]
    observations += [
        make_repo_observation("2012-06-01", "a/old", 3),
        make_repo_observation("2012-06-01", "a/old", 2),
    ]
    expected = [
        (push("2011-01-01", "bob", "a/old"), "1"),
        (push("2012-05-31", repo="a/old"), "1"),
        (push("2012-06-01", repo="a/old"), "2"),
        (push("2013-01-01", repo="chain/0"), "2"),
        (push("2011-01-01", repo="chain/17"), "1"),
        (push("2011-01-01", repo="to/loop"), "to/loop"),
        (push("2011-01-01", repo="loop/a"), "loop/a"),
        (push("2011-01-01", repo="to/unseen"), "never/seen"),
        (event("WatchEvent", "2011-01-01", repo="moved/back"), "moved/back"),
    ]
    chain = [*(f"chain/{n}" for n in range(20)), "a/old", "a/new"]
    redirects = [
        *pairwise(chain),
        *pairwise(["to/loop", "loop/a", "loop/b", "loop/c", "loop/a"]),
    ]
    redirects += [
        ("to/unseen", "never/seen"),
        ("moved/back", "a/new"),
        ("moved/back", "moved/back"),
    ]
    responses = [
        *(make_redirect(*redirect) for redirect in redirects),
        make_redirect("to/unseen", "a/new", 500),
    ]
    data_dir = tables(
        archive_events=[*observations, *(row for row, _ in expected), push(None)],
        language_responses=responses,
    )
    assert collect_sorted_rows(
        repos.merge_renamed_repos(spark, data_dir, output.folder)
    ) == [
        ("1", "a/new", 5, 3, 5, 2),
        ("2", "a/old", 3, 2, 3, 1),
        ("3", "a/old", 1, 1, 1, 1),
        ("loop/a", "loop/a", 1, 1, 1, 1),
        ("moved/back", "moved/back", 1, 1, 0, 0),
        ("never/seen", "never/seen", 1, 1, 1, 1),
        ("to/loop", "to/loop", 1, 1, 1, 1),
    ]
    identity_by_event_id = dict(
        collect_sorted_rows(
            output.read("event_repo_identities").select("event_id", "identity")
        )
    )
    assert [identity_by_event_id[row["event_id"]] for row, _ in expected] == [
        identity for _, identity in expected
    ]
    expected_periods = [
        ("a/new", None, 1),
        ("a/old", None, 1),
        ("a/old", at("2012-06-01"), 2),
    ]
    assert collect_sorted_rows(output.read("repo_name_periods")) == expected_periods


def test_downstream_jobs_use_unified_repo_names(spark, tables, output):
    renamed_repo_events = [
        event("CreateEvent", "2011-03-01", repo="a/first"),
        push("2011-03-02", "bob", "a/first"),
    ]
    renamed_repo_events += [
        make_repo_observation("2012-03-01", "a/old", 1),
        make_repo_observation("2012-05-01", "b/new", 1),
    ]
    reused_name_events = [
        make_repo_observation("2012-06-01", "a/old", 3),
        make_repo_observation("2012-07-01", "a/old", 2),
    ]
    events = [
        *renamed_repo_events,
        *reused_name_events,
        push(None, repo="never/dated"),
        follow("2012-01-01", "ann", "bob"),
    ]
    data_dir = tables(
        archive_events=events, language_responses=[make_redirect("a/first", "a/old")]
    )
    expected_renames = [
        ("a/first", "b/new", 2),
        ("a/old", "a/old@3", 1),
        ("a/old", "b/new", 1),
    ]
    for source in (data_dir, f"{output.folder},{data_dir}"):
        assert (
            collect_sorted_rows(
                repos.unify_repo_names(spark, source, output.folder).drop(
                    "first_at", "last_at"
                )
            )
            == expected_renames
        )

    assert_same_rows(
        *(
            read_table(spark, folder, "archive_events")
            for folder in (output.folder, data_dir)
        )
    )
    push_counts = collect_sorted_rows(
        repos.repo_activity(spark, output.folder).select("repo", "owner", "push_count")
    )
    assert push_counts == [
        ("a/old", "a", 1),
        ("a/old@3", "a", 1),
        ("b/new", "b", 3),
        ("never/dated", "never", 1),
    ]
    growth_df = teams.team_growth(spark, output.folder)
    assert collect_sorted_rows(
        growth_df.select("repo", "dev_1_day", "dev_12_month")
    ) == [("b/new", 1, 1)]
    streamed_df = stream_first_contributions(spark, output.folder).select(
        "repo", "login"
    )
    assert collect_sorted_rows(streamed_df) == [
        ("a/old", "ann"),
        ("a/old@3", "ann"),
        ("b/new", "ann"),
        ("b/new", "bob"),
    ]


def test_follow_distances_on_star_with_chain_without_broadcast(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(distances, "STEPS_PER_MERGE", 2)
    monkeypatch.setattr(distances, "fits_broadcast", lambda _: False)
    edges = [
        *((f"fan{n}", "hub") for n in range(5)),
        *pairwise([*"cba", "fan0"]),
        ("fan1", "c"),
        ("hub", "far"),
    ]
    distances_df = graphs.follow_distances(
        spark, tables(archive_events=[follow(None, *edge) for edge in edges])
    )
    expected = {
        "hub": 0,
        **{f"fan{n}": 1 for n in range(5)},
        "a": 2,
        "b": 3,
        "c": 4,
        "far": None,
    }
    assert collect_sorted_rows(distances_df.drop("hub")) == sorted(expected.items())


def reference_earliest_arrival(edges):
    """Compute each user's earliest arrival time from the hub with a Dijkstra-style search."""
    follower_counts = Counter(target for _, target in edges)
    hub = min(follower_counts, key=lambda login: (-follower_counts[login], login))
    arrival_times = {}
    heap = [(at("1970-01-01"), hub)]
    while heap:
        arrival_time, login = heapq.heappop(heap)
        if arrival_times.setdefault(login, arrival_time) == arrival_time:
            for (source, target), followed_at in edges.items():
                if (
                    target == login
                    and followed_at >= arrival_time
                    and source not in arrival_times
                ):
                    heapq.heappush(heap, (followed_at, source))
    logins = {login for edge in edges for login in edge}
    return [
        (
            login,
            hub,
            login in arrival_times,
            None if login == hub else arrival_times.get(login),
        )
        for login in logins
    ]


def test_earliest_reach_matches_reference_implementation(spark, tables, monkeypatch):
    monkeypatch.setattr(temporal, "STEPS_PER_MERGE", 3)
    rng, start = random.Random(10), at("2012-01-01")
    pairs = (tuple(f"p{n}" for n in rng.sample(range(60), 2)) for _ in range(260))
    edges = {pair: start + timedelta(days=rng.randrange(12)) for pair in pairs}
    edges |= {(f"p{n}", "hub"): start + timedelta(days=n) for n in range(3, 25)}
    # A multi-hop path whose edges share one timestamp arrives earlier than the direct edge.
    edges |= dict.fromkeys(
        pairwise(["p24", *"abcdef", "hub", "p24"]), start + timedelta(days=5)
    )
    events = [follow(followed_at, *pair) for pair, followed_at in edges.items()]
    events += [
        follow("2013-01-01", "f", "hub"),
        follow("2012-01-01", "hub", "hub"),
        follow(None, "undated", "hub"),
    ]
    expected = reference_earliest_arrival(edges)
    assert {reached for _, _, reached, _ in expected} == {True, False}
    assert_same_rows(
        graphs.follow_earliest_reach(spark, tables(archive_events=events)), expected
    )


def test_csv_reconciliation_lists_unmatched_events(spark, tables, output):
    csv_lines = [f"2012-03-01T00:00:00Z,ann,,,{SITE_URL}/ann/app"] * 3
    csv_lines += [f"never,ann,,,{SITE_URL}/ann/app", "2012-04-01T00:00:00Z"]
    events = [
        push("2012-03-01"),
        push(None),
        push("2012-04-01", None, None),
        event("WatchEvent", "2012-03-01"),
    ]
    data_dir = tables(
        csv_records=csv_records("pushes", "header", *csv_lines), archive_events=events
    )
    assert collect_sorted_rows(
        event_csvs.reconcile_csv_exports(spark, data_dir, output.folder).drop("kind")
    ) == [
        ("2012-03", 1, 2, 0),
        ("2012-04", 1, 0, 0),
        ("unknown", 0, 1, 1),
    ]
    unmatched_df = output.read("unmatched_events").select(
        "created_at", "n_csv", "n_store"
    )
    assert collect_sorted_rows(unmatched_df) == [(None, 1, 1), (at("2012-03-01"), 3, 1)]


def test_rank_correlations_use_pairwise_complete_rows(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            n,
            n // 9,
            rng.choice([None, 0.0, n / 7, 1e-8]),
            None if n % 3 else -n,
            4,
            None,
        )
        for n in range(90)
    ]
    df = create_small_dataframe(
        spark, rows, "id int, a int, b double, c int, same int, missing int"
    )
    pandas_df = pd.DataFrame(rows, columns=df.columns, dtype=float).round(6)
    expected = pandas_df.corr("spearman")
    actual = collect_sorted_rows(compute_rank_correlations(df, "id", df.columns[1:]))
    assert len(actual) == 10
    for col_a, col_b, count, correlation in actual:
        assert count == len(pandas_df[[col_a, col_b]].dropna())
        assert correlation == (
            None
            if pd.isna(expected[col_a][col_b])
            else pytest.approx(expected[col_a][col_b])
        )
