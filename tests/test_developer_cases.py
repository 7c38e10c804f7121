"""Tests for developer jobs against hand-computed results, covering ties, nulls and re-imports."""

from __future__ import annotations

from forgelens.plans import hours
from tests.building import (
    at,
    make_http_capture,
    follow,
    page,
    push,
    reimported,
)
from tests.comparing import collect_sorted_rows


def test_profile_commit_hours(spark, tables):
    def make_profile(login, utc_offset, *push_histograms, status=200):
        usage = {
            "events": [
                *(
                    {"type": "PushEvent", "day": hourly_counts}
                    for hourly_counts in push_histograms
                ),
                {"type": "ForkEvent", "day": [0, 9]},
            ]
        }
        return make_http_capture(
            status, user_name=login, timezone=utc_offset, usage=usage
        )

    profiles = [
        make_profile("ann", 9, [9]),
        make_profile("ann", 2, [9], [None, 1, 4, 4]),
        make_profile("ann", 5, [9], status=502),
    ]
    profiles += [make_profile("bob", None, [0, 0]), make_profile("cy", 1, [5], [None])]
    profiles += [make_profile("dee", 1), make_profile("idle", 1, [1])]
    event_rows = [
        push(None, login) for login in ("ann", "ann", "bob", "cy", "dee", "eve", None)
    ]
    assert collect_sorted_rows(
        hours.profile_commit_hours(
            spark, tables(archive_events=event_rows, usage_profiles=profiles)
        )
    ) == [
        ("ann", 2, 2),
        ("bob", 0, None),
        *((login, None, None) for login in ("cy", "dee", "eve")),
    ]


def test_local_commit_hours(spark, tables):
    utc_offsets = [("ann", 0), ("ann", 14), ("bob", -12), ("cy", 15), ("dee", None)]
    sunday_push = push("2012-01-01T10:30", size=2)
    event_rows = [
        sunday_push,
        reimported(sunday_push),
        push("2012-01-02T12:00", "bob", size=None),
    ]
    event_rows += [
        push("2012-01-02T11:59", login) for login in ("bob", "cy", "dee", "eve")
    ] + [push(None)]
    profiles = [
        make_http_capture(user_name=login, timezone=utc_offset)
        for login, utc_offset in utc_offsets
    ]
    data_dir = tables(archive_events=event_rows, usage_profiles=profiles)
    assert collect_sorted_rows(hours.local_commit_hours(spark, data_dir)) == [
        (1, 0, 3, 4, 2),
        (7, 23, 1, 1, 1),
    ]
