"""Tests for archive format change detection, using a brute-force reference and synthetic archives."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.operators.stats.change_points import (
    DAY_CORRELATION,
    find_optimal_segments,
)
from forgelens.plans.archive import archive_field_catalog, archive_format_changes
from tests.building import make_archive_file_rows, make_gzip_archive
from tests.comparing import assert_same_rows, collect_sorted_rows


def reference_cost(daily_counts, starts, penalty):
    cost = penalty * len(starts)
    for start, end in pairwise([*starts, len(daily_counts)]):
        weighted = [
            [n / (1 + (sum(day) - 1) * DAY_CORRELATION) for n in day]
            for day in daily_counts[start:end]
        ]
        outcome_totals = list(map(sum, zip(*weighted)))
        cost -= 2 * sum(
            n * math.log(n / sum(outcome_totals)) for n in outcome_totals if n
        )
    return cost


def day(offset):
    return date(2012, 3, 1) + timedelta(offset)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 40)] * 2).filter(any), min_size=1, max_size=8),
    st.floats(0.5, 30),
)
def test_segmentation_cost_matches_brute_force_minimum(days, penalty):
    hits, misses = np.array(days).T
    segmentations = (
        [0, *splits]
        for count in range(len(days))
        for splits in combinations(range(1, len(days)), count)
    )
    min_cost = min(reference_cost(days, starts, penalty) for starts in segmentations)
    assert reference_cost(
        days, find_optimal_segments(hits, hits + misses, penalty), penalty
    ) == pytest.approx(min_cost)


def test_segmentation_ignores_high_volume_noise_but_detects_outlier_day():
    rng = random.Random(3)
    totals = np.full(1000, 10**7)
    hits = np.array([int(10**7 * rng.gauss(0.6, 0.03)) for _ in totals])
    assert find_optimal_segments(hits, totals, 20) == [0]
    hits[400] = 0
    assert find_optimal_segments(hits, totals, 20) == [0, 400, 401]


def test_detects_field_additions_removals_and_type_changes(
    spark, tables, output, as_if_large
):
    def make_document(offset, index):
        fields = {"type": "PushEvent", "created_at": f"{day(offset)}T23:30:00Z"}
        fields["actor"] = {} if offset < 5 or (offset, index) == (9, 0) else "ann"
        return (
            fields
            | ({"trial": [1]} if offset in (2, 3) else {})
            | ({"steady": 1} if index % 2 else {})
        )

    pushes = [
        make_document(offset, index)
        for offset in (0, 1, 2, 3, 4, 8, 9)
        for index in range(20)
    ]
    watches = [
        {"type": "WatchEvent", "created_at": f"{day(6)}T00:00:00Z", "actor": "bob"}
    ] * 30
    archive_field_catalog(
        spark,
        tables(archive_files=make_archive_file_rows(a=make_gzip_archive(*pushes[:70]))),
        output.folder,
    )
    data_dir = tables(
        archive_files=make_archive_file_rows(
            b=make_gzip_archive(*pushes[70:], *watches)
        )
    )
    trial = [
        (day(1), day(2), 0.0, 1.0, 40, 40, "appeared"),
        (day(3), day(4), 1.0, 0.0, 40, 60, "vanished"),
    ]
    expected = [
        ("$.actor", "object", day(4), day(8), 1.0, 1 / 40, 100, 40, "fell"),
        ("$.actor", "string", day(4), day(8), 0.0, 39 / 40, 100, 40, "appeared"),
        *(
            (*field, *change)
            for field in [("$.trial", "array"), ("$.trial[]", "number")]
            for change in trial
        ),
    ]
    assert_same_rows(
        archive_format_changes(spark, data_dir, output.folder),
        [("PushEvent", *row) for row in expected],
    )
    with pytest.raises(ValueError, match="jump"):
        archive_format_changes(spark, data_dir, output.folder, min_jump=0)


def test_detects_march_2012_format_change_in_sample_archives(spark, sample_dir):
    changes = archive_format_changes(spark, sample_dir).filter(
        "event_type = 'PushEvent'"
    )
    actual = collect_sorted_rows(
        changes.select("field_path", "json_type", "last_day_before", "first_day_after")
    )
    assert {
        ("$.actor", "object"),
        ("$.actor", "string"),
        ("$.repository", "object"),
    } <= {row[:2] for row in actual}
    assert all(
        before <= date(2012, 3, 11) <= after
        for path, _, before, after in actual
        if path == "$.repository"
    )
