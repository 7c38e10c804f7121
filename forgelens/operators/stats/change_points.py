"""Change point detection for daily shares using optimal partitioning (Killick, Fearnhead and Eckley, 2012).

Each daily series is split into segments of constant share, minimizing the binomial deviance plus a penalty
per change point. This detects any number of changes, both transient and persistent.
A series has one entry per day, so its size is bounded by the date range regardless of event volume.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_type

from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize

# Events on the same day are not independent. This intra-day correlation caps a day's effective sample size at
# 100 events, so that normal fluctuations on a high-traffic site are not detected as change points.
DAY_CORRELATION = 0.01

_CHANGE_POINTS_TYPE = pa.list_(
    pa.struct(
        {
            "last_day_before": pa.date32(),
            "first_day_after": pa.date32(),
            "share_before": pa.float64(),
            "share_after": pa.float64(),
            "n_before": pa.int64(),
            "n_after": pa.int64(),
        }
    )
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_share_change_points(
    hits: DataFrame,
    totals: DataFrame,
    group_keys: Sequence[str],
    min_change: float,
    penalty: float,
) -> DataFrame:
    """Return one row per change point where a series' share of its group shifts by at least ``min_change``.

    ``totals`` holds the count ``n`` per group and ``day``. ``hits`` holds the same count per series, keyed by its
    remaining columns. Days missing from ``hits`` have a share of 0. The output has the series keys, the group's
    days on either side of the change point, and the share and group total of the segments before and after it.
    """
    if not 0 < min_change <= 1 or penalty <= 0:
        raise ValueError(
            "a jump lies above 0 and at most at 1, and a cut needs a penalty"
        )
    series_keys = hits.drop("day", "n").columns
    daily_counts = sort_array(collect_list(struct("day", "n")))
    group_totals = materialize(
        totals.groupBy(*group_keys).agg(daily_counts.alias("totals"))
    )
    joined = skew_join(
        materialize(hits.groupBy(*series_keys).agg(daily_counts.alias("hits"))),
        group_totals,
        group_keys,
    )

    @arrow_udf(from_arrow_type(_CHANGE_POINTS_TYPE))
    def find_change_points(hits_batch: pa.Array, totals_batch: pa.Array) -> pa.Array:
        change_points = (
            _iter_change_points(
                daily_hits.values, daily_totals.values, min_change, penalty
            )
            for daily_hits, daily_totals in zip(hits_batch, totals_batch)
        )
        return pa.array(list(map(list, change_points)), _CHANGE_POINTS_TYPE)

    return joined.select(
        *series_keys, find_change_points("hits", "totals").alias("jumps")
    ).select(*series_keys, inline("jumps"))


def find_optimal_segments(
    hits: np.ndarray, totals: np.ndarray, penalty: float
) -> list[int]:
    """Return the segment start indices of the minimum-cost segmentation, beginning with 0."""
    weights = 1 / (1 + (totals - 1) * DAY_CORRELATION)
    prefix_sums = np.pad(
        np.cumsum([hits * weights, (totals - hits) * weights], axis=1), [(0, 0), (1, 0)]
    )
    min_cost = np.zeros(len(hits) + 1)
    last_start = np.zeros(len(hits) + 1, int)
    candidates = np.array([0])
    for end in range(1, len(hits) + 1):
        costs = min_cost[candidates] + _deviance(
            prefix_sums[:, [end]] - prefix_sums[:, candidates]
        )
        min_cost[end], last_start[end] = (
            costs.min() + penalty,
            candidates[costs.argmin()],
        )
        # PELT pruning: a candidate more than one penalty above the best cost can never beat a change point here.
        candidates = np.append(candidates[costs <= min_cost[end]], end)
    starts = [len(hits)]
    while starts[-1]:
        starts.append(int(last_start[starts[-1]]))
    return starts[:0:-1]


def _deviance(outcomes: np.ndarray) -> np.ndarray:
    """Return -2 times the maximized binomial log-likelihood for each column of (hits, misses)."""
    return -2 * (
        outcomes * np.log(np.where(outcomes > 0, outcomes / outcomes.sum(axis=0), 1))
    ).sum(axis=0)


def _iter_change_points(
    daily_hits: pa.StructArray,
    daily_totals: pa.StructArray,
    min_change: float,
    penalty: float,
) -> Iterator[tuple]:
    days, totals = (
        field.to_numpy(zero_copy_only=False) for field in daily_totals.flatten()
    )
    hit_days, hit_counts = (
        field.to_numpy(zero_copy_only=False) for field in daily_hits.flatten()
    )
    hits = np.zeros_like(totals)
    hits[np.searchsorted(days, hit_days)] = hit_counts
    starts = find_optimal_segments(hits, totals, penalty)
    days = days.astype(int).tolist()
    segment_totals = np.add.reduceat(totals, starts)
    shares = np.add.reduceat(hits, starts) / segment_totals
    for segment_idx in np.flatnonzero(np.abs(np.diff(shares)) >= min_change):
        change_idx = starts[segment_idx + 1]
        adjacent = slice(segment_idx, segment_idx + 2)
        yield days[change_idx - 1], days[change_idx], *shares[
            adjacent
        ], *segment_totals[adjacent]
