"""Smooth star count against a team predictor using penalized cubic splines (Eilers and Marx, 1996).

At most four basis functions are nonzero at any point, so Spark aggregates the observations into a small block
of sums per segment. Penalty selection and solving then use a fixed-size matrix, regardless of input size.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, least, lit

from forgelens.functions.values import is_finite
from forgelens.operators.skew import skew_join
from forgelens.operators.stats.regression import (
    compute_moments_per_url,
    filter_starred_projects,
    get_team_predictors,
)
from forgelens.operators.stats.survival import Z_95
from forgelens.sources.scratch import create_small_dataframe, materialize_with_metrics

NUM_SEGMENTS = 12
_BASIS_SIZE = NUM_SEGMENTS + 3
_SCHEMA = """
    predictor string, point int, x double, fit double, std_err double, ci_lower double, ci_upper double,
    n bigint, degrees_of_freedom double
"""


def fit_smooth_trends(
    projects: DataFrame, sample: DataFrame, points: int = 80
) -> DataFrame:
    """Return fitted star counts and 95% confidence intervals at evenly spaced ``points`` over each predictor's range.

    Predictors with fewer than three pairs or fewer than two distinct values are omitted.
    """
    star_moments = compute_moments_per_url(
        filter_starred_projects(projects),
        {"stars": col("stargazers_count")},
        "projects",
    )
    rows = []
    for name, predictor in get_team_predictors().items():
        grouped_teams = sample.filter(is_finite(predictor)).groupBy(
            "repository_url", predictor.alias("x")
        )
        observations = skew_join(
            grouped_teams.agg(count("*").alias("teams")),
            star_moments,
            ["repository_url"],
        ).select(
            "x",
            col("stars.mean").alias("y"),
            col("stars_with_stars").alias("variance"),
            (col("teams") * col("projects")).alias("weight"),
        )
        rows += [(name, *row) for row in fit_penalized_spline(observations, points)]
    return create_small_dataframe(projects.sparkSession, rows, _SCHEMA)


def fit_penalized_spline(observations: DataFrame, points: int) -> list[tuple]:
    """Fit a P-spline to pre-aggregated rows, each with a count ``weight``, mean ``y`` and ``variance`` at ``x``."""
    weight = col("weight")
    observations, metrics = materialize_with_metrics(
        observations,
        n=F.sum(weight),
        least=F.min("x"),
        most=F.max("x"),
        total=F.sum(weight * col("y")),
    )
    n = metrics["n"] or 0
    if n < 3 or metrics["least"] == metrics["most"]:
        return []
    mean = metrics["total"] / n
    segment_width = (metrics["most"] - metrics["least"]) / NUM_SEGMENTS
    normal_equations = _build_normal_equations(
        observations, (col("x") - metrics["least"]) / segment_width, col("y") - mean
    )
    coefficients, covariance, dof = _penalized_fit(*normal_equations, n)
    curve = []
    for point_idx, position in enumerate(np.linspace(0, NUM_SEGMENTS, points).tolist()):
        segment = min(int(position), NUM_SEGMENTS - 1)
        basis = np.array(_bspline_basis(position - segment))
        basis_slice = slice(segment, segment + 4)
        fit = float(mean + basis @ coefficients[basis_slice])
        std_err = float(np.sqrt(basis @ covariance[basis_slice, basis_slice] @ basis))
        x = metrics["least"] + position * segment_width
        curve.append(
            (
                point_idx,
                x,
                fit,
                std_err,
                fit - Z_95 * std_err,
                fit + Z_95 * std_err,
                n,
                dof,
            )
        )
    return curve


def _bspline_basis(t):
    """Evaluate a segment's four cubic B-splines at ``t`` in [0, 1], which may be a scalar or a Column."""
    s = 1 - t
    return [
        s * s * s / 6,
        (3 * t * t * (t - 2) + 4) / 6,
        (3 * s * s * (s - 2) + 4) / 6,
        t * t * t / 6,
    ]


def _build_normal_equations(
    observations: DataFrame, position: Column, y: Column
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assemble B'B, B'y and y'y for the spline basis B from per-segment aggregates."""
    segment = least(floor(position), lit(NUM_SEGMENTS - 1))
    weight = col("weight")
    with_basis = observations.withColumns(
        {
            "segment": segment,
            "basis": array(*_bspline_basis(position - segment)),
            "y": y,
        }
    )
    basis = [col("basis")[idx] for idx in range(4)]
    segment_sums = with_basis.groupBy("segment").agg(
        array(*(F.sum(weight * a * b) for a, b in product(basis, repeat=2))).alias(
            "gram"
        ),
        array(*(F.sum(weight * a * col("y")) for a in basis)).alias("moments"),
        F.sum(weight * (col("y") * col("y") + col("variance"))).alias("squares"),
    )
    gram = np.zeros((_BASIS_SIZE, _BASIS_SIZE))
    moments = np.zeros(_BASIS_SIZE)
    sum_squares = 0.0
    for row in segment_sums.collect():
        basis_slice = slice(row.segment, row.segment + 4)
        gram[basis_slice, basis_slice] += np.reshape(row.gram, (4, 4))
        moments[basis_slice] += row.moments
        sum_squares += row.squares
    return gram, moments, sum_squares


def _penalized_fit(
    gram: np.ndarray, moments: np.ndarray, sum_squares: float, n: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Select the penalty by generalized cross-validation; return coefficients, covariance and degrees of freedom."""
    second_diff = np.diff(np.eye(_BASIS_SIZE), 2, axis=0)
    candidates = []
    for penalty in np.geomspace(1e4 * n, max(1e-3, 1e-10 * n), 120):
        inverse = np.linalg.inv(gram + penalty * second_diff.T @ second_diff)
        coefficients = inverse @ moments
        dof = float(np.trace(inverse @ gram))
        rss = max(
            sum_squares
            - 2 * coefficients @ moments
            + coefficients @ gram @ coefficients,
            0.0,
        )
        if n - dof > 0.5:
            gcv_score = rss / (n - dof) ** 2
            candidates.append((gcv_score, coefficients, inverse * rss / (n - dof), dof))
    return min(candidates, key=lambda candidate: candidate[0])[1:]
