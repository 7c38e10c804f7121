"""Cox proportional hazards model with two binary covariates, using Breslow's method for ties."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, ln, struct, when

from forgelens.operators.ordered import OrderedRows, running_sum
from forgelens.sources.scratch import (
    create_small_dataframe,
    materialize,
    materialize_with_metrics,
)

# All four combinations of the two covariates; an issue's ``pattern`` is an index into this array.
COVARIATE_PATTERNS = np.array([(0, 0), (1, 0), (0, 1), (1, 1)])
_CONVERGENCE_TOLERANCE = 1e-7


def estimate_hazard_ratios(
    durations: DataFrame, covariates: tuple[str, str]
) -> DataFrame:
    """Return the issue count, closed issue count and hazard ratio for each covariate.

    ``durations`` must contain ``duration_us``, ``closed`` and the two boolean covariates. Both hazard ratios
    are null if the partial likelihood has no unique finite maximum.
    """
    closed = col("closed")
    duration = col("duration_us")
    pattern = col("pattern")
    metric_exprs = {}
    for idx in range(len(COVARIATE_PATTERNS)):
        metric_exprs[f"pattern_{idx}"] = struct(
            count_if(pattern == idx).alias("issues"),
            count_if((pattern == idx) & closed).alias("closed"),
            F.min(when((pattern == idx) & closed, duration)).alias("first_closing"),
            F.max(when(pattern == idx, duration)).alias("longest"),
        )
    encoded_pattern = (
        col(covariates[0]).cast("int") + 2 * col(covariates[1]).cast("int")
    ).alias("pattern")
    issues, metrics = materialize_with_metrics(
        durations.select(duration, closed, encoded_pattern), **metric_exprs
    )
    pattern_stats = [metrics[name] for name in metric_exprs]
    n_issues = np.array([row.issues for row in pattern_stats]) @ COVARIATE_PATTERNS
    n_closed = np.array([row.closed for row in pattern_stats]) @ COVARIATE_PATTERNS
    hazard_ratios = (
        np.exp(_maximize_likelihood(_build_risk_sets(issues), n_closed)).tolist()
        if _has_finite_mle(pattern_stats)
        else [None, None]
    )
    rows = zip(covariates, n_issues.tolist(), n_closed.tolist(), hazard_ratios)
    return create_small_dataframe(
        durations.sparkSession,
        rows,
        "term string, n_issues bigint, n_closed bigint, hazard_ratio double",
    )


def _has_finite_mle(pattern_stats: list) -> bool:
    """Check that the likelihood eventually decreases in every direction, so a unique finite MLE exists.

    It never decreases along a direction in which no closed issue has a lower linear predictor than an issue
    in its risk set. With binary covariates, only the axes and diagonals need to be checked.
    """
    contrasts = [
        COVARIATE_PATTERNS[i] - COVARIATE_PATTERNS[j]
        for (i, event_stats), (j, at_risk_stats) in product(
            enumerate(pattern_stats), repeat=2
        )
        if event_stats.closed
        and at_risk_stats.issues
        and event_stats.first_closing <= at_risk_stats.longest
    ]
    directions = (
        direction for direction in product((-1, 0, 1), repeat=2) if any(direction)
    )
    return all(
        any(contrast @ direction < 0 for contrast in contrasts)
        for direction in directions
    )


def _build_risk_sets(issues: DataFrame) -> DataFrame:
    """Count the issues at risk per covariate pattern at each duration with nonzero ``closings``."""
    pattern_indices = range(len(COVARIATE_PATTERNS))
    exit_counts = (
        count_if(col("pattern") == idx).alias(f"ending_{idx}")
        for idx in pattern_indices
    )
    duration_counts = issues.groupBy("duration_us").agg(
        count_if("closed").alias("closings"), *exit_counts
    )
    at_risk = {
        f"at_risk_{idx}": running_sum(f"ending_{idx}") for idx in pattern_indices
    }
    risk_table = (
        OrderedRows.of(duration_counts, [], ["duration_us"])
        .from_here_on(**at_risk)
        .rows
    )
    return materialize(
        risk_table.filter(col("closings") > 0).select("closings", *at_risk)
    )


def _maximize_likelihood(risk_sets: DataFrame, n_closed: np.ndarray) -> np.ndarray:
    """Estimate the coefficients by Newton's method with step halving; each evaluation runs one aggregation."""
    beta = np.zeros(2)
    log_likelihood, step = _evaluate_likelihood(risk_sets, n_closed, beta)
    while np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        next_log_likelihood, next_step = _evaluate_likelihood(
            risk_sets, n_closed, beta + step
        )
        if next_log_likelihood >= log_likelihood - 1e-12 * abs(log_likelihood):
            beta = beta + step
            log_likelihood = next_log_likelihood
            step = next_step
        else:
            step = step / 2
    return beta + step


def _evaluate_likelihood(
    risk_sets: DataFrame, n_closed: np.ndarray, beta: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partial likelihood and Newton step at ``beta``, capping the step size for stability."""
    risk_00, risk_10, risk_01, risk_11 = (
        col(f"at_risk_{idx}") * weight
        for idx, weight in enumerate(np.exp(COVARIATE_PATTERNS @ beta).tolist())
    )
    total_risk = risk_00 + risk_10 + risk_01 + risk_11
    p = (risk_10 + risk_11) / total_risk
    q = (risk_01 + risk_11) / total_risk
    terms: list[Column] = [
        ln(total_risk),
        p,
        q,
        p * (1 - p),
        risk_11 / total_risk - p * q,
        q * (1 - q),
    ]
    log_total, *expected, pp, pq, qq = risk_sets.agg(
        *(F.sum(col("closings") * term) for term in terms)
    ).first()
    step = np.linalg.solve([[pp, pq], [pq, qq]], n_closed - expected)
    return n_closed @ beta - log_total, step / max(1.0, np.abs(step).max() / 2)
