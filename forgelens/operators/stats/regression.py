"""Least-squares regressions of a project's star count on team attributes and repository settings.

Projects and team averages have a many-to-many relationship on repository URL. To avoid a join explosion,
each side is pre-aggregated to per-URL moments, from which the moments of the full join are derived.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    ln,
    struct,
    try_divide,
    when,
)

from forgelens.functions.values import all_of, is_finite, all_not_null
from forgelens.sources.scratch import create_small_dataframe, materialize_with_metrics

REPO_SETTINGS = ("fork", "has_wiki", "has_issues", "has_downloads")
_SINGULARITY_TOLERANCE = 1e-11


def get_team_predictors() -> dict[str, Column]:
    """Return the team predictor expressions; ``log_followers`` is null where the logarithm is undefined."""
    return {
        "work_for_company": col("average_work_for_company"),
        "log_followers": ln("average_followers"),
    }


def filter_starred_projects(projects: DataFrame) -> DataFrame:
    """Return the projects with at least one star."""
    return projects.filter(col("stargazers_count") > 0)


def compute_moments_per_url(
    df: DataFrame, variables: dict[str, Column], count_alias: str
) -> DataFrame:
    """Compute count, mean, min, max and covariances per repository URL, over rows where all variables are finite."""
    values = df.select(
        "repository_url",
        *(value.cast("double").alias(name) for name, value in variables.items()),
    )
    summaries = (
        struct(
            avg(name).alias("mean"),
            F.min(name).alias("least"),
            F.max(name).alias("most"),
        ).alias(name)
        for name in variables
    )
    covariances = (
        covar_pop(a, b).alias(f"{a}_with_{b}")
        for a, b in combinations_with_replacement(variables, 2)
    )
    valid_rows = values.filter(
        all_not_null("repository_url") & all_of(map(is_finite, variables))
    )
    return valid_rows.groupBy("repository_url").agg(
        count("*").alias(count_alias), *summaries, *covariances
    )


@dataclass(frozen=True)
class LeastSquaresFit:
    """Result of a least-squares fit. ``coefficients`` start with the intercept and are all None if not unique."""

    n: int
    coefficients: list[float | None]
    r2: float | None


def fit_stars_regression(
    projects: DataFrame,
    sample: DataFrame,
    team_predictors: dict[str, Column],
    settings: dict[str, Column],
) -> LeastSquaresFit:
    """Regress star count on the sample's ``team_predictors`` and the projects' ``settings``."""
    project_variables = {**settings, "stars": col("stargazers_count")}
    names = [*team_predictors, *project_variables]
    pair_count = col("teams") * col("projects")
    metric_exprs = {
        name: struct(
            try_divide(F.sum(pair_count * col(name).mean), F.sum(pair_count)).alias(
                "mean"
            ),
            (F.min(col(name).least) < F.max(col(name).most)).alias("varies"),
        )
        for name in names
    }
    join_sides = compute_moments_per_url(
        sample, team_predictors, "teams"
    ), compute_moments_per_url(
        filter_starred_projects(projects), project_variables, "projects"
    )
    url_moments, metrics = materialize_with_metrics(
        join_sides[0].join(join_sides[1], "repository_url"),
        n=F.sum(pair_count),
        **metric_exprs,
    )
    n = metrics["n"] or 0
    null_coefficients = [None] * len(names)
    if not all(metrics[name].varies for name in names[:-1]):
        return LeastSquaresFit(n, null_coefficients, None)

    means = np.array([metrics[name].mean for name in names])
    scatter = _scatter_matrix(url_moments, pair_count, dict(zip(names, means.tolist())))
    scale = np.sqrt(np.diag(scatter)[:-1])
    correlation = scatter[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return LeastSquaresFit(n, null_coefficients, None)
    slopes = np.linalg.solve(correlation, scatter[:-1, -1] / scale) / scale
    r2 = (
        float(slopes @ scatter[:-1, -1] / scatter[-1, -1])
        if metrics["stars"].varies
        else None
    )
    return LeastSquaresFit(
        n, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r2
    )


def _scatter_matrix(
    url_moments: DataFrame, pair_count: Column, means: dict[str, float]
) -> np.ndarray:
    """Compute centred cross-product sums. Within a URL, variables from opposite sides of the join are uncorrelated."""

    def sum_cross_products(a: str, b: str) -> Column:
        within_covariance = (
            col(f"{a}_with_{b}") if f"{a}_with_{b}" in url_moments.columns else 0
        )
        return F.sum(
            pair_count
            * ((col(a).mean - means[a]) * (col(b).mean - means[b]) + within_covariance)
        )

    upper = np.zeros((len(means), len(means)))
    sums = url_moments.agg(
        *(sum_cross_products(a, b) for a, b in combinations_with_replacement(means, 2))
    ).first()
    upper[np.triu_indices(len(means))] = tuple(sums)
    return upper + np.triu(upper, 1).T


def count_starred_pairs(projects: DataFrame, sample: DataFrame) -> int:
    """Count the (starred project, sample row) pairs that match on repository URL."""
    join_sides = compute_moments_per_url(sample, {}, "teams"), compute_moments_per_url(
        filter_starred_projects(projects), {}, "projects"
    )
    return (
        join_sides[0]
        .join(join_sides[1], "repository_url")
        .agg(F.sum(col("teams") * col("projects")))
        .first()[0]
        or 0
    )


def fit_simple_regressions(projects: DataFrame, sample: DataFrame) -> DataFrame:
    """Fit a simple linear regression per team predictor, using the pairs where that predictor is defined."""
    fits = {
        name: fit_stars_regression(projects, sample, {name: predictor}, {})
        for name, predictor in get_team_predictors().items()
    }
    rows = [
        (name, fit.n, fit.coefficients[1], fit.coefficients[0], fit.r2)
        for name, fit in fits.items()
    ]
    return create_small_dataframe(
        projects.sparkSession,
        rows,
        "predictor string, n bigint, slope double, intercept double, r2 double",
    )


def fit_multiple_regression(projects: DataFrame, sample: DataFrame) -> DataFrame:
    """Fit a multiple regression on both team predictors and the four settings, returning one row per term."""
    flags = {name: col(f"repository_{name}") for name in REPO_SETTINGS}
    settings = {
        name: when(flag == "true", 1).when(flag == "false", 0)
        for name, flag in flags.items()
    }
    team_predictors = get_team_predictors()
    fit = fit_stars_regression(projects, sample, team_predictors, settings)
    rows = [
        (term, coefficient, fit.n, fit.r2)
        for term, coefficient in zip(
            ["intercept", *team_predictors, *settings], fit.coefficients
        )
    ]
    return create_small_dataframe(
        projects.sparkSession,
        rows,
        "term string, coefficient double, n bigint, r2 double",
    )
