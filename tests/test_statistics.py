"""Tests for models and estimates against direct computations, known results and held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from forgelens import equivalent_sql
from forgelens.functions.times import DAY
from forgelens.operators.stats.hazard import estimate_hazard_ratios
from forgelens.operators.stats.smoothing import fit_penalized_spline
from forgelens.operators.stats.survival import survival_at, survival_curve
from forgelens.operators.stats.workdays import refine_centroids
from forgelens.plans import events, hours, issues, projects
from forgelens.sources.scratch import create_small_dataframe
from tests.building import (
    at,
    make_http_capture,
    make_issue_event,
    push,
    read_rows,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_records_by_key,
    collect_sorted_rows,
)

SETTINGS = ("fork", "has_wiki", "has_issues", "has_downloads")


def make_durations_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(int(days * DAY), closed) for days, closed in rows],
        "duration_us bigint, closed boolean",
    )


def run_equivalent_sql(data_dir, query_name):
    return (
        connect_duckdb(data_dir)
        .sql(equivalent_sql.build_statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def test_survival_matches_published_estimates(spark):
    """Check survival against the textbook estimates for the treatment group of Freireich et al. (1963)."""
    event_times = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censoring_times = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    trial_df = make_durations_df(
        spark,
        *((days, True) for days in event_times),
        *((days, False) for days in censoring_times),
    )
    assert collect_sorted_rows(survival_at(trial_df, [5, 6, 23, 36])) == [
        (5, 21, 0, 1.0, 0.0, 1.0, 1.0),
        pytest.approx((6, 21, 3, 0.857, 0.0764, 0.720, 1.0), abs=1e-3),
        pytest.approx((23, 6, 6, 0.448, 0.1346, 0.249, 0.807), abs=1e-3),
    ]


def test_confidence_interval_is_null_when_survival_reaches_zero(spark):
    curve = collect_sorted_rows(
        survival_curve(make_durations_df(spark, (0, False), (1, True), (1, True)))
    )
    assert curve == [
        (0, 0.0, 3, 0, 1, 1.0, 0.0, 1.0, 1.0),
        (DAY, 1.0, 2, 2, 0, 0.0, None, None, None),
    ]


def test_hazard_ratios_solve_the_score_equations(spark, sample_dir):
    label_flags = {
        row["issue"]: (row["bug"], row["feature"])
        for row in run_equivalent_sql(sample_dir, "issue_label_groups")
    }
    duration_rows = run_equivalent_sql(sample_dir, "issue_durations")
    covariates = np.array(
        [label_flags.get(row["issue"], (0, 0)) for row in duration_rows], dtype=float
    )
    durations, closed = (
        np.array([row[column] for row in duration_rows])
        for column in ("duration_us", "closed")
    )
    _, n_issues, n_closed, hazard_ratios = zip(
        *collect_sorted_rows(issues.issue_hazard_model(spark, sample_dir))
    )
    weights = (durations[None, :] >= durations[closed, None]) * np.exp(
        covariates @ np.log(hazard_ratios)
    )
    assert (weights @ covariates / weights.sum(1, keepdims=True)).sum(
        0
    ) == pytest.approx(covariates[closed].sum(0), rel=1e-9)
    assert (list(n_issues), list(n_closed)) == (
        covariates.sum(0).tolist(),
        covariates[closed].sum(0).tolist(),
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [(1, True, True, False), (2, True, False, True), (2, True, False, False)],
            id="bugs close first",
        ),
        pytest.param(
            [(1, True, True, True), (1, True, False, False)], id="terms coincide"
        ),
        pytest.param(
            [(1, True, True, False), (1, True, False, False)], id="no features"
        ),
        pytest.param(
            [(1, False, True, False), (1, False, False, True)], id="nothing closed"
        ),
    ],
)
def test_hazard_ratios_are_null_without_unique_likelihood_maximum(spark, rows):
    durations_df = create_small_dataframe(
        spark, rows, "duration_us bigint, closed boolean, bug boolean, feature boolean"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            estimate_hazard_ratios(durations_df, ("bug", "feature"))
        )
    ] == [None, None]


def make_sampled_projects(stars, company_share, followers, url_ids=None, flags=None):
    """Build one synthetic ``projects`` row and one ``project_sample`` row per observation."""
    url_ids = range(len(stars)) if url_ids is None else url_ids
    flags = np.ones((len(stars), 4)) if flags is None else flags
    return {
        "projects": [
            {"id": i, "repository_url": f"u{url_id}", "stargazers_count": int(stars[i])}
            | {
                f"repository_{name}": "true" if flag else "false"
                for name, flag in zip(SETTINGS, flags[i])
            }
            for i, url_id in enumerate(url_ids)
        ],
        "project_sample": [
            {
                "repository_url": f"u{url_id}",
                "average_work_for_company": company_share[i],
                "average_followers": followers[i],
            }
            for i, url_id in enumerate(url_ids)
        ],
    }


def test_multiple_regression_matches_least_squares_on_joined_rows(spark, tables):
    rng = np.random.default_rng(0)
    stars = rng.integers(0, 50, 90)
    company_share = rng.random(90)
    followers = rng.integers(0, 30, 90).astype(float)
    url_ids = np.minimum(rng.integers(0, 45, 90), 30)
    flags = rng.integers(0, 2, (90, 4))
    company_share[:3] = math.nan, math.inf, -math.inf
    joined_rows = [
        (
            1,
            company_share[team_idx],
            math.log(followers[team_idx]),
            *flags[project_idx],
            stars[project_idx],
        )
        for project_idx, team_idx in np.argwhere(url_ids[:, None] == url_ids[None, :])
        if stars[project_idx] > 0
        and followers[team_idx] > 0
        and math.isfinite(company_share[team_idx])
    ]
    x = np.array(joined_rows)[:, :-1]
    y = np.array(joined_rows)[:, -1]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(x, y)
    terms = ("intercept", "work_for_company", "log_followers", *SETTINGS)
    expected = [
        (term, value, len(y), 1 - residual_sum_squares / y.var() / len(y))
        for term, value in zip(terms, coefficients)
    ]
    data_dir = tables(
        **make_sampled_projects(stars, company_share, followers, url_ids, flags)
    )
    assert_same_rows(projects.stars_multiple_regression(spark, data_dir), expected)


def test_multiple_regression_is_null_for_collinear_predictors(spark, tables):
    flags = np.repeat(np.arange(12)[:, None] % 2, 4, axis=1)
    data_dir = tables(
        **make_sampled_projects(
            range(1, 13), np.linspace(0, 1, 12), np.arange(1.0, 13), flags=flags
        )
    )
    assert {
        row[1:]
        for row in collect_sorted_rows(
            projects.stars_multiple_regression(spark, data_dir)
        )
    } == {(None, 12, None)}


def test_regression_handles_constant_values_with_team_averages_from_csv(
    spark, tables, tmp_path, output
):
    data_dir = tables(
        projects=make_sampled_projects([7, 7, 7, 0], [0.0] * 4, [0.0] * 4)["projects"]
    )
    (tmp_path / "teams.csv").write_text(
        "url,company,followers\nu0,0.1,1\nu1,0.1,3\nu2,0.1,0\nu3,0.5,9\nu9,,\n"
    )
    regression_df = projects.stars_regression(
        spark, data_dir, output.folder, team_csv=str(tmp_path / "teams.csv")
    )
    assert collect_sorted_rows(regression_df) == [
        ("log_followers", 2, 0.0, 7.0, None),
        ("work_for_company", 3, None, None, None),
    ]
    assert output.report() == {"merged_rows_with_stars": 3}


def test_smooth_trends_recover_sine_wave_and_flat_line(spark, tables):
    rng = np.random.default_rng(1)
    company_share = rng.random(3000)
    followers = np.exp(rng.random(3000) * 5)
    stars = 500 + 200 * np.sin(7 * company_share) + rng.normal(0, 40, 3000)
    curves = projects.stars_smooth_trend(
        spark, tables(**make_sampled_projects(stars, company_share, followers))
    ).toPandas()
    sine_curve, flat_curve = (
        curves[curves.predictor == name]
        for name in ("work_for_company", "log_followers")
    )
    expected = 500 + 200 * np.sin(7 * sine_curve.x)
    assert len(sine_curve) == len(flat_curve) == 80
    assert (sine_curve.x.min(), sine_curve.x.max()) == pytest.approx(
        (company_share.min(), company_share.max())
    )
    assert (sine_curve.fit - expected).abs().max() < 15
    assert (sine_curve.ci_upper - sine_curve.ci_lower).median() < 15
    assert (flat_curve.fit - stars.mean()).abs().max() < 25


def test_spline_confidence_bands_have_95_percent_coverage(spark):
    """Measure coverage over many samples, because errors along a single curve are correlated."""
    rng, covered = np.random.default_rng(1), []
    for _ in range(20):
        rows = [
            (x, 200 * math.sin(7 * x) + rng.normal(0, 40), 0.0, 1)
            for x in rng.random(1000).tolist()
        ]
        curve = fit_penalized_spline(
            create_small_dataframe(
                spark, rows, "x double, y double, variance double, weight bigint"
            ),
            points=40,
        )
        covered += [
            lower <= 200 * math.sin(7 * x) <= upper
            for _, x, _, _, lower, upper, _, _ in curve
        ]
    assert np.mean(covered) == pytest.approx(0.95, abs=0.04)


def test_close_prediction_beats_random_baseline(spark, sample_dir, output):
    predictions = collect_sorted_rows(
        issues.issue_close_prediction(spark, sample_dir, output.folder)
    )
    histories = defaultdict(lambda: defaultdict(list))
    for row in run_equivalent_sql(sample_dir, "resolved_events"):
        if (
            row["type"] == "IssuesEvent"
            and row["issue"] is not None
            and row["created_at"]
            and row["payload"]
        ):
            histories[row["issue"]][row["payload"]["action"]].append(row["created_at"])
    opened_at_by_issue = {
        issue: min(action_times["opened"])
        for issue, action_times in histories.items()
        if action_times["opened"]
    }
    assert [row[:3] for row in predictions] == sorted(
        (
            issue,
            opened_at,
            any(
                0 <= (closed_at - opened_at).total_seconds() <= 30 * 86_400
                for closed_at in histories[issue]["closed"]
            ),
        )
        for issue, opened_at in opened_at_by_issue.items()
        if at("2013-07-01") <= opened_at < at("2013-12-01")
    )
    positive_scores, negative_scores = (
        np.array([row[3] for row in predictions if row[2] == outcome])
        for outcome in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert output.report()["area_under_roc"] == pytest.approx(auc)
    assert auc > 0.56


def test_close_prediction_does_not_leak_future_events(spark, sample_dir, tmp_path):
    cutoff = at("2013-09-01")
    events_before_cutoff = [
        row
        for row in read_rows(sample_dir, "archive_events")
        if row["created_at"] and row["created_at"] < cutoff
    ]
    data_dir = write_tables(
        tmp_path,
        archive_events=events_before_cutoff,
        issue_labels=read_rows(sample_dir, "issue_labels"),
    )
    truncated_result_df = issues.issue_close_prediction(spark, data_dir).select(
        "issue", "probability"
    )
    full_result_df = issues.issue_close_prediction(
        spark, sample_dir, predict_until="2013-09-01"
    ).select("issue", "probability")
    assert_same_rows(truncated_result_df, full_result_df)


def test_close_prediction_without_training_data(spark, tables):
    data_dir = tables(
        archive_events=[
            make_issue_event(1, "opened", "2013-08-01"),
            make_issue_event(1, "closed", "2013-08-31"),
        ]
    )
    assert collect_sorted_rows(issues.issue_close_prediction(spark, data_dir)) == [
        (1, at("2013-08-01"), True, 0.5)
    ]


def test_working_hour_clusters_are_stable_under_recomputed_centroids(
    spark, sample_dir, output
):
    hourly_counts = {
        row["user_name"]: (row["usage"] or {}).get("day") or []
        for row in run_equivalent_sql(sample_dir, "latest_profiles")
    }
    distributions = {
        user: np.array(counts) / sum(counts)
        for user, counts in hourly_counts.items()
        if len(counts) == 24 and None not in counts and sum(counts)
    }
    rows = collect_sorted_rows(
        hours.working_hour_clusters(spark, sample_dir, output.folder)
    )
    users, peak_hours, clusters, actual_distances = map(np.array, zip(*rows))
    assert users.tolist() == sorted(distributions)
    points = np.array([distributions[user] for user in users])
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert (peak_hours == points.argmax(1)).all()
    assert actual_distances == pytest.approx(distances[np.arange(len(users)), clusters])
    assert (distances.argmin(1) == clusters).mean() >= 0.98
    assert np.array(
        [
            centroid
            for _, _, centroid in collect_sorted_rows(output.read("cluster_shapes"))
        ]
    ) == pytest.approx(centroids)


@pytest.mark.parametrize("kinds", [1, 4, 5])
def test_rare_hourly_distributions_get_clusters_in_imbalanced_data(
    spark, tables, kinds
):
    def make_profile(user, peak_hour, count):
        return make_http_capture(
            user_name=user,
            usage={"day": [count * (peak_hour == hour) for hour in range(24)]},
        )

    valid_profiles = [make_profile(f"crowd{i}", 0, i + 1) for i in range(60)] + [
        make_profile(f"rare{i}", i, 1) for i in range(1, kinds)
    ]
    invalid_profiles = [
        make_profile("idle", 0, 0),
        make_profile("negative", 0, -1),
        make_http_capture(user_name="gap", usage={"day": [None] + [1] * 23}),
    ]
    assignments = collect_records_by_key(
        hours.working_hour_clusters(
            spark, tables(usage_profiles=valid_profiles + invalid_profiles)
        ),
        "user_name",
    )
    assert len(assignments) == len(valid_profiles)
    assert {row["cluster"] for row in assignments.values()} == set(range(min(kinds, 4)))
    assert (
        len(
            {
                row["cluster"]
                for user, row in assignments.items()
                if user.startswith("crowd")
            }
        )
        == 1
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_user_counts_are_within_tolerance(spark, sample_dir):
    logins_by_month = defaultdict(list)
    logins_by_repo = defaultdict(list)
    for row in run_equivalent_sql(sample_dir, "resolved_events"):
        if row["login"] and row["created_at"] and row["month_idx"] >= 0:
            logins_by_month[row["month_idx"]].append(row["login"])
        for scope in (row["repo"], "*") if row["login"] and row["repo"] else ():
            logins_by_repo[row["repo"].split("/")[0], scope].append(row["login"])
    seen_logins = set()
    monthly_rows = collect_sorted_rows(
        events.approx_active_developers(spark, sample_dir)
    )
    assert [row[:2] for row in monthly_rows] == sorted(
        (month, len(logins)) for month, logins in logins_by_month.items()
    )
    for month, _, estimate, cumulative_estimate in monthly_rows:
        seen_logins.update(logins_by_month[month])
        assert is_close_count(
            estimate, len(set(logins_by_month[month]))
        ) and is_close_count(cumulative_estimate, len(seen_logins))
    audience_rows = collect_sorted_rows(events.approx_repo_audience(spark, sample_dir))
    assert [row[:3] for row in audience_rows] == sorted(
        (*key, len(logins)) for key, logins in logins_by_repo.items()
    )
    assert all(
        is_close_count(estimate, len(set(logins_by_repo[owner, repo])))
        for owner, repo, _, estimate in audience_rows
    )


@pytest.mark.parametrize("simultaneous", [0, 400])
def test_approx_gap_quantiles_are_within_rank_tolerance(
    spark, sample_dir, tables, simultaneous
):
    tied_pushes = [
        push(f"2013-0{1 + i % 2}-20", "bot") for i in range(simultaneous)
    ] + [push("2014-03-01", "new")] * 2
    data_dir = tables(
        archive_events=read_rows(sample_dir, "archive_events") + tied_pushes
    )
    pushes = sorted(
        (row["login"], row["micros"], row["month_idx"])
        for row in run_equivalent_sql(data_dir, "dated_pushes")
        if row["month_idx"] >= 0
    )
    gaps_by_month = defaultdict(list)
    for previous, current in pairwise(pushes):
        if previous[0] == current[0]:
            gaps_by_month[current[2]].append((current[1] - previous[1]) / 1e6)
    quantile_rows = collect_sorted_rows(
        events.approx_push_gap_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in quantile_rows] == sorted(
        (month, len(gaps)) for month, gaps in gaps_by_month.items()
    )
    for month, n_gaps, *quantiles in quantile_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, gap in enumerate(sorted(gaps_by_month[month]), 1)
                if gap == value
            ]
            assert (
                min(abs(rank - probability * n_gaps) for rank in ranks)
                <= 0.01 * n_gaps + 1
            )


def test_empty_cluster_is_reinitialized_at_farthest_point(spark):
    distributions = [
        [float(hour == peak_hour) for hour in range(24)] for peak_hour in range(5)
    ]
    points_df = create_small_dataframe(
        spark,
        [(distribution, 1) for distribution in distributions],
        "shape array<double>, users bigint",
    )
    centroids = refine_centroids(
        points_df, [distributions[0], [9.0] * 24, [8.0] * 24], clusters=4
    )
    assert sorted(max(centroid) for centroid in centroids) == [0.5, 1.0, 1.0, 1.0]
