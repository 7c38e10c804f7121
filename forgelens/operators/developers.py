"""Build the developer tables, which combine social, activity, quality and timing metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from forgelens.functions.text import SITE_URL, extract_repo_owner
from forgelens.functions.times import (
    SECOND,
    STUDY_PERIODS,
    Periods,
    micros_between,
    utc_hour,
)
from forgelens.functions.values import named, peak_position, all_not_null, sum_or_zero
from forgelens.operators import follows, issues, quality, teams, timing
from forgelens.operators.combining import full_outer_join_all
from forgelens.operators.events import (
    ALL_CONTRIBUTIONS,
    FOLLOW,
    PUSH,
    assign_periods,
    of_type,
)
from forgelens.operators.skew import skew_join, with_group_total
from forgelens.sources.scratch import materialize

COMMENT_TYPES = {
    "commit_comments": "CommitCommentEvent",
    "issue_comments": "IssueCommentEvent",
    "review_comments": "PullRequestReviewCommentEvent",
}

_DEVELOPER_REPO_KEY = ("login", "repo")
_QUALITY_COLUMNS = ("cyclomatic_density", "maintainability")
_TIMING_COLUMNS = ("days_since_first", "days_since_last", "mean_gap_seconds")
_SOCIAL_COLUMNS = (
    "following",
    "followers",
    "developers",
    "collaborators",
    "foreign_collaborations",
    "foreign_contributions",
)
_WORK_COLUMNS = (
    "active_seconds",
    "commits",
    "discussions",
    "closed_features",
    "closed_bugs",
)


def compute_commit_shares(events: DataFrame) -> DataFrame:
    """Count pushes and commits per developer and repository, with the repository's share of the developer's commits."""
    grouped_pushes = of_type(events, PUSH, having=_DEVELOPER_REPO_KEY).groupBy(
        *_DEVELOPER_REPO_KEY
    )
    totals = count("*").alias("pushes"), sum_or_zero("payload.size").alias("commits")
    return _with_commit_share(
        grouped_pushes.agg(extract_repo_owner("repo").alias("owner"), *totals)
    )


def _with_commit_share(developer_repos: DataFrame) -> DataFrame:
    with_totals = with_group_total(
        developer_repos, ["login"], "commits", "total_commits"
    )
    return with_totals.withColumn(
        "commit_share", when(col("pushes") > 0, try_divide("commits", "total_commits"))
    )


def count_comments(events: DataFrame) -> DataFrame:
    """Count comments per developer and repository, by type and in total."""
    counts_by_type = (
        count_if(col("type") == event_type).alias(name)
        for name, event_type in COMMENT_TYPES.items()
    )
    comments = of_type(events, list(COMMENT_TYPES.values()), having=_DEVELOPER_REPO_KEY)
    return comments.groupBy(*_DEVELOPER_REPO_KEY).agg(
        *counts_by_type, count("*").alias("discussions")
    )


def _aggregate_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity per developer and repository. ``repo`` is null for events without a repository.

    Contributions and comments make up most of the event store, so all metrics derived from them
    share this single scan.
    """
    is_push = col("type") == PUSH
    is_comment = col("type").isin(*COMMENT_TYPES.values())
    pushed_at = when(is_push, col("created_at"))
    time_buckets = (
        of_type(events, [*ALL_CONTRIBUTIONS, *COMMENT_TYPES.values()], having=["login"])
        .groupBy(*_DEVELOPER_REPO_KEY, timing.time_bucket(pushed_at))
        .agg(
            count_if(~is_comment).alias("contributions"),
            count_if(is_comment).alias("discussions"),
            count_if(is_push).alias("pushes"),
            sum_or_zero(when(is_push, col("payload.size"))).alias("commits"),
            F.min(pushed_at).alias("started_at"),
            F.max(pushed_at).alias("ended_at"),
        )
    )
    hourly_pushes = (
        sum_or_zero(when(col("hour") == hour, col("pushes"))) for hour in range(24)
    )
    return (
        timing.with_active_time(
            time_buckets.withColumn("hour", utc_hour("started_at")), _DEVELOPER_REPO_KEY
        )
        .groupBy(*_DEVELOPER_REPO_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("contributions", "discussions", "pushes", "commits")
            ),
            F.min("started_at").alias("first_push"),
            F.max("ended_at").alias("last_push"),
            (F.sum("active") / SECOND).alias("active_seconds"),
            array(*hourly_pushes).alias("pushes_by_hour"),
        )
    )


def _compute_push_timing(activity: DataFrame, as_of: str) -> DataFrame:
    """Compute timing metrics from each developer's timestamped pushes, including those without a repository."""
    hourly_pushes = [F.sum(col("pushes_by_hour")[hour]) for hour in range(24)]
    recency = timing.push_recency_columns(
        F.min("first_push"), F.max("last_push"), sum(hourly_pushes), as_of
    )
    by_developer = activity.filter(all_not_null("first_push")).groupBy("login")
    return by_developer.agg(
        *recency, peak_position(array(*hourly_pushes)).alias("usual_hour")
    )


def build_developer_attributes(
    events: DataFrame,
    pages: DataFrame,
    documents: DataFrame,
    reports: DataFrame,
    as_of: str = timing.AS_OF,
) -> DataFrame:
    """Return one row per developer with all metrics. Counts default to 0; metrics that do not apply are null."""
    activity = materialize(_aggregate_activity(events))
    repo_activity = activity.filter(all_not_null("repo"))
    has_contributions = col("contributions") > 0
    activity_totals = repo_activity.groupBy("login").agg(
        count_if(
            has_contributions & (extract_repo_owner("repo") != col("login"))
        ).alias("foreign_contributions"),
        *(
            F.sum(name).alias(name)
            for name in ("active_seconds", "commits", "discussions")
        ),
    )
    closed_issues = issues.count_closed_issues(events, pages, documents)
    metric_tables = [
        activity_totals,
        _compute_push_timing(activity, as_of),
        repo_activity.filter(has_contributions)
        .groupBy(extract_repo_owner("repo").alias("login"))
        .agg(count("*").alias("developers")),
        follows.follow_stats(events).select("login", "following", "followers"),
        teams.count_collaborators(events),
        quality.compute_developer_quality(events, reports)
        .filter(col("repo") == quality.ALL_REPOS)
        .select("login", *_QUALITY_COLUMNS),
        closed_issues.select(
            "login",
            col("feature").alias("closed_features"),
            col("bug").alias("closed_bugs"),
        ),
    ]
    attributes = full_outer_join_all(metric_tables, ["login"]).fillna(
        0, [*_SOCIAL_COLUMNS, *_WORK_COLUMNS]
    )
    return attributes.select(
        "login",
        *_SOCIAL_COLUMNS,
        *_QUALITY_COLUMNS,
        *_WORK_COLUMNS,
        *_TIMING_COLUMNS,
        "usual_hour",
    )


def build_developer_repo_attributes(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per developer and repository they pushed to or commented in, with the applicable metrics."""
    span_seconds = (micros_between("first_push", "last_push") / SECOND).alias(
        "span_seconds"
    )
    developer_repos = _aggregate_activity(events).filter(
        all_not_null("repo") & (col("pushes") + col("discussions") > 0)
    )
    with_shares = _with_commit_share(
        developer_repos.select(
            *_DEVELOPER_REPO_KEY,
            "pushes",
            "commits",
            span_seconds,
            "active_seconds",
            "discussions",
        )
    )
    return with_shares.join(
        quality.compute_developer_quality(events, reports),
        list(_DEVELOPER_REPO_KEY),
        "left",
    ).select(
        *_DEVELOPER_REPO_KEY,
        "pushes",
        "commits",
        "commit_share",
        "span_seconds",
        "active_seconds",
        "discussions",
        *_QUALITY_COLUMNS,
    )


def team_averages(members: DataFrame, developers: DataFrame) -> DataFrame:
    """Compute each repository's team size and mean metrics from (login, repo) member pairs, ignoring null metrics."""
    averages = {
        f"average_{name}": avg(name)
        for name in (
            *_SOCIAL_COLUMNS,
            *_QUALITY_COLUMNS,
            *_WORK_COLUMNS,
            *_TIMING_COLUMNS,
        )
    }
    member_metrics = skew_join(
        members, developers.drop("usual_hour"), ["login"], "left"
    )
    url = concat(lit(SITE_URL), "repo").alias("repository_url")
    return member_metrics.groupBy("repo").agg(
        url, count("*").alias("team_size"), *named(averages)
    )


def build_developer_history(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Return each developer's cumulative metrics at the end of every period in which an event involves them.

    An edge to a followed user or a repository is counted only in its first period, which turns distinct
    counts into running sums. In both windows, each partition has at most one row per period.
    """
    is_follow = col("type") == FOLLOW
    is_push = col("type") == PUSH
    edge_target = when(is_follow, col("target")).otherwise(col("repo"))
    interactions = assign_periods(
        of_type(events, [FOLLOW, *ALL_CONTRIBUTIONS], having=["login"]), periods
    ).filter(edge_target.isNotNull())
    edges = interactions.groupBy(
        "login", is_follow.alias("follows"), edge_target.alias("other"), "month_idx"
    ).agg(
        count_if(is_push).alias("pushes"),
        sum_or_zero(when(is_push, col("payload.size"))).alias("commits"),
    )
    is_new = (
        row_number().over(
            Window.partitionBy("login", "follows", "other").orderBy("month_idx")
        )
        == 1
    )
    is_follow_edge = col("follows")
    is_actor = col("active")
    target_login = when(is_follow_edge, col("other")).otherwise(
        extract_repo_owner("other")
    )
    roles = stack(lit(2), col("login"), lit(True), target_login, lit(False)).alias(
        "person", "active"
    )
    metric_conditions = {
        "following": is_follow_edge & is_actor,
        "followers": is_follow_edge & ~is_actor,
        "developers": ~is_follow_edge & ~is_actor,
        "foreign_contributions": ~is_follow_edge
        & is_actor
        & (target_login != col("login")),
    }
    deltas = {
        name: count_if(col("is_new") & condition)
        for name, condition in metric_conditions.items()
    }
    deltas |= {
        name: sum_or_zero(when(is_actor, col(name))) for name in ("pushes", "commits")
    }
    monthly_deltas = (
        edges.withColumn("is_new", is_new)
        .select("*", roles)
        .groupBy("person", "month_idx")
        .agg(*named(deltas))
    )
    cumulative_window = Window.partitionBy("person").orderBy("month_idx")
    running_totals = {name: F.sum(name).over(cumulative_window) for name in deltas}
    return monthly_deltas.select(
        col("person").alias("login"), "month_idx", *named(running_totals)
    )


def get_snapshot_as_of(history: DataFrame, period: int | None = None) -> DataFrame:
    """Return each developer's latest ``build_developer_history`` row, up to and including ``period`` if given."""
    filtered = history if period is None else history.filter(col("month_idx") <= period)
    latest = max_by(struct(*history.drop("login").columns), "month_idx").alias("latest")
    return filtered.groupBy("login").agg(latest).select("login", "latest.*")
