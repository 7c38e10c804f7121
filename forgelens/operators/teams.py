"""Repository contributor metrics: membership, team growth, retention and collaboration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    stack,
    when,
)

from forgelens.functions.identity import event_order_struct
from forgelens.functions.text import extract_repo_owner
from forgelens.functions.times import (
    DAY,
    STUDY_PERIODS,
    Periods,
    add_months,
    floor_div,
    micros_between,
)
from forgelens.functions.values import first_matching_reason, sum_or_zero
from forgelens.operators.events import (
    ALL_CONTRIBUTIONS,
    CODE_CONTRIBUTIONS,
    MEMBER,
    PUSH,
    assign_periods,
    find_incomplete_events,
    of_type,
)
from forgelens.operators.skew import skew_join

# Buckets for the time from repository creation to first contribution: whole days elapsed, then calendar months.
DAY_BUCKETS = {
    "dev_1_day": 1,
    "dev_2_day": 2,
    "dev_3_day": 3,
    "dev_1_week": 7,
    "dev_2_week": 14,
}
MONTH_BUCKETS = {
    "dev_1_month": 1,
    "dev_3_month": 3,
    "dev_6_month": 6,
    "dev_8_month": 8,
    "dev_12_month": 12,
}


def get_memberships(
    events: DataFrame, event_types: tuple[str, ...] = CODE_CONTRIBUTIONS
) -> DataFrame:
    """Return distinct (login, repo) pairs for the given event types, including events without a timestamp."""
    return (
        of_type(events, event_types, having=["login", "repo"])
        .select("login", "repo")
        .distinct()
    )


def get_valid_contributions(events: DataFrame) -> DataFrame:
    """Return pushes and pull requests that have a timestamp, login and repository."""
    return of_type(events, CODE_CONTRIBUTIONS, having=["created_at", "login", "repo"])


def get_invalid_contributions(events: DataFrame) -> DataFrame:
    """Return the pushes and pull requests excluded by ``get_valid_contributions``, with a rejection reason."""
    return find_incomplete_events(
        of_type(events, CODE_CONTRIBUTIONS),
        no_time="created_at",
        no_login="login",
        no_repo="repo",
    )


def first_contributions(events: DataFrame) -> DataFrame:
    """Return the time and type of each developer's first contribution to each repository. Supports streaming."""
    first_type = F.min(event_order_struct("type")).type.alias("first_type")
    return (
        get_valid_contributions(events)
        .groupBy("repo", "login")
        .agg(F.min("created_at").alias("first_at"), first_type)
    )


def contribution_totals(events: DataFrame, gained_after: int) -> DataFrame:
    """Aggregate contributions per repository and developer. Supports streaming.

    ``n_gained`` counts the contributions with an event ID greater than ``gained_after``.
    """
    is_push = col("type") == PUSH
    return (
        get_valid_contributions(events)
        .groupBy("repo", "login")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count_if(is_push).alias("pushes"),
            count_if(~is_push).alias("pull_events"),
            sum_or_zero(when(is_push, col("payload.size"))).alias("commits"),
            count_if(col("event_id") > gained_after).alias("n_gained"),
        )
    )


def get_first_contributions(events: DataFrame, creations: DataFrame) -> DataFrame:
    """Return (repo, login, first_at, repo_created_at) for the repositories in ``creations``."""
    creation_times = creations.select(
        "repo", col("created_at").alias("repo_created_at")
    )
    return skew_join(
        first_contributions(events).drop("first_type"), creation_times, ["repo"]
    )


def find_contributions_before_creation(contributions: DataFrame) -> DataFrame:
    """Return the ``get_first_contributions`` rows that predate their repository's creation.

    The output schema matches ``get_invalid_contributions``.
    """
    before_creation = contributions.filter(col("first_at") < col("repo_created_at"))
    return before_creation.select(
        col("first_at").alias("created_at"),
        "login",
        "repo",
        lit("before_creation").alias("reason"),
    )


def first_contribution_age_columns() -> dict[str, Column]:
    """Build the ``days`` and ``bucket`` columns for the output of ``get_first_contributions``.

    ``days`` counts whole days since repository creation. ``bucket`` is null if no bucket matches.
    """
    days = floor_div(micros_between("repo_created_at", "first_at"), DAY)
    conditions = {name: days <= limit for name, limit in DAY_BUCKETS.items()}
    conditions |= {
        name: col("first_at") <= add_months("repo_created_at", limit)
        for name, limit in MONTH_BUCKETS.items()
    }
    return {
        "days": days,
        "bucket": when(days >= 0, first_matching_reason(**conditions)),
    }


def compute_team_growth(creations: DataFrame, contributions: DataFrame) -> DataFrame:
    """Count new contributors per repository in ``creations`` and non-overlapping age bucket."""
    bucketed = contributions.withColumns(first_contribution_age_columns())
    bucket_names = [*DAY_BUCKETS, *MONTH_BUCKETS]
    counts = bucketed.groupBy("repo").agg(
        *(count_if(col("bucket") == name).alias(name) for name in bucket_names)
    )
    creation_times = creations.select(
        "repo", col("created_at").alias("repo_created_at")
    )
    return creation_times.join(counts, "repo", "left").fillna(0, bucket_names)


def compute_size_history(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Count new and cumulative contributors and collaborators per repository and period in which someone joined."""
    is_member = col("type") == MEMBER
    user_login = when(is_member, col("member")).otherwise(col("login"))
    first_periods = (
        assign_periods(
            of_type(events, (*ALL_CONTRIBUTIONS, MEMBER), having=["repo"]), periods
        )
        .filter(user_login.isNotNull())
        .groupBy("repo", is_member.alias("is_member"), user_login)
        .agg(F.min("month_idx").alias("month_idx"))
    )
    monthly_counts = first_periods.groupBy("repo", "month_idx").agg(
        count_if(~col("is_member")).alias("new_contributors"),
        count_if("is_member").alias("new_collaborators"),
    )
    cumulative_window = Window.partitionBy("repo").orderBy("month_idx")
    return monthly_counts.withColumns(
        {
            role: F.sum(f"new_{role}").over(cumulative_window)
            for role in ("contributors", "collaborators")
        }
    )


def retention(events: DataFrame, periods: Periods = STUDY_PERIODS) -> DataFrame:
    """Compute cohort retention: the share of new contributors active in the same repository N periods later."""
    # Each collected set is bounded by the number of periods, regardless of the pair's event count.
    grouped = assign_periods(get_valid_contributions(events), periods).groupBy(
        "login", "repo"
    )
    active_periods = grouped.agg(
        collect_set("month_idx").alias("periods"),
        F.min("month_idx").alias("cohort_idx"),
    )
    counts = (
        active_periods.select("cohort_idx", explode("periods").alias("month_idx"))
        .groupBy(
            "cohort_idx", (col("month_idx") - col("cohort_idx")).alias("months_later")
        )
        .agg(count("*").alias("active"))
    )
    cohort_size = F.max("active").over(Window.partitionBy("cohort_idx"))
    return counts.select(
        "cohort_idx",
        "months_later",
        cohort_size.alias("cohort_size"),
        "active",
        (col("active") / cohort_size).alias("retention"),
    )


def count_developers_per_owner(memberships: DataFrame) -> DataFrame:
    """Count each owner's repositories and sum their team sizes, given the output of ``get_memberships``."""
    team_sizes = memberships.groupBy("repo").agg(count("*").alias("developers"))
    return team_sizes.groupBy(extract_repo_owner("repo").alias("owner")).agg(
        count("*").alias("n_repos"), F.sum("developers").alias("developers")
    )


def foreign_contributions(memberships: DataFrame) -> DataFrame:
    """Count the repositories each developer contributed to but does not own, given ``get_memberships`` output."""
    return memberships.groupBy("login").agg(
        count_if(extract_repo_owner("repo") != col("login")).alias(
            "foreign_contributions"
        )
    )


def count_collaborators(events: DataFrame) -> DataFrame:
    """Count, per user, the collaborators added to their repositories and other owners' repositories they joined."""
    collaborators = (
        of_type(events, MEMBER, having=["member", "repo"])
        .select("repo", "member")
        .distinct()
    )
    owner = extract_repo_owner("repo")
    member = col("member")
    roles = stack(
        lit(2), owner, lit(True), lit(False), member, lit(False), member != owner
    )
    return (
        collaborators.select(roles.alias("login", "owns", "joined"))
        .groupBy("login")
        .agg(
            count_if("owns").alias("collaborators"),
            count_if("joined").alias("foreign_collaborations"),
        )
    )


def compute_commit_concentration(events: DataFrame) -> DataFrame:
    """Compute each repository's top committer, bus factor and Gini coefficient of commits per developer.

    The bus factor is the smallest number of developers who account for more than half of the commits.
    Developers are grouped by commit count, so a window partition with t commits has fewer than sqrt(2t) rows.
    """
    pushes = of_type(events, PUSH, having=["login", "repo"])
    commit_counts = (
        pushes.groupBy("repo", "login")
        .agg(F.sum("payload.size").alias("each"))
        .filter(col("each") > 0)
    )
    histogram = commit_counts.groupBy("repo", "each").agg(
        count("*").alias("people"), F.min("login").alias("login")
    )
    commits_per_dev = col("each")
    n_devs = col("people")
    repo_window = Window.partitionBy("repo")
    desc_window = repo_window.orderBy(commits_per_dev.desc())
    ranked = histogram.withColumns(
        {
            "above": F.sum(n_devs).over(desc_window) - n_devs,
            "below": F.sum(n_devs).over(repo_window) - F.sum(n_devs).over(desc_window),
            "twice_lacking": F.sum(commits_per_dev * n_devs).over(repo_window)
            - 2
            * (
                F.sum(commits_per_dev * n_devs).over(desc_window)
                - commits_per_dev * n_devs
            ),
        }
    )
    devs_needed = least(
        n_devs, call_function("div", col("twice_lacking"), 2 * commits_per_dev) + 1
    )
    total_commits = F.sum(commits_per_dev * n_devs)
    pairwise_diff_sum = F.sum(
        commits_per_dev.cast("double") * n_devs * (col("below") - col("above"))
    )
    return ranked.groupBy("repo").agg(
        F.sum(n_devs).alias("n_developers"),
        total_commits.alias("commits"),
        max_by("login", commits_per_dev).alias("top_login"),
        (F.max(commits_per_dev) / total_commits).alias("top_share"),
        F.sum(when(col("twice_lacking") >= 0, devs_needed)).alias("bus_factor"),
        (pairwise_diff_sum / F.sum(n_devs) / total_commits).alias("gini"),
    )
