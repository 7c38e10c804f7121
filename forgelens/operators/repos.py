"""Derive repository creation dates, activity, attributes, name history and star counts from events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from forgelens.functions.identity import event_order_struct
from forgelens.functions.text import extract_repo_owner
from forgelens.functions.times import (
    DAY,
    STUDY_PERIODS,
    Periods,
    micros_between,
    parse_time,
)
from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.combining import full_outer_join_all
from forgelens.operators.events import (
    ALL_CONTRIBUTIONS,
    CREATE,
    ISSUES,
    MEMBER,
    PULL_REQUEST,
    PUSH,
    TEAM_ADD,
    WATCH,
    WIKI_EDIT,
    assign_periods,
    find_incomplete_events,
    of_type,
)
from forgelens.operators.ordered import OrderedRows, running_sum
from forgelens.operators.skew import skew_join
from forgelens.operators.tracking import filter_tracked
from forgelens.sources.scratch import materialize

SNAPSHOT_FIELDS = (
    *(
        "owner",
        "name",
        "language",
        "description",
        "homepage",
        "organization",
        "master_branch",
    ),
    *("stargazers", "watchers", "forks", "size", "open_issues"),
    *("fork", "private", "has_wiki", "has_issues", "has_downloads"),
)

_REPO_STATE_FIELDS = ("language", "stargazers", "forks")

STAR_OBSERVATION_FIELDS = {
    "repo_key": "repository.url",
    "repo_owner": "repository.owner",
    "repo_name": "repository.name",
    "stargazers_count": "repository.stargazers",
    "entry_date": "created_at",
}


def _filter_repo_creations(events: DataFrame) -> DataFrame:
    """Return repository create events, excluding branch and tag creations."""
    created_type = coalesce("payload.object", "payload.ref_type", lit("repository"))
    return (
        of_type(events, CREATE)
        .filter(created_type == "repository")
        .withColumn("repo", col("created_repo"))
    )


def get_creation_dates(events: DataFrame) -> DataFrame:
    """Return each repository's creation time, using the latest one if it was deleted and recreated."""
    return (
        _filter_repo_creations(events)
        .filter(all_not_null("payload", "repo", "created_at"))
        .groupBy("repo")
        .agg(
            extract_repo_owner("repo").alias("owner"),
            F.max("created_at").alias("created_at"),
            count_distinct("created_at").alias("n_creations"),
        )
    )


def find_invalid_creations(events: DataFrame) -> DataFrame:
    """Return the incomplete create events that ``get_creation_dates`` excludes, with the reason for each."""
    return find_incomplete_events(
        _filter_repo_creations(events),
        no_payload="payload",
        no_repo="repo",
        no_time="created_at",
    )


def push_aggregates() -> list[Column]:
    """Return aggregate expressions for the push count and total commit count."""
    return [
        count("*").alias("push_count"),
        sum_or_zero("payload.size").alias("commit_count"),
    ]


def aggregate_repo_activity(events: DataFrame) -> DataFrame:
    """Count pushes and commits per repository."""
    return (
        of_type(events, PUSH, having=["repo"])
        .groupBy("repo")
        .agg(extract_repo_owner("repo").alias("owner"), *push_aggregates())
    )


def activity_by_period(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Count pushes and commits per repository and period. Also supports streaming DataFrames."""
    pushes = assign_periods(of_type(events, PUSH, having=["repo"]), periods)
    return pushes.groupBy("repo", "month_idx").agg(
        *push_aggregates(), F.max("created_at").alias("last_push_at")
    )


def attributes(events: DataFrame) -> DataFrame:
    """Return one row per repository in the events, with its dates, user counts, activity and latest state."""

    def is_type(*types: str) -> Column:
        return col("type").isin(*types)

    is_opened = col("payload.action") == "opened"
    created_type = coalesce("payload.object", "payload.ref_type")
    count_conditions = {
        "pushes": is_type(PUSH),
        "issues_opened": is_type(ISSUES) & is_opened,
        "pull_requests_opened": is_type(PULL_REQUEST) & is_opened,
        "wiki_edits": is_type(WIKI_EDIT),
        "branches_created": is_type(CREATE) & (created_type == "branch"),
        "tags_created": is_type(CREATE) & (created_type == "tag"),
        "team_adds": is_type(TEAM_ADD),
    }
    repo_state = event_order_struct(
        *(col(f"repository.{name}").alias(name) for name in _REPO_STATE_FIELDS)
    )
    # Pre-aggregate by user to count distinct users without shuffling all of a repository's events to one task.
    grouped_by_user = events.filter(all_not_null("repo")).groupBy(
        "repo",
        when(is_type(*ALL_CONTRIBUTIONS), col("login")).alias("contributor"),
        when(is_type(MEMBER), col("member")).alias("collaborator"),
    )
    partial_totals = grouped_by_user.agg(
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("last_event_at"),
        sum_or_zero(when(is_type(PUSH), col("payload.size"))).alias("commits"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max(
            when(all_not_null("created_at", "repository.stargazers"), repo_state)
        ).alias("standing"),
    )
    totals = partial_totals.groupBy("repo").agg(
        extract_repo_owner("repo").alias("owner"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        count("contributor").alias("contributors"),
        count("collaborator").alias("collaborators"),
        *(F.sum(name).alias(name) for name in ["commits", *count_conditions]),
        *(F.max("standing")[name].alias(name) for name in _REPO_STATE_FIELDS),
    )
    return totals.join(
        get_creation_dates(events).select("repo", "created_at"), "repo", "left"
    )


def pull_requests(events: DataFrame) -> DataFrame:
    """Count pull request events, opened pull requests and proposed commits per developer and repository."""
    is_opened = col("payload.action") == "opened"
    return (
        of_type(events, PULL_REQUEST, having=["login", "repo"])
        .groupBy("login", "repo")
        .agg(
            count("*").alias("n_events"),
            count_if(is_opened).alias("n_opened"),
            sum_or_zero(when(is_opened, col("payload.pull_request.commits"))).alias(
                "commits_proposed"
            ),
        )
    )


def get_tracked_pushes(stored_events: DataFrame, tracked_repos: DataFrame) -> DataFrame:
    """Return stored pushes to tracked repositories, with author, time, size and head commit."""
    pushes = of_type(stored_events, PUSH).select(
        "event_id",
        *(
            col(f"repository.{field}").alias(f"repository_{field}")
            for field in ("owner", "url", "name")
        ),
        coalesce("actor_text", "actor.login").alias("push_author"),
        col("created_at").alias("pushed_at"),
        col("url").alias("push_url"),
        col("payload.size").alias("commits_size"),
        col("payload.head").alias("head_sha1"),
    )
    return filter_tracked(pushes, tracked_repos)


def get_latest_snapshots(events: DataFrame) -> DataFrame:
    """Return the repository attributes and ``event_id`` from the latest push or wiki edit per repository URL."""
    snapshots = of_type(
        events, (PUSH, WIKI_EDIT), having=["created_at", "repository.url"]
    )
    latest = max_by(
        struct("created_at", "event_id", "repository"), event_order_struct()
    ).alias("latest")
    return (
        snapshots.groupBy(col("repository.url").alias("repository_url"))
        .agg(latest)
        .select(
            "repository_url",
            col("latest.created_at").alias("seen_at"),
            col("latest.repository.id").alias("repository_id"),
            *(f"latest.repository.{field}" for field in SNAPSHOT_FIELDS),
            parse_time(col("latest.repository.created_at")).alias("repo_created_at"),
            parse_time(col("latest.repository.pushed_at")).alias("pushed_at"),
            "latest.event_id",
        )
    )


def filter_newer_snapshots(snapshots: DataFrame, existing: DataFrame) -> DataFrame:
    """Filter a load's ``get_latest_snapshots`` output to rows that are new or more recent than the existing ones."""
    sort_key = struct("seen_at", "event_id")
    joined = snapshots.join(
        existing.select("repository_url", sort_key.alias("known")),
        "repository_url",
        "left",
    )
    return joined.filter(isnull("known") | (sort_key > col("known"))).drop("known")


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive events with the same URL for a repository id.

    Most repositories were never renamed and only need an aggregation. Only the events of
    renamed repositories are sorted.
    """
    observations = events.filter(
        all_not_null("created_at", "repository.id", "repository.url")
    ).select(
        col("repository.id").alias("repository_id"),
        col("repository.url").alias("repository_url"),
        "created_at",
        "event_id",
    )
    name_summary = materialize(
        observations.groupBy("repository_id", "repository_url")
        .agg(F.min("created_at").alias("valid_from"), count("*").alias("n_events"))
        .groupBy("repository_id")
        .agg(
            count("*").alias("names"),
            F.min(struct("repository_url", "valid_from", "n_events")).alias("only"),
        )
    )
    never_renamed = name_summary.filter(col("names") == 1).select(
        "repository_id", lit(1).alias("version"), "only.*"
    )
    renamed_ids = name_summary.filter(col("names") > 1).select("repository_id")
    versions = _compute_name_versions(
        skew_join(observations, renamed_ids, ["repository_id"], "left_semi")
    )
    return versions.unionByName(never_renamed, allowMissingColumns=True)


def _compute_name_versions(observations: DataFrame) -> DataFrame:
    is_new_version = ~col("repository_url").eqNullSafe(col("previous_url"))
    versioned_events = (
        OrderedRows.of(observations, ["repository_id"], ["created_at", "event_id"])
        .previous(previous_url="repository_url")
        .up_to_here(run=running_sum(is_new_version.cast("int")))
        .rows
    )
    # Copy each version's first event into the previous version to supply its valid_to.
    version = col("run").cast("int")
    versions = when(
        is_new_version & (version > 1), array(version, version - 1)
    ).otherwise(array(version))
    is_own_version = col("version") == version
    return (
        versioned_events.withColumn("version", explode(versions))
        .groupBy("repository_id", "version")
        .agg(
            F.min(when(is_own_version, col("repository_url"))).alias("repository_url"),
            F.min("created_at").alias("valid_from"),
            F.min(when(~is_own_version, col("created_at"))).alias("valid_to"),
            count_if(is_own_version).alias("n_events"),
        )
    )


def has_star_observation() -> Column:
    """Return whether all of an event's star observation fields are non-null."""
    return all_not_null(*STAR_OBSERVATION_FIELDS.values())


def star_observations(events: DataFrame) -> DataFrame:
    """Extract star count observations from events of any type."""
    return events.filter(has_star_observation()).select(
        *(col(field).alias(name) for name, field in STAR_OBSERVATION_FIELDS.items())
    )


def compute_star_growth(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Return each repository's latest star count, gain since its previous period and watch event count per period."""
    monthly = (
        assign_periods(
            events.filter(all_not_null("repository.url", "repository.stargazers")),
            periods,
        )
        .groupBy(col("repository.url").alias("repository_url"), "month_idx")
        .agg(
            F.max(
                event_order_struct(col("repository.stargazers").alias("stars"))
            ).stars.alias("stars"),
            count_if(col("type") == WATCH).alias("watch_events"),
        )
    )
    gain = col("stars") - lag("stars").over(
        Window.partitionBy("repository_url").orderBy("month_idx")
    )
    return monthly.select(
        "repository_url", "month_idx", "stars", gain.alias("gain"), "watch_events"
    )


def aggregate_watch_events(events: DataFrame) -> DataFrame:
    """Count watch events per repository URL, with their latest star count. Also supports streaming DataFrames."""
    stars = col("repository.stargazers")
    star_observation = when(stars.isNotNull(), event_order_struct(stars.alias("stars")))
    return (
        of_type(events, WATCH, having=["created_at", "url"])
        .groupBy(col("url").alias("repository_url"))
        .agg(
            count("*").alias("watch_events"),
            F.max("created_at").alias("last_watch_at"),
            F.max(star_observation).stars.alias("stargazers"),
        )
    )


def summarize_exports(
    lifecycles: DataFrame, pushes: DataFrame, stars: DataFrame
) -> DataFrame:
    """Aggregate the issue lifecycle, push and star count exports per repository_url."""
    issue_totals = lifecycles.groupBy("repository_url").agg(
        count("*").alias("n_issues"),
        count_if(col("status") == "closed").alias("n_closed"),
        avg(micros_between("opened_at", "closed_at") / DAY).alias("mean_days_to_close"),
    )
    push_totals = pushes.groupBy("repository_url").agg(
        count("*").alias("n_pushes"),
        count_distinct("push_author").alias("n_pushers"),
        F.sum("commits_size").alias("commits"),
    )
    star_totals = stars.groupBy(col("repo_key").alias("repository_url")).agg(
        count("*").alias("n_star_observations"),
        F.max(struct("entry_date", "stargazers_count")).stargazers_count.alias("stars"),
    )
    count_cols = [
        "n_issues",
        "n_closed",
        "n_pushes",
        "n_pushers",
        "commits",
        "n_star_observations",
    ]
    return full_outer_join_all(
        [issue_totals, push_totals, star_totals], ["repository_url"]
    ).fillna(0, count_cols)
