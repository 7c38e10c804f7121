"""Event store operators: a common schema for all archive formats, filtering, deduplication and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    row_number,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    when,
)

from forgelens.functions import identity
from forgelens.functions.text import member_login, extract_repo_owner
from forgelens.functions.times import (
    STUDY_PERIODS,
    Periods,
    calendar_month,
    timestamp_literal,
)
from forgelens.functions.values import first_matching_reason, named, all_not_null
from forgelens.operators.folders import TASK_COLUMN, PartitionLayout
from forgelens.operators.ordered import OrderedRows, running_sum

PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
ISSUES = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
WIKI_EDIT = "GollumEvent"
CREATE = "CreateEvent"
MEMBER = "MemberEvent"
TEAM_ADD = "TeamAddEvent"
FOLLOW = "FollowEvent"
WATCH = "WatchEvent"
UNKNOWN_TYPE = "unknown"

CODE_CONTRIBUTIONS = (PUSH, PULL_REQUEST)
ALL_CONTRIBUTIONS = (PUSH, ISSUES, PULL_REQUEST, WIKI_EDIT)
STUDY_TYPES = (CREATE, PUSH, PULL_REQUEST, TEAM_ADD, MEMBER, FOLLOW, ISSUES, WIKI_EDIT)

# Partition columns of every written event table.
EVENT_PARTITIONS = ("event_type", "month")

# Optional event store column. When not null, it overrides the repository recorded in the event.
CURRENT_REPO = "current_repo"


def resolve_events(stored_events: DataFrame) -> DataFrame:
    """Resolve the actor, repository and target of stored events. Operators that take ``events`` expect these columns.

    This is only a projection, so nested column pruning still limits a job to reading the fields it uses.
    """
    repo_override_cols = [CURRENT_REPO] if CURRENT_REPO in stored_events.columns else []
    return stored_events.select(
        "event_id",
        "type",
        "created_at",
        "url",
        identity.login().alias("login"),
        coalesce(*repo_override_cols, identity.repo()).alias("repo"),
        coalesce(
            *repo_override_cols, identity.repo(identity.CREATED_REPO_FIELDS)
        ).alias("created_repo"),
        identity.target("login").alias("target"),
        identity.target("followers").alias("target_followers"),
        identity.target("repos").alias("target_repos"),
        member_login(col("payload.member")).alias("member"),
        col("payload_issue").alias("issue"),
        "repository",
        "payload",
        *(EVENT_PARTITIONS if is_partitioned(stored_events) else ()),
    )


def is_partitioned(events: DataFrame) -> bool:
    """Return whether the events have the ``EVENT_PARTITIONS`` columns, which the filters below use for partition pruning."""
    return set(EVENT_PARTITIONS) <= set(events.columns)


def of_type(
    events: DataFrame, types: str | Sequence[str], having: Sequence[str] = ()
) -> DataFrame:
    """Return events of the given types whose ``having`` columns are all non-null."""
    types = [types] if isinstance(types, str) else list(types)
    if is_partitioned(events):
        events = events.filter(
            col("event_type").isin([_type_partition_value(lit(name)) for name in types])
        )
    return events.filter(col("type").isin(types) & all_not_null(*having))


def between(events: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Return events from ``start`` (inclusive) to the optional ``end`` (exclusive), both ISO timestamps."""
    created_at = col("created_at")
    month = col("month")
    time_filter = created_at >= timestamp_literal(start)
    month_filter = month >= calendar_month(timestamp_literal(start))
    if end is not None:
        last_month = calendar_month(
            timestamp_micros(unix_micros(timestamp_literal(end)) - 1)
        )
        time_filter = time_filter & (created_at < timestamp_literal(end))
        month_filter = month_filter & (month <= last_month)
    # Years beyond 9999 are formatted with a leading "+", which sorts before the digits.
    return events.filter(
        time_filter & (month_filter | month.startswith("+"))
        if is_partitioned(events)
        else time_filter
    )


def find_incomplete_events(
    events: DataFrame, context_col: str = "repo", **required_cols: str
) -> DataFrame:
    """Return events with a null required column, for quarantine. ``reason`` is the keyword of the first null column."""
    reason = first_matching_reason(
        **{name: isnull(column) for name, column in required_cols.items()}
    ).alias("reason")
    return events.filter(~all_not_null(*required_cols.values())).select(
        "event_id", "type", "created_at", "login", context_col, reason
    )


def assign_periods(events: DataFrame, periods: Periods = STUDY_PERIODS) -> DataFrame:
    """Keep events from the start of the study onward and add their period index as ``month_idx``."""
    return between(events, periods.start).withColumn(
        "month_idx", periods.index("created_at")
    )


def correct_timezone(events: DataFrame, source_timezone: str) -> DataFrame:
    """Convert timestamps that were stored as local time in ``source_timezone`` to UTC."""
    if source_timezone == "UTC":
        return events
    corrected = events.withColumn(
        "created_at", to_utc_timestamp("created_at", source_timezone)
    )
    return (
        corrected.withColumn("month", calendar_month("created_at"))
        if is_partitioned(events)
        else corrected
    )


def _type_partition_value(event_type: Column) -> Column:
    return when(event_type.rlike(r"^\w{1,100}\z"), event_type).otherwise(UNKNOWN_TYPE)


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add the ``EVENT_PARTITIONS`` columns. ``type`` is kept because not every value is a valid directory name."""
    return events.withColumns(
        {
            "event_type": _type_partition_value(col("type")),
            "month": calendar_month("created_at"),
        }
    )


def rank_events_by_period(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Return each event's actor and repository with ``seq``, its 1-based chronological rank within its type and period."""
    period_events = assign_periods(events, periods).select(
        "event_id", "type", "month_idx", "created_at", "login", "repo"
    )
    ordered = OrderedRows.of(
        period_events, ["type", "month_idx"], ["created_at", "event_id"]
    )
    ranked = ordered.up_to_here(seq=running_sum(lit(1))).rows
    return ranked.select(
        "event_id", "type", "month_idx", "seq", "created_at", "login", "repo"
    )


def attribute_events(events: DataFrame) -> DataFrame:
    """Return each event's actor, repository, owner and target, with a ``reject_reason`` if it cannot be attributed."""
    is_follow = col("type") == FOLLOW
    reason = first_matching_reason(
        no_type=isnull("type"),
        no_time=isnull("created_at"),
        no_login=isnull("login"),
        no_target=is_follow & isnull("target"),
        no_repo=~is_follow & isnull("repo"),
    )
    owner = extract_repo_owner("repo").alias("owner")
    return events.select(
        "event_id",
        "type",
        "created_at",
        "login",
        "repo",
        owner,
        "target",
        reason.alias("reject_reason"),
    )


def deduplicate_events(stored_events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first-loaded row and adding ``n_copies`` and ``last_loaded_at``.

    Rows are compared field by field, not by hash. Duplicates share an output partition, so a partitioned store is
    shuffled by output partition, leaving it clustered and sorted for writing. Skewed (type, created_at) keys with
    more rows than the per-task target are pre-aggregated before that shuffle.
    """
    dedup_cols = stored_events.drop("event_id", "loaded_at").columns
    events = stored_events.withColumns(
        {"n_copies": lit(1), "last_loaded_at": col("loaded_at")}
    )
    aggregations = {
        "event_id": F.min("event_id"),
        "loaded_at": min_by("loaded_at", "event_id"),
        "n_copies": F.sum("n_copies"),
        "last_loaded_at": F.max("last_loaded_at"),
    }

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_cols).agg(*named(aggregations)).select(*events.columns)

    if not is_partitioned(stored_events):
        return aggregate_duplicates(events)

    layout = PartitionLayout.of(stored_events, EVENT_PARTITIONS, ["type", "created_at"])
    pre_aggregated = events.filter(~layout.is_crowded).unionByName(
        aggregate_duplicates(events.filter(layout.is_crowded))
    )
    # Partition columns come first so the writer can reuse the window's sort; a groupBy would add work on top of that sort.
    ordered_window = Window.partitionBy(
        *dict.fromkeys([*EVENT_PARTITIONS, TASK_COLUMN, *dedup_cols])
    ).orderBy("event_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggregations = {
        name: expr.over(unbounded_window) for name, expr in aggregations.items()
    }
    ranked = layout.deal(pre_aggregated, "event_id").withColumns(
        {**window_aggregations, "_copy": row_number().over(ordered_window)}
    )
    return ranked.filter(col("_copy") == 1).select(*events.columns)


def count_events_by_period(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Count events per period and type, with the period's bounds and the latest event time."""
    event_type = coalesce("type", lit(UNKNOWN_TYPE)).alias("type")
    period_index = col("month_idx")
    return (
        assign_periods(events, periods)
        .groupBy(period_index, event_type)
        .agg(
            periods.start_of(period_index).alias("window_start"),
            periods.start_of(period_index + 1).alias("window_end"),
            count("*").alias("n_events"),
            F.max("created_at").alias("latest_at"),
        )
    )
