"""Streaming jobs that incrementally update tables from the event store.

Most reuse the batch operators as streaming aggregations: Spark partially aggregates each batch
before the shuffle, keeps a small amount of state per key, and emits only the keys that changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, struct, xxhash64

from forgelens.functions.values import all_not_null
from forgelens.operators import issues, repos, teams, timing
from forgelens.operators.events import FOLLOW, of_type, resolve_events
from forgelens.operators.skew import salted_join
from forgelens.operators.tracking import tracked_urls
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import find_table, read_table
from forgelens.streaming import sessions
from forgelens.streaming.runner import FILES_PER_BATCH, BatchWriter, Sink

# Salt buckets that spread a hot key (duplicates of one follow, stars of one repository) across tasks before aggregation.
_DEDUP_SALTS = 64


def run_event_stream(
    sink: Sink,
    data_dir: str,
    files_per_batch: int,
    query: Callable[[DataFrame], DataFrame],
    write_batch: BatchWriter,
) -> DataFrame:
    """Run ``query`` on a stream of resolved events from the event store, and return the sink's table."""
    event_store = find_table(sink.output.spark, data_dir, "archive_events")
    sink.follow(
        [event_store],
        files_per_batch,
        lambda events: query(resolve_events(events)),
        write_batch,
    )
    return sink.output.read(sink.table)


def stream_first_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``first_contributions``: each developer's first push or pull request to each repository."""
    sink = Sink(Output(spark, out_dir), "first_contributions", poll_seconds)
    return run_event_stream(
        sink,
        data_dir,
        files_per_batch,
        teams.first_contributions,
        sink.upserting("repo", "login"),
    )


def stream_issue_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``issue_states``: each issue's status and timestamps, even when events arrive out of order."""
    sink = Sink(Output(spark, out_dir), "issue_states", poll_seconds)

    def compute_issue_states(events: DataFrame) -> DataFrame:
        return issues.issue_states(issues.issue_events(events))

    return run_event_stream(
        sink, data_dir, files_per_batch, compute_issue_states, sink.upserting("issue")
    )


def stream_monthly_repo_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``monthly_activity``: push and commit counts per repository and period.

    A late push updates the period of its event time. Reports the latest push time seen so far.
    """
    sink = Sink(Output(spark, out_dir), "monthly_activity", poll_seconds)

    def write_batch(updates: DataFrame, run: Run) -> None:
        with run.measuring(updates, **sink.farthest("last_push_at")) as rows:
            run.upsert(sink.table, rows, ["repo", "month_idx"])

    return run_event_stream(
        sink, data_dir, files_per_batch, repos.activity_by_period, write_batch
    )


def stream_tracked_stars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``tracked_stars``: the watch events and latest star count of each tracked repository.

    State is kept only for tracked URLs, so a URL added later is counted from then on and is not backfilled.
    """
    sink = Sink(Output(spark, out_dir), "tracked_stars", poll_seconds)
    tracked = materialize(
        tracked_urls(read_table(spark, data_dir, "tracked_repos"), "url")
    )

    def aggregate_tracked_stars(events: DataFrame) -> DataFrame:
        return repos.aggregate_watch_events(
            salted_join(events, tracked, ["url"], "event_id", _DEDUP_SALTS, "left_semi")
        )

    return run_event_stream(
        sink,
        data_dir,
        files_per_batch,
        aggregate_tracked_stars,
        sink.upserting("repository_url"),
    )


def stream_follower_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``follower_counts``, appending each follow to ``follows`` the first time it is seen."""
    sink = Sink(Output(spark, out_dir), "follower_counts", poll_seconds)

    def write_batch(updates: DataFrame, run: Run) -> None:
        updates = materialize(updates)
        run.append(
            "follows",
            updates.filter(all_not_null("target")).select(
                col("login").alias("source"), "target"
            ),
        )
        run.upsert(
            sink.table, updates.filter(isnull("target")).drop("target"), ["login"]
        )

    return run_event_stream(
        sink, data_dir, files_per_batch, _compute_new_follows_and_counts, write_batch
    )


def _compute_new_follows_and_counts(events: DataFrame) -> DataFrame:
    """Emit one row per new follow (non-null ``target``) and one per user whose counts changed (null ``target``).

    The deduplicated pairs and the counts are keyed state, so each batch accesses only its own keys.
    """
    salt = pmod(xxhash64("event_id"), lit(_DEDUP_SALTS)).alias("salt")
    salted_follows = of_type(events, FOLLOW, having=["login", "target"]).select(
        "login", "target", salt
    )
    new_follows = salted_follows.dropDuplicates().drop("salt").dropDuplicates()
    increments = expr(
        "stack(3, login, target, 0, 0, login, null, 1, 0, target, null, 0, 1)"
    )
    grouped = new_follows.select(
        increments.alias("login", "target", "following", "followers")
    ).groupBy("login", "target")
    return grouped.agg(
        F.sum("following").alias("following"), F.sum("followers").alias("followers")
    )


def stream_push_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = timing.SESSION_GAP_MINUTES,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``push_sessions``: each developer's working sessions across all repositories.

    A late push may extend a session or merge two; superseded sessions are deleted from the table.
    ``gap_minutes`` is fixed by the first run.
    """
    sink = Sink(Output(spark, out_dir), "push_sessions", poll_seconds)
    settings = sink.output.fixed(sink.table, gap_minutes=gap_minutes)

    def select_pushes(events: DataFrame) -> DataFrame:
        return timing.dated_pushes(events).select(
            "login", "created_at", struct("payload.size").alias("payload")
        )

    def write_batch(batch: DataFrame, run: Run) -> None:
        sessions.upsert_sessions(sink, run, batch, gap_minutes)
        run.report(**settings)

    return run_event_stream(sink, data_dir, files_per_batch, select_pushes, write_batch)
