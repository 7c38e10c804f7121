"""Repository jobs: activity, attributes, names, stars and code quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from forgelens.functions.times import STUDY_START, Periods, timestamp_literal
from forgelens.functions.values import all_not_null
from forgelens.operators import quality, renames, repos
from forgelens.operators.events import (
    CURRENT_REPO,
    EVENT_PARTITIONS,
    PUSH,
    WATCH,
    resolve_events,
    with_partition_columns,
)
from forgelens.sources.events import read_events, read_event_store
from forgelens.sources.exports import CsvFormat
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_table

PUSH_CSV = CsvFormat(header=False)
STAR_CSV = CsvFormat(escape="\\")


def repo_attributes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "repos",
) -> DataFrame:
    """Build the repository table: creation, contributors, collaborators, activity and latest statistics.

    Language, stars and forks come from the latest event that recorded a star count.
    """
    with Output(spark, out_dir).run() as run:
        run.replace(table, repos.attributes(read_events(spark, data_dir)))
    return run.written(table)


def repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes and commits per repository."""
    return repos.aggregate_repo_activity(read_events(spark, data_dir))


def pull_request_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull request events and the commits they proposed, per developer and repository."""
    return repos.pull_requests(read_events(spark, data_dir))


def repo_creation_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each repository's creation date and write invalid create events to ``creation_quarantine``."""
    events = read_events(spark, data_dir)
    with Output(spark, out_dir).run() as run:
        run.replace("creation_quarantine", repos.find_invalid_creations(events))
    return repos.get_creation_dates(events)


def repo_latest_attributes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loaded_since: str | None = None,
) -> DataFrame:
    """Upsert the latest repository snapshots from push and wiki events into ``repositories``.

    Each run processes one batch: all events in ``data_dir``, or those loaded at or after ``loaded_since``.
    A late-arriving snapshot never overwrites a newer one.
    """
    output = Output(spark, out_dir)
    events = read_event_store(spark, data_dir)
    if loaded_since is not None:
        events = events.filter(col("loaded_at") >= timestamp_literal(loaded_since))
    snapshots = repos.get_latest_snapshots(events)
    if output.has("repositories"):
        snapshots = repos.filter_newer_snapshots(snapshots, output.read("repositories"))
    with output.run() as run:
        run.upsert("repositories", snapshots, ["repository_url"])
    return output.read("repositories").drop("event_id")


def merge_renamed_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each repository's activity under its latest name, across renames, redirects and reused names.

    Writes the repository identity of each timestamped event to ``event_repo_identities``, and name validity
    periods to ``repo_name_periods``. An identity is a repository.id, or the name if no id was ever seen for it.
    """
    with Output(spark, out_dir).run() as run:
        event_identities = _write_identities(spark, data_dir, run)
    return renames.aggregate_by_identity(event_identities)


def unify_repo_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an event store in which downstream jobs count renamed repositories once and distinguish reused names.

    Writes the ``merge_renamed_repos`` tables and ``archive_events``: all events unchanged, plus ``current_repo``
    where it differs from the event's repository name. Jobs keyed on ``owner/name`` then use that value.
    URLs are preserved so that lists and captures still match. Returns event counts per original and current name.
    """
    with Output(spark, out_dir).run() as run:
        renamed_events = materialize(
            renames.find_renamed_repo_events(_write_identities(spark, data_dir, run))
        )
        stored_events = read_table(spark, data_dir, "archive_events")
        unified_events = stored_events.join(
            renamed_events.select("event_id", CURRENT_REPO), "event_id", "left"
        )
        run.replace(
            "archive_events", with_partition_columns(unified_events), EVENT_PARTITIONS
        )
    return renamed_events.groupBy("name", CURRENT_REPO).agg(
        count("*").alias("n_events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def _write_identities(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Write repository identities based on the events' original names, even if the store is already unified."""
    named_events = materialize(
        renames.select_named_events(resolve_events(read_event_store(spark, data_dir)))
    )
    redirects = renames.extract_redirects(
        read_table(spark, data_dir, "language_responses")
    )
    run.replace("repo_name_periods", renames.build_name_validity_periods(named_events))
    run.replace(
        "event_repo_identities",
        renames.with_repo_identity(
            named_events, run.written("repo_name_periods"), redirects
        ),
    )
    return run.written("event_repo_identities")


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each repository's URL history so that it can be tracked across renames."""
    return repos.build_name_history(read_events(spark, data_dir))


def export_pushes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all pushes to tracked repositories as the headerless CSV ``pushes_csv``."""
    pushes = repos.get_tracked_pushes(
        read_event_store(spark, data_dir), read_table(spark, data_dir, "tracked_repos")
    )
    with Output(spark, out_dir).run() as run:
        PUSH_CSV.write(pushes.drop("event_id"), run.export_path("pushes_csv"))
    return pushes


def star_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all star counts recorded in events as the CSV ``star_history``.

    Reports the number of push, watch and other events processed, and how many of each
    were skipped because their star observation was incomplete.
    """
    events = read_events(spark, data_dir)
    is_push = col("type").eqNullSafe(PUSH)
    is_watch = col("type").eqNullSafe(WATCH)
    source_filters = {
        "pushes": is_push,
        "watch_events": is_watch,
        "other_events": ~is_push & ~is_watch,
    }
    metrics = {
        name: struct(
            count_if(is_source).alias("processed"),
            count_if(is_source & ~repos.has_star_observation()).alias("skipped"),
        )
        for name, is_source in source_filters.items()
    }
    # Collecting metrics prevents column pruning, so select only the required fields first.
    snapshot = struct(
        *(f"repository.{name}" for name in ("url", "owner", "name", "stargazers"))
    )
    projected_events = events.select("type", "created_at", snapshot.alias("repository"))
    with Output(spark, out_dir).run() as run, run.measuring(
        projected_events, **metrics
    ) as observed_events:
        STAR_CSV.write(
            repos.star_observations(observed_events), run.export_path("star_history")
        )
    return repos.star_observations(events)


def star_growth_by_month(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Compute each repository's star count and growth per period from the counts recorded in events."""
    return repos.compute_star_growth(read_events(spark, data_dir), Periods(start))


def import_code_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import complexity metrics for pushed JavaScript commits that are not yet stored.

    Appends one nested row per commit to ``commit_quality`` and one row per file to ``file_quality``,
    which is returned. ``failed_commits`` lists the commits whose runs have all failed so far.
    """
    output = Output(spark, out_dir)
    documents = quality.build_commit_documents(
        read_events(spark, data_dir), read_table(spark, data_dir, "quality_reports")
    )
    new_commits = materialize(
        output.unseen("commit_quality", documents, quality.COMMIT_KEY)
    )
    with output.run() as run:
        run.append(
            "commit_quality", new_commits.filter(all_not_null("files")).drop("runs")
        )
        run.append("file_quality", quality.explode_files(new_commits))
        with run.measuring(
            new_commits.filter(isnull("files")).drop("files"), failed_commits=count("*")
        ) as failed_commits:
            run.replace("failed_commits", failed_commits)
    return output.read("file_quality")


def code_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each measured commit changed the size and maintainability of its repository."""
    return quality.compute_quality_trend(
        read_events(spark, data_dir), read_table(spark, data_dir, "quality_reports")
    )
