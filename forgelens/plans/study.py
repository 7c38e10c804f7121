"""End-to-end pipeline for the study of tracked repositories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators import issues, repos
from forgelens.operators.events import resolve_events
from forgelens.operators.ordered import with_serial_ids
from forgelens.plans.issues import LIFECYCLE_CSV
from forgelens.plans.loading import (
    load,
    tracked_issues,
    tracked_pushes,
    tracked_watches,
)
from forgelens.plans.repos import PUSH_CSV, STAR_CSV
from forgelens.sources.archives import read_archives
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_table


def tracked_archive_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Build and summarize the issue, push and star exports for tracked repositories from hourly archives.

    A single pass over new archives appends to ``issues``, ``pushes`` and ``stargazing``; invalid records go
    to ``study_quarantine``. The CSV exports ``issue_lifecycles``, ``pushes_csv`` and ``star_history`` are then built
    from these tables. They do not depend on the order in which files arrived or repositories were listed.
    """
    output = Output(spark, out_dir)
    tracked_repos = read_table(spark, data_dir, "tracked_repos")
    collections = [
        tracked_issues(tracked_repos),
        tracked_pushes(tracked_repos),
        tracked_watches(tracked_repos),
    ]
    load(
        read_archives(spark, data_dir, archive_dir),
        output,
        "study",
        collections,
        tracked_repos,
    )
    tables = {
        collection.table: output.read(collection.table) for collection in collections
    }

    # Stored ids reflect load order, so reassign them to break timestamp ties by archive position.
    issue_events = with_serial_ids(
        tables["issues"].drop("event_id"), "path", "pos", "event_id"
    )
    lifecycles = materialize(
        issues.build_lifecycles(resolve_events(issue_events), tracked_repos).drop(
            "n_events"
        )
    )
    pushes = repos.get_tracked_pushes(tables["pushes"], tracked_repos).drop("event_id")
    stars = reduce(DataFrame.union, map(repos.star_observations, tables.values()))
    with output.run() as run:
        LIFECYCLE_CSV.write(lifecycles, run.export_path("issue_lifecycles"))
        PUSH_CSV.write(pushes, run.export_path("pushes_csv"))
        STAR_CSV.write(stars, run.export_path("star_history"))
    return repos.summarize_exports(lifecycles, pushes, stars)
