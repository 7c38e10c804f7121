"""Jobs that derive working hours from captured activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from forgelens.functions.values import all_not_null
from forgelens.operators import profiles
from forgelens.operators.json_cutting import read_map_files
from forgelens.operators.stats import workdays
from forgelens.sources.events import read_events
from forgelens.sources.exports import QUOTED_CSV, read_json_maps, write_json_maps
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_table

HISTOGRAMS = {"working": profiles.overall_histogram, "commit": profiles.push_histogram}
HOUR_ENTRY_SCHEMA = "struct<hour: int, timezone: int>"


def _write_hour_maps(
    run: Run, users: DataFrame, usage_profiles: DataFrame, source: str
) -> DataFrame:
    """Export JSON maps from user to peak hour and time zone; a user without a result maps to ``{}``."""
    peak_hours = materialize(
        profiles.compute_peak_hours(users, usage_profiles, HISTOGRAMS[source]())
    )
    write_json_maps(
        peak_hours,
        "user_name",
        struct("hour", "timezone"),
        run.export_path(f"{source}_hours"),
    )
    return peak_hours


def _profile_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str
) -> DataFrame:
    users = profiles.get_distinct_pushers(read_events(spark, data_dir))
    usage_profiles = read_table(spark, data_dir, "usage_profiles")
    with Output(spark, out_dir).run() as run:
        return _write_hour_maps(run, users, usage_profiles, source)


def profile_working_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each pusher's busiest local hour and time zone, and write the JSON export ``working_hours``."""
    return _profile_hours(spark, data_dir, out_dir, "working")


def profile_commit_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the local hour at which each developer pushes most, and write the JSON export ``commit_hours``."""
    return _profile_hours(spark, data_dir, out_dir, "commit")


def _flatten_hour_maps(
    spark: SparkSession, run: Run, source: str, json_path: str | None
) -> DataFrame:
    path = json_path or run.export_path(f"{source}_hours")
    entries = (read_map_files if json_path else read_json_maps)(
        spark, path, "user_name", HOUR_ENTRY_SCHEMA
    )
    hours = entries.select("user_name", "value.*").filter(all_not_null("hour"))
    QUOTED_CSV.write(hours, run.export_path(f"{source}_hours_csv"))
    return hours.select(lit(source).alias("source"), "*")


def export_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    working_json: str | None = None,
    commit_json: str | None = None,
) -> DataFrame:
    """Flatten both JSON maps of peak hours into ``working_hours_csv`` and ``commit_hours_csv``.

    Each map is read from the given file, which holds one JSON object. If no file is given, the map is built
    and written first.
    """
    json_paths = {"working": working_json, "commit": commit_json}
    with Output(spark, out_dir).run() as run:
        if missing_sources := [
            source for source, path in json_paths.items() if path is None
        ]:
            users = materialize(
                profiles.get_distinct_pushers(read_events(spark, data_dir))
            )
            for source in missing_sources:
                _write_hour_maps(
                    run, users, read_table(spark, data_dir, "usage_profiles"), source
                )
        working, commit = (
            _flatten_hour_maps(spark, run, source, path)
            for source, path in json_paths.items()
        )
    return working.unionByName(commit)


def local_commit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pushes by weekday and hour in each developer's local time zone."""
    return profiles.aggregate_pushes_by_local_hour(
        read_events(spark, data_dir), read_table(spark, data_dir, "usage_profiles")
    )


def working_hour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, clusters: int = 4
) -> DataFrame:
    """Cluster developers by hourly activity distribution; ``cluster_shapes`` holds each cluster's mean and size."""
    assignments = workdays.assign_clusters(
        workdays.compute_hourly_distributions(
            read_table(spark, data_dir, "usage_profiles")
        ),
        clusters,
    )
    with Output(spark, out_dir).run() as run:
        run.replace("cluster_shapes", workdays.compute_cluster_means(assignments))
    return workdays.with_distances(assignments, run.written("cluster_shapes"))
