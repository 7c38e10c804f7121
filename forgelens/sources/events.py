"""Readers for the event store, the main input of most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.events import CURRENT_REPO, EVENT_PARTITIONS, resolve_events
from forgelens.sources.tables import find_table


def read_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event store, keeping the ``EVENT_PARTITIONS`` columns for partition pruning if it is partitioned."""
    return find_table(spark, data_dir, "archive_events").read(*EVENT_PARTITIONS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event store and resolve each event's login, repository and follow target."""
    return resolve_events(
        find_table(spark, data_dir, "archive_events").read(
            *EVENT_PARTITIONS, CURRENT_REPO
        )
    )
