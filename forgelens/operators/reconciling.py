"""Reconcile the event CSVs with the event store.

The sources have no common id, so events are matched on a *signature*: a composite key of kind, time, user and subject.
Both sides are counted per signature in a single aggregation, which avoids a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from forgelens.functions.times import calendar_month
from forgelens.functions.values import all_not_null
from forgelens.operators import events

KIND_BY_EVENT_TYPE = {
    events.TEAM_ADD: "team-adds",
    events.MEMBER: "member-adds",
    events.CREATE: "created",
    events.PULL_REQUEST: "pulls",
    events.FOLLOW: "follows",
    events.ISSUES: "issues",
    events.PUSH: "pushes",
}


def count_by_signature(csv_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count normalised CSV records, stored events and matched pairs per signature; null timestamps never match."""
    kind, in_csv = col("kind"), col("in_csv")
    kind_from_type = coalesce(
        *(
            when(col("type") == event_type, event_kind)
            for event_type, event_kind in KIND_BY_EVENT_TYPE.items()
        )
    )
    username = when(kind == "member-adds", col("member")).when(
        kind != "created", col("login")
    )
    stored_events = events.of_type(stored_events, list(KIND_BY_EVENT_TYPE)).withColumn(
        "kind", kind_from_type
    )
    combined = csv_events.select(
        kind,
        "created_at",
        "username",
        "repository",
        "target",
        lit(True).alias("in_csv"),
    )
    combined = combined.union(
        stored_events.select(kind, "created_at", username, "repo", "target", lit(False))
    )
    subject = (
        when(kind == "follows", col("target"))
        .otherwise(col("repository"))
        .alias("subject")
    )
    counts = combined.groupBy(
        kind, "created_at", col("username").alias("person"), subject
    ).agg(count_if(in_csv).alias("n_csv"), count_if(~in_csv).alias("n_store"))
    return counts.withColumn(
        "n_matched",
        when(all_not_null("created_at"), least("n_csv", "n_store")).otherwise(0),
    )


def filter_unmatched(counts: DataFrame) -> DataFrame:
    """Filter the output of ``count_by_signature`` to signatures with unmatched rows on either side."""
    return counts.filter(greatest("n_csv", "n_store") > col("n_matched"))


def summarize_monthly_reconciliation(counts: DataFrame) -> DataFrame:
    """Count matched, CSV-only and store-only rows per kind and calendar month ('unknown' for null timestamps)."""
    month = coalesce(calendar_month("created_at"), lit("unknown")).alias("month")
    matched_count = F.sum("n_matched")
    return counts.groupBy("kind", month).agg(
        matched_count.alias("n_matched"),
        (F.sum("n_csv") - matched_count).alias("n_csv_only"),
        (F.sum("n_store") - matched_count).alias("n_store_only"),
    )
