"""Resolve a stable identity for each repository across renames and name reuse.

An event with a repository.id is an *observation* of which id a name referred to at that time. Events in
older formats only have a name, and are resolved to an id using redirects and these observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from forgelens.functions.identity import event_order_struct
from forgelens.functions.text import repo_key
from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.captures import extract_latest_capture_fields
from forgelens.operators.events import CODE_CONTRIBUTIONS, CURRENT_REPO, PUSH
from forgelens.operators.intervals import join_as_of
from forgelens.operators.ordered import OrderedRows
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import IterationCheckpoint, materialize


def select_named_events(events: DataFrame) -> DataFrame:
    """Select events with a timestamp and repository ``name``, plus its id, commit count and contributor if present."""
    return events.filter(all_not_null("created_at", "created_repo")).select(
        "event_id",
        "created_at",
        col("created_repo").alias("name"),
        col("repository.id").alias("repository_id"),
        when(col("type") == PUSH, col("payload.size")).alias("commits"),
        when(col("type").isin(*CODE_CONTRIBUTIONS), col("login")).alias("contributor"),
    )


def extract_redirects(responses: DataFrame) -> DataFrame:
    """Return (name, target) for names whose latest successful response was redirected to a different name."""
    latest_responses = extract_latest_capture_fields(
        responses, "full_name", repo_key(col("final_url")).alias("target")
    )
    return latest_responses.withColumnRenamed("full_name", "name").filter(
        col("target") != col("name")
    )


def build_name_validity_periods(named_events: DataFrame) -> DataFrame:
    """Return (name, valid_from, holder), mapping observed names to ids over time; the first period has no lower bound.

    Only observations of names used by multiple repository ids are sorted.
    """
    observations = named_events.filter(all_not_null("repository_id"))
    repo_id = col("repository_id")
    first_repo_id = min_by(repo_id, event_order_struct())
    has_multiple_ids = F.min(repo_id) < F.max(repo_id)
    names = materialize(
        observations.groupBy("name").agg(
            first_repo_id.alias("first"), has_multiple_ids.alias("contested")
        )
    )
    reused_name_events = skew_join(observations, names.filter("contested"), ["name"])
    ids_by_timestamp = reused_name_events.groupBy("name", "first", "created_at").agg(
        max_by(repo_id, "event_id").alias("holder")
    )
    with_previous_id = (
        OrderedRows.of(ids_by_timestamp, ["name"], ["created_at"])
        .previous(earlier="holder")
        .rows
    )
    id_changes = with_previous_id.filter(
        col("holder") != coalesce("earlier", "first")
    ).select("name", "created_at", "holder")
    initial_periods = names.select(
        "name",
        lit(None).cast("timestamp").alias("valid_from"),
        col("first").alias("holder"),
    )
    return initial_periods.union(id_changes)


def resolve_redirect_chains(redirects: DataFrame) -> DataFrame:
    """Return (name, target) with the final target of each redirect chain, excluding chains that lead to a cycle.

    Uses pointer jumping: each iteration replaces a target with that target's own, so n redirects take about
    log n iterations. Once an iteration resolves no new names, all remaining chains lead to cycles.
    """
    is_resolved = col("is_end")
    unresolved_count = count_if(~col("is_end"))
    checkpoint = IterationCheckpoint(
        redirects.withColumn("is_end", lit(False)), unfinished=unresolved_count
    )
    previous_count = None
    while checkpoint.figures["unfinished"] not in (0, previous_count):
        previous_count = checkpoint.figures["unfinished"]
        next_hops = checkpoint.rows.select(
            col("name").alias("target"), struct("target", is_resolved).alias("next")
        )
        updated = skew_join(
            checkpoint.rows.filter(~is_resolved), next_hops, ["target"], "left"
        )
        updated = updated.select(
            "name",
            coalesce("next.target", "target"),
            coalesce("next.is_end", lit(True)),
        )
        checkpoint.update(
            checkpoint.rows.filter(is_resolved).union(updated),
            unfinished=unresolved_count,
        )
    return checkpoint.rows.filter(is_resolved).drop("is_end")


def with_repo_identity(
    named_events: DataFrame, periods: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Add ``identity`` to the output of ``select_named_events``: the id as a decimal string, or a name as a fallback.

    Events without an id follow redirects to the first observed name and use that name's id as of the event time.
    If the chain ends at an unobserved name, that name is the identity; on a cycle, the event's own name is used.
    """
    final_targets = resolve_redirect_chains(
        redirects.join(periods, "name", "left_anti")
    )
    events_without_id = skew_join(
        named_events.filter(isnull("repository_id")), final_targets, ["name"], "left"
    )
    events_without_id = materialize(
        events_without_id.withColumn("target", coalesce("target", "name"))
    )
    joined = join_as_of(
        events_without_id,
        periods.withColumnRenamed("name", "target"),
        "target",
        "created_at",
        "event_id",
    )
    resolved = joined.select(
        *named_events.columns,
        coalesce(col("holder").cast("string"), "target").alias("identity"),
    )
    return resolved.union(
        named_events.filter(all_not_null("repository_id")).select(
            "*", col("repository_id").cast("string")
        )
    )


def aggregate_by_identity(identified_events: DataFrame) -> DataFrame:
    """Return each identity's latest observed name and its counts of events, names, commits and contributors."""
    latest_name = F.max(
        when(all_not_null("repository_id"), event_order_struct("name"))
    )["name"]
    return identified_events.groupBy("identity").agg(
        coalesce(latest_name, "identity").alias("repo"),
        count("*").alias("n_events"),
        count_distinct("name").alias("n_names"),
        sum_or_zero("commits").alias("commits"),
        count_distinct("contributor").alias("contributors"),
    )


def resolve_current_names(identified_events: DataFrame) -> DataFrame:
    """Return (identity, current_repo), giving each identity a unique name based on its latest observation.

    If several repositories share a latest name, the most recently observed keeps it and the others become ``name@id``.
    """
    latest_observation = F.max(
        when(all_not_null("repository_id"), event_order_struct("name"))
    ).alias("last")
    latest_names = (
        identified_events.groupBy("identity")
        .agg(latest_observation)
        .withColumn("name", coalesce("last.name", "identity"))
    )
    latest_names = materialize(latest_names)
    name_counts = latest_names.groupBy("name").agg(
        max_by("identity", "last").alias("holder"), count("*").alias("claims")
    )
    with_collisions = skew_join(
        latest_names,
        materialize(name_counts.filter(col("claims") > 1)),
        ["name"],
        "left",
    )
    id_suffix = when(col("identity") != col("holder"), col("identity"))
    return with_collisions.select(
        "identity", concat_ws("@", "name", id_suffix).alias(CURRENT_REPO)
    )


def find_renamed_repo_events(identified_events: DataFrame) -> DataFrame:
    """Return (event_id, created_at, name, current_repo) for events whose repository now has a different name."""
    events = identified_events.select("event_id", "created_at", "name", "identity")
    with_current_name = skew_join(
        events, materialize(resolve_current_names(identified_events)), ["identity"]
    ).drop("identity")
    return with_current_name.filter(col("name") != col(CURRENT_REPO))
