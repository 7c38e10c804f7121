"""Cumulative monthly graphs.

Every node and edge records the period in which it first appeared. A period's cumulative snapshot
is then a filter on ``month_idx``, and a single aggregation covers all periods.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    stack,
    when,
)

from forgelens.functions.times import STUDY_PERIODS, Periods
from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.events import (
    CODE_CONTRIBUTIONS,
    FOLLOW,
    PUSH,
    between,
    assign_periods,
    of_type,
)
from forgelens.operators.follows import dated_follows
from forgelens.operators.teams import get_valid_contributions


@dataclass(frozen=True)
class GraphKind:
    """Graph schema of an edge table: its endpoint columns, their node kinds, and its weight column."""

    name: str
    ends: tuple[str, str]
    node_kinds: tuple[str, str]
    weight: str
    label: str
    directed: bool


FOLLOWS = GraphKind(
    "follow",
    ("source", "target"),
    ("developer", "developer"),
    "n_events",
    "follows",
    directed=True,
)
CONTRIBUTIONS = GraphKind(
    "contribution",
    ("login", "repo"),
    ("developer", "repo"),
    "weight",
    "contributes",
    directed=False,
)
GRAPHS = {"follows": FOLLOWS, "contributions": CONTRIBUTIONS}


def edge_events(events: DataFrame, periods: Periods = STUDY_PERIODS) -> DataFrame:
    """Return the edge events for both ``GRAPHS``, assigned to periods by event time. Also supports streaming."""
    is_follow = col("type") == FOLLOW
    graph_events = assign_periods(
        of_type(events, (FOLLOW, *CODE_CONTRIBUTIONS), having=["login"]), periods
    ).select(
        when(is_follow, "follows").otherwise("contributions").alias("graph"),
        "month_idx",
        col("login").alias("source"),
        when(is_follow, col("target")).otherwise(col("repo")).alias("target"),
        "created_at",
        "event_id",
    )
    return graph_events.filter(all_not_null("target"))


def build_follow_graph(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Build one directed edge per (follower, followee) pair, starting at its earliest follow event."""
    start_at = F.min("created_at")
    return (
        between(dated_follows(events), periods.start)
        .groupBy(col("login").alias("source"), "target")
        .agg(
            start_at.alias("start_at"),
            periods.index(start_at).alias("month_idx"),
            count("*").alias("n_events"),
            lit(FOLLOWS.label).alias("label"),
        )
    )


def build_contribution_graph(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Build one edge per developer and repository, starting at the first contribution, weighted by commits pushed."""
    start_at = F.min("created_at")
    is_push = col("type") == PUSH
    return (
        between(get_valid_contributions(events), periods.start)
        .groupBy("login", "repo")
        .agg(
            start_at.alias("start_at"),
            periods.index(start_at).alias("month_idx"),
            sum_or_zero(when(is_push, col("payload.size"))).alias("weight"),
            F.max(when(is_push, col("created_at"))).alias("last_push_at"),
        )
    )


def extract_nodes(edges: DataFrame, kind: GraphKind) -> DataFrame:
    """Return (node_kind, node, month_idx) for each distinct endpoint, using the period of its earliest edge."""
    stack_cols = (
        column
        for node_kind, endpoint in zip(kind.node_kinds, kind.ends)
        for column in (lit(node_kind), col(endpoint))
    )
    endpoints = edges.select(
        stack(lit(2), *stack_cols).alias("node_kind", "node"), "month_idx"
    )
    return endpoints.groupBy("node_kind", "node").agg(
        F.min("month_idx").alias("month_idx")
    )


def build_viewer_tables(
    nodes: DataFrame, edges: DataFrame, kind: GraphKind, period: int
) -> tuple[DataFrame, DataFrame]:
    """Build the node and edge lists as of ``period``, in the format that graph viewers import."""
    in_snapshot = col("month_idx") <= period
    source, target = (
        concat(lit(f"{node_kind}:"), endpoint)
        for node_kind, endpoint in zip(kind.node_kinds, kind.ends)
    )
    node_list = nodes.filter(in_snapshot).select(
        concat_ws(":", "node_kind", "node").alias("Id"),
        col("node").alias("Label"),
        "node_kind",
        "month_idx",
    )
    edge_list = edges.filter(in_snapshot).select(
        source.alias("Source"),
        target.alias("Target"),
        lit("Directed" if kind.directed else "Undirected").alias("Type"),
        lit(kind.label).alias("Label"),
        col(kind.weight).alias("Weight"),
        "start_at",
        "month_idx",
    )
    return node_list, edge_list


def compute_graph_growth(
    graphs: Mapping[str, tuple[DataFrame, GraphKind]],
) -> DataFrame:
    """Compute new and cumulative node and edge counts per graph and period, including periods with no growth."""
    additions = [
        df.select(lit(name).alias("graph"), "month_idx", lit(entity).alias("part"))
        for name, (edges, kind) in graphs.items()
        for entity, df in {"nodes": extract_nodes(edges, kind), "edges": edges}.items()
    ]
    entities = ("nodes", "edges")
    monthly_counts = (
        reduce(DataFrame.unionByName, additions)
        .groupBy("graph", "month_idx")
        .agg(*(count_if(col("part") == entity).alias(entity) for entity in entities))
    )
    # Fill gaps: each period with additions also generates rows for the empty periods just before it.
    window = Window.partitionBy("graph").orderBy("month_idx")
    period_ranges = monthly_counts.withColumn(
        "since", lag("month_idx", 1, -1).over(window) + 1
    )
    filled = period_ranges.withColumn(
        "period", explode(sequence("since", "month_idx"))
    ).select(
        "graph",
        col("period").alias("month_idx"),
        *(
            when(col("period") == col("month_idx"), col(entity))
            .otherwise(0)
            .alias(f"new_{entity}")
            for entity in entities
        ),
    )
    return filled.withColumns(
        {f"total_{entity}": F.sum(f"new_{entity}").over(window) for entity in entities}
    )
