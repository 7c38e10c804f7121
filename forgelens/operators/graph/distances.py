"""Shortest-path distances to the most followed user."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from forgelens.operators.graph.edges import compute_directed_degrees
from forgelens.operators.skew import (
    RepeatedJoin,
    fits_broadcast,
    prefilter_by_join_keys,
)
from forgelens.sources.scratch import materialize, materialize_with_metrics

# Number of iterations between compactions of the visited set, which keep query plans small.
STEPS_PER_MERGE = 12


def compute_hops_to_hub(edges: DataFrame) -> DataFrame:
    """Return (login, hub, hops), where ``hops`` is the shortest distance to the hub, or null if it is unreachable.

    Runs a breadth-first search over reversed edges until the frontier is empty. Each iteration writes
    only newly visited nodes, and a small frontier does not trigger a shuffle of the visited set.
    """
    edges = materialize(edges)
    most_followed = F.min(struct(-col("followers"), "login")).login
    nodes, metrics = materialize_with_metrics(
        compute_directed_degrees(edges), hub=most_followed
    )
    hub = lit(metrics["hub"]).cast("string")
    visited = frontier = materialize(
        nodes.filter(col("login") == hub).select("login", lit(0).alias("hops"))
    )
    with RepeatedJoin(edges, ["target"]) as edge_join:
        for hops in count(1):
            candidates = edge_join.join(
                frontier.withColumnRenamed("login", "target")
            ).select(col("source").alias("login"))
            unvisited = _filter_unvisited(candidates.distinct(), visited).withColumn(
                "hops", lit(hops)
            )
            frontier, metrics = materialize_with_metrics(unvisited, size=F.count("*"))
            if not metrics["size"]:
                return nodes.join(visited, "login", "left").select(
                    "login", hub.alias("hub"), "hops"
                )
            visited = (
                visited.union(frontier)
                if hops % STEPS_PER_MERGE
                else materialize(visited.union(frontier))
            )


def _filter_unvisited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    if not fits_broadcast(visited):
        candidates = materialize(candidates)
        visited = prefilter_by_join_keys(visited, candidates, ["login"])
    return candidates.join(visited, "login", "left_anti")
