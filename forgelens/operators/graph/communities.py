"""Community detection by parallel modularity optimisation (the Louvain method of Blondel et al., 2008)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.graph.components import flatten_levels, relabel_nodes
from forgelens.operators.graph.edges import neighbours
from forgelens.operators.skew import RepeatedJoin, skew_join
from forgelens.sources.scratch import IterationCheckpoint, materialize

# Moving all nodes at once would make neighbours oscillate between groups. Moves to a larger group
# are always applied, but only this percentage of moves to a smaller one.
DOWNWARD_MOVE_PERCENT = 25

# Convergence threshold: smaller modularity gains count as no improvement.
TOLERANCE = 0.001


def detect_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return (login, community, community_size, inside_share) for every node with an edge.

    A community is labelled by its minimum login; ``inside_share`` is the fraction of its members' edges within it.

    Each sweep moves nodes to the neighbouring community with the highest modularity gain, until modularity
    improves by less than ``tolerance``. Each community is then contracted to a single node, and the process
    repeats until the total gain available at a level is below ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    adjacency = materialize(neighbours(edges).withColumn("weight", lit(1).cast("long")))
    levels: list[DataFrame] = []
    seeds, improved = count(), True
    while improved:
        groups, improved = _move_nodes(adjacency, tolerance, seeds)
        levels.append(groups)
        if improved:
            contracted = relabel_nodes(adjacency, ["node", "neighbour"], groups)
            adjacency = materialize(
                contracted.groupBy("node", "neighbour").agg(
                    F.sum("weight").alias("weight")
                )
            )
    return _summarize_communities(flatten_levels(levels), adjacency)


def _summarize_communities(members: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add community labels and metrics to (node, group) rows, given the weighted group-level ``adjacency``."""
    internal_weight = sum_or_zero(when(col("node") == col("neighbour"), col("weight")))
    cohesion = adjacency.groupBy(col("node").alias("group")).agg(
        (internal_weight / F.sum("weight")).alias("inside_share")
    )
    labels = members.groupBy("group").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    summaries = materialize(labels.join(cohesion, "group"))
    return skew_join(
        members.withColumnRenamed("node", "login"), summaries, ["group"]
    ).drop("group")


def _move_nodes(
    adjacency: DataFrame, tolerance: float, seeds: Iterator[int]
) -> tuple[DataFrame, bool]:
    """Run one Louvain level; return the best (node, group) assignment and whether it improves on singletons.

    A sweep scores its input assignment, so each checkpoint also retains the previous two assignments.
    """
    singletons = adjacency.groupBy("node").agg(
        col("node").alias("group"), F.sum("weight").alias("strength")
    )
    state = IterationCheckpoint(
        singletons.withColumn("measured", col("group")), volume=sum_or_zero("strength")
    )
    volume = max(state.figures["volume"], 1)
    modularity_history = [-math.inf]
    strengths = state.rows.select("node", "strength")
    non_loop_edges = skew_join(
        adjacency.filter(col("node") != col("neighbour")), strengths, ["node"]
    )
    with RepeatedJoin(materialize(non_loop_edges), ["neighbour"]) as edge_join:
        while True:
            metrics = {
                "open_gain": 2 * sum_or_zero("gain") / volume,
                "modularity": sum_or_zero("score") / volume,
            }
            state.update(_sweep(state.rows, edge_join, volume, next(seeds)), **metrics)
            modularity_history.append(state.figures["modularity"])
            if (
                min(
                    modularity_history[-1] - modularity_history[-2],
                    state.figures["open_gain"],
                )
                < tolerance
            ):
                break
    best_col = (
        "measured"
        if modularity_history[-1] >= modularity_history[-2]
        else "measured_before"
    )
    return (
        state.rows.select("node", col(best_col).alias("group")),
        max(modularity_history) > modularity_history[1],
    )


def _sweep(
    nodes: DataFrame, edge_join: RepeatedJoin, volume: int, seed: int
) -> DataFrame:
    """Run one parallel pass that moves nodes to their highest-scoring group.

    ``gain`` is each node's best available improvement. ``score`` is computed before the move and sums to
    modularity times volume, up to an additive constant.
    """
    group_strengths = nodes.groupBy("group").agg(
        F.sum("strength").alias("group_strength")
    )
    assignments = skew_join(
        nodes.select("node", "group", "strength", "measured"),
        group_strengths,
        ["group"],
        budget=edge_join.budget,
    )
    neighbour_groups = edge_join.join(
        assignments.select(col("node").alias("neighbour"), "group", "group_strength"),
        sized_like=nodes,
    )
    candidates = (
        neighbour_groups.drop("neighbour")
        .unionByName(assignments, allowMissingColumns=True)
        .groupBy("node", "strength", "group", "group_strength")
        .agg(sum_or_zero("weight").alias("weight"), F.max("measured").alias("measured"))
        .withColumn("is_own", all_not_null("measured"))
    )
    other_strength = col("group_strength") - when(
        col("is_own"), col("strength")
    ).otherwise(0)
    size = struct("group_strength", "group").alias("size")
    candidate = struct(
        (col("weight") - col("strength") / volume * other_strength).alias("score"),
        "is_own",
        size,
    )
    best = F.max(candidate)
    current = F.max(when(col("is_own"), candidate))
    should_move = (best.size > current.size) | (
        pmod(xxhash64(lit(seed), "node"), lit(100)) < DOWNWARD_MOVE_PERCENT
    )
    next_group = when(should_move, best.size.group).otherwise(current.size.group)
    return candidates.groupBy("node", "strength").agg(
        next_group.alias("group"),
        current.size.group.alias("measured"),
        F.max("measured").alias("measured_before"),
        current.score.alias("score"),
        (best.score - current.score).alias("gain"),
    )
