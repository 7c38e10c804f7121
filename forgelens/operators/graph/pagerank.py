"""PageRank over the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from forgelens.functions.values import sum_or_zero
from forgelens.operators.graph.edges import compute_directed_degrees
from forgelens.operators.skew import RepeatedJoin
from forgelens.sources.scratch import IterationCheckpoint, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (login, followers, score) after a fixed number of synchronous iterations; scores sum to 1.

    Dangling nodes (users who follow nobody) distribute their score evenly across all nodes. Their total is
    collected as a metric during the checkpoint write, so each iteration is a single pass over the edges.
    """
    edges = materialize(edges)
    is_dangling = col("following") == 0
    initial = compute_directed_degrees(edges).withColumn("received", lit(0.0))
    state = IterationCheckpoint(initial, n=count("*"), idle=count_if(is_dangling))
    num_nodes = max(state.figures["n"], 1)
    num_dangling = state.figures["idle"]
    # A node's score is a uniform base score plus the contributions received from its followers.
    base_score, dangling_received = 1 / num_nodes, 0.0
    with RepeatedJoin(edges, ["source"]) as edge_join:
        for _ in range(iterations):
            contribution = damping * (col("received") + base_score) / col("following")
            contributions = state.rows.filter(~is_dangling).select(
                col("login").alias("source"), contribution.alias("received")
            )
            updated = (
                edge_join.join(contributions)
                .select(col("target").alias("login"), "received")
                .unionByName(state.rows.drop("received"), allowMissingColumns=True)
                .groupBy("login")
                .agg(
                    *(
                        sum_or_zero(name).alias(name)
                        for name in ("following", "followers", "received")
                    )
                )
            )
            base_score = (
                1 - damping + damping * (base_score * num_dangling + dangling_received)
            ) / num_nodes
            state.update(
                updated,
                received_by_idle=sum_or_zero(when(is_dangling, col("received"))),
            )
            dangling_received = state.figures["received_by_idle"]
    return state.rows.select(
        "login", "followers", (col("received") + base_score).alias("score")
    )
