"""K-core decomposition, which separates a graph's dense core from its periphery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, least, lit

from forgelens.operators.graph.edges import compute_degrees, neighbours
from forgelens.operators.skew import RepeatedJoin, skew_join
from forgelens.sources.scratch import IterationCheckpoint, materialize


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Compute exact core numbers as (login, degree, core_number).

    Each node starts at its degree and is repeatedly updated to the h-index of its neighbours' values.
    Values never increase and converge to the core numbers (Lü et al., Nature Communications 2016).
    The h-index is computed from a histogram, so a hub's neighbours are never collected in one task.
    After the first iteration, only neighbours of nodes whose value decreased are recomputed.
    All iterations share one broadcast budget, so driver load does not grow with iteration count or graph size.
    """
    adjacency = materialize(neighbours(edges))
    initial = compute_degrees(adjacency).withColumns(
        {"core_number": col("degree"), "lowered": lit(True)}
    )
    state = IterationCheckpoint(initial, lowered=count("*"))
    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("node").orderBy(desc("value"))
    )
    updates = {
        "lowered": col("h_index") < col("core_number"),
        "core_number": least("h_index", "core_number"),
    }
    with RepeatedJoin(adjacency, ["node"]) as edge_join:
        active_edges = adjacency
        while state.figures["lowered"]:
            neighbour_values = state.rows.select(
                col("node").alias("neighbour"), col("core_number").alias("value")
            )
            h_indices = (
                skew_join(
                    active_edges,
                    neighbour_values,
                    ["neighbour"],
                    budget=edge_join.budget,
                )
                .groupBy("node", "value")
                .agg(count("*").alias("neighbours"))
                .withColumn("at_least", cumulative_count)
                .groupBy("node")
                .agg(F.max(least("value", "at_least")).alias("h_index"))
            )
            updated = (
                state.rows.join(h_indices.hint("merge"), "node", "left")
                .withColumns(updates)
                .drop("h_index")
            )
            state.update(updated, lowered=count_if("lowered"))
            affected = edge_join.join(
                state.rows.filter("lowered").select("node")
            ).select(col("neighbour").alias("node"))
            active_edges = edge_join.join(affected.distinct(), sized_like=state.rows)
    return state.rows.drop("lowered").withColumnRenamed("node", "login")
