"""Exact triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    try_divide,
)

from forgelens.operators.follows import seen_from_both_ends
from forgelens.operators.graph.edges import orient_edges
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize


def clustering(edges: DataFrame) -> DataFrame:
    """Compute (login, degree, mutual, triangles, clustering) from the output of ``follow_links``.

    Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds every out-degree
    by sqrt(2m), even for hubs. Each triangle is then found exactly once, by intersecting the
    out-neighbour lists of an edge's two endpoints.
    """
    edges = materialize(edges)
    by_login = seen_from_both_ends(edges).groupBy("login")
    nodes = materialize(
        by_login.agg(count("*").alias("degree"), count_if("mutual").alias("mutual"))
    )
    by_lower_endpoint = orient_edges(edges, nodes, "degree").groupBy(
        col("lower").alias("login")
    )
    triangle_counts = _count_triangles_per_node(
        materialize(by_lower_endpoint.agg(collect_list("upper").alias("above")))
    )
    max_triangles = col("degree") / 2 * (col("degree") - 1)
    with_triangles = nodes.join(triangle_counts, "login", "left").fillna(
        {"triangles": 0}
    )
    return with_triangles.withColumn(
        "clustering", coalesce(try_divide("triangles", max_triangles), lit(0.0))
    )


def _count_triangles_per_node(adjacency_lists: DataFrame) -> DataFrame:
    edges = adjacency_lists.withColumn("middle", explode("above"))
    middle_neighbours = adjacency_lists.select(
        col("login").alias("middle"), col("above").alias("above_middle")
    )
    triangles = skew_join(edges, middle_neighbours, ["middle"]).withColumn(
        "top", explode(array_intersect("above", "above_middle"))
    )
    triangle_nodes = triangles.select(
        explode(array("login", "middle", "top")).alias("login")
    )
    return triangle_nodes.groupBy("login").agg(count("*").alias("triangles"))
