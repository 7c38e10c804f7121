"""Edge tables for the follow graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
)

from forgelens.operators.events import FOLLOW, of_type
from forgelens.operators.follows import seen_from_both_ends
from forgelens.operators.skew import skew_join


def extract_follow_edges(events: DataFrame) -> DataFrame:
    """Return (source, target) for each follow event where both are non-null, including undated events."""
    return of_type(events, FOLLOW, having=["login", "target"]).select(
        col("login").alias("source"), "target"
    )


def follow_edges(events: DataFrame) -> DataFrame:
    """Return distinct directed edges from follower to followee, excluding self-follows."""
    return (
        extract_follow_edges(events).filter(col("source") != col("target")).distinct()
    )


def sort_endpoints() -> list[Column]:
    """Return an edge's endpoints in canonical undirected order, with the smaller one as ``source``."""
    return [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]


def follow_links(events: DataFrame) -> DataFrame:
    """Return one undirected edge per pair, with ``source`` < ``target``; ``mutual`` flags reciprocal follows."""
    is_forward = col("source") < col("target")
    edges = extract_follow_edges(events).filter(col("source") != col("target"))
    return edges.groupBy(*sort_endpoints()).agg(
        (bool_or(is_forward) & bool_or(~is_forward)).alias("mutual")
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Expand undirected edges into (node, neighbour) rows in both directions."""
    return edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("node", "neighbour")
    )


def compute_degrees(adjacency: DataFrame) -> DataFrame:
    """Compute (node, degree) from the output of ``neighbours``."""
    return adjacency.groupBy("node").agg(count("*").alias("degree"))


def compute_directed_degrees(edges: DataFrame) -> DataFrame:
    """Compute (login, following, followers) from distinct directed edges."""
    is_outgoing = col("outgoing")
    by_login = seen_from_both_ends(edges).groupBy("login")
    return by_login.agg(
        count_if(is_outgoing).alias("following"),
        count_if(~is_outgoing).alias("followers"),
    )


def orient_edges(edges: DataFrame, nodes: DataFrame, metric_col: str) -> DataFrame:
    """Orient edges as (lower, upper), ordering the endpoints by ``metric_col`` in ``nodes``."""
    joined = edges
    for endpoint in ("source", "target"):
        sort_keys = nodes.select(
            col("login").alias(endpoint),
            struct(metric_col, "login").alias(f"{endpoint}_standing"),
        )
        joined = skew_join(joined, sort_keys, [endpoint], counted_in=edges)
    sort_cols = ("source_standing", "target_standing")
    return joined.select(
        least(*sort_cols).login.alias("lower"),
        greatest(*sort_cols).login.alias("upper"),
    )
