"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from forgelens.operators.graph.edges import neighbours, sort_endpoints
from forgelens.operators.skew import fits_broadcast, skew_join
from forgelens.sources.scratch import IterationCheckpoint, materialize

MAX_LOCAL_EDGES = 100_000


def relabel_nodes(
    df: DataFrame, columns: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Replace node IDs in ``columns`` using the (node, group) mapping, leaving unmapped nodes unchanged."""
    result = df
    for column in columns:
        lookup = groups.select(col("node").alias(column), col("group").alias("_group"))
        joined = skew_join(result, lookup, [column], "left", counted_in=df)
        result = joined.withColumn(column, coalesce("_group", column)).drop("_group")
    return result


def flatten_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map first-level nodes to their final group, where each level's nodes are the previous level's groups.

    Levels shrink quickly, so they are resolved in reverse order, with broadcastable levels applied in one pass.
    """
    later_levels: list[DataFrame] = []
    for level in reversed(levels):
        if level is levels[0] or not fits_broadcast(level):
            level = materialize(
                reduce(
                    lambda df, groups: relabel_nodes(df, ["group"], groups),
                    later_levels,
                    level,
                )
            )
            later_levels = []
        later_levels.insert(0, level)
    return later_levels[0]


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return (node, group) for every endpoint of the (source, target) edges; a group's ID is one of its nodes.

    At each level, every node is contracted into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes on average, so even long chains need few levels.
    The last levels are mostly overhead; ``finish``, if given, replaces them at ``MAX_LOCAL_EDGES`` edges or fewer.
    """
    levels: list[DataFrame] = []
    remaining = IterationCheckpoint(edges)
    while not levels or remaining.figures["links"]:
        if levels and finish and remaining.figures["links"] <= MAX_LOCAL_EDGES:
            levels.append(materialize(finish(remaining.rows)))
            break
        seed = lit(len(levels))
        min_hash_node = least(
            *(
                struct(xxhash64(seed, endpoint), col(endpoint).alias("node"))
                for endpoint in ("node", "neighbour")
            )
        )
        groups = materialize(
            neighbours(remaining.rows)
            .groupBy("node")
            .agg(F.min(min_hash_node).node.alias("group"))
        )
        levels.append(groups)
        contracted = relabel_nodes(remaining.rows, ["source", "target"], groups)
        non_loop_edges = contracted.filter(col("source") != col("target")).select(
            *sort_endpoints()
        )
        remaining.update(non_loop_edges.distinct(), links=count("*"))
    return flatten_levels(levels)


def find_contribution_components(members: DataFrame) -> DataFrame:
    """Assign each developer and repository in (login, repo) rows to a component labelled by its minimum login."""
    edges = members.select(
        concat(lit("developer:"), "login").alias("source"),
        concat(lit("repo:"), "repo").alias("target"),
    )
    kind_and_name = split("node", ":", 2)
    nodes = connected_components(edges).select(
        kind_and_name[0].alias("node_kind"), kind_and_name[1].alias("node"), "group"
    )
    is_developer = col("node_kind") == "developer"
    summaries = nodes.groupBy("group").agg(
        F.min(when(is_developer, col("node"))).alias("component"),
        count_if(is_developer).alias("n_developers"),
        count_if(~is_developer).alias("n_repos"),
    )
    return skew_join(nodes, summaries, ["group"]).drop("group")
