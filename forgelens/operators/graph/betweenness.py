"""Approximate betweenness centrality by sampling shortest paths.

A node's betweenness is the probability that it lies on a random shortest path between a random pair
of other nodes (Riondato and Kornaropoulos, WSDM 2014). The required sample size depends on the
target accuracy, not on the graph size. Each pair is searched with a bidirectional BFS that always
expands the cheaper side (Borassi and Natale, ESA 2016).

Searches never expand hubs (high-degree nodes). Distances from each hub are precomputed and shared: a
search that reaches a hub looks up its distance to the opposite frontier, then continues without it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_insert,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    least,
    lit,
    ln,
    min_by,
    pmod,
    posexplode,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from forgelens.functions.values import named, all_not_null
from forgelens.operators.graph.edges import compute_degrees, neighbours
from forgelens.operators.ordered import with_rank
from forgelens.operators.skew import RepeatedJoin, skew_join
from forgelens.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# By Bernstein's inequality, at this sample size the probability that an estimate is off by more
# than 0.01 plus 10% is below one in a million.
DEFAULT_PAIRS = 8192


def compute_hub_degree_threshold(
    num_nodes: int, num_arcs: int, num_pairs: int
) -> float:
    """Return the minimum degree at which a node is treated as a hub.

    About num_pairs * degree / num_nodes searches start adjacent to a node. From this threshold up, expanding
    the node in each of them would cost more than one BFS over the whole graph.
    """
    return max(math.sqrt(num_nodes * num_arcs / num_pairs), 2 * num_arcs / num_nodes, 3)


def betweenness(edges: DataFrame, num_pairs: int = DEFAULT_PAIRS) -> DataFrame:
    """Return (login, degree, betweenness). The estimate is exactly 0 for nodes on no shortest path."""
    adjacency = materialize(neighbours(edges))
    ranked = with_rank(compute_degrees(adjacency), ["node"], "place")
    nodes, metrics = materialize_with_metrics(
        ranked, n=count("*"), arcs=F.sum("degree")
    )
    n = metrics["n"]
    if n < 3:
        return nodes.select(
            col("node").alias("login"), "degree", lit(0.0).alias("betweenness")
        )
    is_hub = col("degree") >= compute_hub_degree_threshold(
        n, metrics["arcs"], num_pairs
    )
    # A leaf cannot be an interior node of a path, so searches never expand into one.
    non_leaf_nodes = nodes.filter(col("degree") > 1).select(
        col("node").alias("neighbour"), "degree"
    )
    with RepeatedJoin(
        materialize(skew_join(adjacency, non_leaf_nodes, ["neighbour"])), ["node"]
    ) as edge_join:
        hub_levels = _build_hub_bfs_levels(nodes.filter(is_hub), edge_join)
        paths = _fill_path_gaps(
            _sample_shortest_paths(
                _sample_node_pairs(nodes, n, num_pairs), edge_join, is_hub, hub_levels
            ),
            edge_join,
            hub_levels,
        )
    interior_nodes = F.slice("path", 2, size("path") - 2)
    visit_counts = (
        paths.select(explode(interior_nodes).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("visits"))
    )
    # Rescale because only a fraction (n - 2) / n of the sampled pairs exclude a given node.
    estimate = least(coalesce("visits", lit(0)) * (n / (n - 2) / num_pairs), lit(1.0))
    with_visits = nodes.join(visit_counts, "node", "left")
    return with_visits.select(
        col("node").alias("login"), "degree", estimate.alias("betweenness")
    )


def _build_hub_bfs_levels(hubs: DataFrame, edge_join: RepeatedJoin) -> list[DataFrame]:
    """Return (hub, node, gap, ways) per BFS level from 0, with distance ``gap`` and shortest-path count ``ways``."""
    roots = hubs.select(
        col("node").alias("hub"), "node", lit(0).alias("gap"), lit(1.0).alias("ways")
    )
    levels = [roots]
    while True:
        expanded = edge_join.join(levels[-1]).select(
            "hub", col("neighbour").alias("node"), col("gap") + 1, "ways"
        )
        reached = reduce(DataFrame.union, [*levels[-2:], expanded]).groupBy(
            "hub", "node"
        )
        reached = reached.agg(F.min("gap").alias("gap"), F.sum("ways").alias("ways"))
        level, metrics = materialize_with_metrics(
            reached.filter(col("gap") == len(levels)), size=count("*")
        )
        if not metrics["size"]:
            return levels
        levels.append(level)


def _sample_node_pairs(nodes: DataFrame, n: int, num_pairs: int) -> DataFrame:
    """Sample pairs of distinct nodes and return the initial search state, with endpoints on sides 0 and 1."""
    first = pmod(xxhash64("id", lit(0)), lit(n))
    second = (first + 1 + pmod(xxhash64("id", lit(1)), lit(n - 1))) % n
    endpoints = nodes.sparkSession.range(num_pairs).select(
        "id", posexplode(array(first, second)).alias("side", "place")
    )
    return endpoints.join(nodes, "place").select(
        col("id").alias("pair"),
        "node",
        "degree",
        "side",
        lit(0).alias("age"),
        lit(1.0).alias("routes"),
        array("node").alias("path"),
        col("node").alias("hub"),
        lit(0).alias("gap"),
    )


def _sample_shortest_paths(
    searches: DataFrame,
    edge_join: RepeatedJoin,
    is_hub: Column,
    hub_levels: list[DataFrame],
) -> DataFrame:
    """Sample one shortest path uniformly for each connected pair, as (pair, path, hub, node, gap).

    Each search keeps the last two BFS levels per side (``age`` 0 and 1). For each node, ``routes`` counts the
    shortest paths from that side and ``path`` holds one of them. A row with a null ``side`` is an end-to-end
    path, and its ``gap`` is the number of nodes still missing between its ``hub`` and its ``node``.
    """
    state = IterationCheckpoint(searches, open=count("side"))
    hub_distances = reduce(DataFrame.union, hub_levels)
    while state.figures["open"]:
        active = _select_side_to_expand(state.rows, is_hub)
        should_expand = col("has_turn") & (col("age") == 0)
        frontier_edges = edge_join.join(
            active.filter(should_expand & ~is_hub).drop("degree"), sized_like=state.rows
        )
        advanced = _advance_frontiers(
            active.filter(~(should_expand & is_hub)), frontier_edges
        )
        advanced = advanced.withColumns({"hub": col("node"), "gap": lit(0)})
        best_paths = _select_shortest_path(
            _find_paths_through_hubs(active, is_hub, hub_distances).unionByName(
                state.rows.filter(isnull("side")), True
            )
        )
        state.update(
            advanced.unionByName(best_paths, allowMissingColumns=True),
            open=count("side"),
        )
    return _select_shortest_path(state.rows)


def _weighted_sampling_key(*id_cols: str) -> Column:
    """Return an exponential sampling key; a row has the minimum with probability proportional to ``routes``."""
    uniform = (pmod(xxhash64(*id_cols), lit(1 << 52)) + 1) / float(1 << 52)
    return -ln(uniform) / col("routes")


def _count_path_nodes() -> Column:
    return size("path") + col("gap")


def _select_shortest_path(paths: DataFrame) -> DataFrame:
    """Select the shortest end-to-end path per pair, breaking ties by sampling weighted by ``routes``."""
    candidate = struct("path", "hub", "node", "gap", "routes")
    best = min_by(
        candidate,
        struct(_count_path_nodes(), _weighted_sampling_key("pair", "path", "gap")),
    ).alias("best")
    return paths.groupBy("pair").agg(best).select("pair", "best.*")


def _select_side_to_expand(searches: DataFrame, is_hub: Column) -> DataFrame:
    """Keep searches that can still find a shortest path and flag the cheaper side to expand with ``has_turn``.

    Hubs have a nominal cost, but leaf endpoints are expanded first because the hub BFS levels exclude them.
    """
    frontiers = [(col("side") == side) & (col("age") == 0) for side in (0, 1)]
    cost = [
        F.sum(when(frontier, when(is_hub, 2).otherwise(col("degree"))))
        for frontier in frontiers
    ]
    next_length = sum(F.max(when(frontier, size("path"))) for frontier in frontiers)
    best_length = F.min(when(isnull("side"), _count_path_nodes()))
    frontiers_met = bool_or(isnull("side") & (col("hub") == col("node")))
    is_active = ~frontiers_met & coalesce(next_length <= best_length, lit(True))
    next_sides = searches.groupBy("pair").agg(
        when(is_active, (cost[1] < cost[0]).cast("int")).alias("turn")
    )
    # One row per sampled pair, so the broadcast size is independent of the graph size.
    active = searches.filter(all_not_null("side")).join(
        broadcast(next_sides.filter(all_not_null("turn"))), "pair"
    )
    return active.withColumn("has_turn", col("side") == col("turn")).drop(
        "turn", "hub", "gap"
    )


def _find_paths_through_hubs(
    searches: DataFrame, is_hub: Column, hub_distances: DataFrame
) -> DataFrame:
    """Find paths connecting hubs on the expanding frontier to the opposite frontier."""
    frontier = searches.filter(col("age") == 0)
    path_to_hub = struct("routes", "path").alias("near")
    hubs = frontier.filter(col("has_turn") & is_hub).select(
        "pair", col("node").alias("hub"), path_to_hub
    )
    paths = (
        frontier.filter(~col("has_turn"))
        .join(hubs, "pair")
        .join(hub_distances, ["hub", "node"])
    )
    columns = {
        "path": concat("near.path", reverse("path")),
        "gap": col("gap") - 1,
        "routes": col("near.routes") * col("ways") * col("routes"),
    }
    return paths.select("pair", "hub", "node", *named(columns))


def _fill_path_gaps(
    paths: DataFrame, edge_join: RepeatedJoin, hub_levels: list[DataFrame]
) -> DataFrame:
    """Fill gaps by backtracking through the hub BFS levels. Predecessors are found once and sampled per pair."""
    state = IterationCheckpoint(paths.drop("routes"), widest=F.max("gap"))
    for gap in range(state.figures["widest"] or 0, 0, -1):
        pending = state.rows.filter(col("gap") == gap)
        level = hub_levels[gap].select(
            "hub", col("node").alias("neighbour"), col("ways").alias("routes")
        )
        frontier = pending.select("hub", "node").distinct()
        predecessors = edge_join.join(frontier, sized_like=state.rows).join(
            level, ["hub", "neighbour"]
        )
        sampled_predecessor = min_by(
            "neighbour", _weighted_sampling_key("pair", "neighbour", "gap")
        )
        candidates = predecessors.join(broadcast(pending), ["hub", "node"])
        extended = candidates.groupBy("pair", "path", "hub").agg(
            sampled_predecessor.alias("node")
        )
        extended = extended.withColumns(
            {"path": array_insert("path", 2, col("node")), "gap": lit(gap - 1)}
        )
        state.update(extended.unionByName(state.rows.filter(col("gap") < gap)))
    return state.rows


def _advance_frontiers(searches: DataFrame, frontier_edges: DataFrame) -> DataFrame:
    """Advance the expanding side of each search along ``frontier_edges``, from ``node`` to ``neighbour``."""
    expanded = frontier_edges.select(
        "pair",
        col("neighbour").alias("node"),
        "degree",
        col("routes").alias("new_routes"),
        struct(
            _weighted_sampling_key("pair", "node", "neighbour").alias("lot"),
            "side",
            "path",
        ).alias("step"),
    )
    next_age = (col("age") + col("has_turn").cast("int")).alias("age")
    visited = searches.select(
        "pair",
        "node",
        "degree",
        struct("side", next_age, "routes", "path").alias("known"),
    )
    reached = (
        expanded.unionByName(visited, allowMissingColumns=True)
        .groupBy("pair", "node", "degree")
        .agg(
            F.sum("new_routes").alias("new_routes"),
            F.min("step").alias("step"),
            F.max("known").alias("known"),
        )
    )

    def build_state(side: Column, path_count: Column, path: Column) -> Column:
        return struct(
            side.alias("side"),
            lit(0).alias("age"),
            path_count.alias("routes"),
            path.alias("path"),
        )

    incoming = col("step")
    existing = col("known")
    path_count = col("new_routes")
    first_visit = build_state(
        incoming.side, path_count, array_append(incoming.path, col("node"))
    )
    complete_path = build_state(
        lit(None),
        path_count * existing.routes,
        concat(incoming.path, reverse(existing.path)),
    )
    updated = (
        when(existing.isNull(), first_visit)
        .when(existing.side != incoming.side, complete_path)
        .otherwise(existing)
    )
    return (
        reached.withColumn("state", updated)
        .select("pair", "node", "degree", "state.*")
        .filter(col("age") < 2)
    )
