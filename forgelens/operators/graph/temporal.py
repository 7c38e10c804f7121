"""Time-respecting paths, which traverse follow edges only in chronological order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from forgelens.functions.values import all_not_null
from forgelens.operators.graph.edges import compute_directed_degrees
from forgelens.operators.skew import RepeatedJoin
from forgelens.sources.scratch import materialize, materialize_with_metrics

# Number of iterations between compactions of the arrival times, which keep query plans small.
STEPS_PER_MERGE = 12


def compute_earliest_arrival(edges: DataFrame) -> DataFrame:
    """Return (login, hub, reached, reached_at) for every node of the distinct (source, target, start_at) edges.

    Paths start at the hub (the most followed user) and lead from followee to follower along edges with
    non-decreasing ``start_at``. The arrival time is the last edge's ``start_at``, and is null for the hub.

    Each iteration takes the nodes whose arrival time just improved and relaxes only their edges that start between
    the new and previous times. No edge is relaxed twice, and each iteration writes only its improvements.
    """
    edges = materialize(
        edges.filter(col("source") != col("target")).select(
            "source", "target", "start_at"
        )
    )
    most_followed = F.min(struct(-col("followers"), "login")).login
    nodes, metrics = materialize_with_metrics(
        compute_directed_degrees(edges), hub=most_followed
    )
    hub = lit(metrics["hub"]).cast("string")
    start_at = col("start_at")
    reached_at = col("reached_at")
    arrival_cols = col("source").alias("login"), start_at.alias("reached_at")
    frontier = edges.filter(col("target") == hub).select(*arrival_cols)
    arrival_dfs = [frontier]
    frontier = frontier.withColumn("before", lit(None).cast("timestamp"))
    with RepeatedJoin(edges.filter(col("source") != hub), ["target"]) as edge_join:
        while True:
            valid_edges = edge_join.join(
                frontier.withColumnRenamed("login", "target")
            ).filter(start_at >= reached_at)
            unvisited_edges = valid_edges.filter(
                isnull("before") | (start_at < col("before"))
            )
            candidates = materialize(
                _get_earliest_per_login(unvisited_edges.select(*arrival_cols))
            )
            previous = _get_earliest_per_login(
                reduce(DataFrame.union, arrival_dfs).join(
                    candidates, "login", "left_semi"
                ),
                "before",
            )
            improved = candidates.join(previous, "login", "left").filter(
                isnull("before") | (reached_at < col("before"))
            )
            frontier, metrics = materialize_with_metrics(improved, size=count("*"))
            if not metrics["size"]:
                break
            arrival_dfs.append(frontier.drop("before"))
            if len(arrival_dfs) > STEPS_PER_MERGE:
                arrival_dfs = [
                    materialize(
                        _get_earliest_per_login(reduce(DataFrame.union, arrival_dfs))
                    )
                ]
    with_arrivals = nodes.join(
        _get_earliest_per_login(reduce(DataFrame.union, arrival_dfs)), "login", "left"
    )
    is_reached = all_not_null("reached_at") | (col("login") == hub)
    return with_arrivals.select(
        "login", hub.alias("hub"), is_reached.alias("reached"), "reached_at"
    )


def _get_earliest_per_login(arrivals: DataFrame, name: str = "reached_at") -> DataFrame:
    return arrivals.groupBy("login").agg(F.min("reached_at").alias(name))
