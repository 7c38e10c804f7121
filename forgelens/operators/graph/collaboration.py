"""Exact team collaboration metrics that avoid a full self-join on large repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from forgelens.functions.values import all_not_null
from forgelens.operators.graph.edges import orient_edges
from forgelens.operators.skew import skew_join, tiled_join
from forgelens.sources.scratch import materialize


def _count_repos_per_developer(members: DataFrame) -> DataFrame:
    return members.groupBy("login").agg(count("*").alias("repos"))


def _compute_team_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("repo").agg(count("*").alias("team_size"))


def compute_follow_density(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the count and density of follow edges within each team of two or more members.

    Each edge is joined to the repositories of the endpoint that has fewer, then filtered to those of the other.
    """
    members = materialize(members)
    oriented = materialize(
        orient_edges(edges, _count_repos_per_developer(members), "repos").toDF(
            "login", "other"
        )
    )
    candidates = tiled_join(oriented, members, ["login"]).select(
        "repo", col("other").alias("login")
    )
    candidate_counts = candidates.groupBy("repo", "login").agg(
        count("*").alias("edges")
    )
    matched = candidate_counts.join(members, ["repo", "login"], "left_semi")
    edge_counts = matched.groupBy("repo").agg(F.sum("edges").alias("follow_links"))
    size = col("team_size")
    teams = (
        _compute_team_sizes(members)
        .filter(size >= 2)
        .join(edge_counts, "repo", "left")
        .fillna({"follow_links": 0})
    )
    return teams.withColumn(
        "density", col("follow_links") / (size.cast("double") * (size - 1))
    )


def find_co_contributors(members: DataFrame) -> DataFrame:
    """Find developer pairs sharing at least two repositories, with the Jaccard index of their repository sets.

    This is an exact overlap join with a prefix filter (Chaudhuri et al., ICDE 2006). Two developers who
    share two repositories share one that is the largest of neither, so each developer's largest is excluded
    from the self-join and looked up afterwards. A large repository therefore only pairs members who also
    belong to a larger one. The k-th largest has fewer than k larger repositories, so roughly one in k or
    more of its candidate pairs is a match, which ties the cost of hot keys to their output size.
    """
    members = materialize(members)
    with_team_size = materialize(
        skew_join(members, _compute_team_sizes(members), ["repo"])
    )
    developer_stats = with_team_size.groupBy("login").agg(
        count("*").alias("repos"), F.max(struct("team_size", "repo")).alias("largest")
    )
    prefix_members = skew_join(members, developer_stats, ["login"]).filter(
        col("repo") != col("largest.repo")
    )
    candidates = materialize(_count_co_occurrences(materialize(prefix_members)))

    # Of the two excluded repositories, only the smaller can be shared.
    a, b = col("a"), col("b")
    with_lookup_keys = candidates.withColumns(
        {
            "repo": least(a.largest, b.largest).repo,
            "login": when(a.largest < b.largest, b.login).otherwise(a.login),
        }
    )
    joined = skew_join(with_lookup_keys, with_team_size, ["login", "repo"], "left")
    shared_count = col("meetings") + all_not_null("team_size").cast("int")
    return joined.filter(shared_count >= 2).select(
        a.login.alias("login_a"),
        b.login.alias("login_b"),
        shared_count.alias("shared_repos"),
        (shared_count / (a.repos + b.repos - shared_count)).alias("jaccard"),
    )


def _count_co_occurrences(prefix_members: DataFrame) -> DataFrame:
    """Count the repositories shared by developers ``a`` and ``b``, excluding the largest of each."""
    developers = prefix_members.select("repo", struct("login", "repos", "largest"))
    pairs = tiled_join(
        developers.toDF("repo", "a"), developers.toDF("repo", "b"), ["repo"]
    )
    return (
        pairs.filter(col("a.login") < col("b.login"))
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"))
    )
