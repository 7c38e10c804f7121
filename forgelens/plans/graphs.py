"""Jobs that build the follow and contribution graphs and measure their structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from forgelens.functions.times import STUDY_START, Periods, iso_text
from forgelens.operators import follows, teams
from forgelens.operators.events import correct_timezone
from forgelens.operators.graph import (
    betweenness,
    communities,
    components,
    cores,
    distances,
    monthly,
    pagerank,
    temporal,
    triangles,
)
from forgelens.operators.graph.edges import follow_edges, follow_links
from forgelens.operators.graph.gexf import render_gexf_lines
from forgelens.sources.events import read_events
from forgelens.sources.exports import VIEWER_CSV
from forgelens.sources.outputs import Output

PERIODS_PER_RUN = 24


def _write_graph_incrementally(
    output: Output,
    kind: monthly.GraphKind,
    edges: DataFrame,
    invalid_events: DataFrame,
    periods_per_run: int,
    **metrics: Column,
) -> None:
    """Publish a graph in batches of periods, resuming an incomplete graph or overwriting a complete one.

    Events are aggregated once into edge and node staging tables, which a restarted job resumes from.
    """
    progress = output.report().get(kind.name, {"complete": True})
    if progress["complete"]:
        with output.run() as run:
            with run.measuring(
                edges, **{f"{kind.name}_periods": collect_set("month_idx")}, **metrics
            ) as observed:
                run.replace(f"{kind.name}_staged_edges", observed)
            run.replace(
                f"{kind.name}_staged_nodes",
                monthly.extract_nodes(run.written(f"{kind.name}_staged_edges"), kind),
            )
            run.replace(f"{kind.name}_quarantine", invalid_events)
            progress = {"through_period": -1, "complete": False}
            run.report(**{kind.name: progress})
    batch_start = progress["through_period"] + 1
    pending = sorted(
        period
        for period in output.report()[f"{kind.name}_periods"]
        if period >= batch_start
    ) or [batch_start]
    while pending:
        batch_end = min(
            (pending[0] // periods_per_run + 1) * periods_per_run - 1, pending[-1]
        )
        pending = [period for period in pending if period > batch_end]
        with output.run() as run:
            write = run.replace if batch_start == 0 else run.append
            for suffix in ("nodes", "edges"):
                batch = output.read(
                    f"{kind.name}_staged_{suffix}",
                    col("month_idx").between(batch_start, batch_end),
                )
                write(f"{kind.name}_{suffix}", batch, ["month_idx"])
            run.report(
                **{kind.name: {"through_period": batch_end, "complete": not pending}}
            )
        batch_start = batch_end + 1


def export_graph(
    output: Output,
    kind: monthly.GraphKind,
    period: int | None = None,
    gexf: bool = False,
) -> None:
    """Export a snapshot of a stored graph as of a period (the latest by default) for graph viewers.

    Writes CSV node and edge lists or, with ``gexf``, part files that concatenate to a GEXF document.
    """
    period = output.report()[kind.name]["through_period"] if period is None else period
    tables = monthly.build_viewer_tables(
        output.read(f"{kind.name}_nodes"),
        output.read(f"{kind.name}_edges"),
        kind,
        period,
    )
    with output.run() as run:
        if gexf:
            render_gexf_lines(*tables).write.text(
                run.export_path(f"{kind.name}_gexf_as_of_{period}")
            )
        else:
            for suffix, df in zip(("nodes", "edges"), tables):
                VIEWER_CSV.write(
                    df, run.export_path(f"{kind.name}_{suffix}_as_of_{period}")
                )


def follow_graph_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: str = STUDY_START,
    export_period: int | None = None,
    gexf: bool = False,
    periods_per_run: int = PERIODS_PER_RUN,
) -> DataFrame:
    """Build the directed follow graph month by month, and export it for graph viewers as of one period.

    Writes ``follow_nodes`` and ``follow_edges``, partitioned by first period, and ``follow_quarantine``.
    An interrupted job resumes after the last period it published.
    """
    output = Output(spark, out_dir)
    events = read_events(spark, data_dir)
    edges = monthly.build_follow_graph(events, Periods(start))
    _write_graph_incrementally(
        output,
        monthly.FOLLOWS,
        edges,
        follows.unusable_follows(events),
        periods_per_run,
    )
    export_graph(output, monthly.FOLLOWS, export_period, gexf)
    return output.read("follow_edges")


def contribution_graph_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: str = STUDY_START,
    zone: str = "UTC",
    export_period: int | None = None,
    gexf: bool = False,
    periods_per_run: int = PERIODS_PER_RUN,
) -> DataFrame:
    """Build the developer-to-repository graph month by month, and export it as of one period.

    Writes ``contribution_nodes``, ``contribution_edges`` and ``contribution_quarantine`` like
    ``follow_graph_monthly``, and reports the latest push time. ``zone`` is the time zone in which the
    stored timestamps were recorded.
    """
    output = Output(spark, out_dir)
    events = correct_timezone(read_events(spark, data_dir), zone)
    edges = monthly.build_contribution_graph(events, Periods(start))
    invalid_events = teams.get_invalid_contributions(events)
    latest_push_at = iso_text(F.max("last_push_at"))
    _write_graph_incrementally(
        output,
        monthly.CONTRIBUTIONS,
        edges,
        invalid_events,
        periods_per_run,
        farthest_push_at=latest_push_at,
    )
    export_graph(output, monthly.CONTRIBUTIONS, export_period, gexf)
    return output.read("contribution_edges").drop("last_push_at")


def graph_growth_by_month(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Compute the growth of the cumulative follow and contribution graphs per period."""
    events = read_events(spark, data_dir)
    periods = Periods(start)
    return monthly.compute_graph_growth(
        {
            "follows": (monthly.build_follow_graph(events, periods), monthly.FOLLOWS),
            "contributions": (
                monthly.build_contribution_graph(events, periods),
                monthly.CONTRIBUTIONS,
            ),
        }
    )


def follow_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank developers by PageRank in the follow graph."""
    return pagerank.pagerank(
        follow_edges(read_events(spark, data_dir)), iterations, damping
    )


def follow_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in hops from each developer to the most followed developer."""
    return distances.compute_hops_to_hub(follow_edges(read_events(spark, data_dir)))


def follow_earliest_reach(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Compute the earliest arrival time at each developer over time-respecting paths from the most followed one."""
    return temporal.compute_earliest_arrival(
        monthly.build_follow_graph(read_events(spark, data_dir), Periods(start))
    )


def follow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each developer's local clustering coefficient in the follow graph."""
    return triangles.clustering(follow_links(read_events(spark, data_dir)))


def follow_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each developer's k-core number in the follow graph."""
    return cores.compute_core_numbers(follow_links(read_events(spark, data_dir)))


def follow_communities(
    spark: SparkSession, data_dir: str, *, tolerance: float = communities.TOLERANCE
) -> DataFrame:
    """Detect communities in the follow graph by optimising modularity.

    Iterates until the modularity gain falls below ``tolerance``.
    """
    return communities.detect_communities(
        follow_links(read_events(spark, data_dir)), tolerance
    )


def follow_betweenness(
    spark: SparkSession, data_dir: str, *, pairs: int = betweenness.DEFAULT_PAIRS
) -> DataFrame:
    """Estimate betweenness centrality in the follow graph; sampling more ``pairs`` improves accuracy."""
    return betweenness.betweenness(follow_links(read_events(spark, data_dir)), pairs)


def contribution_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the developer-to-repository contribution graph."""
    return components.find_contribution_components(
        teams.get_memberships(read_events(spark, data_dir))
    )
