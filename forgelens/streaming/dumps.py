"""Publish each period's follow and contribution graphs as soon as the watermark passes the period.

The watermark is the maximum event time seen minus a delay, and a period closes when the watermark reaches its
end. This progress is published with every batch. Spark's ``withWatermark`` is not a substitute: it drops
late events that must be kept as corrections, and its windows cannot align with calendar months.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from forgelens.functions.times import HOUR, STUDY_START, Periods
from forgelens.operators.graph import monthly
from forgelens.sources.exports import VIEWER_CSV
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import materialize, materialize_with_metrics, short_lived
from forgelens.streaming.events import run_event_stream
from forgelens.streaming.runner import FILES_PER_BATCH, Sink

DUMPS = "monthly_dumps"
CORRECTIONS = "monthly_corrections"
WAITING = "open_periods"

_EDGE_KEYS = ["graph", "month_idx", "source", "target"]


def stream_monthly_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wait_hours: float = 24,
    export_period: int | None = None,
    start: str = STUDY_START,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish each period's follow and contribution edges once the period closes, storing late events separately.

    A period closes on the first event dated at least ``wait_hours`` after its end. Its edges are then appended
    to ``monthly_dumps`` and are immutable; late events go to ``monthly_corrections``. Reports the maximum event
    time and the last closed period, and exports both cumulative graphs as of that period or ``export_period``.
    Returns every period's edges with their total and late event counts. ``start`` is fixed by the first run.
    """
    if wait_hours < 0:
        raise ValueError("the waiting time cannot be negative")
    sink = Sink(Output(spark, out_dir), DUMPS, poll_seconds)
    periods = Periods(start)
    output = sink.output
    query = partial(monthly.edge_events, periods=periods)
    settings = output.fixed(DUMPS, start=start)

    def write_batch(batch: DataFrame, run: Run) -> None:
        _process_batch(sink, periods, wait_hours, batch, run)
        run.report(**settings)

    run_event_stream(sink, data_dir, files_per_batch, query, write_batch)
    period = (
        output.report()["last_closed_period"]
        if export_period is None
        else export_period
    )
    if period is not None:
        export_closed_graphs(output, period)
    pending_edges = output.read(WAITING).withColumns(
        {"closed": lit(False), "n_late": lit(0)}
    )
    edges = (
        _read_closed_edges(output)
        .withColumn("closed", lit(True))
        .unionByName(pending_edges)
    )
    return _aggregate_edges(
        edges, bool_or("closed").alias("closed"), F.sum("n_late").alias("n_late")
    )


def export_closed_graphs(output: Output, period: int) -> None:
    """Export both graphs as of the end of a closed period, including corrections so far, as CSV for graph viewers."""
    if not 0 <= period <= _get_last_closed_period(output):
        raise ValueError(f"period {period} has not closed")
    grouped_edges = (
        _read_closed_edges(output)
        .filter(col("month_idx") <= period)
        .groupBy("graph", "source", "target")
    )
    aggregates = (
        F.min("first_at").alias("start_at"),
        F.min("month_idx").alias("month_idx"),
        F.sum("n_events").alias("n"),
    )
    with short_lived(output.spark), output.run() as run:
        cumulative_edges = materialize(grouped_edges.agg(*aggregates))
        for graph, spec in monthly.GRAPHS.items():
            spec = replace(spec, ends=("source", "target"), weight="n")
            edges = cumulative_edges.filter(col("graph") == graph)
            viewer_tables = monthly.build_viewer_tables(
                monthly.extract_nodes(edges, spec), edges, spec, period
            )
            for table_name, rows in zip(("nodes", "edges"), viewer_tables):
                VIEWER_CSV.write(
                    rows, run.export_path(f"{spec.name}_{table_name}_as_of_{period}")
                )


def _process_batch(
    sink: Sink, periods: Periods, wait_hours: float, batch: DataFrame, run: Run
) -> None:
    """Append edges as pending. When a period closes, read them once and split them into closed and open periods."""
    output, period = sink.output, col("month_idx")
    watermark = timestamp_micros(
        unix_micros(F.max("created_at")) - round(wait_hours * HOUR)
    )
    prev_closed = _get_last_closed_period(output)
    last_closed = greatest(periods.index(watermark) - 1, lit(prev_closed))
    events, metrics = materialize_with_metrics(
        batch, closed=last_closed, **sink.farthest("created_at")
    )
    last_closed = metrics.pop("closed")
    new_edges = _events_to_edges(events.filter(period > prev_closed))
    run.append(CORRECTIONS, events.filter(period <= prev_closed))
    if last_closed == prev_closed and output.has(WAITING):
        run.append(WAITING, _aggregate_edges(new_edges))
    else:
        pending_edges = materialize(
            _aggregate_edges(
                new_edges.unionByName(output.read(WAITING))
                if output.has(WAITING)
                else new_edges
            )
        )
        run.append(DUMPS, pending_edges.filter(period <= last_closed), ["month_idx"])
        run.replace(WAITING, pending_edges.filter(period > last_closed))
    run.report(last_closed_period=last_closed if last_closed >= 0 else None, **metrics)


def _get_last_closed_period(output: Output) -> int:
    period = output.report().get("last_closed_period")
    return -1 if period is None else period


def _events_to_edges(events: DataFrame) -> DataFrame:
    return events.select(
        *_EDGE_KEYS,
        lit(1).cast("bigint").alias("n_events"),
        col("created_at").alias("first_at"),
    )


def _aggregate_edges(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    return edges.groupBy(*_EDGE_KEYS).agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_at").alias("first_at"),
        *extra_aggs,
    )


def _read_closed_edges(output: Output) -> DataFrame:
    """Read the published edges, plus one row per correction."""
    late_edges = _events_to_edges(output.read(CORRECTIONS)).withColumn("n_late", lit(1))
    return output.read(DUMPS).withColumn("n_late", lit(0)).unionByName(late_edges)
