"""Incremental sessionization that handles late-arriving pushes.

Spark's ``session_window`` emits a session only after the watermark has finalized it. Here the session
table serves as the state instead: each batch is merged with the stored sessions it could affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from forgelens.functions.times import MINUTE
from forgelens.operators.timing import merge_into_sessions, aggregate_push_bursts
from forgelens.sources.outputs import Run
from forgelens.sources.scratch import materialize, materialize_with_metrics
from forgelens.streaming.runner import Sink

_PARTITION_KEYS = ["login"]
_SESSION_KEYS = ["login", "started_at"]


def upsert_sessions(sink: Sink, run: Run, pushes: DataFrame, gap_minutes: int) -> None:
    """Upsert the sessions created or changed by a batch of pushes, and delete those merged into other sessions."""
    bursts = aggregate_push_bursts(pushes, _PARTITION_KEYS, gap_minutes)
    if not sink.output.has(sink.table):
        run.upsert(
            sink.table,
            merge_into_sessions(bursts, _PARTITION_KEYS, gap_minutes),
            _SESSION_KEYS,
        )
        return
    bursts, time_bounds = materialize_with_metrics(
        bursts,
        since=unix_micros(F.min("started_at")) - gap_minutes * MINUTE,
        until=unix_micros(F.max("ended_at")) + gap_minutes * MINUTE,
    )
    since, until = (
        timestamp_micros(lit(time_bounds[bound]).cast("long"))
        for bound in ("since", "until")
    )
    # A stored session's end time only increases, so this filter can safely be applied to all its versions.
    candidates = sink.output.read(
        sink.table, (col("ended_at") >= since) & (col("started_at") <= until)
    )
    existing = materialize(
        candidates.join(
            bursts.select(*_PARTITION_KEYS).distinct(), _PARTITION_KEYS, "left_semi"
        )
    )
    merged = materialize(
        merge_into_sessions(existing.unionByName(bursts), _PARTITION_KEYS, gap_minutes)
    )
    updates = merged.join(existing, [*_SESSION_KEYS, "pushes"], "left_anti").select(
        *merged.columns
    )
    run.upsert(
        sink.table,
        updates,
        _SESSION_KEYS,
        remove=existing.join(merged, _SESSION_KEYS, "left_anti"),
    )
