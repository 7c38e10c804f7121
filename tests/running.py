"""Test helpers for running Spark jobs and collecting execution metrics."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from forgelens.operators import skew
from forgelens.sources.scratch import get_shared_folder


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: no broadcast joins, no partition coalescing, salted keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 5)
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)


def run_concurrently(
    run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``run_job`` for each name and return the completed futures, keyed by name.

    Jobs on small inputs spend most of their time waiting, so several run at once.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def measure_peak_disk_usage(spark: SparkSession, run_job: Callable[[], object]) -> int:
    """Return the peak observed size in bytes of the shuffle files and intermediate tables written by ``run_job``."""
    scratch_dirs = [
        get_shared_folder(spark),
        *spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString(),
    ]

    def list_files() -> set[str]:
        return {
            f"{parent}/{name}"
            for root in scratch_dirs
            for parent, _, names in os.walk(root)
            for name in names
        }

    def get_file_size(path: str) -> int:
        with suppress(FileNotFoundError):
            return os.path.getsize(path)
        return 0

    def poll_disk_usage() -> int:
        peak_bytes = 0
        while not stop_event.wait(0.2):
            peak_bytes = max(
                peak_bytes, sum(map(get_file_size, list_files() - existing_files))
            )
        return peak_bytes

    existing_files, stop_event = list_files(), Event()
    with ThreadPoolExecutor() as pool:
        peak_future = pool.submit(poll_disk_usage)
        try:
            run_job()
        finally:
            stop_event.set()
    return peak_future.result()


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameters of the selected tests that use the requesting fixture."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]


def measured(df: DataFrame, operator: str, metric: str) -> int:
    """Run a query and sum a metric over the physical plan nodes whose name starts with ``operator``."""

    def sum_subtree(node):
        if "Adaptive" in node.nodeName() or "QueryStage" in node.nodeName():
            return sum_subtree(
                node.executedPlan() if "Adaptive" in node.nodeName() else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a query and sum a metric over its scan nodes."""
    return measured(df, "Scan", metric)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the number of shuffle records written."""
    return measured(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_files(df: DataFrame) -> int:
    """Run a query and return the number of files scanned."""
    return sum_scan_metric(df, "numFiles")


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
