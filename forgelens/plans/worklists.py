"""Jobs that list pending fetches and measurements in stable batches for workers to process one at a time.

The library does no fetching itself. Workers store their responses as captures, which other jobs read.
Single-kind worklists are batched by rank and intended for a single pass. Batch assignments in ``fetch_queue``
also remain stable when the queue is rebuilt while workers are processing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forgelens.functions.times import floor_div
from forgelens.operators import labels, quality
from forgelens.operators.captures import find_uncaptured_urls
from forgelens.operators.events import ISSUES, PUSH, of_type
from forgelens.operators.ordered import with_batches, with_grouped_batches
from forgelens.operators.rendezvous import compute_batch_count, with_stable_batches
from forgelens.sources.events import read_events
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize_with_metrics
from forgelens.sources.tables import read_table

# Small batches share a partition directory so that a large worklist does not produce millions of small files.
ROWS_PER_FOLDER = 10_000


def _write_worklist(
    output: Output, name: str, rows: DataFrame, order_by: list[str], batch_size: int
) -> DataFrame:
    return _write_batches(
        output, name, with_batches(rows, order_by, batch_size), batch_size
    )


def _write_batches(
    output: Output, name: str, batched: DataFrame, batch_size: int, **metrics: int
) -> DataFrame:
    batches_per_folder = max(ROWS_PER_FOLDER // batch_size, 1)
    partitioned = batched.withColumn(
        "folder", floor_div(col("batch"), batches_per_folder)
    )
    with output.run() as run:
        run.report(**{f"{name}_batches_per_folder": batches_per_folder}, **metrics)
        run.replace(name, partitioned, ["folder"])
    return output.read(name).drop("folder")


def read_batch(output: Output, name: str, batch: int) -> DataFrame:
    """Read one batch of a stored worklist, scanning only its partition."""
    folder = batch // output.report()[f"{name}_batches_per_folder"]
    return output.read(name, (col("folder") == folder) & (col("batch") == batch)).drop(
        "folder"
    )


def _find_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.find_issues_without_documents(
        read_events(spark, data_dir), read_table(spark, data_dir, "issue_labels")
    )


def _find_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    issue_events = of_type(read_events(spark, data_dir), ISSUES)
    return find_uncaptured_urls(
        issue_events, read_table(spark, data_dir, "issue_pages"), "url"
    )


def _find_missing_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    push_events = of_type(
        read_events(spark, data_dir), PUSH, having=["login"]
    ).withColumnRenamed("url", "push_url")
    return find_uncaptured_urls(
        push_events, read_table(spark, data_dir, "push_files"), "push_url"
    )


def _find_missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    push_events = of_type(read_events(spark, data_dir), PUSH).withColumnRenamed(
        "login", "user_name"
    )
    return find_uncaptured_urls(
        push_events, read_table(spark, data_dir, "usage_profiles"), "user_name"
    )


def label_fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 10_000,
) -> DataFrame:
    """Write the issues that have no label document yet to ``label_worklist``."""
    missing = _find_missing_labels(spark, data_dir)
    return _write_worklist(
        Output(spark, out_dir), "label_worklist", missing, ["issue"], batch_size
    )


def page_fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 100,
) -> DataFrame:
    """Write the issue pages never fetched successfully, with their failed attempts, to ``page_worklist``."""
    missing = _find_missing_pages(spark, data_dir)
    return _write_worklist(
        Output(spark, out_dir), "page_worklist", missing, ["url"], batch_size
    )


def push_fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 1000,
) -> DataFrame:
    """Write the pushes whose changed files are unknown, and thus missing from skill metrics, to ``push_worklist``."""
    missing = _find_missing_pushes(spark, data_dir)
    return _write_worklist(
        Output(spark, out_dir), "push_worklist", missing, ["push_url"], batch_size
    )


def profile_fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 1000,
) -> DataFrame:
    """Write the developers who have pushes but no activity profile yet to ``profile_worklist``."""
    missing = _find_missing_profiles(spark, data_dir)
    return _write_worklist(
        Output(spark, out_dir), "profile_worklist", missing, ["user_name"], batch_size
    )


def commit_measure_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 100,
) -> DataFrame:
    """Write the pushed JavaScript commits without a successful complexity run to ``commit_worklist``.

    A repository's commits share a batch if they fit into one, so that a worker clones it only once.
    """
    missing = quality.find_unmeasured_commits(
        read_events(spark, data_dir), read_table(spark, data_dir, "quality_reports")
    )
    batched = with_grouped_batches(missing, "repository_url", ["sha1"], batch_size)
    return _write_batches(
        Output(spark, out_dir), "commit_worklist", batched, batch_size
    )


def fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 100,
) -> DataFrame:
    """Queue all unfetched labels, pages, pushes and profiles in batches that remain stable as the queue drains.

    A batch has at most ``batch_size`` items. On a rerun, completed items are removed and nearly all others keep
    their batch assignment. New items fill spare capacity; batches are added only when that is exhausted.
    """
    sources = {
        "labels": (_find_missing_labels, "url"),
        "page": (_find_missing_pages, "url"),
        "push": (_find_missing_pushes, "push_url"),
        "profile": (_find_missing_profiles, "user_name"),
    }
    worklists = [
        find_missing(spark, data_dir)
        .select(lit(kind).alias("kind"), col(address_column).alias("address"))
        .distinct()
        for kind, (find_missing, address_column) in sources.items()
    ]
    output = Output(spark, out_dir)
    items, metrics = materialize_with_metrics(
        reduce(DataFrame.union, worklists), count=count("*")
    )
    batch_count = compute_batch_count(
        metrics["count"], batch_size, output.report().get("fetch_queue_batches", 0)
    )
    batched = with_stable_batches(items, items.columns, batch_size, batch_count)
    return _write_batches(
        output, "fetch_queue", batched, batch_size, fetch_queue_batches=batch_count
    )
