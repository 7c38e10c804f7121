"""Transactional job output that makes reruns and restarts safe.

Each run writes to new directories and commits by publishing a small commit record::

    <out_dir>/<table>/run=3/...     data files written by Spark
    <out_dir>/_runs/3.json          commit record with the table changes and metrics of run 3

Readers only see committed runs. An aborted run therefore has no effect, all tables of a run become
visible atomically, and existing files are never overwritten or deleted. Only one job at a time
may write to an output directory.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, to_json
from pyspark.sql.types import StructType

from forgelens.functions.values import named
from forgelens.sources.buckets import BucketSpec
from forgelens.sources.run_log import RunLog
from forgelens.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Compact an upserted table once it spans more than this many runs, to keep reads cheap.
MAX_UPSERT_PIECES = 50

_REMOVED = "_removed"


class MissingTableError(FileNotFoundError):
    """Raised when a table required by a job does not exist."""


class Run:
    """A single attempt to write a job's tables."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self._spark = spark
        self._folder = folder
        self.number = number
        self.tables: dict[str, dict] = {}
        self.figures: dict[str, Any] = {}

    def export_path(self, name: str) -> str:
        """Register an export that replaces its earlier versions, and return the directory to write it to."""
        self.tables[name] = {"mode": "replace"}
        return self._path(name)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        is_grouped: bool = False,
    ) -> None:
        """Replace the table with ``rows``. With ``sort_by``, each partition is sorted when read in file name order.

        Set ``is_grouped`` to skip the rebalance shuffle when the rows are already clustered by partition.
        """
        repartitioned_df = repartition_for_write(
            rows, partition_by, sort_by, is_grouped
        )
        self._write(
            name, repartitioned_df, partition_by, mode="replace", sort_by=list(sort_by)
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` to the table."""
        repartitioned_df = repartition_for_write(rows, partition_by, sort_by)
        self._write(
            name, repartitioned_df, partition_by, mode="append", sort_by=list(sort_by)
        )

    def append_bucketed(
        self, name: str, rows: DataFrame, buckets: BucketSpec, sort_by: Sequence[str]
    ) -> None:
        """Append ``rows``, sorted by ``sort_by`` within each key. All runs must use the same bucket spec."""
        layout = {"buckets": buckets, "sort_by": list(sort_by)}
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "mode": "append",
            **layout,
        }
        buckets.write(rows, self._path(name), sort_by)
        self.tables[name]["sizes"] = buckets.sizes(self.written(name))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
        version: str | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys`` and write tombstones for the rows in ``remove``.

        Only the changes are written, and readers take the latest record per key (merge-on-read). That is the
        last one written or, given a ``version`` column, the one with the highest version. Nulls rank lowest.
        """
        changes_df = rows
        if remove is not None:
            changes_df = rows.unionByName(
                remove.withColumn(_REMOVED, lit(True)), allowMissingColumns=True
            )
        self._write(
            name,
            changes_df,
            (),
            mode="upsert",
            keys=list(keys),
            version=version,
            schema=rows.schema.jsonValue(),
        )

    def note(self, name: str, summary: Any) -> None:
        """Record a small summary of the rows this run appended, which readers can use for data skipping."""
        self.tables[name]["note"] = summary

    def written(self, name: str) -> DataFrame:
        """Read back the rows that this run wrote to a table."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return (
            self._spark.read.schema(schema)
            .parquet(self._path(name))
            .select(*schema.names)
        )

    def report(self, **metrics: Any) -> None:
        """Add metrics to the run's commit record."""
        self.figures.update(metrics)

    @contextmanager
    def measuring(self, rows: DataFrame, **aggregates: Column) -> Iterator[DataFrame]:
        """Report aggregates over ``rows`` as metrics, observed while the block writes them with no further shuffle."""
        observation = Observation()
        yield rows.observe(
            observation, metrics_to_json(struct(*named(aggregates))).alias("figures")
        )
        self.report(**json.loads(observation.get["figures"]))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}/run={self.number}"

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str], **change: Any
    ) -> None:
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            **change,
        }
        rows.write.partitionBy(*partition_by).parquet(self._path(name))


class Output:
    """The output folder of a job; without one, a new folder is taken in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_folder(spark)}/forgelens-output-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._runs = RunLog(spark, f"{self.folder}/_runs")

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Start a run and commit it if the block exits without an exception."""
        run = Run(self.spark, self.folder, self._runs.start())
        yield run
        self._runs.publish(run.number, run.figures, run.tables)
        log.info(
            "run %d wrote %s to %s %s",
            run.number,
            ", ".join(run.tables),
            self.folder,
            run.figures or "",
        )
        self._tidy_after(run)

    def report(self) -> dict[str, Any]:
        """Return the latest value of each metric reported by a committed run."""
        return dict(self._runs.caught_up().figures)

    def fixed(self, name: str, **settings: Any) -> dict[str, Any]:
        """Validate that an incremental table's settings match earlier runs, and return them as metrics to report."""
        metrics = self.report()
        for setting, value in settings.items():
            if (previous := metrics.get(f"{name}_{setting}", value)) != value:
                raise ValueError(
                    f"{self.folder} was started with {setting} {previous}; use a new out_dir for {value}"
                )
        return {f"{name}_{setting}": value for setting, value in settings.items()}

    def has(self, name: str) -> bool:
        """Return whether any committed run wrote the table."""
        return name in self._runs.caught_up().tables

    def paths(self, name: str) -> list[str]:
        """Return the table's active run directories, oldest first. Its other directories are obsolete."""
        return [
            f"{self.folder}/{name}/run={run_number}"
            for run_number in self._changes(name)
        ]

    def export_path(self, name: str) -> str:
        """Return the directory of an export's current version."""
        return self.paths(name)[-1]

    def columns(self, name: str) -> StructType:
        """Return the table's schema from the run log, without reading data files."""
        return StructType.fromJson(list(self._changes(name).values())[-1]["schema"])

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the bucket spec shared by all of the table's runs, or None if there is no common spec."""
        specs = {
            tuple(change.get("buckets", ())) for change in self._changes(name).values()
        }
        return BucketSpec(*specs.pop()) if len(specs) == 1 and all(specs) else None

    def bucket_count(self, name: str, requested_count: int | None) -> int:
        """Return the table's bucket count, falling back to ``requested_count``, then the shuffle partition count."""
        existing_count = self.buckets(name).count if self.has(name) else None
        if existing_count and requested_count not in (None, existing_count):
            raise ValueError(
                f"{self.folder} has {existing_count} buckets; use a new out_dir for another number"
            )
        return (
            existing_count
            or requested_count
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def has_even_buckets(self, name: str) -> bool:
        """Return whether the table is bucketed and no bucket is skewed by a hot key."""
        buckets = self.buckets(name)
        changes = self._changes(name).values()
        return bool(buckets) and buckets.are_even(
            *map(sum, zip(*(change["sizes"] for change in changes)))
        )

    def read(
        self,
        name: str,
        where: Column | None = None,
        noted: Callable[[Any], bool] | None = None,
    ) -> DataFrame:
        """Read the table's current rows, skipping runs whose summary fails the ``noted`` predicate.

        ``where`` is pushed down to the scan, so on an upserted table it must also match all later
        versions of any row it matches. Skewed buckets are only used for bucket pruning with ``where``.
        Without a filter they are read as an unbucketed table, which Spark splits into tasks by size.
        """
        changes = list(self._changes(name).values())
        schema = self.columns(name)
        summaries = (change.get("note") if noted else None for change in changes)
        paths = [
            path
            for path, summary in zip(self.paths(name), summaries)
            if summary is None or noted(summary)
        ]
        column_names = schema.fieldNames()
        keys = changes[-1].get("keys")
        buckets = self.buckets(name)
        if paths and buckets and (where is not None or self.has_even_buckets(name)):
            df = buckets.read(self.spark, schema, paths)
        else:
            reader = self.spark.read.schema(
                schema.add(_REMOVED, "boolean").add("run", "integer")
            )
            df = reader.option("basePath", f"{self.folder}/{name}").parquet(*paths)
        if where is not None:
            df = df.filter(where)
        if keys and len(changes) > 1:
            ordering = (
                struct(version, "run")
                if (version := changes[-1].get("version"))
                else col("run")
            )
            latest_record = max_by(struct(*df.drop(*keys).columns), ordering).alias(
                "newest"
            )
            df = (
                df.groupBy(*keys)
                .agg(latest_record)
                .select(*keys, "newest.*")
                .filter(isnull(_REMOVED))
            )
        return df.select(*column_names)

    def unseen(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        if not self.has(name):
            return rows
        return rows.join(
            self.read(name).select(*keys).distinct(), list(keys), "left_anti"
        ).select(*rows.columns)

    def compact(self, name: str) -> None:
        """Compact a table into one run to reduce its file count, preserving partitioning, bucketing and sort order.

        A stream reading the table treats compaction as a replacement and refuses to continue.
        """
        *earlier_changes, last_change = self._changes(name).values()
        if earlier_changes:
            df, buckets = self.read(name), self.buckets(name)
            with self.run() as run:
                if buckets:
                    run.append_bucketed(
                        name, df, buckets, last_change.get("sort_by", ())
                    )
                    run.tables[name]["mode"] = "replace"
                else:
                    run.replace(
                        name,
                        df,
                        last_change.get("partition_by", ()),
                        last_change.get("sort_by", ()),
                    )

    def _tidy_after(self, run: Run) -> None:
        for name, change in run.tables.items():
            if change["mode"] == "upsert" and len(self.paths(name)) > MAX_UPSERT_PIECES:
                self.compact(name)

    def _changes(self, name: str) -> dict[int, dict]:
        """Return the table's changes by run number, starting from its most recent replacement."""
        if not self.has(name):
            raise MissingTableError(
                f"no finished run has written {name} to {self.folder}"
            )
        return dict(self._runs.tables[name])


def metrics_to_json(metrics: Column) -> Column:
    """Serialize a struct of metrics to the JSON format that runs report."""
    return to_json(metrics, {"timeZone": "UTC", "ignoreNullFields": "false"})


def repartition_for_write(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    is_grouped: bool = False,
) -> DataFrame:
    """Cluster rows by output partition. Large partitions are split by range or by adaptive query execution."""
    if sort_by:
        return rows.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    return (
        rows.hint("rebalance", *partition_by)
        if partition_by and not is_grouped
        else rows
    )
