"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage and survives the loss of any executor. Compared with an RDD
checkpoint it is also compressed, can be read by column, and tells the planner its true size.
All of them lie in a folder that this application makes for itself and removes when it ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.functions.values import named
from forgelens.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOB_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
    return sc.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, get_shared_folder(spark))
    return _block_folder.get() or _application_folders[key]


def _write(
    rows: DataFrame,
    folder: TemporaryFolder,
    aggregates: dict[str, Column],
    partition_by: Sequence[str] = (),
    **options: int,
) -> tuple[DataFrame, dict[str, Any]]:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    observation = Observation()
    metrics = named(aggregates)
    writer = (rows.observe(observation, *metrics) if metrics else rows).write
    writer.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. Partition columns come last in the result."""
    return _write(rows, _get_current_folder(rows.sparkSession), {}, partition_by)[0]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return aggregate metrics computed in the same pass."""
    return _write(rows, _get_current_folder(rows.sparkSession), aggregates)


def materialize_large_rows(
    rows: DataFrame, rows_per_file: int, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but cap rows per file so readers don't load thousands of huge rows at once."""
    return _write(
        rows,
        _get_current_folder(rows.sparkSession),
        aggregates,
        maxRecordsPerFile=rows_per_file,
    )


def materialize_blobs(rows: DataFrame) -> DataFrame:
    """Materialize rows ranging from a few bytes to megabytes, using small row groups to bound read batch size."""
    return _write(
        rows, _get_current_folder(rows.sparkSession), {}, **_BLOB_WRITE_OPTIONS
    )[0]


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized inside this block when it exits.

    Yields a ``materialize`` for tables that must outlive the block. Pass ``blobs=True`` for ``materialize_blobs``.
    """
    parent_folder = _get_current_folder(spark)
    folder = TemporaryFolder(spark, parent_folder.path)
    token = _block_folder.set(folder)
    try:
        yield lambda rows, blobs=False: _write(
            rows, parent_folder, {}, **(_BLOB_WRITE_OPTIONS if blobs else {})
        )[0]
    finally:
        _block_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete shuffle files when each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class IterationCheckpoint:
    """Checkpoint for an iterative computation. Each version is deleted once the next is written successfully."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._folder: TemporaryFolder | None = None
        self.update(rows, **aggregates)

    def update(self, rows: DataFrame, **aggregates: Column) -> None:
        """Materialize ``rows`` as the current version and store its aggregate metrics in ``figures``."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, _get_current_folder(spark).path)
        self.rows, self.figures = _write(rows, self._folder, aggregates)
        if previous_folder:
            previous_folder.remove()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
