"""Readers for hourly archive files: gzipped, concatenated JSON events in any of the archive's formats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from forgelens.functions.times import parse_time
from forgelens.sources.splitting import split_archives
from forgelens.sources.tables import EVENT_FIELDS, find_table, read_table
from forgelens.sources.whole_files import (
    read_whole_files,
    stream_whole_files,
    list_zero_byte_files,
)

_FOLDER_OPTIONS = {"pathGlobFilter": "*.gz", "recursiveFileLookup": "true"}


def read_archives(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Read (path, fetched_at, content) from gzip files under ``archive_dir``, or else the ``archive_files`` table."""
    if archive_dir is None:
        return read_table(spark, data_dir, "archive_files")
    return read_nonempty_archives(spark, archive_dir).union(
        list_empty_archives(spark, archive_dir)
    )


def stream_archives(
    spark: SparkSession, data_dir: str, archive_dir: str | None, files_per_batch: int
) -> DataFrame:
    """Stream the files of ``read_archives`` as they arrive, excluding those in ``list_empty_archives``."""
    if archive_dir is None:
        return find_table(spark, data_dir, "archive_files").stream(files_per_batch)
    return stream_whole_files(spark, archive_dir, files_per_batch, **_FOLDER_OPTIONS)


def read_nonempty_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the non-empty archives under ``archive_dir``."""
    return read_whole_files(spark, archive_dir, **_FOLDER_OPTIONS)


def list_empty_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the zero-byte archives under ``archive_dir``."""
    return list_zero_byte_files(spark, archive_dir, **_FOLDER_OPTIONS)


def split_into_records(
    files: DataFrame, types: Sequence[str] | None = None, whole: bool = False
) -> DataFrame:
    """Split archives into records, each with its file's path and ``file_no`` (if given), a ``kind`` and a ``pos``.

    ``kind`` is "object" (with a 1-based ``pos``) or "broken"; every file ends with one trailer record of
    kind "readable" or "unreadable". Objects of the given ``types`` (default: all) are parsed into ``EVENT_FIELDS``,
    with nulls for unexpected JSON types. ``created_at`` is set for all objects with a parseable timestamp.
    These have the SHA-256 of their text as ``fingerprint``; other objects and malformed records keep their ``text``.
    If ``whole`` is true, timestamped objects also keep their raw text, as ``source_text``.
    """
    event_schema = StructType.fromDDL(EVENT_FIELDS)
    event_schema["created_at"].dataType = StringType()
    schema = StructType.fromDDL(
        "path string, file_no bigint, kind string, pos bigint, text string"
    ).add("event", event_schema)
    file_no = (
        "file_no"
        if "file_no" in files.columns
        else lit(None).cast("bigint").alias("file_no")
    )
    split_fn = partial(
        split_archives, to_arrow_schema(schema), None if types is None else list(types)
    )
    records = (
        files.select("path", file_no, "content")
        .mapInArrow(split_fn, schema)
        .select(*schema.names[:-1], "event.*")
    )
    records = records.withColumn("created_at", parse_time(col("created_at")))
    if whole:
        records = records.withColumn(
            "source_text", when(col("created_at").isNotNull(), col("text"))
        )
    text = when(isnull("created_at"), col("text"))
    return records.withColumns({"fingerprint": unhex(sha2("text", 256)), "text": text})
