"""Read non-splittable files, such as gzip archives, as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from forgelens.functions.times import timestamp_literal
from forgelens.sources.files import StoragePath
from forgelens.sources.tables import UNLIMITED_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark reports no modification time for zero-byte files. A far-future placeholder never widens a scan for recent files.
_FAR_FUTURE_DATE = "9999-01-01"


def read_whole_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read the non-empty files in ``folder`` as (path, fetched_at, content), with paths relative to ``folder``."""
    return _with_relative_paths(
        folder, spark.read.load(folder, "binaryFile", **options)
    )


def list_zero_byte_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Return the files that Spark lists but produces no row for. Uses Spark's own listing, which stays in the JVM."""
    files = spark.read.load(folder, "binaryFile", **options)
    jvm = spark._jvm
    input_paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(input_paths, string_encoder).toDF(), spark
    )
    normalized_path = regexp_replace(
        url_decode(replace("value", lit("+"), lit("%2B"))), r"^(\w+):///", "$1:/"
    )
    empty_files = listing.select(normalized_path.alias("path")).join(
        files.select("path"), "path", "left_anti"
    )
    return _with_relative_paths(
        folder,
        empty_files.withColumns(
            {
                "modificationTime": timestamp_literal(_FAR_FUTURE_DATE),
                "content": lit(b""),
            }
        ),
    )


def stream_whole_files(
    spark: SparkSession, folder: str, files_per_batch: int, **options: str
) -> DataFrame:
    """Stream files as they are added to ``folder``, with the same schema as ``read_whole_files``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return _with_relative_paths(
        folder, reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA)
    )


def _with_relative_paths(folder: str, files: DataFrame) -> DataFrame:
    prefix = StoragePath(files.sparkSession, folder).qualified().rstrip("/") + "/"
    path = substr("path", lit(len(prefix) + 1))
    return files.select(
        path.alias("path"), col("modificationTime").alias("fetched_at"), "content"
    )
