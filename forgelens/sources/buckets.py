"""Tables that are hash-bucketed by a key and sorted by that key within each file.

Spark prunes key lookups to a single bucket, and groups or joins on the key without a shuffle. Bucketing metadata
is only available through the catalog, so a directory is registered temporarily while writing it or planning
a read. It is registered as an external table, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from forgelens.sources.files import StoragePath

# One task reads a whole bucket, so skew is acceptable up to MAX_SHARES times the mean bucket size, plus SPARE_ROWS.
MAX_SHARES, SPARE_ROWS = 4, 100_000


class BucketSpec(NamedTuple):
    """A table's bucketing key and bucket count."""

    key: str
    count: int

    def write(self, rows: DataFrame, path: str, sort_by: Sequence[str]) -> None:
        """Write to a new directory, range-partitioning by bucket id. ``sort_by`` lets a hot key span several tasks."""
        spark = rows.sparkSession
        repartitioned = rows.repartitionByRange(self._number(), self.key, *sort_by)
        writer = repartitioned.write.bucketBy(self.count, self.key).sortBy(
            self.key, *sort_by
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=StoragePath(spark, path).qualified()
            )

    def read(
        self, spark: SparkSession, columns: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read sibling directories as one bucketed table."""
        parent = StoragePath(spark, folders[0].rpartition("/")[0]).qualified()
        path_glob = (
            f"{parent}/{{{','.join(folder.rpartition('/')[2] for folder in folders)}}}"
        )
        bucket_clause = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns.toDDL()}) USING parquet {bucket_clause} LOCATION ?",
                [path_glob],
            )
            return spark.table(table_name)

    def sizes(self, rows: DataFrame) -> tuple[int, int]:
        """Return the total row count and the row count of the largest bucket."""
        total, max_bucket_size = (
            rows.groupBy(self._number())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        return total or 0, max_bucket_size or 0

    def are_even(self, total: int, max_bucket_size: int) -> bool:
        """Return whether buckets with these ``sizes`` are balanced enough to read with one task per bucket."""
        return max_bucket_size <= MAX_SHARES * total / self.count + SPARE_ROWS

    def _number(self) -> Column:
        return pmod(F.hash(self.key), lit(self.count))


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"forgelens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
