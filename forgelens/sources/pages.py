"""Reader for issue page data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.sources.outputs import Output
from forgelens.sources.tables import read_table


def read_page_source(
    spark: SparkSession, data_dir: str, enriched_dir: str | None = None
) -> DataFrame:
    """Read the enriched ``issue_events`` from ``enriched_dir`` if given, otherwise the raw ``issue_pages``."""
    if enriched_dir is None:
        return read_table(spark, data_dir, "issue_pages")
    return Output(spark, enriched_dir).read("issue_events")
