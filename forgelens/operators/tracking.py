"""Operators for the tracked repository list. URLs are matched exactly, and duplicates count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, isnull, lit, max_by, size, struct

from forgelens.functions.cells import split_fields
from forgelens.functions.text import last_two_segments, non_empty
from forgelens.functions.values import (
    with_optimizer_barrier,
    first_matching_reason,
    all_not_null,
)
from forgelens.operators.captures import HTTP_NOT_FOUND
from forgelens.operators.skew import skew_join

REPOSITORY_COLUMNS = ("repository_owner", "repository_url", "repository_name")
LIST_KIND = "repositories"

# An incoming entry's ``list_id`` is its record ID with this bit set, so it sorts after the original entries.
_DELIVERED_BIT = 1 << 62


def tracked_urls(tracked: DataFrame, output_col: str = "repository_url") -> DataFrame:
    """Return the distinct tracked URLs in ``output_col``."""
    return (
        tracked.filter(all_not_null("repository_url"))
        .select(col("repository_url").alias(output_col))
        .distinct()
    )


def get_first_listings(tracked: DataFrame) -> DataFrame:
    """Return the first entry for each URL as a ``listing`` struct that sorts in list order."""
    listing = F.min(struct("list_id", *REPOSITORY_COLUMNS)).alias("listing")
    return (
        tracked.filter(all_not_null("repository_url"))
        .groupBy("repository_url")
        .agg(listing)
    )


def filter_tracked(
    df: DataFrame, tracked: DataFrame, url_col: str = "repository_url"
) -> DataFrame:
    """Return the rows whose ``url_col`` value is a tracked URL."""
    return skew_join(df, tracked_urls(tracked, url_col), [url_col], "left_semi").select(
        *df.columns
    )


def with_tracked_flag(df: DataFrame, tracked: DataFrame, url_col: str) -> DataFrame:
    """Add a boolean ``tracked`` column indicating whether the ``url_col`` value is a tracked URL."""
    flagged = skew_join(
        df,
        tracked_urls(tracked, url_col).withColumn("tracked", lit(True)),
        [url_col],
        "left",
    )
    return flagged.select(*df.columns, all_not_null("tracked").alias("tracked"))


def get_existing_entries(tracked: DataFrame) -> DataFrame:
    """Return the current list with the same entry columns as ``parse_incoming_entries``."""
    source_cols = lit("existing").alias("source"), col("list_id").alias("source_id")
    return tracked.select("list_id", *source_cols, *REPOSITORY_COLUMNS)


def parse_incoming_entries(records: DataFrame) -> DataFrame:
    """Parse entries from incoming semicolon-delimited lists, setting ``reason`` for malformed records."""
    list_records = records.filter((col("kind") == LIST_KIND) & (col("record_no") > 1))
    fields = col("cells")
    return list_records.withColumn(
        "cells", with_optimizer_barrier(split_fields(col("raw_text"), ";"))
    ).select(
        col("record_id").bitwiseXOR(_DELIVERED_BIT).alias("list_id"),
        lit("file").alias("source"),
        col("record_id").alias("source_id"),
        *(
            non_empty(get(fields, index)).alias(name)
            for index, name in enumerate(REPOSITORY_COLUMNS)
        ),
        "file_name",
        "record_no",
        "raw_text",
        first_matching_reason(
            unclosed_quote=fields.isNull(), too_few_cells=size(fields) < 3
        ).alias("reason"),
    )


def update_tracked_list(
    tracked: DataFrame, records: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge existing and incoming URLs, excluding those whose latest response was HTTP 404."""
    incoming = parse_incoming_entries(records).filter(isnull("reason"))
    urls = tracked_urls(
        tracked.select("repository_url").union(incoming.select("repository_url"))
    )
    latest_status = responses.groupBy("full_name").agg(
        max_by("status", "capture_id").alias("status")
    )
    join_condition = last_two_segments(col("repository_url")) == col("full_name")
    return urls.join(
        latest_status.filter(col("status") == HTTP_NOT_FOUND),
        join_condition,
        "left_anti",
    )


def compare_tracked_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (repository_url, was_listed, is_listed) for every URL in either list."""
    is_new = col("is_new")
    combined = old.select("repository_url", lit(False).alias("is_new")).union(
        new.select("repository_url", lit(True))
    )
    by_url = combined.filter(all_not_null("repository_url")).groupBy("repository_url")
    return by_url.agg(
        bool_or(~is_new).alias("was_listed"), bool_or(is_new).alias("is_listed")
    )
