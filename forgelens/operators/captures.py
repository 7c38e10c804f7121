"""Operators for captures (stored HTTP responses). A URL may have several captures, only failed ones, or none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    struct,
    when,
)

from forgelens.functions.values import all_not_null

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def extract_latest_capture_fields(
    captures: DataFrame, url_col: str, *fields: Column | str
) -> DataFrame:
    """Extract ``fields`` from the latest successful capture of each URL.

    The fields are computed before the aggregation to avoid shuffling large response bodies.
    """
    successful = captures.filter(col("status") == HTTP_OK).select(
        url_col, "capture_id", struct(*fields).alias("facts")
    )
    return (
        successful.groupBy(url_col)
        .agg(max_by("facts", "capture_id").alias("facts"))
        .select(url_col, "facts.*")
    )


def filter_latest_captures(
    captures: DataFrame, target_urls: DataFrame, url_col: str
) -> DataFrame:
    """Return the latest successful capture of each URL in ``target_urls``, selected without reading response bodies."""
    successful = captures.filter(col("status") == HTTP_OK)
    unioned = successful.select(url_col, "capture_id").unionByName(
        target_urls.select(url_col), allowMissingColumns=True
    )
    latest_id = when(bool_or(isnull("capture_id")), F.max("capture_id")).alias(
        "capture_id"
    )
    return successful.join(
        unioned.groupBy(url_col).agg(latest_id).drop(url_col), "capture_id", "left_semi"
    )


def find_uncaptured_urls(
    events: DataFrame, captures: DataFrame, url_col: str
) -> DataFrame:
    """Return URLs in ``events`` that have no successful capture, with counts of events and failed attempts."""
    event_counts = (
        events.filter(all_not_null(url_col))
        .groupBy(url_col)
        .agg(count("*").alias("n_events"))
    )
    attempts = captures.groupBy(url_col).agg(
        count_distinct("capture_id").alias("n_attempts"),
        max_by("status", "capture_id").alias("last_status"),
        bool_or(col("status") == HTTP_OK).alias("captured"),
    )
    missing = event_counts.join(attempts, url_col, "left").filter(
        ~col("captured").eqNullSafe(True)
    )
    return missing.drop("captured").fillna({"n_attempts": 0})
