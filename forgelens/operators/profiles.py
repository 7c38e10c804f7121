"""Activity profiles: a developer's time zone and their events by local hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, try_element_at, weekday

from forgelens.functions.times import floor_div, utc_date, utc_hour
from forgelens.functions.values import peak_position, all_not_null, sum_or_zero
from forgelens.operators.captures import extract_latest_capture_fields
from forgelens.operators.events import PUSH, of_type
from forgelens.operators.timing import dated_pushes

# Range of valid UTC offsets, in hours.
WESTMOST_ZONE, EASTMOST_ZONE = -12, 14


def overall_histogram() -> Column:
    """Return a profile's 24 hourly counts across all event types."""
    return col("usage.day")


def push_histogram() -> Column:
    """Return a profile's 24 hourly push counts, using the last push entry if there are duplicates."""
    return try_element_at(
        F.filter("usage.events", lambda entry: entry.type == PUSH), lit(-1)
    ).day


def get_distinct_pushers(events: DataFrame) -> DataFrame:
    """Return the distinct logins with a push event, as ``user_name``."""
    return (
        of_type(events, PUSH, having=["login"])
        .select(col("login").alias("user_name"))
        .distinct()
    )


def compute_peak_hours(
    users: DataFrame, profiles: DataFrame, histogram: Column
) -> DataFrame:
    """Add each user's peak ``histogram`` hour and time zone; both are null without a usable histogram."""
    peaks = extract_latest_capture_fields(
        profiles, "user_name", peak_position(histogram).alias("hour"), "timezone"
    )
    return users.join(peaks.filter(all_not_null("hour")), "user_name", "left")


def aggregate_pushes_by_local_hour(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count pushes, commits and developers by weekday (1 is Monday) and hour in each developer's local time.

    Pushes are pre-aggregated by login and hour of the week, leaving at most 168 rows per login for the join.
    A UTC offset is a cyclic shift of those hours, so the row count equals the distinct developer count.
    """
    hour_of_week = weekday(utc_date("created_at")) * 24 + utc_hour("created_at")
    hourly_pushes = (
        dated_pushes(events)
        .groupBy(col("login").alias("user_name"), hour_of_week.alias("hour_of_week"))
        .agg(count("*").alias("pushes"), sum_or_zero("payload.size").alias("commits"))
    )
    timezones = extract_latest_capture_fields(profiles, "user_name", "timezone")
    local_hour_of_week = pmod(col("hour_of_week") + col("timezone"), lit(7 * 24))
    return (
        hourly_pushes.join(
            timezones.filter(col("timezone").between(WESTMOST_ZONE, EASTMOST_ZONE)),
            "user_name",
        )
        .groupBy(
            (floor_div(local_hour_of_week, 24) + 1).cast("int").alias("weekday"),
            (local_hour_of_week % 24).alias("local_hour"),
        )
        .agg(
            F.sum("pushes").alias("pushes"),
            F.sum("commits").alias("commits"),
            count("*").alias("developers"),
        )
    )
