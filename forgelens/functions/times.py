"""Helpers for timestamps, durations and monthly study periods, all computed in UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    when,
    year,
)

# Units of time, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STUDY_START = "2011-02-12"

# Archive timestamp formats: 2012-03-10T22:55:43Z, 2013-01-01T00:05:00-08:00, 2012/03/10 22:55:43 -0800.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}(-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)|/\d\d/\d\d \d\d:\d\d:\d\d [+-]\d{4})\z"


def parse_time(text: Column) -> Column:
    """Parse an archive timestamp string. Return null for unsupported formats and invalid dates."""
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp"),
    )


def timestamp_literal(iso_text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_text)
    since_epoch = (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)) - EPOCH
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))


def format_utc(at: Column | str) -> Column:
    """Format a timestamp in UTC as ``2012-03-10 22:55:43``, with fractional seconds only if non-zero."""
    return timestamp_add(
        "MICROSECOND", unix_micros(at), lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


def iso_text(at: Column | str) -> Column:
    """An instant to the second, as ``2012-03-10T22:55:43Z``."""
    return concat(translate(substring(format_utc(at), 1, 19), " ", "T"), lit("Z"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Divide by a time unit for fractional seconds or days."""
    return unix_micros(end) - unix_micros(start)


def round_duration(micros: Column, unit: int) -> Column:
    """Round a duration to two decimals in ``unit``, half away from zero, avoiding floating-point error on ties."""
    hundredths = floor_div(F.abs(micros) + unit // 200, unit // 100)
    return when(micros < 0, -hundredths).otherwise(hundredths) / 100


def utc_date(at: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(at), DAY).cast("int"))


def utc_hour(at: Column | str) -> Column:
    """Return the UTC hour of the day (0 to 23)."""
    return floor_div(pmod(unix_micros(at), lit(DAY)), HOUR).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(day).cast("long") * DAY)


def calendar_month(at: Column | str) -> Column:
    """Return the UTC calendar month, formatted as ``2012-03``."""
    return substring(utc_date(at).cast("string"), 1, 7)


def add_months(at: Column | str, months: int) -> Column:
    """Add calendar months, preserving the UTC time of day and clamping the day to the end of the month."""
    midnight = utc_midnight(F.add_months(utc_date(at), months))
    return timestamp_micros(unix_micros(midnight) + pmod(unix_micros(at), lit(DAY)))


@dataclass(frozen=True)
class Periods:
    """Half-open monthly periods, indexed from 0 and beginning at 00:00 UTC on ``start``.

    Spark's ``window`` does not support calendar-month intervals, so the period is a regular column.
    """

    start: str = STUDY_START

    def covers(self, at: str) -> Column:
        """Check whether a timestamp falls in any period, using a filter that supports predicate pushdown."""
        return col(at) >= timestamp_literal(self.start)

    def index(self, at: Column | str) -> Column:
        """Return the index of the period containing a timestamp, which is negative before the first period."""
        start_date = date.fromisoformat(self.start)
        day = utc_date(at)
        months = (year(day) - start_date.year) * 12 + month(day) - start_date.month
        return months - (day < F.add_months(lit(start_date), months)).cast("int")

    def start_of(self, index: Column) -> Column:
        """Return the start timestamp of a period."""
        return utc_midnight(F.add_months(lit(date.fromisoformat(self.start)), index))


STUDY_PERIODS = Periods()
