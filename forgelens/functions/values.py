"""Shared column expressions for null handling, numeric values and ordering."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [value.alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in columns)


def is_finite(number: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite (Spark orders NaN above infinity). Null input yields null."""
    return F.abs(number) < float("inf")


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(number), lit(0))


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def peak_position(histogram: Column | str) -> Column:
    """Return the 0-based index of an array's first maximum (argmax), or null if it has no non-null elements."""
    return (array_position(histogram, array_max(histogram)) - 1).cast("int")


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark does not inline it into downstream filters."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
