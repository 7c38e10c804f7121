"""Tests that skew-handling operators spread hot keys across tasks and match standard Spark results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
)

from forgelens.operators.ordered import (
    OrderedRows,
    running_max,
    running_sum,
    with_batches,
)
from forgelens.operators.skew import (
    RepeatedJoin,
    repeat_rows,
    skew_join,
    tiled_join,
    with_group_total,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")
ROWS = 3000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 7 holds about two thirds of the rows."""
    key = when(col("id") % 3 > 0, 7).otherwise(col("id") % 20)
    value = when(col("id") % 5 > 0, pmod(F.hash("id"), lit(100)))
    return spark.range(ROWS).select(key.alias("key"), "id", value.alias("value"))


def max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, how):
    rows = rows.withColumn("key", nullif("key", lit(3)))
    lookup = spark.range(20).select(
        nullif(col("id") % 10, lit(1)).alias("key"), col("id").alias("found")
    )
    assert_same_rows(
        skew_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key_is_null", [False, True])
def test_skew_join_spreads_hot_key_across_partitions(spark, rows, hot_key_is_null):
    if hot_key_is_null:
        rows = rows.withColumn("key", nullif("key", lit(7)))
    lookup = spark.range(20).select(col("id").alias("key"))
    assert max_partition_size(rows.join(lookup, "key", "left")) > ROWS * 0.66
    assert max_partition_size(skew_join(rows, lookup, ["key"], "left")) < ROWS * 0.45


def test_repeated_join_leaves_nothing_cached(spark, rows):
    with RepeatedJoin(rows, ["key"]) as repeated_join:
        assert repeated_join.join(spark.range(20).toDF("key")).count() == ROWS
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_tiled_join_handles_skew_on_both_sides(rows):
    left = rows.filter("id < 300").select("key", "id")
    right = left.toDF("key", "other")
    joined = tiled_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_size(joined) < joined.count() * 0.45


def test_group_total_matches_window_sum(rows):
    expected = rows.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert_same_rows(with_group_total(rows, ["key"], "value", "total"), expected)


def test_repeat_rows_expands_counts_without_skew(rows):
    repeated = repeat_rows(rows.groupBy("key").count(), "count")
    assert_same_rows(repeated, rows.select("key"))
    assert max_partition_size(repeated) < ROWS * 0.45


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_standard_windows(rows, keys):
    ordered = OrderedRows.of(rows, keys, ["id"])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(ordered.sliced.groupBy("_slice").count())
        )
        < ROWS * 0.45
    )
    actual = (
        ordered.previous(before="value")
        .up_to_here(total=running_sum("id"), best=running_max("value"))
        .from_here_on(remaining=running_sum(lit(1)))
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected = rows.select(
        "*",
        lag("value").over(window).alias("before"),
        F.sum("id").over(window).alias("total"),
        F.max("value").over(window).alias("best"),
        count("*")
        .over(window.rowsBetween(0, Window.unboundedFollowing))
        .alias("remaining"),
    )
    assert_same_rows(actual.rows, expected)


def test_batches_are_full_and_in_order(rows):
    assert collect_sorted_rows(with_batches(rows.select("id"), ["id"], 70)) == [
        (n, n // 70) for n in range(ROWS)
    ]
