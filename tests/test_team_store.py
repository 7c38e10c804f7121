"""Tests for the team store: incremental loads, join shuffles and bucket pruning on lookup."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgelens import cli, equivalent_sql
from forgelens.plans.team_store import (
    CREATIONS,
    FIRST_CONTRIBUTIONS,
    stored_arrivals,
    team_arrivals,
)
from forgelens.plans.teams import team_growth
from forgelens.sources import buckets
from tests.building import at, event, push, read_rows, reimported
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.running import get_physical_plan


def created(created_at, repo="ann/app"):
    return event("CreateEvent", created_at, repo=repo)


def test_incremental_loads_produce_arrivals_and_growth_without_shuffle(
    spark, tiny_dir, tables, output, as_if_large
):
    events = read_rows(tiny_dir, "archive_events")
    for batch in (events[1::2], events[::2]):
        arrivals_df = team_arrivals(
            spark, tables(archive_events=batch), output.folder, buckets=6
        )
    growth_df = team_growth(spark, "no tables here", teams_dir=output.folder)
    for name, result_df in {
        "team_arrivals": arrivals_df,
        "team_growth": growth_df,
    }.items():
        assert "SortMergeJoin" in get_physical_plan(
            result_df
        ) and "Exchange" not in get_physical_plan(result_df)
        assert_same_rows(
            result_df,
            connect_duckdb(tiny_dir)
            .sql(equivalent_sql.build_statement(name))
            .to_arrow_table(),
        )


def test_incremental_load_appends_only_new_keys_or_earlier_timestamps(
    spark, tables, output
):
    def count_last_appended_rows(table_spec):
        return (
            spark.read.schema(output.columns(table_spec.table))
            .parquet(output.paths(table_spec.table)[-1])
            .count()
        )

    initial_events = [
        created("2012-01-01"),
        push("2012-01-09"),
        push("2012-03-01", "bob"),
        push("2012-01-02", repo="no/birth"),
    ]
    team_arrivals(
        spark,
        tables(
            archive_events=[*initial_events, push(None, "cy"), push("2011-02-11", "cy")]
        ),
        output.folder,
    )
    late_events = [
        reimported(initial_events[1]),
        push("2012-01-03", "bob"),
        created("2012-01-05"),
        push("2014-01-01", "dee"),
    ]
    expected = [
        ("ann/app", "ann", at("2012-01-09"), at("2012-01-05"), 4, "dev_1_week"),
        ("ann/app", "bob", at("2012-01-03"), at("2012-01-05"), -2, None),
        ("ann/app", "dee", at("2014-01-01"), at("2012-01-05"), 727, None),
        ("no/birth", "ann", at("2012-01-02"), None, None, None),
    ]
    data_dir = tables(archive_events=late_events)
    for after_id, expected_counts in [
        (initial_events[-1]["event_id"], (2, 1)),
        (None, (0, 0)),
    ]:
        assert (
            collect_sorted_rows(
                team_arrivals(spark, data_dir, output.folder, after_id=after_id)
            )
            == expected
        )
        assert (
            count_last_appended_rows(FIRST_CONTRIBUTIONS),
            count_last_appended_rows(CREATIONS),
        ) == expected_counts

    for setting, message in [
        ({"buckets": 3}, "4 buckets"),
        ({"start": "2012-01-01"}, "start 2011-02-12"),
    ]:
        with pytest.raises(ValueError, match=message):
            team_arrivals(spark, data_dir, output.folder, **setting)
    with pytest.raises(ValueError, match="zone UTC"):
        team_growth(spark, data_dir, zone="Europe/Warsaw", teams_dir=output.folder)


def test_lookup_reads_one_bucket_per_table(spark, tables, output, capsys):
    events = [created("2012-01-01", f"r/{n}") for n in range(60)]
    events += [push("2012-01-02", f"p{n}", f"r/{n}") for n in range(60)]
    team_arrivals(spark, tables(archive_events=events), output.folder, buckets=8)
    bucket_by_file = {
        file: file.name.rpartition("_")[2]
        for file in Path(output.folder).glob("*_by_repo/*/*.parquet")
    }
    (target_bucket,) = {
        bucket
        for file, bucket in bucket_by_file.items()
        if "r/7" in pq.read_table(file)["repo"].to_pylist()
    }
    assert len(set(bucket_by_file.values())) == 8
    for file, bucket in bucket_by_file.items():
        if bucket != target_bucket:
            file.write_text("made-up damage, which shows if the file is opened")
    assert collect_sorted_rows(
        stored_arrivals(output, "r/7").select("login", "days", "bucket")
    ) == [("p7", 1, "dev_1_day")]
    cli.main(["lookup", "--team", "r/7", "--out-dir", output.folder])
    assert "dev_1_day" in capsys.readouterr().out


def test_skewed_repo_key_is_salted(spark, tables, output, monkeypatch, as_if_large):
    monkeypatch.setattr(buckets, "SPARE_ROWS", 0)
    events = [created("2012-01-01"), push("2012-01-01", repo="bob/lib")]
    events += [push("2012-01-03", f"p{n}") for n in range(300)]
    arrivals_df = team_arrivals(
        spark, tables(archive_events=events), output.folder, buckets=16
    )
    assert "_salt" in get_physical_plan(arrivals_df)
    assert collect_sorted_rows(arrivals_df.groupBy("repo", "days").count()) == [
        ("ann/app", 2, 300),
        ("bob/lib", None, 1),
    ]
