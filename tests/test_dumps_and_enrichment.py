"""Tests for the monthly dump and issue enrichment streams, covering multiple micro-batches, restarts and crashes."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from forgelens import equivalent_sql
from forgelens.plans import enrichment
from forgelens.sources import outputs
from forgelens.sources.outputs import Output, Run
from forgelens.streaming.dumps import DUMPS, export_closed_graphs, stream_monthly_dumps
from forgelens.streaming.enrichment import stream_enrich_issues
from tests.building import (
    at,
    make_http_capture,
    event,
    follow,
    make_issue_event,
    issue_url,
    page,
    push,
    read_rows,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows

TIME = "2012-01-01T00:00:00Z"


def run_equivalent_sql(data_dir, job_name):
    return (
        connect_duckdb(data_dir)
        .sql(equivalent_sql.build_statement(job_name))
        .to_arrow_table()
    )


def test_period_closes_after_allowed_lateness_and_dump_is_immutable(
    spark, tables, output
):
    def process_batches(*batches):
        for batch in batches:
            data_dir = tables(archive_events=batch)
        result_df = stream_monthly_dumps(
            spark, data_dir, output.folder, files_per_batch=1
        )
        return collect_sorted_rows(
            result_df.select(
                "month_idx", "target", "n_events", "first_at", "closed", "n_late"
            )
        )

    ignored_events = [
        event("WatchEvent", "2013-01-01"),
        push("2013-01-01", login=None),
        push("2011-02-11"),
        push(None),
    ]
    assert process_batches(
        [
            follow("2011-02-20", "ann", "bob"),
            push("2011-03-12T23:59:59.999999"),
            *ignored_events,
        ]
    ) == [
        (0, "bob", 1, at("2011-02-20"), False, 0),
        (1, "ann/app", 1, at("2011-03-12T23:59:59.999999"), False, 0),
    ]
    assert (
        output.report()["last_closed_period"] is None
        and output.read(DUMPS).count() == 0
    )
    with pytest.raises(ValueError, match="has not closed"):
        export_closed_graphs(output, 0)
    with pytest.raises(ValueError, match="start 2011-02-12"):
        stream_monthly_dumps(spark, tables(), output.folder, start="2011-03-01")

    closing_events = [push("2011-03-13"), follow("2011-03-01", "ann", "bob")]
    late_events = [
        follow("2011-02-12", "ann", "bob"),
        push("2011-03-11", repo="bob/lib"),
    ]
    assert process_batches(closing_events, late_events) == [
        (0, "bob", 3, at("2011-02-12"), True, 1),
        (0, "bob/lib", 1, at("2011-03-11"), True, 1),
        (1, "ann/app", 2, at("2011-03-12T23:59:59.999999"), False, 0),
    ]
    assert collect_sorted_rows(output.read(DUMPS)) == [
        ("follows", 0, "ann", "bob", 2, at("2011-02-20"))
    ]
    assert collect_sorted_rows(
        output.read("monthly_corrections").select("event_id")
    ) == [(row["event_id"],) for row in late_events]
    assert output.report()["last_closed_period"] == 0
    assert output.report()["monthly_dumps_farthest_at"] == "2011-03-13T00:00:00Z"
    for graph, expected_edge in {
        "follow": ("developer:bob", "3"),
        "contribution": ("repo:bob/lib", "1"),
    }.items():
        exported_df = spark.read.csv(
            output.export_path(f"{graph}_edges_as_of_0"), header=True
        )
        assert collect_sorted_rows(exported_df.select("Target", "Weight")) == [
            expected_edge
        ]


def test_dumps_plus_corrections_match_batch_result(spark, sample_dir, tables, output):
    event_rows = sorted(
        read_rows(sample_dir, "archive_events"), key=lambda row: row["event_id"]
    )
    for offset in range(0, len(event_rows), 2500):
        data_dir = tables(archive_events=event_rows[offset : offset + 2500])
    result_df = stream_monthly_dumps(
        spark, data_dir, output.folder, files_per_batch=1, export_period=7
    )
    assert_same_rows(
        result_df.drop("n_late"),
        run_equivalent_sql(data_dir, "stream_monthly_dumps").drop_columns("n_late"),
    )
    assert (
        result_df.groupBy().sum("n_late").first()[0]
        == output.read("monthly_corrections").count()
        > 0
    )
    published_df = (
        spark.read.parquet(f"{output.folder}/{DUMPS}")
        .select("month_idx", "run")
        .distinct()
    )
    assert (
        published_df.count()
        == published_df.select("month_idx").distinct().count()
        > len(output.paths(DUMPS))
        > 3
    )
    expected_edges = [
        row
        for row in run_equivalent_sql(data_dir, "follow_graph_monthly").to_pylist()
        if row["month_idx"] <= 7
    ]
    assert spark.read.csv(
        output.export_path("follow_edges_as_of_7"), header=True
    ).count() == len(expected_edges)


def test_allowed_lateness_is_configurable(spark, tables):
    data_dir = tables(archive_events=[push("2011-02-12"), push("2011-03-12")])
    result_df = stream_monthly_dumps(spark, data_dir, wait_hours=0)
    assert collect_sorted_rows(result_df.select("month_idx", "closed")) == [
        (0, True),
        (1, False),
    ]


def test_enrichment_joins_pages_arriving_before_or_after_events(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_UPSERT_PIECES", 2)

    def process_batch(**rows_by_table):
        result_df = stream_enrich_issues(
            spark, tables(**rows_by_table), output.folder
        ).orderBy("event_id")
        return [
            tuple(row)
            for row in result_df.select(
                "web_fetched", "web_opened_author", "web_closed_author"
            ).collect()
        ]

    stale_page = page(1, ("old", TIME))
    complete_page = page(1, ("ann", TIME), ("bob", TIME))
    unfetched_row = (False, None, None)
    pending_events = [
        make_issue_event(1, "opened", None),
        event("IssuesEvent", "2012-01-01"),
    ]
    assert process_batch(
        archive_events=pending_events, issue_pages=[page(2, ("cy", TIME))]
    ) == [unfetched_row, unfetched_row]
    expected = [(True, "ann", "bob"), unfetched_row, (True, "cy", None)]
    assert (
        process_batch(
            archive_events=[make_issue_event(2, "opened", "2012-01-01")],
            issue_pages=[complete_page, complete_page],
        )
        == expected
    )
    assert (
        process_batch(
            issue_pages=[
                stale_page,
                make_http_capture(500, url=issue_url(1), html=stale_page["html"]),
            ]
        )
        == expected
    )
    assert process_batch(
        issue_pages=[make_http_capture(url=issue_url(2), html=None), stale_page]
    ) == [*expected[:2], (True, None, None)]
    with pytest.raises(ValueError, match="8 salts"):
        stream_enrich_issues(spark, tables(), output.folder, salts=2)


def test_out_of_order_input_matches_batch_enrichment(spark, tiny_dir, tables, output):
    rows_by_table = {
        name: read_rows(tiny_dir, name) for name in ("archive_events", "issue_pages")
    }
    for rows in rows_by_table.values():
        random.Random(6).shuffle(rows)
    for batch_index in range(3):
        data_dir = tables(
            **{name: rows[batch_index::3] for name, rows in rows_by_table.items()}
        )
    result_df = stream_enrich_issues(spark, data_dir, output.folder, files_per_batch=1)
    for job in (enrichment.enrich_issue_opening, enrichment.enrich_issue_closing):
        expected_df = job(spark, tiny_dir)
        assert_same_rows(result_df.select(*expected_df.columns), expected_df)
    handovers_df = enrichment.issue_handovers(
        spark, tiny_dir, enriched_dir=output.folder
    )
    assert_same_rows(handovers_df, run_equivalent_sql(tiny_dir, "issue_handovers"))


@pytest.mark.parametrize(
    "step", [(Run, "report"), (Output, "_tidy_after")], ids=["unpublished", "published"]
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, tables, output, monkeypatch, step
):
    def crash(*_, **__):
        raise RuntimeError("made-up crash")

    jobs = (stream_monthly_dumps, stream_enrich_issues)
    data_dir = tables(
        archive_events=[push("2011-02-12"), make_issue_event(1, "opened", None)]
    )
    for job in jobs:
        job(spark, data_dir, output.folder)
    tables(
        archive_events=[push("2011-02-13"), push("2011-04-01")],
        issue_pages=[page(1, ("ann", TIME))],
    )
    with monkeypatch.context() as patch:
        patch.setattr(*step, crash)
        for job in jobs:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(spark, data_dir, output.folder)
    tables(archive_events=[push("2011-02-14"), make_issue_event(1, "closed", None)])
    dumps_df, enriched_df = (job(spark, data_dir, output.folder) for job in jobs)
    assert collect_sorted_rows(dumps_df.select("month_idx", "n_events", "n_late")) == [
        (0, 3, 1),
        (1, 1, 0),
    ]
    assert collect_sorted_rows(enriched_df.select("web_opened_author")) == [
        ("ann",),
        ("ann",),
    ]
