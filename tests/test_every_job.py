"""Tests that every job handles empty tables, avoids cross joins and can be run by name."""

from __future__ import annotations

import re
import threading
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from forgelens import cli
from forgelens.jobs import all_jobs
from forgelens.plans.repos import repo_activity
from tests.building import make_issue_event, push, tracked, write_tables
from tests.comparing import collect_sorted_rows
from tests.running import get_physical_plan, run_concurrently, get_selected_names


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    """Run each selected job on empty tables, capturing its rows and the physical plans of its result and writes."""
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    jobs = all_jobs()
    plans_by_thread = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        plans_by_thread[threading.get_ident()].append(get_physical_plan(df))
        original_init(writer, df)

    def run_job(name):
        result_df = jobs[name](spark, data_dir)
        return collect_sorted_rows(result_df), [
            get_physical_plan(result_df),
            *plans_by_thread.pop(threading.get_ident(), []),
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_write)
        return run_concurrently(run_job, get_selected_names(request))


def test_job_prunes_columns_and_pushes_down_event_type_filter(
    spark, sample_dir, capsys
):
    repo_activity(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(type,PushEvent)" in plan
    assert (
        "repository:struct<url:string>" in plan
        and "payload:struct<size:bigint,repo:string>" in plan
    )
    assert "actor" not in plan


def test_cli_prints_and_writes_job_result(spark, tables, output, capsys):
    cli.main(
        [
            "repo_activity",
            "--data-dir",
            tables(archive_events=[push(None, size=3)]),
            "--out-dir",
            output.folder,
        ]
    )
    assert "ann/app" in capsys.readouterr().out
    assert collect_sorted_rows(output.read("repo_activity")) == [
        ("ann/app", "ann", 1, 3)
    ]


def test_cli_passes_options_to_job(spark, tables, output, capsys):
    issue_events = [
        make_issue_event(1, "opened", "2012-01-01"),
        make_issue_event(2, "opened", "2012-03-01"),
        make_issue_event(3, "closed", "2012-01-01"),
    ]
    data_dir = tables(archive_events=issue_events, tracked_repos=tracked("ann/app"))
    options = [
        "--censor-date",
        "2012-02-01",
        "--days",
        "31",
        "32",
        "--save-as",
        "points",
    ]
    cli.main(
        [
            "issue_survival_points",
            "--data-dir",
            data_dir,
            "--out-dir",
            output.folder,
            *options,
        ]
    )
    assert re.findall(r"^\| +(\d+)\|", capsys.readouterr().out, re.MULTILINE) == ["31"]
    assert output.report() == {"without_opened_at": 1, "negative_durations": 1}
    assert collect_sorted_rows(output.read("points").select("days", "survival")) == [
        (31, 1.0)
    ]


def test_cli_reports_missing_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["repo_activity", "--data-dir", str(tmp_path)])
    assert "archive_events" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_cli_prints_current_table_path(spark, output, capsys):
    for _ in range(2):
        with output.run() as run:
            run.replace("numbers", spark.range(3))
    cli.main(["paths", "numbers", "--out-dir", output.folder])
    assert capsys.readouterr().out == f"{output.folder}/numbers/run=2\n"
