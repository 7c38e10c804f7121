"""Tests that each job with an equivalent SQL query returns the same rows as that query in DuckDB."""

from __future__ import annotations

import pytest

from forgelens import equivalent_sql
from forgelens.jobs import all_jobs
from tests.comparing import assert_same_rows, connect_duckdb
from tests.roughening import write_fuzzed_copy
from tests.running import large_input_paths, run_concurrently, get_selected_names

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in equivalent_sql.list_statement_names()]


def run_jobs_and_sql(spark, data_dir, job_names):
    def run_job_and_query(name):
        expected = (
            connect_duckdb(data_dir)
            .sql(equivalent_sql.build_statement(name))
            .to_arrow_table()
        )
        return JOBS[name](spark, data_dir).toArrow(), expected

    return run_concurrently(run_job_and_query, job_names)


@pytest.fixture(scope="module")
def on_supplied_tables(request, spark, sample_dir):
    return run_jobs_and_sql(spark, sample_dir, get_selected_names(request))


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, sample_dir, tmp_path_factory):
    data_dir = write_fuzzed_copy(sample_dir, tmp_path_factory.mktemp("rough"))
    with large_input_paths(spark):
        return run_jobs_and_sql(spark, data_dir, get_selected_names(request))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_supplied_tables, name):
    actual, expected = on_supplied_tables[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_hot_keys_and_missing_values(on_rough_tables, name):
    actual, expected = on_rough_tables[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
