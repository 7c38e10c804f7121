"""Jobs for sampled projects: language usage and correlates of star count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from forgelens.operators import languages
from forgelens.operators.stats import regression, smoothing
from forgelens.sources.exports import CsvFormat
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize_with_metrics
from forgelens.sources.tables import read_table, require_tables

TEAM_CSV = CsvFormat(separator=",", quote_all=False)
TEAM_CSV_SCHEMA = (
    "repository_url string, average_work_for_company double, average_followers double"
)


def _get_fetch_outcomes(
    spark: SparkSession, data_dir: str, sample_table: str
) -> DataFrame:
    require_tables(spark, data_dir, sample_table, "projects", "language_responses")
    return languages.compute_sample_outcomes(
        read_table(spark, data_dir, "project_sample", stored_as=sample_table),
        read_table(spark, data_dir, "projects"),
        read_table(spark, data_dir, "language_responses"),
    )


def import_project_languages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sample_table: str = "project_sample",
    table: str = "project_languages",
) -> DataFrame:
    """Append per-language byte counts for sampled projects that are not yet stored, following renames.

    ``<table>_failed`` lists the ids to retry, excluding deleted projects.
    """
    output = Output(spark, out_dir)
    outcomes, metrics = materialize_with_metrics(
        _get_fetch_outcomes(spark, data_dir, sample_table), sampled_ids=count("*")
    )
    with output.run() as run:
        run.report(**metrics)
        run.append(
            table,
            languages.explode_languages(output.unseen(table, outcomes, ["repo_id"])),
        )
        run.replace(
            f"{table}_failed",
            outcomes.filter(col("outcome") == "failed").select("repo_id", "full_name"),
        )
    return output.read(table)


def language_fetch_outcomes(
    spark: SparkSession, data_dir: str, *, sample_table: str = "project_sample"
) -> DataFrame:
    """Return each sampled project's language fetch outcome: fetched, redirected, deleted, failed or unknown."""
    return _get_fetch_outcomes(spark, data_dir, sample_table).select(
        "repo_id", "full_name", "outcome", "n_attempts"
    )


def language_shares(
    spark: SparkSession, data_dir: str, *, sample_table: str = "project_sample"
) -> DataFrame:
    """Summarize each programming language's usage in the sample, as a primary or secondary language."""
    return languages.compute_language_shares(
        _get_fetch_outcomes(spark, data_dir, sample_table)
    )


def _read_projects_and_teams(
    spark: SparkSession, data_dir: str, team_csv: str | None
) -> tuple[DataFrame, DataFrame]:
    projects = read_table(spark, data_dir, "projects")
    if team_csv is None:
        return projects, read_table(spark, data_dir, "project_sample")
    return projects, TEAM_CSV.read(spark, team_csv, TEAM_CSV_SCHEMA)


def stars_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    team_csv: str | None = None,
) -> DataFrame:
    """Fit simple linear regressions of project stars on the team's company share and on its log followers.

    Team averages are read from the sample, or from the comma-separated ``team_csv`` (URL, company share,
    followers). Reports the number of joined rows that have stars.
    """
    projects, teams = _read_projects_and_teams(spark, data_dir, team_csv)
    with Output(spark, out_dir).run() as run:
        run.report(
            merged_rows_with_stars=regression.count_starred_pairs(projects, teams)
        )
    return regression.fit_simple_regressions(projects, teams)


def stars_multiple_regression(
    spark: SparkSession, data_dir: str, *, team_csv: str | None = None
) -> DataFrame:
    """Fit a multiple regression of project stars on team averages and repository settings."""
    return regression.fit_multiple_regression(
        *_read_projects_and_teams(spark, data_dir, team_csv)
    )


def stars_smooth_trend(
    spark: SparkSession, data_dir: str, *, team_csv: str | None = None, points: int = 80
) -> DataFrame:
    """Fit smoothed trends of project stars against company share and log followers, with 95% confidence bands."""
    return smoothing.fit_smooth_trends(
        *_read_projects_and_teams(spark, data_dir, team_csv), points
    )
