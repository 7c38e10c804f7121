"""Code quality metrics for JavaScript commits, computed from stored complexity analysis reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    transform,
    when,
)

from forgelens.functions.values import all_of, is_finite, all_not_null
from forgelens.operators.events import PUSH, of_type
from forgelens.operators.ordered import OrderedRows
from forgelens.operators.skew import skew_join

MEASURED_LANGUAGE = "JavaScript"
COMMIT_KEY = ("repository_url", "sha1")
HALSTEAD_METRICS = ("difficulty", "volume", "effort", "bugs", "time")
ALL_REPOS = "*"

# Maps each averaged metric to the report field that holds its per-file values.
_METRICS = {
    "cyclomatic_density": "reports.aggregate.cyclomatic_density",
    "maintainability": "reports.maintainability",
}


def _filter_measurable_pushes(events: DataFrame) -> DataFrame:
    pushes = of_type(events, PUSH, having=["repository.url", "payload.head"])
    commit_key_cols = {
        "repository_url": col("repository.url"),
        "sha1": col("payload.head"),
    }
    return pushes.filter(col("repository.language") == MEASURED_LANGUAGE).withColumns(
        commit_key_cols
    )


def _get_latest_results(reports: DataFrame, result: Column) -> DataFrame:
    """Return each commit's number of ``runs`` and its latest successful ``result`` (null if every run failed)."""
    successful_run_id = when(
        all_not_null("reports.maintainability"), col("report_id")
    ).alias("good_run")
    results = reports.select(*COMMIT_KEY, successful_run_id, result.alias("result"))
    return results.groupBy(*COMMIT_KEY).agg(
        count("*").alias("runs"), max_by("result", "good_run").alias("result")
    )


def build_commit_documents(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per pushed commit with at least one analysis run; ``files`` is null if every run failed."""

    def to_file_struct(report: Column, index: Column) -> Column:
        file_struct = struct(
            (index + 1).alias("file_no"),
            replace(report.path, concat("clone_dir", lit("/"))).alias("path"),
            *(
                report.aggregate[name].alias(name)
                for name in ("sloc", "cyclomatic", "cyclomatic_density", "halstead")
            ),
            report.maintainability.alias("maintainability"),
        )
        return when(report.isNotNull(), file_struct)

    repo_fields = struct(
        *(
            col(f"repository.{field}").alias(f"repository_{field}")
            for field in ("owner", "name")
        )
    )
    commits = (
        _filter_measurable_pushes(events)
        .groupBy(*COMMIT_KEY)
        .agg(min_by(repo_fields, "event_id").alias("names"))
    )
    results = _get_latest_results(
        reports, F.filter(transform("reports", to_file_struct), isnotnull)
    )
    return commits.join(results, list(COMMIT_KEY)).select(
        *COMMIT_KEY, "names.*", "runs", col("result").alias("files")
    )


def find_unmeasured_commits(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return pushed commits that have no successful analysis run, with the number of failed attempts."""
    commits = _filter_measurable_pushes(events).select(*COMMIT_KEY).distinct()
    commit_runs = commits.join(
        _get_latest_results(reports, lit(True)), list(COMMIT_KEY), "left"
    )
    return commit_runs.filter(isnull("result")).select(
        *COMMIT_KEY, coalesce("runs", lit(0)).alias("n_attempts")
    )


def explode_files(documents: DataFrame) -> DataFrame:
    """Flatten the output of ``build_commit_documents`` to one row per file."""
    return documents.select("*", inline("files")).select(
        *COMMIT_KEY,
        "file_no",
        "repository_owner",
        "repository_name",
        "path",
        "sloc",
        "cyclomatic",
        "cyclomatic_density",
        *(
            col(f"halstead.{name}").alias(f"halstead_{name}")
            for name in HALSTEAD_METRICS
        ),
        "maintainability",
    )


def _aggregate_commit_metrics(reports: DataFrame, *metrics: str) -> DataFrame:
    """Compute ``n_files``, ``sloc`` and SLOC-weighted metric sums per commit, over non-empty files with finite metrics.

    Each file array is summed within its row, so only a few numbers per run are shuffled.
    """

    def is_valid_file(file: Column) -> Column:
        return (file.sloc > 0) & all_of(is_finite(file[name]) for name in metrics)

    def accumulate(acc: Column, file: Column) -> Column:
        weighted_sums = (
            (acc[name] + file.sloc * file[name]).alias(name) for name in metrics
        )
        return struct(
            (acc.n_files + 1).alias("n_files"),
            (acc.sloc + file.sloc).alias("sloc"),
            *weighted_sums,
        )

    zero = lit(0).cast("long")
    initial_value = struct(
        zero.alias("n_files"),
        zero.alias("sloc"),
        *(lit(0.0).alias(name) for name in metrics),
    )
    fields = {
        "sloc": "reports.aggregate.sloc",
        **{name: _METRICS[name] for name in metrics},
    }
    files = arrays_zip(*(col(field).alias(name) for name, field in fields.items()))
    totals = _get_latest_results(
        reports, aggregate(F.filter(files, is_valid_file), initial_value, accumulate)
    )
    return totals.select(*COMMIT_KEY, "result.*").filter(col("n_files") > 0)


def compute_developer_quality(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute SLOC-weighted quality metrics for each developer's pushed commits, per repository and overall (``*``)."""
    pushed_commits = (
        _filter_measurable_pushes(events)
        .filter(all_not_null("login", "repo"))
        .select("login", "repo", *COMMIT_KEY)
        .distinct()
    )
    return (
        skew_join(
            pushed_commits, _aggregate_commit_metrics(reports, *_METRICS), COMMIT_KEY
        )
        .withColumn("repo", explode(array("repo", lit(ALL_REPOS))))
        .groupBy("login", "repo")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("sloc").alias("sloc"),
            *((F.sum(name) / F.sum("sloc")).alias(name) for name in _METRICS),
        )
    )


def compute_quality_trend(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the SLOC and maintainability of each measured commit and of the previous one in its repository."""
    pushes = _filter_measurable_pushes(events).filter(all_not_null("created_at"))
    commits = pushes.groupBy(*COMMIT_KEY).agg(F.min("created_at").alias("pushed_at"))
    commit_metrics = commits.join(
        _aggregate_commit_metrics(reports, "maintainability"), list(COMMIT_KEY)
    ).select(
        *COMMIT_KEY,
        "pushed_at",
        "sloc",
        (col("maintainability") / col("sloc")).alias("maintainability"),
    )
    ordered_commits = OrderedRows.of(
        commit_metrics, ["repository_url"], ["pushed_at", "sha1"]
    )
    return ordered_commits.previous(
        previous_sloc="sloc", previous_maintainability="maintainability"
    ).rows.select(
        *COMMIT_KEY,
        "pushed_at",
        "sloc",
        "previous_sloc",
        "maintainability",
        "previous_maintainability",
    )
