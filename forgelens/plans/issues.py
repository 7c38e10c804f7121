"""Issue lifecycle jobs: exports, closer rankings, backlog, and time-to-close models.

When ``enriched_dir`` is set, jobs read page-derived fields from its ``issue_events`` table instead of parsing pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    when,
)

from forgelens.functions.times import STUDY_START, Periods, timestamp_literal
from forgelens.functions.values import any_of
from forgelens.operators import issues
from forgelens.operators.issues import CENSOR_DATE
from forgelens.operators.labels import LABEL_GROUPS, with_label_groups
from forgelens.operators.stats import hazard, prediction, summary, survival
from forgelens.sources.events import read_events
from forgelens.sources.exports import QUOTED_CSV, CsvFormat
from forgelens.sources.outputs import Output, repartition_for_write
from forgelens.sources.pages import read_page_source
from forgelens.sources.scratch import materialize, materialize_with_metrics
from forgelens.sources.tables import read_table

LIFECYCLE_CSV = CsvFormat(null_text="None")

_ISSUE_FIELDS = "issue bigint, repository_owner string, repository_url string, repository_name string, status string"
_TIME_FIELDS = "opened_at timestamp, closed_at timestamp, diff_in_minutes double, diff_in_hours double, diff_in_days double"
LIFECYCLE_SCHEMA = f"{_ISSUE_FIELDS}, {_TIME_FIELDS}"
ENRICHED_LIFECYCLE_SCHEMA = (
    f"{_ISSUE_FIELDS}, opened_by string, closed_by string, {_TIME_FIELDS}"
)


def _build_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return issues.build_lifecycles(
        read_events(spark, data_dir), read_table(spark, data_dir, "tracked_repos")
    )


def _build_enriched_lifecycles(
    spark: SparkSession, data_dir: str, enriched_dir: str | None
) -> DataFrame:
    tracked_repos = read_table(spark, data_dir, "tracked_repos")
    pages = read_page_source(spark, data_dir, enriched_dir)
    return issues.build_enriched_lifecycles(
        read_events(spark, data_dir), tracked_repos, pages
    )


def issue_lifecycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    per_repository: bool = False,
) -> DataFrame:
    """Export the open time, close time and duration of each issue in a tracked repository.

    Writes the CSV export ``issue_lifecycles``, partitioned by repository if ``per_repository`` is set.
    """
    lifecycles = materialize(_build_lifecycles(spark, data_dir))
    exported = lifecycles.drop("n_events")
    with Output(spark, out_dir).run() as run:
        path = run.export_path("issue_lifecycles")
        if per_repository:
            with_partition_key = exported.withColumn(
                "repository", col("repository_url")
            )
            LIFECYCLE_CSV.write(
                repartition_for_write(with_partition_key, ["repository"]),
                path,
                ["repository"],
            )
        else:
            LIFECYCLE_CSV.write(exported, path)
    return lifecycles


def issue_lifecycles_enriched(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Export issue lifecycles with opener and closer, using pages to backfill values missing from the archive.

    Writes the CSV export ``issue_lifecycles_enriched``.
    """
    lifecycles = materialize(_build_enriched_lifecycles(spark, data_dir, enriched_dir))
    with Output(spark, out_dir).run() as run:
        LIFECYCLE_CSV.write(lifecycles, run.export_path("issue_lifecycles_enriched"))
    return lifecycles


def _rank_closers(
    output: Output,
    data_dir: str,
    enriched_dir: str | None,
    export_name: str,
    labels: Sequence[str],
) -> DataFrame:
    spark = output.spark
    pages = read_page_source(spark, data_dir, enriched_dir)
    issue_labels = read_table(spark, data_dir, "issue_labels")
    counts = issues.count_closed_issues(
        read_events(spark, data_dir),
        pages,
        issue_labels,
        {"closed_issues_count": labels},
    )
    ranking = materialize(counts.withColumnRenamed("login", "user_name")).orderBy(
        desc("closed_issues_count"), "user_name"
    )
    with output.run() as run:
        QUOTED_CSV.write(ranking, run.export_path(export_name))
    return ranking


def closed_bug_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    labels: Sequence[str] = LABEL_GROUPS["bug"],
    enriched_dir: str | None = None,
) -> DataFrame:
    """Rank developers by number of bug issues closed, and write the CSV export ``closed_bug_issues``."""
    return _rank_closers(
        Output(spark, out_dir), data_dir, enriched_dir, "closed_bug_issues", labels
    )


def closed_feature_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    labels: Sequence[str] = LABEL_GROUPS["feature"],
    enriched_dir: str | None = None,
) -> DataFrame:
    """Rank developers by number of feature issues closed, and write the CSV export ``closed_feature_issues``."""
    return _rank_closers(
        Output(spark, out_dir), data_dir, enriched_dir, "closed_feature_issues", labels
    )


def issue_backlog_by_month(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Count each repository's opened, closed and still open issues per period."""
    return issues.compute_backlog_by_period(
        read_events(spark, data_dir), Periods(start)
    )


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each issue's time to first response: a comment or close by someone other than its opener."""
    return issues.find_first_responses(read_events(spark, data_dir))


def issue_time_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    censor_date: str = CENSOR_DATE,
    export: str | None = None,
) -> DataFrame:
    """Summarise the open times, close times and durations of the exported issues.

    Reads the given ``export`` of ``issue_lifecycles``, or writes one first, so that the statistics
    match the exported data exactly.
    """
    if export is None:
        with Output(spark, out_dir).run() as run:
            export = run.export_path("issue_lifecycles")
            LIFECYCLE_CSV.write(
                _build_lifecycles(spark, data_dir).drop("n_events"), export
            )
    return summary.summarize(
        LIFECYCLE_CSV.read(spark, export, LIFECYCLE_SCHEMA),
        issues.get_time_measures(censor_date),
    )


def issue_survival_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    censor_date: str = CENSOR_DATE,
    days: Sequence[int] = (1, 2, 3, 10, 50, 100, 365),
    export: str | None = None,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Estimate the fraction of tracked issues still open after each duration in ``days``.

    Reads the given ``export`` of ``issue_lifecycles_enriched``, or writes one first. Reports how many
    issues were excluded for a missing open time or a negative duration.
    """
    duration = col("duration_us")
    with Output(spark, out_dir).run() as run:
        if export is None:
            export = run.export_path("issue_lifecycles_enriched")
            LIFECYCLE_CSV.write(
                _build_enriched_lifecycles(spark, data_dir, enriched_dir), export
            )
        exported = LIFECYCLE_CSV.read(spark, export, ENRICHED_LIFECYCLE_SCHEMA)
        durations, excluded_counts = materialize_with_metrics(
            issues.with_censored_durations(exported, censor_date).select(
                duration, "closed"
            ),
            without_opened_at=count_if(duration.isNull()),
            negative_durations=count_if(duration < 0),
        )
        run.report(**excluded_counts)
    return survival.survival_at(durations.filter(duration >= 0), days)


def issue_survival_curve(
    spark: SparkSession, data_dir: str, *, censor_date: str = CENSOR_DATE
) -> DataFrame:
    """Estimate the full issue survival curve, with standard errors and 95% confidence intervals."""
    return survival.survival_curve(
        issues.compute_observed_durations(read_events(spark, data_dir), censor_date)
    )


def _build_labelled_durations(
    spark: SparkSession, data_dir: str, censor_date: str
) -> DataFrame:
    durations = issues.compute_observed_durations(
        read_events(spark, data_dir), censor_date
    )
    return with_label_groups(durations, read_table(spark, data_dir, "issue_labels"))


def issue_survival_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    censor_date: str = CENSOR_DATE,
    days: Sequence[int] = (1, 2, 3, 7, 30, 100, 365),
) -> DataFrame:
    """Compare how long bug, feature and other issues stay open; an issue can be both bug and feature."""
    group_conditions = {name: col(name) for name in LABEL_GROUPS}
    group_conditions["other"] = ~any_of(group_conditions.values())
    groups = array_compact(
        array(*(when(condition, name) for name, condition in group_conditions.items()))
    )
    durations = _build_labelled_durations(spark, data_dir, censor_date).withColumn(
        "label_group", explode(groups)
    )
    return survival.survival_at(durations, days, ["label_group"]).select(
        "label_group", "days", "n_risk", "survival"
    )


def issue_hazard_model(
    spark: SparkSession, data_dir: str, *, censor_date: str = CENSOR_DATE
) -> DataFrame:
    """Estimate hazard ratios for closing bug and feature issues, treating open issues as right-censored."""
    return hazard.estimate_hazard_ratios(
        _build_labelled_durations(spark, data_dir, censor_date), ("bug", "feature")
    )


def issue_close_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = "2013-06-01",
    predict_from: str = "2013-07-01",
    predict_until: str = "2013-12-01",
) -> DataFrame:
    """Train on older issues to predict the probability that a newer issue is closed within 30 days.

    Writes ``issue_close_prediction`` and reports its area under the ROC curve. To avoid label leakage, leave 30 days
    between the training and prediction windows, so that all training outcomes are known by the first prediction.
    """
    outcomes = prediction.build_issue_outcomes(read_events(spark, data_dir))
    featurized = prediction.with_features(
        outcomes, read_table(spark, data_dir, "issue_labels")
    )
    opened_at = col("opened_at")
    probability = prediction.learn(
        featurized.filter(opened_at < timestamp_literal(train_until))
    )
    test_set = featurized.filter(
        (opened_at >= timestamp_literal(predict_from))
        & (opened_at < timestamp_literal(predict_until))
    )
    with Output(spark, out_dir).run() as run:
        run.replace(
            "issue_close_prediction",
            test_set.withColumn("probability", probability).drop("features"),
        )
        predictions = run.written("issue_close_prediction")
        run.report(area_under_roc=prediction.area_under_roc(predictions))
    return predictions
