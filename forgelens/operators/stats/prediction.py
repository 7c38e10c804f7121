"""Predict whether a newly opened issue will be closed within 30 days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    lower,
    stack,
    transform,
    trim,
    try_divide,
    unix_micros,
)

from forgelens.functions.identity import event_order_struct
from forgelens.functions.text import extract_repo_owner
from forgelens.functions.times import DAY, floor_div, micros_between
from forgelens.functions.values import all_not_null, sum_or_zero
from forgelens.operators.events import ISSUES, of_type
from forgelens.operators.issues import CLOSED, OPENED
from forgelens.operators.labels import LABEL_GROUPS, compute_label_group_flags
from forgelens.operators.ordered import OrderedRows, running_sum
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize, materialize_with_metrics

HORIZON_DAYS = 30
OUTCOME_COLUMN = "closed_in_30_days"

# The exact-match label groups, extended with common alternative spellings.
_LABEL_KEYWORDS = {
    "bug": LABEL_GROUPS["bug"],
    "feature": (*LABEL_GROUPS["feature"], "feature"),
}
# Smooth each repository's history with a prior of this many issues, two thirds of them closed within the horizon.
_PRIOR_ISSUES = 6


def build_issue_outcomes(events: DataFrame) -> DataFrame:
    """Return each issue's first open event (``opened_at``, ``repo``, ``login``) and its outcome."""
    issue_events = of_type(events, ISSUES, having=["issue", "created_at"])
    first_open_events = materialize(
        issue_events.filter(col("payload.action") == OPENED)
        .groupBy("issue")
        .agg(F.min(event_order_struct("repo", "login")).alias("first"))
        .select(
            "issue",
            col("first.created_at").alias("opened_at"),
            "first.repo",
            "first.login",
        )
    )
    close_events = issue_events.filter(col("payload.action") == CLOSED).select(
        "issue", "event_id", "created_at"
    )
    closed_within_horizon = (
        skew_join(
            close_events, first_open_events.select("issue", "opened_at"), ["issue"]
        )
        .filter(
            micros_between("opened_at", "created_at").between(0, HORIZON_DAYS * DAY)
        )
        .groupBy("issue")
        .agg(lit(True).alias(OUTCOME_COLUMN))
    )
    return first_open_events.join(closed_within_horizon, "issue", "left").fillna(
        {OUTCOME_COLUMN: False}
    )


def with_features(issues: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``features`` known when the issue is opened: labels, whether the author owns the repo, and repo history."""
    normalized = documents.withColumn(
        "labels", transform("labels", lambda label: lower(trim(label)))
    )
    with_day = issues.withColumn("day", floor_div(unix_micros("opened_at"), DAY))
    with_label_flags = materialize(
        with_day.join(
            compute_label_group_flags(normalized, _LABEL_KEYWORDS), "issue", "left"
        )
    )
    positives = col("hits") + _PRIOR_ISSUES * 2 / 3
    negatives = col("misses") + _PRIOR_ISSUES / 3
    features = (
        col("bug"),
        col("feature"),
        col("login") == extract_repo_owner("repo"),
        ln(positives / negatives / 2),
    )
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    with_history = skew_join(
        with_label_flags,
        _compute_historical_outcomes(with_label_flags),
        ["repo", "day"],
        "left",
    )
    return with_history.select(
        "issue", "opened_at", OUTCOME_COLUMN, feature_array.alias("features")
    )


def _compute_historical_outcomes(issues: DataFrame) -> DataFrame:
    """Count cumulative outcomes per repository and day, using only issues whose horizon ended before that day."""
    day = col("day")
    stacked = stack(
        lit(2), day, lit(None).cast("boolean"), day + HORIZON_DAYS + 1, OUTCOME_COLUMN
    )
    daily_counts = (
        issues.filter(all_not_null("repo"))
        .select("repo", stacked.alias("day", "outcome"))
        .groupBy("repo", "day")
        .agg(
            count_if("outcome").alias("hits"), count_if(~col("outcome")).alias("misses")
        )
    )
    cumulative_window = Window.partitionBy("repo").orderBy("day")
    return daily_counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("hits", "misses")}
    )


def learn(training: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over ``features``.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    labelled = training.select(
        "features", col(OUTCOME_COLUMN).cast("double").alias("label")
    )
    examples, metrics = materialize_with_metrics(
        labelled, n=count("*"), hits=sum_or_zero("label")
    )
    if metrics["hits"] in (0, metrics["n"]):
        return lit((metrics["hits"] + 1) / (metrics["n"] + 2))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    weighted_features = (
        col("features")[idx] * weight
        for idx, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly by ``probability``; ties count half."""
    score_counts = predictions.groupBy("probability").agg(
        count_if(OUTCOME_COLUMN).cast("double").alias("hits"),
        count_if(~col(OUTCOME_COLUMN)).alias("misses"),
    )
    ranked = (
        OrderedRows.of(score_counts, [], ["probability"])
        .up_to_here(misses_so_far=running_sum("misses"))
        .rows
    )
    u_statistic = F.sum(col("hits") * (col("misses_so_far") - col("misses") / 2))
    return ranked.agg(try_divide(u_statistic, F.sum("hits") * F.sum("misses"))).first()[
        0
    ]
