"""Issue lifecycles. An issue's state depends only on its first and last events, so one aggregation is enough."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from forgelens.functions.identity import event_order_struct
from forgelens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    STUDY_PERIODS,
    Periods,
    round_duration,
    timestamp_literal,
    micros_between,
)
from forgelens.functions.values import any_of, named, all_not_null
from forgelens.operators.events import ISSUE_COMMENT, ISSUES, of_type
from forgelens.operators.labels import LABEL_GROUPS, compute_label_group_flags
from forgelens.operators.ordered import OrderedRows, running_max, running_sum
from forgelens.operators.pages import (
    CLOSING_FIELDS,
    OPENING_FIELDS,
    extract_page_fields,
)
from forgelens.operators.skew import skew_join
from forgelens.operators.tracking import REPOSITORY_COLUMNS, get_first_listings
from forgelens.sources.scratch import materialize

OPENED = "opened"
CLOSED = "closed"
REOPENED = "reopened"

# End of the observation period: issues that are still open are right-censored at this date.
CENSOR_DATE = "2014-01-01"

_DURATION_UNITS = {
    "diff_in_minutes": MINUTE,
    "diff_in_hours": HOUR,
    "diff_in_days": DAY,
}


def issue_events(events: DataFrame) -> DataFrame:
    """Select the lifecycle columns from issue events with a non-null issue and timestamp."""
    return of_type(events, ISSUES, having=["issue", "created_at"]).select(
        "issue",
        "created_at",
        "event_id",
        "payload.action",
        "url",
        col("repository.url").alias("repository_url"),
    )


def issue_states(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``issue_events`` output into each issue's state, plus any ``extra_aggs``. Supports streaming.

    ``exportable`` is false for histories that are clearly incomplete or out of order in the archive: those that
    start with an unknown action, or have multiple events and end with an action other than closed or reopened.
    """
    first = F.min(event_order_struct("action"))
    last = F.max(event_order_struct("action"))
    n_events = count("*")
    exportable = first.action.isin(OPENED, CLOSED, REOPENED) & (
        (n_events == 1) | last.action.isin(CLOSED, REOPENED)
    )
    return events.groupBy("issue").agg(
        n_events.alias("n_events"),
        last.action.alias("status"),
        when(first.action == OPENED, first.created_at).alias("opened_at"),
        when(last.action == CLOSED, last.created_at).alias("closed_at"),
        exportable.eqNullSafe(True).alias("exportable"),
        *extra_aggs,
    )


def build_issue_histories(events: DataFrame, fit_tasks: bool = False) -> DataFrame:
    """Return each event that references an issue, with its sequence number ``seq`` and the resulting ``status``.

    Null timestamps sort last. The status is the action of the latest issue event so far, even if that is null.
    Long histories are range-partitioned unless ``fit_tasks`` indicates that each one fits in a single task.
    """
    output_cols = ["event_id", "type", "created_at", "action", "login", "repo"]
    history = (
        events.filter(all_not_null("issue"))
        .withColumn("action", col("payload.action"))
        .select("issue", *output_cols)
    )
    order_cols = ["undated", "created_at", "event_id"]
    order_rows = OrderedRows.uncut if fit_tasks else OrderedRows.of
    numbered = order_rows(
        history.withColumn("undated", isnull("created_at")), ["issue"], order_cols
    ).up_to_here(
        seq=running_sum(lit(1)),
        latest=running_max(when(col("type") == ISSUES, struct(*order_cols, "action"))),
    )
    return numbered.rows.select(
        "issue", "seq", *output_cols, col("latest.action").alias("status")
    )


def _get_tracked_issue_states(events: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return exportable issues in tracked repositories, using the first listed repository if several match."""
    joined = skew_join(
        issue_events(events), get_first_listings(tracked), ["repository_url"], "left"
    )
    states = issue_states(
        joined,
        F.min("listing").alias("listing"),
        F.min(event_order_struct("url")).url.alias("url"),
    )
    return states.filter(col("exportable") & all_not_null("listing")).select(
        "*", "listing.*"
    )


def _duration_columns() -> list[Column]:
    elapsed = micros_between("opened_at", "closed_at")
    return [
        round_duration(elapsed, unit).alias(name)
        for name, unit in _DURATION_UNITS.items()
    ]


def build_lifecycles(events: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the opening time, closing time and duration of each issue in a tracked repository."""
    return _get_tracked_issue_states(events, tracked).select(
        "issue",
        *REPOSITORY_COLUMNS,
        "status",
        "n_events",
        "opened_at",
        "closed_at",
        *_duration_columns(),
    )


def build_enriched_lifecycles(
    events: DataFrame, tracked: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build lifecycles with the opener, closer and any missing timestamps taken from the first event's page."""
    page_fields = extract_page_fields(
        pages, *OPENING_FIELDS, *CLOSING_FIELDS, needed_by=issue_events(events)
    )
    issues = skew_join(
        _get_tracked_issue_states(events, tracked),
        page_fields,
        ["url"],
        "left",
        counted_in=issue_events(events),
    )
    enriched = issues.select(
        "issue",
        *REPOSITORY_COLUMNS,
        when(all_not_null("web_closed_date"), CLOSED)
        .otherwise(col("status"))
        .alias("status"),
        col("web_opened_author").alias("opened_by"),
        col("web_closed_author").alias("closed_by"),
        coalesce("opened_at", "web_start_date").alias("opened_at"),
        coalesce("closed_at", "web_closed_date").alias("closed_at"),
    )
    return enriched.select("*", *_duration_columns())


def with_censored_durations(
    issues: DataFrame, censor_date: str = CENSOR_DATE
) -> DataFrame:
    """Add ``duration_us``, the time to closing or censoring (null without ``opened_at``), and a ``closed`` flag."""
    end = coalesce("closed_at", timestamp_literal(censor_date))
    return issues.withColumns(
        {
            "duration_us": micros_between("opened_at", end),
            "closed": all_not_null("closed_at"),
        }
    )


def compute_observed_durations(
    events: DataFrame, censor_date: str = CENSOR_DATE
) -> DataFrame:
    """Return (issue, duration_us, closed) for all exportable issues with an observed opening, tracked or not."""
    issues = with_censored_durations(
        issue_states(issue_events(events)).filter("exportable"), censor_date
    )
    return issues.filter(col("duration_us") >= 0).select(
        "issue", "duration_us", "closed"
    )


def get_time_measures(
    censor_date: str = CENSOR_DATE,
) -> dict[str, tuple[Column, Column]]:
    """Map each lifecycle summary measure to its value expression and issue filter."""
    end = coalesce("closed_at", timestamp_literal(censor_date))
    all_issues = lit(True)
    return {
        "opened_at": (unix_micros("opened_at") / SECOND, all_issues),
        "closed_at": (unix_micros(end) / SECOND, all_issues),
        "closed_at_closed_only": (
            unix_micros("closed_at") / SECOND,
            all_not_null("closed_at"),
        ),
        "diff_days": (micros_between("opened_at", end) / DAY, all_issues),
    }


def count_closed_issues(
    events: DataFrame,
    pages: DataFrame,
    documents: DataFrame,
    groups: Mapping[str, Sequence[str]] = LABEL_GROUPS,
) -> DataFrame:
    """Count the issues closed by each user (``login``), with one column per label group.

    An issue's closer is taken from the earliest of its events whose page shows a closer.
    """
    candidates = of_type(events, ISSUES, having=["issue"]).select(
        "issue", "created_at", "event_id", "url"
    )
    page_fields = extract_page_fields(pages, "web_closed_author", needed_by=candidates)
    with_closer = skew_join(
        candidates, page_fields.filter(all_not_null("web_closed_author")), ["url"]
    )
    closers = with_closer.groupBy("issue").agg(
        min_by("web_closed_author", _event_order_nulls_last()).alias("login")
    )
    labelled = compute_label_group_flags(documents, groups).filter(
        any_of(map(col, groups))
    )
    return (
        closers.join(labelled, "issue")
        .groupBy("login")
        .agg(*(count_if(name).alias(name) for name in groups))
    )


def _event_order_nulls_last() -> Column:
    return struct(isnull("created_at"), event_order_struct())


def summarize_opener_closer_pairs(enriched_events: DataFrame) -> DataFrame:
    """Compute the issue count and exact median days to close per opener and closer from enriched issue events.

    A duration contributes to the median if the counts of shorter and longer issues differ by at most its frequency.
    """
    pair_cols = ["opened_by", "closed_by"]
    valid_events = enriched_events.filter(
        all_not_null("payload_issue", "web_opened_author", "web_closed_author")
    )
    first_event = min_by(
        struct(*OPENING_FIELDS, *CLOSING_FIELDS), _event_order_nulls_last()
    ).alias("first")
    elapsed = micros_between("first.web_start_date", "first.web_closed_date")
    group_keys = {
        "opened_by": col("first.web_opened_author"),
        "closed_by": col("first.web_closed_author"),
        "duration": when(elapsed >= 0, elapsed),
    }
    durations = (
        valid_events.groupBy("payload_issue")
        .agg(first_event)
        .groupBy(*named(group_keys))
    )
    durations = durations.agg(
        count("*").alias("issues"), F.max("first.web_closed_date").alias("closed_at")
    )
    frequency = when(all_not_null("duration"), col("issues")).otherwise(0)
    ordered = OrderedRows.of(durations, pair_cols, ["duration"]).up_to_here(
        up_to=running_sum(frequency)
    )
    cumulative = ordered.from_here_on(onwards=running_sum(frequency)).rows
    is_median = F.abs(col("up_to") - col("onwards")) <= frequency
    return cumulative.groupBy(*pair_cols).agg(
        F.sum("issues").alias("n_issues"),
        F.sum(frequency).alias("n_timed"),
        avg(when(is_median, col("duration") / DAY)).alias("median_days"),
        F.max("closed_at").alias("last_closed_at"),
    )


def find_first_responses(events: DataFrame) -> DataFrame:
    """Return the first response and the responder count for each issue with an observed opening.

    A response is a comment or closing by someone other than the opener.
    """
    activity = of_type(
        events, [ISSUES, ISSUE_COMMENT], having=["issue", "login", "created_at"]
    )
    kind = when(col("type") == ISSUE_COMMENT, "comment").when(
        col("payload.action") == CLOSED, CLOSED
    )
    openings = (
        of_type(activity, ISSUES)
        .filter(col("payload.action") == OPENED)
        .groupBy("issue")
    )
    openings = materialize(
        openings.agg(F.min(event_order_struct("login", "repo")).alias("opening"))
    )
    candidates = activity.select(
        "issue", "created_at", "event_id", "login", kind.alias("kind")
    ).filter(all_not_null("kind"))
    is_response = (col("created_at") >= col("opening.created_at")) & (
        col("login") != col("opening.login")
    )
    responders = (
        skew_join(candidates, openings, ["issue"])
        .filter(is_response)
        .groupBy("issue", "login")
    )
    responders = responders.agg(
        F.min(event_order_struct("login", "kind")).alias("response")
    )
    responses = responders.groupBy("issue").agg(
        F.min("response").alias("response"), count("*").alias("responders")
    )
    return openings.join(responses, "issue", "left").select(
        "issue",
        "opening.repo",
        col("opening.created_at").alias("opened_at"),
        col("opening.login").alias("opened_by"),
        col("response.created_at").alias("responded_at"),
        col("response.login").alias("responded_by"),
        col("response.kind").alias("response_kind"),
        (micros_between("opening.created_at", "response.created_at") / HOUR).alias(
            "wait_hours"
        ),
        coalesce("responders", lit(0)).alias("n_responders"),
    )


def compute_backlog_by_period(
    events: DataFrame, periods: Periods = STUDY_PERIODS
) -> DataFrame:
    """Count openings, closings, reopenings and issues open at period end, per repository and period.

    Events are pre-aggregated by issue and period, so each window partition has at most one row per period.
    """
    actions = (OPENED, CLOSED, REOPENED)
    action = col("payload.action")
    transitions = of_type(
        events, ISSUES, having=["issue", "repo", "created_at"]
    ).filter(action.isin(*actions))
    monthly = transitions.groupBy(
        "issue", periods.index("created_at").alias("month_idx")
    ).agg(
        F.min(event_order_struct("repo")).repo.alias("repo"),
        F.max(
            event_order_struct((action != CLOSED).cast("int").alias("is_open"))
        ).is_open.alias("is_open"),
        *(count_if(action == name).alias(f"n_{name}") for name in actions),
    )
    issue_window = Window.partitionBy("issue").orderBy("month_idx")
    change = col("is_open") - lag("is_open", 1, 0).over(issue_window)
    changes = monthly.withColumns(
        {"repo": F.first("repo").over(issue_window), "change": change}
    )
    count_cols = [f"n_{name}" for name in actions]
    per_repo = changes.groupBy("repo", "month_idx").agg(
        *(F.sum(name).alias(name) for name in [*count_cols, "change"])
    )
    open_at_end = (
        F.sum("change")
        .over(Window.partitionBy("repo").orderBy("month_idx"))
        .alias("open_at_end")
    )
    return per_repo.select("repo", "month_idx", *count_cols, open_at_end).filter(
        col("month_idx") >= 0
    )
