"""Incrementally sync events and their totals with a changing list of tracked repositories.

A list change is converted to signed deltas: +1 for historical events of added repositories, and -1 for stored
events of removed ones. Only these deltas are written, and they are published together with the new list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from forgelens.functions import identity
from forgelens.functions.times import STUDY_PERIODS, STUDY_START, Periods
from forgelens.operators import tracking
from forgelens.operators.events import (
    EVENT_PARTITIONS,
    ISSUES,
    PUSH,
    WATCH,
    assign_periods,
    of_type,
)
from forgelens.operators.signed_totals import SignedTotals
from forgelens.operators.skew import skew_join
from forgelens.sources.events import read_event_store
from forgelens.sources.outputs import MissingTableError, Output
from forgelens.sources.scratch import materialize, materialize_with_metrics, short_lived
from forgelens.sources.tables import has_table, read_table

TRACKED_TYPES = (ISSUES, PUSH, WATCH)
EVENTS = "tracked_events"
URLS = "tracked_urls"
TOTALS = "tracked_totals"
SUPPORTS = "tracked_supports"
LAST_CHANGE = "tracked_last_change"

_GROUP_KEYS = ["type", "month_idx"]
_MONTHLY_TOTALS = SignedTotals(
    _GROUP_KEYS, "n_events", {"n_repos": "repository_url", "n_developers": "login"}
)


def sync_tracked_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    list_dir: str | None = None,
    start: str = STUDY_START,
) -> DataFrame:
    """Update ``tracked_events`` and the monthly ``tracked_totals`` when tracked repositories are added or removed.

    The first run loads the timestamped issue, push and watch events of ``tracked_repos``. A new list is then applied:
    ``tracked_repos`` from ``list_dir`` if given, otherwise the current list plus the entries in ``csv_records``, minus
    repositories that the site reports as deleted. A change that only removes repositories needs no event store.
    Returns the totals joined with the number of events added and removed by the latest list change.
    """
    output = Output(spark, out_dir)
    periods = Periods(start)
    event_store = (
        read_event_store(spark, data_dir)
        if has_table(spark, data_dir, "archive_events")
        else None
    )
    if not output.has(EVENTS):
        sync_collection(
            output, read_table(spark, data_dir, "tracked_repos"), event_store, periods
        )
    tracked_repos = read_table(spark, list_dir or data_dir, "tracked_repos")
    if list_dir is None:
        records, responses = (
            read_table(spark, data_dir, name)
            for name in ("csv_records", "language_responses")
        )
        tracked_repos = tracking.update_tracked_list(tracked_repos, records, responses)
    sync_collection(output, tracked_repos, event_store, periods)
    return (
        output.read(LAST_CHANGE)
        .join(output.read(TOTALS), _GROUP_KEYS, "full")
        .fillna(0)
    )


def sync_collection(
    output: Output,
    tracked_repos: DataFrame,
    event_store: DataFrame | None = None,
    periods: Periods = STUDY_PERIODS,
) -> None:
    """Sync a new or existing event collection with the ``repository_url`` values in ``tracked_repos``.

    Given an ``event_store``, repositories that remain tracked also receive events with ids above the previous
    run's high-water mark. Nothing is written if there are no changes. Periods cannot change after the first run.
    """
    settings = output.fixed(TOTALS, start=periods.start)
    is_first_run = not output.has(EVENTS)
    last_synced_id = output.report().get("last_event_id")
    was_listed = col("was_listed")
    is_listed = col("is_listed")
    with short_lived(output.spark):
        urls, change_counts = materialize_with_metrics(
            tracking.compare_tracked_lists(
                tracked_repos.limit(0) if is_first_run else output.read(URLS),
                tracked_repos,
            ),
            repositories_joined=count_if(~was_listed),
            repositories_left=count_if(~is_listed),
        )
        if event_store is None and (
            is_first_run or change_counts["repositories_joined"]
        ):
            raise MissingTableError(
                "the past events of new repositories need the event store, archive_events"
            )
        max_event_id = (
            last_synced_id
            if event_store is None
            else event_store.agg(F.max("event_id")).first()[0]
        )
        deltas = (
            [_get_removed_events(output.read(EVENTS), urls)]
            if change_counts["repositories_left"]
            else []
        )
        if (
            is_first_run
            or change_counts["repositories_joined"]
            or max_event_id != last_synced_id
        ):
            deltas.append(
                _get_added_events(
                    event_store,
                    urls,
                    last_synced_id,
                    bool(change_counts["repositories_joined"]),
                )
            )
        if deltas:
            changes = materialize(
                deltas[0].unionByName(deltas[1], allowMissingColumns=True)
                if deltas[1:]
                else deltas[0]
            )
            metrics = {"last_event_id": max_event_id, **change_counts, **settings}
            _publish_changes(
                output, changes, urls, periods, any(change_counts.values()), metrics
            )


def _get_added_events(
    event_store: DataFrame,
    urls: DataFrame,
    last_synced_id: int | None,
    has_new_repos: bool,
) -> DataFrame:
    is_new = lit(True) if last_synced_id is None else col("event_id") > last_synced_id
    events = of_type(
        event_store, TRACKED_TYPES, having=["created_at", "repository.url"]
    ).filter(is_new | has_new_repos)
    events = events.drop(*EVENT_PARTITIONS).withColumn(
        "repository_url", col("repository.url")
    )
    added_events = skew_join(
        events, urls.filter("is_listed"), ["repository_url"]
    ).filter(is_new | ~col("was_listed"))
    delta_columns = (
        identity.login().alias("login"),
        lit(1).alias("sign"),
        (~col("was_listed")).alias("by_list"),
    )
    return added_events.select(*events.columns, *delta_columns)


def _get_removed_events(events: DataFrame, urls: DataFrame) -> DataFrame:
    removed_events = skew_join(
        events, urls.filter(~col("is_listed")), ["repository_url"], "left_semi"
    )
    delta_columns = (
        identity.login().alias("login"),
        lit(-1).alias("sign"),
        lit(True).alias("by_list"),
    )
    return removed_events.select(
        "event_id", "type", "created_at", "repository_url", *delta_columns
    )


def _publish_changes(
    output: Output,
    changes: DataFrame,
    urls: DataFrame,
    periods: Periods,
    list_changed: bool,
    metrics: dict,
) -> None:
    is_first_run = not output.has(EVENTS)
    is_insert = col("sign") > 0
    keys = ["repository_url", "event_id"]
    inserts = changes.filter(is_insert).drop("login", "sign", "by_list")
    totals, supports = (
        (None, None) if is_first_run else (output.read(TOTALS), output.read(SUPPORTS))
    )
    period_changes = assign_periods(changes, periods)
    grouped_list_changes = period_changes.filter(
        col("by_list") & (not is_first_run)
    ).groupBy(*_GROUP_KEYS)
    with output.run() as run:
        aligned_inserts = (
            inserts if is_first_run else inserts.to(output.columns(EVENTS))
        )
        run.upsert(
            EVENTS,
            aligned_inserts,
            keys,
            remove=changes.filter(~is_insert).select(*keys),
        )
        run.append(SUPPORTS, _MONTHLY_TOTALS.support_changes(period_changes))
        run.replace(
            TOTALS,
            _MONTHLY_TOTALS.updated(
                period_changes, run.written(SUPPORTS), totals, supports
            ),
        )
        if is_first_run or list_changed:
            run.replace(URLS, urls.filter("is_listed").select("repository_url"))
            added_count = count_if(is_insert).alias("n_added")
            removed_count = count_if(~is_insert).alias("n_removed")
            run.replace(
                LAST_CHANGE, grouped_list_changes.agg(added_count, removed_count)
            )
        run.report(**metrics)
