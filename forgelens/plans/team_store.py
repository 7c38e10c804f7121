"""Team store, bucketed by repository so that contributions and creation times join without a shuffle.

It holds two aggregates rather than raw events, so even a bot's many pushes reduce to one row: the minimum
contribution time and the maximum creation time. Each load appends only timestamps that are new or supersede
the stored ones, so late-arriving and duplicate events are safe.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from forgelens.functions.times import STUDY_START
from forgelens.operators import repos, teams
from forgelens.operators.events import between, correct_timezone
from forgelens.operators.skew import prefilter_by_join_keys, skew_join
from forgelens.sources.buckets import BucketSpec
from forgelens.sources.events import read_events
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize, short_lived

TEAMS = "teams"


class TimestampAggregateTable(NamedTuple):
    """An append-only table whose timestamps are reduced per key by the ``best`` aggregate function."""

    table: str
    keys: list[str]
    time: str
    best: Callable[[str], Column]
    beats: Callable[[Column, Column], Column]

    def read(self, store: Output, predicate: Column | None = None) -> DataFrame:
        """Return the aggregated timestamp per key. A key's rows share a bucket across runs, so no shuffle is needed."""
        return (
            store.read(self.table, predicate)
            .groupBy(*self.keys)
            .agg(self.best(self.time).alias(self.time))
        )

    def improvements(self, store: Output, candidates: DataFrame) -> DataFrame:
        """Return the candidate timestamps (one per key) that are new or supersede the stored ones."""
        candidates = materialize(candidates.select(*self.keys, self.time))
        if not store.has(self.table):
            return candidates
        existing = prefilter_by_join_keys(store.read(self.table), candidates, self.keys)
        joined = candidates.join(
            existing.groupBy(*self.keys).agg(self.best(self.time).alias("rival")),
            self.keys,
            "left",
        )
        return joined.filter(
            isnull("rival") | self.beats(col(self.time), col("rival"))
        ).drop("rival")


FIRST_CONTRIBUTIONS = TimestampAggregateTable(
    "first_contributions_by_repo", ["repo", "login"], "first_at", F.min, operator.lt
)
CREATIONS = TimestampAggregateTable(
    "creations_by_repo", ["repo"], "created_at", F.max, operator.gt
)


def team_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
    after_id: int | None = None,
    start: str = STUDY_START,
    zone: str = "UTC",
) -> DataFrame:
    """Update the team store and return the time from repository creation to each contributor's first contribution.

    Ingests events at or after ``start``, optionally limited to ids above ``after_id``. ``start``, the source time
    ``zone`` and the number of ``buckets`` cannot change after the first run. The day count is negative if the
    first contribution precedes the latest creation, and null if the repository has no recorded creation.
    The output directory can be passed to ``team_growth`` as ``teams_dir``.
    """
    store = Output(spark, out_dir)
    events = between(correct_timezone(read_events(spark, data_dir), zone), start)
    if after_id is not None:
        events = events.filter(col("event_id") > after_id)
    settings = store.fixed(TEAMS, start=start, zone=zone)
    bucket_spec = BucketSpec("repo", store.bucket_count(CREATIONS.table, buckets))
    table_updates = [
        (FIRST_CONTRIBUTIONS, teams.first_contributions(events)),
        (CREATIONS, repos.get_creation_dates(events)),
    ]
    with short_lived(spark), store.run() as run:
        for target, candidates in table_updates:
            run.append_bucketed(
                target.table,
                target.improvements(store, candidates),
                bucket_spec,
                sort_by=target.keys[1:],
            )
        run.report(**settings)
    return stored_arrivals(store)


def stored_arrivals(store: Output, repo: str | None = None) -> DataFrame:
    """Read the ``team_arrivals`` result, pruning to a single bucket if ``repo`` (``owner/name``) is given.

    Uses a bucketed join, falling back to a shuffle join with salted hot keys only if the buckets are skewed.
    """
    predicate = None if repo is None else col("repo") == repo
    contributors = FIRST_CONTRIBUTIONS.read(store, predicate)
    creations = CREATIONS.read(store, predicate).withColumnRenamed(
        "created_at", "repo_created_at"
    )
    join_fn = (
        DataFrame.join
        if store.has_even_buckets(FIRST_CONTRIBUTIONS.table)
        else skew_join
    )
    return join_fn(contributors, creations, ["repo"], "left").withColumns(
        teams.first_contribution_age_columns()
    )
