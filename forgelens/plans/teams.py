"""Team jobs: growth, retention and connections between members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from forgelens.functions.times import STUDY_START, Periods
from forgelens.operators import developers, follows, repos, teams
from forgelens.operators.events import ALL_CONTRIBUTIONS, correct_timezone
from forgelens.operators.graph import collaboration
from forgelens.operators.graph.edges import follow_edges
from forgelens.plans import team_store
from forgelens.plans.developers import developer_attributes
from forgelens.sources.events import read_events
from forgelens.sources.exports import QUOTED_CSV, CsvFormat
from forgelens.sources.outputs import Output
from forgelens.sources.scratch import materialize

AVERAGES_CSV = CsvFormat(separator=",", quote_all=False)


def team_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: str = STUDY_START,
    zone: str = "UTC",
    teams_dir: str | None = None,
) -> DataFrame:
    """Count the contributors who joined each repository within days, weeks and months of its creation.

    Writes the CSV export ``team_growth``. Invalid events and first contributions that precede repository creation
    go to ``team_growth_quarantine``. ``zone`` is the source time zone of the stored timestamps.
    If ``teams_dir`` points to a ``team_arrivals`` store, no events are read, so only contributions that precede
    creation are quarantined.
    """
    if teams_dir is None:
        events = correct_timezone(read_events(spark, data_dir), zone)
        events = events.filter(
            Periods(start).covers("created_at") | isnull("created_at")
        )
        creations = materialize(
            repos.get_creation_dates(events).select("repo", "created_at")
        )
        first_contributions = materialize(
            teams.get_first_contributions(events, creations)
        )
        invalid_events = repos.find_invalid_creations(events).unionByName(
            teams.get_invalid_contributions(events)
        )
        quarantined = invalid_events.unionByName(
            teams.find_contributions_before_creation(first_contributions),
            allowMissingColumns=True,
        )
    else:
        store = Output(spark, teams_dir)
        store.fixed(team_store.TEAMS, start=start, zone=zone)
        creations = team_store.CREATIONS.read(store)
        first_contributions = team_store.stored_arrivals(store)
        quarantined = teams.find_contributions_before_creation(first_contributions)
    growth = teams.compute_team_growth(creations, first_contributions)
    with Output(spark, out_dir).run() as run:
        QUOTED_CSV.write(growth, run.export_path("team_growth"))
        run.replace("team_growth_quarantine", quarantined)
    return growth


def team_size_history(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Reconstruct each repository's contributor and collaborator counts per period."""
    return teams.compute_size_history(read_events(spark, data_dir), Periods(start))


def contributor_retention(
    spark: SparkSession, data_dir: str, *, start: str = STUDY_START
) -> DataFrame:
    """Compute the retention of new repository contributors by monthly cohort."""
    return teams.retention(read_events(spark, data_dir), Periods(start))


def developers_in_own_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the developers active in each owner's repositories, once per repository."""
    return teams.count_developers_per_owner(
        teams.get_memberships(read_events(spark, data_dir), ALL_CONTRIBUTIONS)
    )


def foreign_repo_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories that each developer contributed to but does not own."""
    return teams.foreign_contributions(
        teams.get_memberships(read_events(spark, data_dir), ALL_CONTRIBUTIONS)
    )


def collaborator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collaborators in each user's repositories, and other owners' repositories the user collaborates on."""
    return teams.count_collaborators(read_events(spark, data_dir))


def followers_at_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's follower count as of their first contribution to a repository."""
    return follows.followers_at_joining(read_events(spark, data_dir))


def team_follow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the follow graph among each repository's contributors."""
    events = read_events(spark, data_dir)
    return collaboration.compute_follow_density(
        teams.get_memberships(events), follow_edges(events)
    )


def co_contributor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of developers who work together in at least two repositories."""
    return collaboration.find_co_contributors(
        teams.get_memberships(read_events(spark, data_dir))
    )


def team_attribute_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    developers_dir: str | None = None,
) -> DataFrame:
    """Average developer attributes per repository team and export them as the comma-separated ``team_averages``.

    Reads the ``developers`` table from ``developers_dir`` if given, otherwise builds it first.
    """
    output = Output(spark, out_dir)
    members = teams.get_memberships(read_events(spark, data_dir), ALL_CONTRIBUTIONS)
    if developers_dir is None:
        developer_attributes(spark, data_dir, output.folder)
    developers_df = Output(spark, developers_dir or output.folder).read("developers")
    averages = materialize(developers.team_averages(members, developers_df))
    with output.run() as run:
        AVERAGES_CSV.write(averages, run.export_path("team_averages"))
    return averages


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's bus factor and the concentration of its commits across developers."""
    return teams.compute_commit_concentration(read_events(spark, data_dir))
