"""Infer developer skills from the extensions of the files changed in their pushes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    collect_list,
    count,
    explode,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
)

from forgelens.functions.text import file_extension
from forgelens.functions.values import sum_or_zero
from forgelens.operators.captures import extract_latest_capture_fields
from forgelens.operators.events import PUSH, of_type
from forgelens.operators.skew import skew_join, with_group_total


def _extract_extensions() -> Column:
    return array_compact(transform("files.filename", file_extension))


def _explode_push_extensions(
    pushes: DataFrame, push_files: DataFrame, extensions: Column
) -> DataFrame:
    push_extensions = extract_latest_capture_fields(
        push_files, "push_url", extensions.alias("extensions")
    )
    joined = skew_join(
        pushes.withColumnRenamed("url", "push_url"), push_extensions, ["push_url"]
    )
    return joined.withColumn("extension", explode("extensions"))


def count_files_per_skill(events: DataFrame, push_files: DataFrame) -> DataFrame:
    """Count changed files per developer and extension, without deduplicating files across pushes."""
    pushes = of_type(events, PUSH, having=["login"]).select("event_id", "login", "url")
    files = _explode_push_extensions(pushes, push_files, _extract_extensions())
    return files.groupBy("login", "extension").agg(count("*").alias("n_files"))


def build_skill_maps(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_files_per_skill`` output into one extension-to-count map per developer, with no size limit."""
    skills = map_from_entries(sort_array(collect_list(struct("extension", "n_files"))))
    return counts.groupBy("login").agg(skills.alias("skills"))


def count_commits_per_skill(events: DataFrame, push_files: DataFrame) -> DataFrame:
    """Count pushes and commits per developer, repository and extension; a push counts once per distinct extension."""
    pushes = of_type(events, PUSH, having=["login", "repo"]).select(
        "event_id", "login", "repo", "url", "payload.size"
    )
    counts = (
        _explode_push_extensions(
            pushes, push_files, array_distinct(_extract_extensions())
        )
        .groupBy("login", "repo", "extension")
        .agg(count("*").alias("pushes"), sum_or_zero("size").alias("commits"))
    )
    with_totals = with_group_total(
        counts, ["login", "extension"], "commits", "skill_commits"
    )
    return with_totals.withColumn("repo_share", try_divide("commits", "skill_commits"))
