"""Programming languages of the sampled projects, from captured language statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from forgelens.functions.text import parse_integer_entries, last_two_segments
from forgelens.functions.values import first_matching_reason, all_not_null
from forgelens.operators.captures import HTTP_NOT_FOUND, HTTP_OK
from forgelens.operators.skew import repeat_rows, skew_join


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the attempt count, latest status and latest successful response (``answer``) per requested name."""
    response = struct(
        last_two_segments(col("final_url")).alias("final_name"),
        "api_url",
        parse_integer_entries(col("body")).alias("languages"),
    )
    parsed = responses.select(
        "full_name",
        "capture_id",
        "status",
        when(col("status") == HTTP_OK, response).alias("answer"),
    )
    return parsed.groupBy("full_name").agg(
        count("*").alias("n_attempts"),
        max_by("status", "capture_id").alias("last_status"),
        max_by("answer", when(col("status") == HTTP_OK, col("capture_id"))).alias(
            "answer"
        ),
    )


def compute_sample_outcomes(
    sample: DataFrame, projects: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the language request outcome, sample count and any valid response (``answer``) per sampled id."""
    sample_counts = (
        sample.filter(all_not_null("repo_id"))
        .groupBy("repo_id")
        .agg(count("*").alias("times_sampled"))
    )
    catalogue = projects.select(
        col("id").alias("repo_id"),
        last_two_segments(col("url")).alias("full_name"),
        lit(True).alias("known"),
    )
    joined = skew_join(
        sample_counts.join(catalogue, "repo_id", "left"),
        _summarize_responses(responses),
        ["full_name"],
        "left",
    )
    is_valid = all_not_null("answer.final_name", "answer.languages")
    outcome = first_matching_reason(
        unknown=isnull("known"),
        redirected=is_valid & (col("answer.final_name") != col("full_name")),
        fetched=is_valid,
        deleted=col("last_status") == HTTP_NOT_FOUND,
        failed=lit(True),
    )
    return joined.select(
        "repo_id",
        "full_name",
        outcome.alias("outcome"),
        coalesce("n_attempts", lit(0)).alias("n_attempts"),
        "times_sampled",
        when(is_valid, col("answer")).alias("answer"),
    )


def explode_languages(outcomes: DataFrame) -> DataFrame:
    """Explode ``compute_sample_outcomes`` output to one row per sample row and language, with current project names."""
    entries = outcomes.select(
        "*", inline("answer.languages").alias("language", "bytes")
    )
    languages = entries.select(
        "repo_id",
        "language",
        "bytes",
        (col("outcome") == "redirected").alias("is_redirected"),
        col("answer.api_url").alias("url"),
        col("answer.final_name").alias("full_name"),
        "times_sampled",
    )
    return repeat_rows(languages, "times_sampled")


def compute_language_shares(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``compute_sample_outcomes`` output by language.

    Returns the project count, the number of projects where it is the main language, total bytes and mean byte share.
    """

    def bytes_desc_key(entry: Column) -> Column:
        return struct(-entry.value, entry.key.alias("language"))

    used_languages = outcomes.select(
        F.filter("answer.languages", lambda entry: entry.value > 0).alias("used")
    )
    projects = used_languages.withColumns(
        {
            "main": array_min(transform("used", bytes_desc_key)).language,
            "project_bytes": aggregate(
                "used", lit(0.0), lambda total, entry: total + entry.value
            ),
        }
    )
    return (
        projects.select(
            "main", "project_bytes", inline("used").alias("language", "bytes")
        )
        .groupBy("language")
        .agg(
            count("*").alias("n_projects"),
            count_if(col("language") == col("main")).alias("n_main"),
            F.sum("bytes").alias("total_bytes"),
            avg(col("bytes") / col("project_bytes")).alias("mean_share"),
        )
    )
