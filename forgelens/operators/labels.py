"""Read issue labels from label documents and backfill missing documents.

Documents scraped from pages identify their repository with ``repository_owner``, ``repository_name`` and
``repository_url``; documents from the API use ``owner``, ``name`` and ``url``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
)

from forgelens.functions.values import all_not_null
from forgelens.operators.events import ISSUES, of_type
from forgelens.operators.pages import extract_page_fields
from forgelens.operators.skew import skew_join

# Labels that classify an issue as a bug or a feature request. Matching is case- and whitespace-sensitive.
LABEL_GROUPS = {
    "bug": ("bug", "defect"),
    "feature": ("features", "enhancement", "suggestion", "improvement", "performance"),
}


def compute_label_group_flags(
    documents: DataFrame, groups: Mapping[str, Sequence[str]] = LABEL_GROUPS
) -> DataFrame:
    """Return one boolean column per group indicating whether each issue's first document has a label in it."""
    flags = {
        name: arrays_overlap("labels", lit(list(labels))).eqNullSafe(True)
        for name, labels in groups.items()
    }
    first_doc_flags = (
        min_by(flag, "label_doc_id").alias(name) for name, flag in flags.items()
    )
    return (
        documents.filter(all_not_null("issue")).groupBy("issue").agg(*first_doc_flags)
    )


def with_label_groups(issues: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``bug`` and ``feature`` flags to ``issues`` (one row per issue); both are false without a document."""
    return issues.join(compute_label_group_flags(documents), "issue", "left").fillna(
        False, list(LABEL_GROUPS)
    )


def explode_labels(documents: DataFrame) -> DataFrame:
    """Return one row per document and label, coalescing the repository columns of the scraped and API schemas."""
    repository_cols = (
        coalesce(f"repository_{field}", field).alias(f"repository_{field}")
        for field in ("owner", "url", "name")
    )
    return documents.select(*repository_cols, "issue", explode("labels").alias("label"))


def explode_numbered_labels(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per label with a 1-based ``label_no``; a document without labels yields one row numbered 0."""
    labels = documents.select(
        "issue", *columns, posexplode_outer("labels").alias("place", "label")
    )
    return labels.select(
        "issue", coalesce(col("place") + 1, lit(0)).alias("label_no"), *columns, "label"
    )


def build_api_documents(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first API response with at least one label for each issue that has events."""
    fields = struct("label_doc_id", "number", "owner", "name", "url", "labels")
    first_responses = (
        responses.filter(size("labels") > 0)
        .groupBy("issue")
        .agg(min_by(fields, "label_doc_id").alias("first"))
    )
    known_issues = of_type(events, ISSUES).select("issue").distinct()
    return first_responses.join(known_issues, "issue", "left_semi").select(
        "issue", "first.*"
    )


def build_scraped_documents(
    events: DataFrame, pages: DataFrame, existing: DataFrame
) -> DataFrame:
    """Build a document for each issue not in ``existing``, from its first-loaded event with a successful capture.

    The id is derived from the event id and is negative, so it cannot collide with the id of an ingested document.
    """
    candidates = of_type(events, ISSUES, having=["issue"]).select(
        "issue",
        "event_id",
        "url",
        "payload.number",
        *(
            col(f"repository.{field}").alias(f"repository_{field}")
            for field in ("owner", "name", "url")
        ),
    )
    candidates = skew_join(
        candidates, existing.select("issue").distinct(), ["issue"], "left_anti"
    )
    captured = skew_join(
        candidates, extract_page_fields(pages, "labels", needed_by=candidates), ["url"]
    )
    synthetic_id = bitwise_not("event_id").alias("label_doc_id")
    fields = struct(
        synthetic_id,
        "number",
        "repository_owner",
        "repository_name",
        "repository_url",
        "labels",
    )
    return (
        captured.groupBy("issue")
        .agg(min_by(fields, "event_id").alias("first"))
        .select("issue", "first.*")
    )


def find_issues_without_documents(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Return issues that have no document, not even an empty one, with the URL of their first-loaded event."""
    events_with_url = of_type(events, ISSUES, having=["issue", "url"])
    issues = events_with_url.groupBy("issue").agg(
        min_by("url", "event_id").alias("url")
    )
    return issues.join(documents.select("issue").distinct(), "issue", "left_anti")
