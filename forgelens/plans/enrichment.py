"""Jobs that enrich issues from captured pages and label API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from forgelens.functions.values import all_not_null
from forgelens.operators import issues, labels, pages
from forgelens.sources.events import read_events, read_event_store
from forgelens.sources.exports import CsvFormat
from forgelens.sources.outputs import Output
from forgelens.sources.tables import read_table

# A label can be empty or the string "None", so nulls need a dedicated marker.
LABEL_CSV = CsvFormat(null_text="\\N", guard_null_text=True)


def _enrich_issue_events(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    fields: Sequence[str],
    needs_enrichment: Column,
) -> DataFrame:
    """Upsert page ``fields`` into ``issue_events``, processing only new events and those missing the fields."""
    captures = read_table(spark, data_dir, "issue_pages")
    events = pages.with_null_page_fields(read_event_store(spark, data_dir))
    pending = output.unseen("issue_events", events, ["event_id"]).withColumn(
        "is_new", lit(True)
    )
    if output.has("issue_events"):
        pending = pending.unionByName(
            output.read("issue_events")
            .filter(needs_enrichment)
            .withColumn("is_new", lit(False))
        )
    enriched = pages.fill_page_fields(
        pending, pages.extract_page_fields(captures, *fields, needed_by=pending)
    )
    with output.run() as run:
        changes = enriched.filter(col("is_new") | col("changed")).select(
            *events.columns
        )
        with run.measuring(changes, events_written=count("*")) as observed_changes:
            run.upsert("issue_events", observed_changes, ["event_id"])
    return output.read("issue_events").select("event_id", *fields)


def enrich_issue_opening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each issue event with the opening time and author from its page.

    Updates ``issue_events``, which is shared with ``enrich_issue_closing`` if both use the same output directory.
    """
    return _enrich_issue_events(
        spark,
        data_dir,
        Output(spark, out_dir),
        pages.OPENING_FIELDS,
        ~all_not_null(*pages.OPENING_FIELDS),
    )


def enrich_issue_closing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each issue event with who last closed the issue and when, and mark it as fetched.

    Updates ``issue_events``. Events without a valid page stay unmarked so that a later run retries them.
    """
    fields = ("web_fetched", *pages.CLOSING_FIELDS)
    return _enrich_issue_events(
        spark, data_dir, Output(spark, out_dir), fields, ~col("web_fetched")
    )


def issue_handovers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Summarize opener-closer pairs and their time to close, using the enriched issue events.

    Refreshes the opening and closing fields in ``issue_events``, or reads that table as is from ``enriched_dir``.
    """
    output = Output(spark, enriched_dir or out_dir)
    if enriched_dir is None:
        fields = (*pages.OPENING_FIELDS, "web_fetched", *pages.CLOSING_FIELDS)
        _enrich_issue_events(
            spark,
            data_dir,
            output,
            fields,
            ~all_not_null(*pages.OPENING_FIELDS) | ~col("web_fetched"),
        )
    return issues.summarize_opener_closer_pairs(output.read("issue_events"))


def _insert_documents(
    output: Output, label_store: DataFrame, documents: DataFrame
) -> DataFrame:
    """Sync the output copy of the label store, then insert and return the documents for new issues."""
    with output.run() as run:
        run.append(
            "issue_labels", output.unseen("issue_labels", label_store, ["label_doc_id"])
        )
    new_documents = output.unseen("issue_labels", documents, ["issue"])
    with output.run() as run:
        run.append("issue_labels", new_documents.to(label_store.schema))
    return run.written("issue_labels")


def import_api_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add API responses to the label store ``issue_labels`` for issues that have no document yet.

    Returns the labels of the documents added by this run.
    """
    documents = read_table(spark, data_dir, "issue_labels")
    api_documents = labels.build_api_documents(
        read_events(spark, data_dir), documents.filter(all_not_null("url"))
    )
    inserted = _insert_documents(
        Output(spark, out_dir), documents.filter(isnull("url")), api_documents
    )
    return labels.explode_numbered_labels(inserted, "number", "owner", "name", "url")


def scrape_issue_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add labels scraped from captured pages to ``issue_labels`` for issues that have no document yet.

    Returns the labels of the documents added by this run.
    """
    label_store = read_table(spark, data_dir, "issue_labels")
    scraped = labels.build_scraped_documents(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "issue_pages"),
        label_store,
    )
    inserted = _insert_documents(Output(spark, out_dir), label_store, scraped)
    return labels.explode_numbered_labels(
        inserted, "number", "repository_owner", "repository_name", "repository_url"
    )


def export_issue_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one CSV row per issue and label to ``issue_labels_csv``."""
    issue_labels = labels.explode_labels(read_table(spark, data_dir, "issue_labels"))
    with Output(spark, out_dir).run() as run:
        LABEL_CSV.write(issue_labels, run.export_path("issue_labels_csv"))
    return issue_labels
