"""Extract fields from captured issue pages and use them to enrich issue events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from forgelens.functions import markup
from forgelens.functions.values import named, all_not_null
from forgelens.operators.captures import (
    extract_latest_capture_fields,
    filter_latest_captures,
)
from forgelens.operators.events import EVENT_PARTITIONS, ISSUES, of_type
from forgelens.operators.skew import skew_join

OPENING_FIELDS = ("web_start_date", "web_opened_author")
CLOSING_FIELDS = ("web_closed_date", "web_closed_author")


def extract_page_fields(
    pages: DataFrame, *fields: str, needed_by: DataFrame | None = None
) -> DataFrame:
    """Extract ``fields`` from the latest successful capture of each ``url``; other fields are never computed.

    Supported fields are ``OPENING_FIELDS``, ``CLOSING_FIELDS`` (both set or both null), ``web_fetched`` and
    ``labels``. If ``needed_by`` is given, only the latest captures of its URLs are parsed. If ``pages`` holds
    enriched issue events rather than captures, nothing is parsed and ``labels`` is unavailable.
    """
    if "html" not in pages.columns:
        latest = (
            pages.filter(all_not_null("url"))
            .groupBy("url")
            .agg(max_by(struct(*fields), "event_id").alias("facts"))
        )
        return latest.select("url", "facts.*")
    if needed_by is not None:
        pages = filter_latest_captures(pages, needed_by, "url")
    return extract_latest_capture_fields(
        extract_capture_fields(pages, *fields, further=["status"]), "url", *fields
    )


def extract_capture_fields(
    pages: DataFrame, *fields: str, further: Sequence[str] = ()
) -> DataFrame:
    """Extract ``fields`` from every capture, keeping url, capture_id and ``further`` columns. Supports streaming."""
    parsed = pages.withColumn("page", markup.strip_unrendered("html"))
    page = col("page")
    block = col("block")
    if set(fields) & set(CLOSING_FIELDS):
        closing_cols = {
            "closed_at": markup.extract_first_timestamp(block),
            "closed_by": markup.extract_first_author(block),
        }
        parsed = parsed.withColumn(
            "block", markup.extract_closing_block(page)
        ).withColumns(closing_cols)
    extractors = {
        "web_fetched": lambda: lit(True),
        "web_start_date": lambda: markup.extract_first_timestamp(page),
        "web_opened_author": lambda: markup.extract_first_author(page),
        "web_closed_date": lambda: when(all_not_null("closed_by"), col("closed_at")),
        "web_closed_author": lambda: when(all_not_null("closed_at"), col("closed_by")),
        "labels": lambda: markup.extract_label_texts(page),
    }
    return parsed.select(
        "url",
        "capture_id",
        *further,
        *(extractors[name]().alias(name) for name in fields),
    )


def with_null_page_fields(stored_events: DataFrame) -> DataFrame:
    """Return the stored issue events with null page fields and ``web_fetched`` set to false."""
    null_timestamp = lit(None).cast("timestamp")
    null_string = lit(None).cast("string")
    null_fields = dict(
        zip(
            OPENING_FIELDS + CLOSING_FIELDS,
            (null_timestamp, null_string, null_timestamp, null_string),
        )
    )
    return (
        of_type(stored_events, ISSUES)
        .drop(*EVENT_PARTITIONS)
        .withColumns({**null_fields, "web_fetched": lit(False)})
    )


def fill_page_fields(issue_events: DataFrame, page_fields: DataFrame) -> DataFrame:
    """Fill the events' null page fields from ``extract_page_fields`` output; ``changed`` flags the updated rows."""
    field_names = page_fields.drop("url").columns
    joined = skew_join(
        issue_events,
        page_fields.select("url", struct(*field_names).alias("page")),
        ["url"],
        "left",
    )
    filled = {name: coalesce(name, f"page.{name}") for name in field_names}
    if "web_fetched" in filled:
        filled["web_fetched"] = col("web_fetched") | all_not_null("page")
    changed = ~struct(*field_names).eqNullSafe(struct(*named(filled)))
    return joined.withColumns({**filled, "changed": changed}).select(
        *issue_events.columns, "changed"
    )
