"""Streaming enrichment of issue events with fields extracted from their web pages.

Events and page captures are combined in a stream-stream join on URL. A page may arrive at any time before or
after its events, so the join has no watermark. Spark's state store holds the events and the few extracted
fields, not the HTML, and each batch accesses only the state for its own URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from forgelens.functions.values import all_not_null
from forgelens.operators import pages
from forgelens.operators.captures import HTTP_OK
from forgelens.operators.skew import salted_join
from forgelens.sources.outputs import Output, Run
from forgelens.sources.tables import find_table
from forgelens.streaming.runner import FILES_PER_BATCH, Sink

PAGE_FACTS = (*pages.OPENING_FIELDS, *pages.CLOSING_FIELDS)


def stream_enrich_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salts: int = 8,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Enrich ``issue_events`` with the opening and closing fields from issue pages as events and captures arrive.

    Events are stored immediately, with ``web_fetched`` false until a valid capture matches. The valid capture with
    the highest capture_id supplies all four fields. Each URL's events are spread over ``salts`` salt buckets, a
    number fixed by the first run. Other jobs can use the output directory as their ``enriched_dir``.
    """
    sink = Sink(Output(spark, out_dir), "issue_events", poll_seconds, mode="append")
    if (stored_salts := sink.output.report().get("issue_events_salts", salts)) != salts:
        raise ValueError(
            f"{sink.output.folder} was started with {stored_salts} salts; use a new out_dir for another number"
        )

    def write_batch(batch: DataFrame, run: Run) -> None:
        latest_version = max_by(
            struct(*batch.drop("event_id").columns), struct("capture_id")
        ).alias("best")
        updates = (
            batch.groupBy("event_id").agg(latest_version).select("event_id", "best.*")
        )
        run.upsert(sink.table, updates, ["event_id"], version="capture_id")
        run.report(issue_events_salts=salts)

    sources = [
        find_table(spark, data_dir, name) for name in ("archive_events", "issue_pages")
    ]
    sink.follow(
        sources, files_per_batch, partial(_join_events_with_pages, salts), write_batch
    )
    return sink.output.read(sink.table).select(
        "event_id", "url", "capture_id", "web_fetched", *PAGE_FACTS
    )


def _join_events_with_pages(
    salts: int, stored: DataFrame, captures: DataFrame
) -> DataFrame:
    """Emit each issue event on arrival, and again with the page fields of each matching capture."""
    events = pages.with_null_page_fields(stored).drop("web_fetched", *PAGE_FACTS)
    page_fields = _drop_superseded_captures(
        pages.extract_capture_fields(
            captures.filter(col("status") == HTTP_OK), *PAGE_FACTS
        )
    )
    enriched = salted_join(
        events.filter(all_not_null("url")), page_fields, ["url"], "event_id", salts
    )
    return events.unionByName(enriched, allowMissingColumns=True).withColumn(
        "web_fetched", all_not_null("capture_id")
    )


def _drop_superseded_captures(captures: DataFrame) -> DataFrame:
    """Keep only the latest capture per URL within each Arrow batch, to reduce join fan-out.

    A stream cannot aggregate before a join, so tasks deduplicate locally, before and after repartitioning by URL.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest_first = batch.sort_by([("capture_id", "descending")])
            yield latest_first.take(
                pc.index_in(latest_first["url"].unique(), latest_first["url"])
            )

    return (
        captures.mapInArrow(deduplicate, captures.schema)
        .repartition("url")
        .mapInArrow(deduplicate, captures.schema)
    )
