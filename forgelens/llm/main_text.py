"""Extract articles from web pages using wrappers (page templates) inferred per host.

Pages are tokenized map-side and shuffled once, by host. Each host's pages are then split into
bounded-size groups called panels. A wrapper is inferred from all pages in a panel, and their articles are
extracted from its slots. As a result, every page contributes, large hosts are distributed across the cluster,
a task holds one panel in memory at a time, and the output is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.functions.text import non_empty
from forgelens.llm.article_slots import extract_article_blocks
from forgelens.llm.documents import limit_arrow_batch_size
from forgelens.llm.html_tokens import Tokenizer
from forgelens.llm.wrappers import infer_wrapper

PANEL_PAGES = 64

# Maximum number of hosts to salt across tasks, largest first. This caps the broadcast at about 1 MB.
# Any other host has less than 1 / SPREAD_HOSTS of the pages and is processed by one task, panel by panel.
SPREAD_HOSTS = 1 << 16

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_main_text(pages: DataFrame, panel_pages: int = PANEL_PAGES) -> DataFrame:
    """Return page_id, url, the article's ``blocks`` and n_aligned for each (page_id, url, html) row.

    Blocks are the headline, paragraphs, list items and table cells in page order, with character references
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and
    reader comments are excluded. n_aligned is the number of distinct pages used to infer the wrapper.

    Pages are never truncated. Null or empty html and pages without an article produce no blocks.
    If a page is the only one on its host, or its url is null or has no host, it gets a single-page wrapper
    in which no content is known to be constant. IDs may be null or duplicated, and other columns are ignored.
    Duplicate rows each produce an output row, but identical pages are deduplicated for wrapper inference.
    """
    schema = StructType([pages.select("page_id").schema[0]]).toNullable()
    schema = StructType(
        [
            *schema,
            *StructType.fromDDL("url string, blocks array<string>, n_aligned int"),
        ]
    )
    return _partition_by_host(pages, panel_pages).mapInArrow(
        partial(_extract_articles, to_arrow_schema(schema), panel_pages), schema
    )


def describe_wrappers(pages: DataFrame, panel_pages: int = PANEL_PAGES) -> DataFrame:
    """Return (host, n_pages, wrapper) for each panel of ``extract_main_text``, with the wrapper in regex-style notation."""
    schema = StructType.fromDDL("host string, n_pages int, wrapper string")
    return _partition_by_host(pages, panel_pages).mapInArrow(
        partial(_describe_panels, to_arrow_schema(schema), panel_pages), schema
    )


def _extract_host() -> Column:
    host = regexp_extract(make_valid_utf8(col("url").cast("string")), _HOST_PATTERN, 1)
    return non_empty(translate(host, _UPPER_CASE, _UPPER_CASE.lower()))


def _partition_by_host(pages: DataFrame, panel_pages: int) -> DataFrame:
    """Tokenize pages, then partition and sort by ``lane``, a host key salted to split large hosts into about one panel each."""
    if panel_pages < 1:
        raise ValueError("a panel needs a page")
    host_counts = (
        pages.where(_extract_host().isNotNull())
        .groupBy(xxhash64(_extract_host()).alias("site"))
        .count()
    )
    large_hosts = (
        host_counts.where(col("count") >= 2 * panel_pages)
        .orderBy(desc("count"), "site")
        .limit(SPREAD_HOSTS)
    )
    salt_counts = large_hosts.select(
        "site", floor(col("count") / panel_pages).alias("lanes")
    )

    url, html = (make_valid_utf8(col(name).cast("string")) for name in ("url", "html"))
    input_df = limit_arrow_batch_size(pages).select(
        "page_id", url.alias("url"), _extract_host().alias("host"), html.alias("tokens")
    )
    tokenized = input_df.mapInArrow(_tokenize_batches, input_df.schema).withColumn(
        "turn", xxhash64("page_id", "url", "tokens")
    )
    tokenized = tokenized.withColumn("site", xxhash64("host")).join(
        broadcast(salt_counts), "site", "left"
    )
    salted_key = xxhash64("site", pmod("turn", coalesce("lanes", lit(1))))
    salted = tokenized.withColumn(
        "lane", when(isnull("host"), col("turn")).otherwise(salted_key)
    )
    return (
        salted.drop("site", "lanes")
        .repartition("lane")
        .sortWithinPartitions("lane", "turn")
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenize = Tokenizer()
    for batch in batches:
        streams = pa.array(
            [tokenize(html or "") for html in batch["tokens"].to_pylist()],
            batch["tokens"].type,
        )
        yield batch.drop_columns("tokens").append_column("tokens", streams)


def _split_into_panels(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[dict]]:
    """Split each ``lane`` into panels of ``size`` rows, merging the remainder into the last so no page is isolated."""
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("lane")
    ):
        panel = list(islice(rows, size))
        while len(next_panel := list(islice(rows, size))) == size:
            yield panel
            panel = next_panel
        yield panel + next_panel


def _distinct_streams(panel: list[dict]) -> list[str]:
    return list(dict.fromkeys(row["tokens"] for row in panel))


def _extract_articles(
    schema: pa.Schema, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for panel in _split_into_panels(batches, size):
        streams = _distinct_streams(panel)
        blocks_by_page = groupby(
            extract_article_blocks(infer_wrapper(streams)), attrgetter("page")
        )
        articles = {
            streams[page]: [block.text for block in blocks]
            for page, blocks in blocks_by_page
        }
        rows = [
            row | {"blocks": articles.get(row["tokens"], []), "n_aligned": len(streams)}
            for row in panel
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _describe_panels(
    schema: pa.Schema, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for panel in _split_into_panels(batches, size):
        wrapper = infer_wrapper(_distinct_streams(panel)).expression()
        yield pa.record_batch(
            [[panel[0]["host"]], [len(panel)], [wrapper]], schema=schema
        )
