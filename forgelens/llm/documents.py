"""Document keys, and helpers for applying an operator's per-document results to its input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from forgelens.sources.scratch import materialize, materialize_with_metrics

# Struct fields use null-safe equality, so joins on this key also match documents with a null id.
DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    With Spark's default, each task holds several off-heap buffers of up to 64 MB. This does not affect results.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build an input row's document key (see ``DOC_KEY_SCHEMA``)."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of each row as (doc, text)."""
    return limit_arrow_batch_size(docs).select(
        document_key().alias("doc"), text_or_empty().alias("text")
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to decide how to partition their work."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_to_input_rows(results: DataFrame, count_col: str) -> DataFrame:
    """Repeat each document's result once per input row, using the row count in ``count_col``."""
    return results.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on (doc_id, text_hash), leaving the remaining rows unchanged.

    The keys are materialized first so Spark knows their size and can broadcast a small set instead of shuffling text.
    """
    key_col = unique_column_name(docs, "doc")
    rejected_keys = materialize(
        rejected.select(struct("doc_id", "text_hash").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(rejected_keys, key_col, "left_anti")
        .drop(key_col)
    )


def filter_and_deduplicate(
    docs: DataFrame, decisions: DataFrame, stays: str
) -> DataFrame:
    """Drop rejected documents, as ``without`` does, and deduplicate the retained ones to one row each.

    ``decisions`` has (doc_id, text_hash) and the boolean keep flag named by ``stays`` for each row of a rejected or
    duplicated document. Only duplicated rows are shuffled for ranking; the one whose non-text columns sort first is kept.
    """
    key_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "place")
    row_counts = decisions.groupBy(
        struct("doc_id", "text_hash").alias(key_col), stays
    ).count()
    has_rows_to_drop = ~col(stays) | (col("count") > 1)
    affected_keys, metrics = materialize_with_metrics(
        row_counts.filter(has_rows_to_drop), repeated=count_if(stays)
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    result = keyed_docs.join(affected_keys.select(key_col), key_col, "left_anti")
    if metrics["repeated"]:
        duplicates = keyed_docs.join(
            affected_keys.filter(stays).select(key_col), key_col, "left_semi"
        )
        sort_key = to_json(struct(docs.colRegex("`(?!text$).*`")))
        ranked = duplicates.withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(sort_key))
        )
        result = result.union(ranked.filter(col(rank_col) == 1).drop(rank_col))
    return result.drop(key_col)
