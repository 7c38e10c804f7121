"""Split CSV files of any size into numbered records using a parallel prefix scan over the quote state.

For each line-aligned part, the scan determines whether it starts inside a quoted field and how many records
precede it. Parts are then split independently, and only records that span a part boundary are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from forgelens.functions.cells import split_records
from forgelens.functions.values import let, all_not_null
from forgelens.operators.prefix_scan import (
    PART_KEY,
    reopened,
    standing,
    with_scan_states,
)
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize
from forgelens.sources.text_parts import TextParts

# Maximum fragment length for records that span parts. Rows must stay small because Spark reads thousands per batch.
PIECE_CHARACTERS = 2048

_RECORD_KEY = ["file_name", "record_no"]


def split_into_records(parts: TextParts, separator: Column) -> DataFrame:
    """Return (file_name, record_no, raw_text) for each non-empty record. ``separator`` may depend on the file name."""
    return reassemble_records(split_into_fragments(parts, separator))


def split_into_fragments(parts: TextParts, separator: Column) -> DataFrame:
    """Like ``split_into_records``, but a record that spans parts yields several rows, ordered by a non-null ``seam``."""
    scanned = with_scan_states(
        parts, lambda quoted: _compute_state_transition(quoted, separator)
    )
    quoted = col("standing.quoted")
    fragment_index = col("place")
    fragment = col("piece")
    is_continuation = quoted & (fragment_index == 0)
    exploded = scanned.select(
        *PART_KEY,
        "standing",
        posexplode(_pieces(quoted, separator)).alias("place", "piece"),
    ).select(
        "file_name",
        (col("standing.total") + fragment_index + (~quoted).cast("int")).alias(
            "record_no"
        ),
        when(is_continuation, substr(fragment, lit(2)))
        .otherwise(fragment)
        .alias("text"),
        when(is_continuation | _is_unclosed(fragment), col("position")).alias(
            "position"
        ),
    )
    chunks = regexp_extract_all("text", lit(rf"(?s).{{1,{PIECE_CHARACTERS}}}+"), 0)
    fragment_texts = when(all_not_null("position"), chunks).otherwise(array("text"))
    fragments = exploded.select(
        *_RECORD_KEY, "position", posexplode(fragment_texts).alias("place", "raw_text")
    )
    sort_key = when(all_not_null("position"), struct("position", "place")).alias("seam")
    return materialize(fragments.select(*_RECORD_KEY, "raw_text", sort_key))


def split_by_size(fragments: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the fragments of records that fit in one task, and of those that span parts and exceed ``max_bytes``.

    An unclosed quote turns the rest of its file into a single record, which may not fit on any executor.
    """
    spanning = fragments.filter(all_not_null("seam"))
    complete = fragments.filter(isnull("seam"))
    sizes = spanning.groupBy(*_RECORD_KEY).agg(
        F.sum(octet_length("raw_text")).alias("record_bytes")
    )
    oversized = materialize(sizes.filter(col("record_bytes") > max_bytes))
    within_limit = skew_join(spanning, oversized, _RECORD_KEY, "left_anti")
    return complete.unionByName(within_limit), skew_join(
        spanning, oversized, _RECORD_KEY
    )


def reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments in order to rebuild complete records."""
    record_text = array_join(
        sort_array(collect_list(struct("seam", "raw_text"))).raw_text, ""
    )
    reassembled = (
        fragments.filter(all_not_null("seam")).groupBy(*_RECORD_KEY).agg(record_text)
    )
    return fragments.filter(isnull("seam")).drop("seam").union(reassembled)


def _pieces(quoted: Column, separator: Column) -> Column:
    """Split a part into an array of complete and partial records."""
    return split_records(reopened(quoted), separator)


def _is_unclosed(fragment: Column) -> Column:
    return fragment.endswith("\n")


def _compute_state_transition(quoted: bool, separator: Column) -> Column:
    """Return the scan state after a part, given its initial quote state and a starting record count of zero."""

    def compute_end_state(fragments: Column) -> Column:
        ends_quoted = _is_unclosed(try_element_at(fragments, lit(-1))).eqNullSafe(True)
        return standing(ends_quoted, size(fragments) - int(quoted))

    return let(_pieces(lit(quoted), separator), compute_end_state)
