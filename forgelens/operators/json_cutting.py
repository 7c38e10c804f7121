"""Parallel reader for files that each contain one JSON object of any size, even on a single line.

Files are split into parts at commas, so a part never ends inside an escape sequence. A prefix scan computes the
quote state and nesting depth at the start of each part, which are used to find the *split points* between
top-level entries. Entries between a part's first and last split points are parsed locally; only entries at part
boundaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from forgelens.functions.values import let, named, all_not_null
from forgelens.operators.ordered import OrderedRows, running_max
from forgelens.operators.prefix_scan import (
    PART_KEY,
    reopened,
    standing,
    with_scan_states,
)
from forgelens.sources.scratch import materialize_with_metrics
from forgelens.sources.text_parts import PART_BYTES, TextParts, concatenate_lines

_OPEN_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_NEXT_DELIMITER_PATTERN = rf'\G(?:{_OPEN_STRING_PATTERN}"|[^"\[\]{{}},]++)*+[\[\]{{}},]'


def read_map_files(
    spark: SparkSession, path: str, key: str, value_type: str, size: int = PART_BYTES
) -> DataFrame:
    """Read the JSON maps at ``path`` in parts of about ``size`` bytes, returning one (``key``, value) row per entry.

    Fails rather than dropping entries if a file is truncated or contains anything other than a single object.
    """
    chunks = concatenate_lines(spark.read.text(path, lineSep=","), ",", size)
    text = make_valid_utf8(col("content").cast("string")).alias("text")
    parts = TextParts.written(
        chunks.select(col("source").alias("file_name"), "position", text), size
    )
    splits = (
        with_scan_states(parts, _compute_state_transition)
        .select(*PART_KEY, _find_split_points().alias("cuts"))
        .select(*PART_KEY, "cuts.*")
    )
    is_closed = col("depth") == 0
    splits, metrics = materialize_with_metrics(
        splits, begun=count_if(col("position") == 0), closed=count_if(is_closed)
    )
    if metrics["begun"] != metrics["closed"]:
        raise ValueError(f"not every file at {path} holds one whole JSON object")

    with_splits = parts.rows.join(splits, PART_KEY)
    first = col("first")
    last = col("last")
    head = coalesce(substr("text", lit(1), first - 1), "text")
    # Drop the trailing comma from the last part, as it is not in the source file.
    tail = substr("text", last + 1, length("text") - last - is_closed.cast("int"))
    fragments = with_splits.select(
        *PART_KEY, posexplode(array(head, tail)).alias("side", "end")
    ).filter(all_not_null("end"))
    boundary_id = running_max(when(col("side") == 1, col("position")))
    fragments = (
        OrderedRows.of(fragments, ["file_name"], ["position", "side"])
        .up_to_here(seam=boundary_id)
        .rows
    )
    merged_text = array_join(
        sort_array(collect_list(struct("position", "side", "end"))).end, ""
    )

    entries = with_splits.filter(last > first).select(
        substr("text", first + 1, last - first - 1).alias("entries")
    )
    entries = entries.union(
        fragments.groupBy("file_name", "seam")
        .agg(merged_text)
        .drop("file_name", "seam")
    )
    # Wrap in an array, because Spark's parser ignores trailing content after a single object.
    json_array = concat(lit("[{"), "entries", lit("}]"))
    maps = explode(
        from_json(json_array, f"array<map<string, {value_type}>>", {"mode": "FAILFAST"})
    )
    return entries.select(maps.alias("entries")).select(
        explode("entries").alias(key, "value")
    )


def _compute_state_transition(quoted: bool) -> Column:
    """Return whether a part ends inside a string, and its net change in nesting depth."""

    def compute_end_state(masked_text: Column) -> Column:
        n_opening, n_closing = (
            regexp_count(masked_text, lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
        )
        return standing(~masked_text.endswith(","), n_opening - n_closing)

    return let(
        regexp_replace(reopened(lit(quoted)), f'{_OPEN_STRING_PATTERN}"?', "s"),
        compute_end_state,
    )


def _find_split_points() -> Column:
    """Return a part's ``first`` and ``last`` split points (1-based, null if none) and its final nesting ``depth``."""

    def build_state(**fields: Column) -> Column:
        return struct(
            *named({name: value.cast("int") for name, value in fields.items()})
        )

    def update_state(acc: Column, segment: Column) -> Column:
        delimiter = substring(segment, -1, 1)
        position = acc.place + length(segment)
        depth = (
            acc.depth
            + delimiter.isin("{", "[").cast("int")
            - delimiter.isin("}", "]").cast("int")
        )
        split = when(
            when(delimiter == "{", acc.depth == 0).otherwise(
                delimiter.isin(",", "}") & (acc.depth == 1)
            ),
            position,
        )
        return build_state(
            place=position,
            depth=depth,
            first=coalesce(acc.first, split),
            last=coalesce(split, acc.last),
        )

    quoted = col("standing.quoted")
    initial_state = build_state(
        place=-quoted.cast("int"),
        depth=col("standing.total"),
        first=lit(None),
        last=lit(None),
    )
    return aggregate(
        regexp_extract_all(reopened(quoted), lit(_NEXT_DELIMITER_PATTERN), 0),
        initial_state,
        update_state,
    )
