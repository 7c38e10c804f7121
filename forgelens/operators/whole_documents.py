"""Store events as full JSON documents in a VARIANT column and infer their schema.

A field path starts with ``$``, followed by ``.key`` for an object member and ``[]`` for any array element, as in
``$.payload.pages[].title``. Keys are not escaped, even if they contain dots or spaces, so paths with the same
string representation are treated as one field.
"""

from __future__ import annotations

import json
import re
import sys
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from forgelens.functions.times import calendar_month, utc_date
from forgelens.operators.events import UNKNOWN_TYPE
from forgelens.operators.skew import skew_join
from forgelens.operators.stats.change_points import detect_share_change_points
from forgelens.sources.scratch import materialize

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[\d.]{39}|[\d.]++[eE][+-]?\d{3})"

# In a JSON skeleton (the ``outline`` column), every value is one of these tokens.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '""': "string",
    "0": "number",
    "true": "boolean",
    "null": "null",
}
_SKELETON_TOKEN = re.compile(rf'({_STRING_PATTERN})\s*+:|[\[\]{{}}]|""|0|true|null')
_FIELD_KEYS = ("event_type", "field_path", "json_type")
_FIELDS_ARROW_TYPE = pa.list_(
    pa.struct({"field_path": pa.string(), "json_type": pa.string()})
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_documents(events: DataFrame) -> DataFrame:
    """Parse ``source_text`` into the VARIANT column ``document``, keeping the last value of any duplicate key.

    The source text is retained only where parsing may be lossy: duplicate keys, numbers of extreme magnitude
    or precision, or nesting beyond 1,000 levels, which leaves the document null.
    """
    text = col("source_text")
    parsed = col("document")
    deduplicated_json = arrow_udf(_deduplicate_json_keys, "string")(
        when(parsed.isNull(), text)
    )
    return events.withColumn("document", try_parse_json(text)).withColumns(
        {
            "source_text": when(
                parsed.isNull() | text.rlike(_INEXACT_NUMBER_PATTERN), text
            ),
            "document": coalesce(parsed, try_parse_json(deduplicated_json)),
        }
    )


def extract_values_at_path(
    events: DataFrame, field_path: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per value at ``field_path``, with ``passthrough_cols`` and the VARIANT column ``value``."""
    if not field_path.startswith("$"):
        raise ValueError(f"a field's path starts with '$', unlike {field_path!r}")
    value = col("value")
    remaining_path = col("rest")

    def match_segment(child: Column, segment: Column) -> Column:
        suffix = when(
            remaining_path.startswith(segment),
            substr(remaining_path, length(segment) + 1),
        )
        return when(
            suffix.rlike(r"^(?:\.|\[\]|\z)"),
            struct(child.alias("value"), suffix.alias("rest")),
        )

    members = map_entries(value.try_cast("map<string, variant>"))
    elements = value.try_cast("array<variant>")
    next_matches = (
        when(remaining_path == "", array(struct(value, remaining_path)))
        .when(
            remaining_path.startswith("[]"),
            transform(elements, lambda element: match_segment(element, lit("[]"))),
        )
        .otherwise(
            transform(
                members,
                lambda member: match_segment(
                    member.value, concat(lit("."), member.key)
                ),
            )
        )
    )
    matches = events.select(
        *passthrough_cols,
        col("document").alias("value"),
        lit(field_path[1:]).alias("rest"),
    )
    for _ in re.findall(r"\.|\[\]", field_path):
        matches = matches.select(*passthrough_cols, inline(array_compact(next_matches)))
    return matches.where(remaining_path == "").drop("rest")


def build_field_catalog(events: DataFrame) -> DataFrame:
    """Compute the event count, share, and first and last month per event type, field path and JSON type.

    Documents that differ only in their values are partially aggregated before the shuffle, so Python
    workers extract fields once per distinct skeleton rather than once per event.
    """
    month = calendar_month("created_at")
    skeletons = materialize(
        events.groupBy(*_type_and_skeleton_columns()).agg(
            count("*").alias("n_events"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )
    by_field = _explode_fields(skeletons).groupBy(*_FIELD_KEYS)
    catalog = by_field.agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_month").alias("first"),
        F.max("last_month").alias("last"),
    )
    totals = materialize(
        skeletons.groupBy("event_type").agg(F.sum("n_events").alias("of_type"))
    )
    return skew_join(catalog, totals, ["event_type"]).select(
        "event_type",
        "field_path",
        "json_type",
        "n_events",
        (col("n_events") / col("of_type")).alias("share"),
        col("first").alias("first_month"),
        col("last").alias("last_month"),
    )


def detect_schema_changes(
    events: DataFrame, min_jump: float, penalty: float
) -> DataFrame:
    """Run ``detect_share_change_points`` on each event type's daily field shares and classify the changes.

    ``change`` is "appeared" or "vanished" if the share before or after is 0, and "rose" or "fell" otherwise.
    A JSON type change produces one row for the old type and one for the new.
    """
    daily_counts = events.groupBy(
        *_type_and_skeleton_columns(), utc_date("created_at").alias("day")
    ).agg(count("*").alias("n"))
    daily_counts_array = collect_list(struct("day", "n")).alias("days")
    skeletons = materialize(
        daily_counts.groupBy("event_type", "outline").agg(daily_counts_array)
    )

    def sum_by_day(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select(*keys, inline("days"))
            .groupBy(*keys, "day")
            .agg(F.sum("n").alias("n"))
        )

    field_counts = sum_by_day(_explode_fields(skeletons), *_FIELD_KEYS)
    totals = sum_by_day(skeletons, "event_type")
    before = col("share_before")
    after = col("share_after")
    change_type = (
        when(before == 0, "appeared")
        .when(after == 0, "vanished")
        .when(after > before, "rose")
        .otherwise("fell")
    )
    return detect_share_change_points(
        field_counts, totals, ["event_type"], min_jump, penalty
    ).withColumn("change", change_type)


def _type_and_skeleton_columns() -> tuple[Column, Column]:
    skeleton = _json_skeleton(coalesce("source_text", to_json("document")))
    return coalesce("type", lit(UNKNOWN_TYPE)).alias("event_type"), skeleton.alias(
        "outline"
    )


def _explode_fields(outlines: DataFrame) -> DataFrame:
    """Explode each row into one row per (field_path, json_type) in its skeleton."""
    with_fields = outlines.withColumn(
        "fields",
        arrow_udf(_extract_fields_batch, from_arrow_type(_FIELDS_ARROW_TYPE))(
            "outline"
        ),
    )
    return with_fields.select("*", inline("fields"))


def _json_skeleton(text: Column) -> Column:
    """Normalize JSON text by replacing string values with empty strings, numbers with 0 and booleans with true."""
    text = regexp_replace(
        text,
        rf'\G(?<skipped>(?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}',
        '${skipped}""',
    )
    text = regexp_replace(
        text,
        rf'\G(?<skipped>(?:[^"\d-]++|{_STRING_PATTERN})*+)[\d.eE+-]++',
        "${skipped}0",
    )
    return regexp_replace(
        text, rf'\G(?<skipped>(?:[^"f]++|{_STRING_PATTERN})*+)false', "${skipped}true"
    )


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def reserialize(text: str) -> str | None:
        with suppress(RecursionError, ValueError):
            return json.dumps(json.loads(text))

    return pa.array(
        [text and reserialize(text) for text in texts.to_pylist()], pa.string()
    )


def _extract_fields_batch(outlines: pa.Array) -> pa.Array:
    return pa.array(
        [list(_extract_fields(skeleton)) for skeleton in outlines.to_pylist()],
        _FIELDS_ARROW_TYPE,
    )


def _extract_fields(skeleton: str) -> set[tuple[bytes, str]]:
    """Return a skeleton's field paths and JSON types. Avoids recursion because nesting depth is unbounded."""
    root = {}
    stack, key = [root], None
    for token in _SKELETON_TOKEN.finditer(skeleton, skeleton.index("{") + 1):
        if token[1]:
            key = json.loads(token[1]).encode(errors="replace")
        elif token[0] in "]}":
            stack.pop()
        else:
            members, children = stack[-1], {}
            members[len(members) if key is None else key], key = (
                _JSON_TYPES[token[0]],
                children,
            ), None
            if token[0] in "[{":
                stack.append(children)
    fields, unvisited = set(), [(b"$", root)]
    while unvisited:
        parent_path, members = unvisited.pop()
        for key, (json_type, children) in members.items():
            path = parent_path + (b"[]" if isinstance(key, int) else b"." + key)
            fields.add((path, json_type))
            unvisited.append((path, children))
    return fields
