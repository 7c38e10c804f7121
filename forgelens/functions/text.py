"""String cleaning helpers for empty values, URLs, file names, JSON snippets and redundant columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    ltrim,
    map_entries,
    replace,
    schema_of_variant,
    sort_array,
    split_part,
    substring_index,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

SITE_URL = "https://forge.example/"

# Prefixes that precede "owner/name" in site and API URLs, in removal order.
URL_PREFIXES = (
    SITE_URL,
    "https://api.forge.example/repos/",
    "https://api.forge.test/repos/",
    "https://api.forge.example/",
)

_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_INTEGER_ENTRY = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}-?(?:0|[1-9]\d*+){_JSON_WHITESPACE}"
_INTEGER_OBJECT = rf"^{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_INTEGER_ENTRY}(?:,{_JSON_WHITESPACE}{_INTEGER_ENTRY})*+)?\}}{_JSON_WHITESPACE}\z"


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Strings such as 'null' and 'nan' are treated as regular values."""
    value = col(text) if isinstance(text, str) else text
    # Avoid ``nullif``: its extra projection prevents nested schema pruning in the scan.
    return when(value != "", value)


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return coalesce(*map(non_empty, columns))


def last_two_segments(url: Column) -> Column:
    """Return the last two '/'-separated segments of a URL, even if empty, or null if it has no '/'."""
    return when(url.contains("/"), substring_index(url, "/", -2))


def repo_key(url: Column) -> Column:
    """Return ``owner/name`` from the end of a URL, or null if either part is missing or empty."""
    suffix = substring_index(url, "/", -2)
    return when(suffix.rlike(r"^[^/]++/[^/]"), suffix)


def extract_repo_owner(repo: Column | str) -> Column:
    """Extract the owner from ``owner/name``."""
    return substring_index(repo, "/", 1)


def without_url_prefixes(url: Column, prefixes: Sequence[str] = URL_PREFIXES) -> Column:
    """Remove every occurrence of each prefix from a URL, applying the prefixes in order."""
    for prefix in prefixes:
        url = replace(url, lit(prefix))
    return url


def file_extension(path: Column) -> Column:
    """Return the extension after a file name's last dot, ignoring leading dots, or null if there is none."""
    name = ltrim(substring_index(path, "/", -1), lit("."))
    return when(
        name.contains(".") & ~name.endswith("."), substring_index(name, ".", -1)
    )


def variant_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def member_login(member: Column) -> Column:
    """Extract an added member's login from a plain string or a JSON object (detected by a comma)."""
    json_login = variant_string(
        try_variant_get(try_parse_json(member), "$.login", "variant")
    )
    return non_empty(
        when(~member.contains(","), member).when(member.rlike(r"\}\s*\z"), json_login)
    )


def printed_actor_login(actor: Column) -> Column:
    """Extract an actor's login from a plain string or the serialized form ``{ id : 1, type : User, login : x, ... }``."""
    login_segment = split_part(actor, lit(":"), lit(4))
    return non_empty(
        when(
            actor.contains(","), trim(substring_index(login_segment, ",", 1))
        ).otherwise(actor)
    )


def distinct_non_empty_values(columns: Sequence[Column]) -> Column:
    """Return the sorted, distinct, non-empty values across columns that are expected to match."""
    values = array(*(coalesce(column, lit("")) for column in columns)).cast(
        "array<string>"
    )
    return sort_array(array_distinct(array_remove(values, "")))


def merged(values: Column | str) -> Column:
    """Merge the output of ``distinct_non_empty_values``, concatenating conflicting values to avoid data loss."""
    return non_empty(array_join(values, ""))


def parse_integer_entries(json_text: Column) -> Column:
    """Parse a JSON object of integers into (key, value) entries. Return null for any other input.

    Duplicate keys keep their last entry. The regex rejects input that ``from_json`` would
    accept: single quotes, null values and trailing text after the closing brace.
    """
    entries = map_entries(
        from_json(
            when(json_text.rlike(_INTEGER_OBJECT), json_text), "map<string,bigint>"
        )
    )
    return aggregate(
        entries,
        array().cast("array<struct<key:string,value:bigint>>"),
        lambda acc, entry: array_append(
            F.filter(acc, lambda existing: existing.key != entry.key), entry
        ),
    )
