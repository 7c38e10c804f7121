"""Decode HTML entities (character references) one at a time, following the HTML5 rules.

The expression is a SQL string because building it with the Column API would take longer than running a small job.
It also avoids case conversion, since the first such call costs the JVM seconds to initialize Unicode case tables.
"""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, lit

# All named entities in one lookup string. It is searched from the end, so the short, common names come last.
_NAMED_ENTITY_LOOKUP = "".join(
    f"\x01&{name}={html5[name]}" for name in sorted(html5, key=len, reverse=True)
)

# Legacy entities do not require a semicolon; the longest match takes precedence.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_NUMERIC_ENTITY_PATTERN = "^&#(?:[0-9]++|[xX][0-9a-fA-F]++);?"

# Numeric entities 128 to 159 map to Windows-1252 characters.
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in range(128, 160)
)

# Both expressions decode the entity in `found`; an unknown name yields null.
_DECODE_NAMED_SQL = "nullif(substring_index(substring_index(names, char(1) || found || '=', -1), char(1), 1), '')"
_DECODE_NUMERIC_SQL = f"""
    transform(
        transform(
            array(regexp_replace(found, '^&#[xX]?0*|;', '')),
            digits -> if(length(digits) BETWEEN 1 AND 7, int(conv(digits, if(found RLIKE '[xX]', 16, 10), 10)), NULL)),
        point -> CASE
            WHEN point BETWEEN 128 AND 159 THEN substr('{_WINDOWS_1252_CHARACTERS}', point - 127, 1)
            WHEN point < {0xD800} OR point BETWEEN {0xE000} AND {0x10FFFF}
                THEN decode(unhex('0000FEFF' || lpad(hex(point), 8, '0')), 'UTF-32')
            ELSE '\N{REPLACEMENT CHARACTER}'
        END)[0]"""

# Each `piece` contains at most one entity, always at its start.
_DECODE_SEGMENT_SQL = f"""
    coalesce(
        get(array_compact(transform(
            array(
                regexp_extract(piece, '{_NUMERIC_ENTITY_PATTERN}|^&[0-9A-Za-z]++;', 0),
                regexp_extract(piece, '^&(?:{_LEGACY_ENTITY_NAMES})', 0)),
            found -> CASE WHEN found LIKE '&#%' THEN {_DECODE_NUMERIC_SQL} WHEN found != '' THEN {_DECODE_NAMED_SQL} END
                || substr(piece, length(found) + 1))), 0),
        piece)"""

_DECODE_ENTITIES_SQL = f"""
    (whole, names) -> if(
        contains(whole, '&'),
        array_join(transform(regexp_extract_all(whole, '&[^&]*+|[^&]++', 0), piece -> {_DECODE_SEGMENT_SQL}), ''),
        whole)"""


def decoded(text: Column) -> Column:
    """Decode HTML entities in ``text``. Unknown names are left unchanged and invalid code points become U+FFFD."""
    return call_function(
        "zip_with",
        array(text),
        array(lit(_NAMED_ENTITY_LOOKUP)),
        expr(_DECODE_ENTITIES_SQL),
    )[0]
