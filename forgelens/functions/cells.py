"""Split CSV text into records and records into fields.

``from_csv`` cannot distinguish a record with too few fields (valid) from one with too many fields
or an unclosed quote (malformed), so fields are parsed with regular expressions instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if a quoted field is not closed."""
    sep = re.escape(separator)
    field_pattern = rf'\G((?:"{_QUOTED_CONTENT}"|(?!"))[^{sep}]*+){sep}'
    raw_fields = regexp_extract_all(
        concat(record, lit(separator)), lit(field_pattern), 1
    )
    quotes_closed = array_join(raw_fields, separator) == record
    return when(~record.contains('"'), split(record, sep)).when(
        quotes_closed, transform(raw_fields, _unquote)
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, f'^"({_QUOTED_CONTENT})"', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def split_records(text: Column, separator: Column) -> Column:
    """Split text that starts at a record boundary into non-empty records, stripping only the line terminators.

    A quote opens a quoted field only at the start of a field. A record ends at an unquoted LF or CRLF,
    or at the end of the input.
    """
    field_pattern = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^%1$s\r\n]++|\r(?!\n))*+'
    record_pattern = format_string(
        rf"\G({field_pattern}(?:%1$s{field_pattern})*+)(?:\r?\n|\z)", separator
    )
    return array_remove(regexp_extract_all(text, record_pattern, 1), "")
