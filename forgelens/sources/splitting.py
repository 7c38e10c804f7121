"""Split gzip archives into individual JSON objects.

Objects may share a line or span several lines, and in either case Spark's JSON reader silently drops all
but the first. Splitting therefore runs in Python workers, where a single parser both validates each object
and extracts its fields. Large archives are decompressed as a stream, so they can be of any size.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle

CHUNK_CHARACTERS = 1 << 20

# Archives up to this uncompressed size are decompressed once. Larger ones need a first pass to verify integrity.
UNPACKED_AT_ONCE = 64 << 20

_LONGEST_BARE_TOKEN = 16
_LEVELS_AT_ONCE = 100
_VALUE_START = re.compile(r"[^ \t\r\n]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_long_or_none(digits: str) -> int | None:
    return (
        int(digits) if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63 else None
    )


def _decompress_gzip(content: bytes) -> io.BufferedIOBase | None:
    """Return a stream of the decompressed bytes, or None if ``content`` is not a complete, valid gzip archive."""
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            chunks, total_bytes = [], 0
            while chunk := stream.read(CHUNK_CHARACTERS):
                total_bytes += len(chunk)
                chunks = [*chunks, chunk] if total_bytes <= UNPACKED_AT_ONCE else []
    except (OSError, EOFError, zlib.error):
        return None
    if total_bytes > UNPACKED_AT_ONCE:
        return gzip.open(io.BytesIO(content))
    return io.BytesIO(b"".join(chunks)) if content else None


def _decode_deeply_nested(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[dict, int] | None:
    """Like ``raw_decode``, for nesting beyond Python's recursion limit. Deep levels are validated, then discarded."""
    stack, depth, offset = [[]], 0, start
    for token in _STRING_OR_BRACKET.finditer(text, start):
        if token[0] in "[{":
            if depth and depth % _LEVELS_AT_ONCE == 0:
                stack[-1].append(f"{text[offset : token.start()]}[]")
                stack.append([])
                offset = token.start()
            depth += 1
        elif token[0] in "]}":
            depth -= 1
            if depth % _LEVELS_AT_ONCE == 0:
                value = decoder.decode(
                    "".join(stack.pop()) + text[offset : token.end()]
                )
                offset = token.end()
                if not depth:
                    return value, offset
    return None


def _try_decode_object(
    decoder: json.JSONDecoder, text: str, start: int, is_eof: bool
) -> tuple[dict | None, int] | None:
    """Return the object at ``start`` (None if malformed) and its end offset, or None if more input is needed."""
    if text[start] == "{":
        with suppress(ValueError):
            try:
                return decoder.raw_decode(text, start)
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.msg.startswith("Unterminated")
                    or error.pos > len(text) - _LONGEST_BARE_TOKEN
                )
                if maybe_truncated and not is_eof:
                    return None
            except RecursionError:
                if (
                    decoded := _decode_deeply_nested(decoder, text, start)
                ) or not is_eof:
                    return decoded
    next_object_offset = text.find("\n{", start)
    if next_object_offset >= 0:
        return None, next_object_offset
    return (None, len(text)) if is_eof else None


def split_json_objects(
    stream: io.TextIOBase, chunk_size: int = CHUNK_CHARACTERS
) -> Iterator[tuple[dict | None, str]]:
    """Yield (object, raw text) pairs. A malformed value yields None and extends to the next line starting with '{'."""
    decoder = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=_parse_long_or_none
    )
    buffer, offset, is_eof = "", 0, False
    while not is_eof:
        chunk = stream.read(max(chunk_size, len(buffer) - offset))
        buffer = buffer[offset:] + chunk
        offset = 0
        is_eof = not chunk
        while (match := _VALUE_START.search(buffer, offset)) and (
            decoded := _try_decode_object(decoder, buffer, match.start(), is_eof)
        ):
            document, offset = decoded
            yield document, buffer[match.start() : offset]


def _make_type_converter(kind: pa.DataType) -> Callable[[object], object]:
    """Build a converter from JSON values to the Arrow type ``kind``. Values of a mismatched type become null."""
    if pa.types.is_struct(kind):
        converters = [(field.name, _make_type_converter(field.type)) for field in kind]
        return lambda value: (
            {
                name: convert(value[name])
                for name, convert in converters
                if name in value
            }
            if type(value) is dict
            else None
        )
    if pa.types.is_string(kind):
        # Encode here because JSON allows unpaired surrogates and Arrow does not.
        return lambda value: (
            value.encode(errors="replace") if type(value) is str else None
        )
    expected_type = bool if pa.types.is_boolean(kind) else int
    return lambda value: value if type(value) is expected_type else None


def _normalize_event(document: dict) -> dict:
    """Normalize a raw event, where actor and member may be a login or an object and the issue is in the payload."""
    payload = document.get("payload")
    if type(payload) is not dict:
        payload = {}
    elif type(payload.get("member")) is dict:
        payload["member"] = payload["member"].get("login")
    return document | {
        "actor_text": document.get("actor"),
        "payload_issue": payload.get("issue"),
    }


def _iter_file_records(
    content: bytes,
) -> Iterator[tuple[str, int, str | None, dict | None]]:
    decompressed = _decompress_gzip(content)
    object_count = 0
    if decompressed is None:
        yield "unreadable", object_count, None, None
        return
    with io.TextIOWrapper(
        decompressed, encoding="utf-8", errors="replace", newline=""
    ) as stream:
        for document, text in split_json_objects(stream):
            object_count += document is not None
            yield (
                "broken" if document is None else "object"
            ), object_count, text, document
    yield "readable", object_count, None, None


def split_archives(
    pieces: pa.Schema, types: Sequence[str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split (path, file_no, content) rows into size-bounded batches of (path, file_no, kind, pos, text, event).

    If ``types`` is given, events of other types only have ``type`` and ``created_at`` populated.
    """
    convert_event = _make_type_converter(pieces.field("event").type)
    rows = []
    buffered_chars = 0
    for batch in batches:
        for path, file_no, content in zip(
            batch["path"].to_pylist(), batch["file_no"].to_pylist(), batch["content"]
        ):
            for kind, pos, text, document in _iter_file_records(content.as_py()):
                if document and types is not None and document.get("type") not in types:
                    document = {
                        name: document.get(name) for name in ("type", "created_at")
                    }
                rows.append(
                    (
                        path,
                        file_no,
                        kind,
                        pos,
                        text,
                        convert_event(document and _normalize_event(document)),
                    )
                )
                buffered_chars += len(path) + len(text or "")
                if buffered_chars >= 4 * CHUNK_CHARACTERS:
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=pieces)
                    rows, buffered_chars = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=pieces)
