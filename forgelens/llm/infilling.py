"""Fill-in-the-middle (FIM) transformation for training infilling models (Bavarian et al., 2022).

Each text is split at two points and its middle segment is moved to the end. The bytes in a batch of texts
are classified and indexed by a single wavelet matrix. Summing the ranks of the classes that start a unit gives
each text's unit count, binary search on those ranks finds both split points, and the rank of continuation bytes
converts byte offsets to code points. Python returns only these numbers; the JVM concatenates the segments.
"""

from __future__ import annotations

from enum import IntEnum
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from forgelens.functions.values import any_of
from forgelens.llm.documents import (
    limit_arrow_batch_size,
    unique_column_name,
    text_or_empty,
)
from forgelens.llm.wavelet import WaveletMatrix
from forgelens.llm.words import NON_SPACE, lengths_to_offsets

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


class _ByteClass(IntEnum):
    """Byte category: a UTF-8 continuation byte, or the first byte of a given type of character."""

    CONTINUATION = 0
    ORDINARY = 1
    SPACE_AFTER_WORD = 2
    FIRST_IN_LINE = 3
    FIRST_IN_TEXT = 4


# Byte classes that start each unit type. A token is a word plus its leading whitespace.
UNITS = {
    "character": (
        _ByteClass.ORDINARY,
        _ByteClass.SPACE_AFTER_WORD,
        _ByteClass.FIRST_IN_LINE,
        _ByteClass.FIRST_IN_TEXT,
    ),
    "token": (_ByteClass.SPACE_AFTER_WORD, _ByteClass.FIRST_IN_TEXT),
    "line": (_ByteClass.FIRST_IN_LINE, _ByteClass.FIRST_IN_TEXT),
}

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject nested or overlapping sentinels, which could match at the wrong offset once joined with text."""
        nested = any(left in right for left, right in permutations(self, 2))
        overlapping = any(
            left.endswith(right[:size])
            for left, right in product(self, self)
            for size in range(1, len(right))
        )
        if nested or overlapping:
            raise ValueError("no sentinel may hold another, or end as one begins")


SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    unit: str = "token",
    rate_percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Apply the FIM transformation to ``text`` and add form, n_units, prefix_chars and middle_chars to every row.

    Four pseudorandom numbers are derived from the SHA-256 of seed and doc_id. Two choose the split points among
    the n_units + 1 unit boundaries, so any segment may be empty. The third samples ``rate_percent`` of the documents,
    and the fourth assigns the form "spm" to ``suffix_first_percent`` of the sample and "psm" to the remainder.
    Unsampled documents, empty texts and texts containing a sentinel are "plain": unchanged, with null lengths.

    Trailing whitespace counts as a separate token. Null text becomes an empty string. A null doc_id falls back to
    the text's SHA-256, and duplicate rows get the same result. Other columns are preserved unless their names
    collide with an added column. No shuffle is required.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; choose one of {', '.join(UNITS)}")
    sentinels.check()
    text = text_or_empty()
    draws_col = unique_column_name(docs, "draws")
    splits_col = unique_column_name(docs, "cuts")
    draws = col(draws_col)
    splits = col(splits_col)

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _SPLIT_FIELDS)}>")
    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        return _compute_splits(
            texts, first_draw.to_numpy(), second_draw.to_numpy(), UNITS[unit]
        )

    encoded = text.cast("binary")
    df = (
        limit_arrow_batch_size(docs)
        .withColumn(draws_col, _random_draws(seed))
        .withColumn(splits_col, find_splits(encoded, draws[0], draws[1]))
    )
    prefix = lit(sentinels.prefix.encode()), substr(
        encoded, lit(1), splits.prefix_bytes
    )
    middle = lit(sentinels.middle.encode()), substr(
        encoded, splits.prefix_bytes + 1, splits.middle_bytes
    )
    suffix = lit(sentinels.suffix.encode()), substr(
        encoded, splits.prefix_bytes + splits.middle_bytes + 1
    )

    skip = (
        (text == "")
        | (draws[2] % 100 >= rate_percent)
        | any_of(text.contains(sentinel) for sentinel in sentinels)
    )
    form_expr = (
        when(skip, PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    form = col("form")
    rearranged = when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
    rearranged = rearranged.when(
        form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle)
    ).otherwise(encoded)
    columns = {
        "text": rearranged.cast("string"),
        "n_units": splits.n_units,
        "prefix_chars": when(form != PLAIN, splits.prefix_chars),
        "middle_chars": when(form != PLAIN, splits.middle_chars),
    }
    return (
        df.withColumn("form", form_expr)
        .withColumns(columns)
        .drop(draws_col, splits_col)
    )


def restore_text(
    text_col: str = "text", form_col: str = "form", sentinels: Sentinels = SENTINELS
) -> Column:
    """Reconstruct the original text using only the transformed text and its form."""

    def extract_segment(sentinel: str, next_sentinel: str) -> Column:
        return substring_index(
            substring_index(text_col, sentinel, -1), next_sentinel, 1
        )

    prefix, suffix, middle = sentinels
    infill = substring_index(text_col, middle, -1)
    return (
        when(
            col(form_col) == PREFIX_FIRST,
            concat(
                extract_segment(prefix, suffix), infill, extract_segment(suffix, middle)
            ),
        )
        .when(
            col(form_col) == SUFFIX_FIRST,
            concat(
                extract_segment(prefix, middle), infill, extract_segment(suffix, prefix)
            ),
        )
        .otherwise(col(text_col))
    )


def _random_draws(seed: int) -> Column:
    """Return the first four unsigned 32-bit integers of the document's seeded hash."""
    doc_key = coalesce(col("doc_id").cast("string"), sha2(text_or_empty(), 256))
    digest = sha2(concat(lit(f"{seed}:"), doc_key), 256)
    return array(
        *(
            conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
    )


def _classify_bytes(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the ``_ByteClass`` of every byte in the concatenated texts."""
    joined = b"".join(texts.to_pylist())
    data = np.frombuffer(joined, np.uint8)
    is_space = np.frombuffer(joined.translate(NON_SPACE), np.uint8) == ord(" ")
    classes = (data & 0xC0 != 0x80) * np.uint8(_ByteClass.ORDINARY)
    classes[1:] += (is_space[1:] & ~is_space[:-1]) * np.uint8(
        _ByteClass.SPACE_AFTER_WORD - _ByteClass.ORDINARY
    )
    classes[1:][data[:-1] == ord("\n")] = _ByteClass.FIRST_IN_LINE
    classes[offsets[offsets < len(data)]] = _ByteClass.FIRST_IN_TEXT
    return classes


def _compute_splits(
    texts: pa.Array,
    first_draw: np.ndarray,
    second_draw: np.ndarray,
    start_classes: tuple[_ByteClass, ...],
) -> pa.Array:
    """Compute the ``_SPLIT_FIELDS`` of each text from its two random draws."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    starts, ends = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix.of(_classify_bytes(texts, offsets), len(_ByteClass))
    n_units = np.diff(matrix.rank(start_classes, offsets))
    split_indices = np.sort(
        [first_draw % (n_units + 1), second_draw % (n_units + 1)], axis=0
    )
    byte_offsets = [
        starts,
        *(matrix.select(start_classes, index, starts, ends) for index in split_indices),
    ]
    char_offsets = [
        offset - matrix.rank([_ByteClass.CONTINUATION], offset)
        for offset in byte_offsets
    ]
    return pa.StructArray.from_arrays(
        [n_units, *np.diff(byte_offsets, axis=0), *np.diff(char_offsets, axis=0)],
        _SPLIT_FIELDS,
    )
