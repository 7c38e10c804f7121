"""Test vectorized word tokenization and hashing against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm.key_filter import KeyFilter
from forgelens.llm.words import (
    BASE,
    NON_SPACE,
    TokenizedTexts,
    mix64,
    compute_rolling_hashes,
    split_text_batches,
    hash_words,
)
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é漢 \n\t", max_size=60), max_size=6))
def test_tokenizes_and_hashes_words(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:], NON_SPACE)
    expected = [word for text in texts for word in split_words(text)]
    indices = np.arange(tokenized.total)
    assert [
        word.decode() for word in tokenized.phrases(indices, indices + 1)
    ] == expected
    assert tokenized.counts().tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.characters().tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, tokenized.hashes())))
        == len(set(expected))
        == len(set(tokenized.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é漢 \n\t", max_size=60), max_size=6))
def test_hash_words_matches_tokenized_texts(texts):
    column = pa.array(["skipped", *texts])[1:]
    tokenized, (hashes, counts) = TokenizedTexts.of(column, NON_SPACE), hash_words(
        column, NON_SPACE
    )
    assert (
        hashes.tolist() == tokenized.hashes().tolist()
        and counts.tolist() == tokenized.counts().tolist()
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 25))
def test_rolling_hashes_match_polynomial_reference(values, window_size):
    windows = (
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    )
    expected = [
        sum(value * BASE**power for power, value in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    assert (
        compute_rolling_hashes(np.array(values, np.uint64), window_size).tolist()
        == expected
    )


def test_splits_batches_by_size_without_dropping_rows():
    texts = ["", "a" * 4, "b" * 30, "", "c" * 3, "d" * 4, "e"]
    batch = pa.record_batch({"text": texts})
    actual = [
        sub_batch["text"].to_pylist()
        for sub_batch in split_text_batches([batch, batch.slice(0, 0)], 10)
    ]
    assert actual == [texts[:3], texts[3:6], texts[6:]]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.split(mix64(np.arange(40_000, dtype=np.uint64)), 2)
    key_filter = KeyFilter.of(
        spark.createDataFrame(pa.table({"key": keys.view(np.int64)})), "key", len(keys)
    )
    assert key_filter.may_hold(keys).all()
    assert key_filter.may_hold(absent_keys).mean() < 0.005
