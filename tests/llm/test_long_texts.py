"""Test operators not used by the pipeline on a million-word document whose final words determine the results."""

from __future__ import annotations

import pytest

from forgelens.llm.infilling import fill_in_middle, restore_text
from forgelens.llm.licenses import scan_licenses
from forgelens.llm.repetition import measure_repetition
from forgelens.llm.substrings import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents

NUM_WORDS = 10**6
TEXT = (
    " ".join(f"w{i}" for i in [*range(NUM_WORDS), *range(30)])
    + " under the MIT License"
)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(1, TEXT)], 1)


def test_licenses(docs):
    assert collect_sorted_rows(
        scan_licenses(docs).select("licenses", "matches.start")
    ) == [(["MIT"], [NUM_WORDS + 30])]


def test_repetition(docs):
    assert collect_sorted_rows(
        measure_repetition(docs).select("n_words", "n_repeat_words")
    ) == [(NUM_WORDS + 34, 60)]


def test_repeated_passages(docs):
    assert collect_sorted_rows(remove_repeated_passages(docs).select("removed")) == [
        ([{"start": NUM_WORDS, "end": NUM_WORDS + 30}],)
    ]


def test_infilling(docs):
    assert collect_sorted_rows(
        fill_in_middle(docs, rate_percent=100).select("n_units", restore_text())
    ) == [(NUM_WORDS + 34, TEXT)]
