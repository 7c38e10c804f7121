"""Test winnowing-based contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from forgelens.llm import queries
from forgelens.llm.decontamination import find_contamination
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    prose,
    read_text_rows,
)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items, window_size=10):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window[words[start : start + window_size]].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if (window := words[start : start + length]) in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_window[window])
        yield doc_id, len(words), len(hit_positions), sorted(
            str(item) for item in matched_ids - {None}
        ), bool(hit_positions)


def run_find_contamination(spark, rows, items, **options):
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return find_contamination(documents(spark, rows), benchmark_df, **options)


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_contamination_matches_brute_force(spark, as_if_large, gram_words):
    rng = random.Random(gram_words)
    items = [
        (item_id, prose(rng, rng.randrange(3, 30), vocabulary=50))
        for item_id in range(30)
    ]
    items += [
        (100, items[0][1]),
        items[1],
        (None, "ONE"),
        (101, None),
        (102, "?!"),
        (103, "again " * 12),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(200):
        excerpts = [
            tokenize(text)[rng.randrange(3) :][: rng.randrange(25)]
            for _, text in rng.sample(items, 3)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{prose(rng, rng.randrange(4))} {', '.join(excerpt)}"
                    for excerpt in excerpts
                ),
            )
        )
    result_df = run_find_contamination(spark, rows, items, gram_words=gram_words)
    columns = ["doc_id", "n_words", "n_hit", "items", "contaminated"]
    assert_same_rows(
        result_df.select(*columns), list(brute_force_contamination(rows, items))
    )


def test_windows_merge_into_spans_and_never_cross_documents(spark):
    rows = [(1, "A-b c d . x b c d e f"), (2, "x a b"), (3, "c d")]
    result_df = run_find_contamination(
        spark, rows, [(10, "a b c d"), (9, "e f")], window_words=3, gram_words=2
    )
    spans = [{"start": 0, "end": 4}, {"start": 5, "end": 10}]
    assert collect_sorted_rows(result_df.select("doc_id", "spans", "items")) == [
        (1, spans, ["10", "9"]),
        (2, [], []),
        (3, [], []),
    ]


def test_empty_tables(spark):
    assert run_find_contamination(spark, [], [(1, "a b")]).count() == 0
    assert collect_sorted_rows(
        run_find_contamination(spark, [(1, "a b")], []).select(
            "n_words", "contaminated"
        )
    ) == [(2, False)]


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    reference_rows = brute_force_contamination(
        read_text_rows(sample_dir), read_text_rows(sample_dir, "benchmark", "item_id")
    )
    expected = [
        (*row, len(items), sha256(",".join(items).encode()).hexdigest(), contaminated)
        for *row, items, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_dir).drop("spans"), expected
    )
