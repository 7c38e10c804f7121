"""Test multi-pass perplexity scoring against a recursive Kneser-Ney reference model."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from forgelens.llm import context_cells, cross_scoring
from forgelens.llm.cross_scoring import cross_score
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words
from tests.llm.test_perplexity import ReferenceKneserNeyModel


@pytest.mark.parametrize(
    ("order", "shared_contexts"), [(1, 1000), (2, 1000), (3, 3), (4, 1000)]
)
def test_perplexities_match_reference_across_partitions_and_passes(
    spark, monkeypatch, order, shared_contexts
):
    monkeypatch.setattr(context_cells, "CELL_BYTES", 5000)
    monkeypatch.setattr(context_cells, "SHARED_OCCURRENCES", 30)
    monkeypatch.setattr(context_cells, "SHARED_CONTEXTS", shared_contexts)
    monkeypatch.setattr(context_cells, "GATHERED_GRAMS", 1000)
    monkeypatch.setattr(cross_scoring, "TURN_BYTES", 10_000)
    monkeypatch.setattr(cross_scoring, "MAX_TURNS", 3)
    rng = random.Random(order)
    train_rows = [
        (doc_id, prose(rng, 80, 300) + " said all the time" * (doc_id % 3), "en")
        for doc_id in range(40)
    ]
    train_rows += [
        train_rows[0],
        (40, "a b a b c", None),
        (41, "", None),
        (42, "only one fold", "rare"),
    ]
    eval_rows = [
        (100 + i, prose(rng, 30, 600) + " said all the", "en") for i in range(10)
    ]
    eval_rows += [
        (110, "a b w1 c", None),
        (111, train_rows[0][1], "en"),
        (112, "one fold", "rare"),
        (113, "a b", "unseen"),
    ]
    eval_rows += [(*row, "en") for row in make_edge_case_rows()]

    def ref_perplexity(text, lang, folds):
        train_texts = [
            doc_text
            for doc_id, doc_text, doc_lang in train_rows
            if doc_lang == lang and doc_id % 2 in folds
        ]
        return (
            ReferenceKneserNeyModel(train_texts, order).perplexity(text)
            if train_texts and split_words(text)
            else None
        )

    expected = [
        (doc_id, lang, len(split_words(text)), ref_perplexity(text, lang, [0, 1]), None)
        for doc_id, text, lang in eval_rows
    ]
    for doc_id, text, lang in train_rows:
        expected.append(
            (
                doc_id,
                lang,
                len(split_words(text)),
                ref_perplexity(text, lang, [0, 1]),
                ref_perplexity(text, lang, [1 - doc_id % 2]),
            )
        )
    docs_df = documents(spark, train_rows + eval_rows).withColumn(
        "fold", when(col("doc_id") < 100, col("doc_id") % 2)
    )
    actual = collect_sorted_rows(cross_score(docs_df, order).drop("text_hash"))
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3] or 0))
        for rows in (actual, expected)
    )
    assert actual == [
        (*row[:3], *(value and pytest.approx(value, rel=1e-7) for value in row[3:]))
        for row in expected
    ]


def test_duplicate_rows_in_separate_tasks_are_scored_independently(spark):
    docs_df = spark.range(0, 3, 1, 3).selectExpr(
        "1L doc_id", "'a b a b c' text", "'en' lang", "0 fold"
    )
    expected = pytest.approx(
        ReferenceKneserNeyModel(["a b a b c"] * 3, 3).perplexity("a b a b c")
    )
    assert (
        collect_sorted_rows(
            cross_score(docs_df).select("n_words", "perplexity", "held_out")
        )
        == [(5, expected, None)] * 3
    )
