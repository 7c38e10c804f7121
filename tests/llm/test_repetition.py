"""Test repetition metrics against a reference implementation that counts word n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

from forgelens.llm import queries
from forgelens.llm.repetition import LIMITS, measure_repetition
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    COLLIDING_WORDS,
    documents,
    make_edge_case_rows,
    prose,
    read_text_rows,
    split_words,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def reference_repetition_metrics(doc_id, text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    ratios = [
        len(dup_lines) / max(len(lines), 1),
        len("".join(split_words(" ".join(dup_lines)))) / max(word_chars, 1),
    ]
    covered = {}
    for length in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(length))))
        ngram_counts = Counter(ngrams).most_common(1 if length < 5 else None)
        repeated = {ngram for ngram, count in ngram_counts if count > 1}
        covered[length] = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in repeated
            for offset in range(length)
        }
        ratios.append(
            sum(len(words[pos]) for pos in covered[length]) / max(word_chars, 1)
        )
    base_failed = len(words) < 20 or 100 * len(covered[8]) > 30 * len(words)
    kept = not base_failed and all(
        ratio <= limit for ratio, limit in zip(ratios, LIMITS.values())
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        word_chars,
        num_symbols,
        len(dup_lines),
        len(covered[8]),
        base_failed,
        kept,
        *ratios,
    )


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(6)
    rows = make_edge_case_rows()
    for doc_id in range(200):
        lines = [
            prose(rng, rng.randrange(14), rng.choice([3, 5000]))
            for _ in range(rng.randrange(1, 40))
        ]
        rows.append(
            (doc_id, "\n".join(rng.choices([*lines, " ", "<#>", "<#> ", "<#>\r"], k=8)))
        )
    rows.append((200, " ".join(f"a b c d {word} e f g" for word in COLLIDING_WORDS)))
    metrics = measure_repetition(documents(spark, rows)).select(*COLUMNS, *LIMITS)
    assert_same_rows(metrics, [reference_repetition_metrics(*row) for row in rows])


def test_broken_rules_lists_exceeded_limits(spark):
    text = " ".join(f"w{i:02}" for i in [*range(30), *range(5)])
    docs = documents(spark, [(1, text)])
    broken_rules = ["top_4gram_chars", "dup_5gram_chars"]
    assert collect_sorted_rows(
        measure_repetition(docs).select("base_failed", "kept", "broken_rules")
    ) == [(False, False, broken_rules)]
    assert collect_sorted_rows(
        measure_repetition(docs, limits={}).select("kept", "broken_rules")
    ) == [(True, [])]
    assert measure_repetition(documents(spark, [])).count() == 0


def test_metrics_match_reference_on_sample_documents(spark, tiny_dir):
    metrics = queries.repetition_verdicts(spark, tiny_dir).select(*COLUMNS, *LIMITS)
    assert_same_rows(
        metrics,
        [reference_repetition_metrics(*row) for row in read_text_rows(tiny_dir)],
    )
