"""Test difference-cover substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from forgelens.llm import queries, sightings
from forgelens.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from forgelens.llm.words import NON_SPACE, TokenizedTexts, mix64
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    COLLIDING_WORDS,
    documents,
    make_edge_case_rows,
    prose,
    read_text_rows,
    split_words,
)


def reference_substring_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = tuple(split_words(text)), set()
        for start in range(len(words) - window_size + 1):
            if words[start : start + window_size] in seen:
                removed.update(range(start, start + window_size))
            seen.add(words[start : start + window_size])
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), deduped_text
    return [results[row] for row in rows]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("size", [3, 20, 50])
def test_dedup_matches_reference_across_lengths_and_alignments(
    spark, as_if_large, size
):
    rng = random.Random(size)
    rows = make_edge_case_rows() if size > 3 else []
    passages = [prose(rng, 3 * size).split() for _ in range(25)] + [
        ["ab", "cd"] * 2 * size
    ]
    for doc_id in rng.sample(range(-100, 1000), 250):
        sampled_passages = rng.choices(passages, k=3)
        excerpts = (
            words[rng.randrange(size) :][: size + rng.randrange(-2, 4)]
            for words in sampled_passages
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{prose(rng, rng.randrange(15))} {' '.join(excerpt)}"
                    for excerpt in excerpts
                ),
            )
        )
    rows += [(None, rows[-1][1]), rows[-2]]
    result_df = remove_repeated_passages(
        documents(spark, rows, partitions=5), size
    ).drop("removed")
    assert_same_rows(
        [
            (*row, " ".join(split_words(text)))
            for *row, text in collect_sorted_rows(result_df)
        ],
        reference_substring_dedup(rows, size),
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    assert (
        len(set(TokenizedTexts.of(pa.array(COLLIDING_WORDS), NON_SPACE).hashes())) == 1
    )
    suffix = " ".join(f"w{pos}" for pos in range(19))
    rows = [(doc_id, f"{COLLIDING_WORDS[doc_id % 2]} {suffix}") for doc_id in range(3)]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(result_df) == [(0, 0), (1, 0), (2, 20)]


def test_dedup_with_many_buckets_per_partition_and_many_rounds(spark, monkeypatch):
    for name, value in {
        "BUCKET_BYTES": 50_000,
        "MAX_PARTITIONS": 5,
        "ROUND_SIGHTINGS": 10,
    }.items():
        monkeypatch.setattr(sightings, name, value)
    rng = random.Random(9)
    shared_passage = prose(rng, 30)
    rows = [
        (doc_id, f"{prose(rng, 6000 + doc_id)} {shared_passage}")
        for doc_id in rng.sample(range(80), 80)
    ]
    result_df = remove_repeated_passages(documents(spark, rows, partitions=1)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_same_rows(
        result_df, [row[:3] for row in reference_substring_dedup(rows, 20)]
    )


def test_uncompressed_anchor_size_is_nearly_independent_of_corpus_size(spark):
    indices = np.arange(sightings.ROUND_SIGHTINGS)
    row_overhead_bytes = 40
    occurrences = sightings.HashOccurrences(
        mix64(indices.astype(np.uint64))[:, None],
        indices // 100,
        indices // 100,
        indices % 100,
    )

    def estimate_shuffle_bytes(corpus_bytes):
        search = sightings.DuplicateSearch.over(spark.range(1), corpus_bytes)
        assert search.partitions <= sightings.MAX_PARTITIONS
        blocks = pa.Table.from_batches(
            sightings._build_shuffle_blocks(
                lambda _: [occurrences], search.buckets, 1, False, []
            )
        )
        return sum(
            len(records) + row_overhead_bytes
            for records in blocks["records"].to_pylist()
        )

    assert estimate_shuffle_bytes(10**12) < 1.1 * estimate_shuffle_bytes(10**8)
    assert (
        sightings.DuplicateSearch.over(spark.range(1), 10**14).partitions
        == sightings.MAX_PARTITIONS
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c")])
    spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    result_df = remove_repeated_passages(docs_df, 3).select("doc_id", "removed", "text")
    assert collect_sorted_rows(result_df) == [
        (1, [], "a b c"),
        (2, spans, " x\n\ny\nz "),
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_dedup_matches_reference_on_sample_documents(spark, sample_dir, as_if_large):
    expected = [
        (*row, sha256(text.encode()).hexdigest())
        for *row, text in reference_substring_dedup(read_text_rows(sample_dir), 20)
    ]
    result_df = queries.deduplicated_passages(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
