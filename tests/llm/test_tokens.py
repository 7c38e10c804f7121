"""Test token counting and packing against a reference that encodes each text without chunking."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelens.llm import queries, token_counts, word_memory
from forgelens.llm.encoding import Encoder, tokenizer_path
from forgelens.llm.numbering import with_serials, with_slots
from forgelens.llm.packing import pack, write_buckets
from forgelens.llm.token_counts import count_tokens
from tests.comparing import (
    assert_same_rows,
    collect_records_by_key,
    collect_sorted_rows,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_text_rows

TOKENIZERS = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]

# Text fragments whose tokenization depends on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ᠎   　.,'!<|>9aZ\x00éà́İΣ漢👧",
    *[
        "  ",
        "'ll",
        "'s",
        "the",
        " word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "text|>",
    ],
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(tokenizer_path(name)).read_text())


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = encoder(name).encode(pa.array(texts))
    expected = [reference_token_ids(name, text) for text in texts]
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert (
        counts.tolist()
        == encoder(name).count(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


def test_encoding_matches_reference_with_full_cache_and_prefix_space_variants(
    monkeypatch,
):
    monkeypatch.setattr(word_memory, "CAPACITY", 64)
    config = json.loads(library(TOKENIZERS[0]).to_str())
    rng = random.Random(1)
    for add_prefix_space in (False, True):
        config["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
        word_encoder = Encoder(json.dumps(config))
        reference_tokenizer = Tokenizer.from_str(json.dumps(config))
        for text in (f"{prose(rng, 40)},\nend." for _ in range(5)):
            assert (
                word_encoder.encode(pa.array([text]))[0].tolist()
                == reference_tokenizer.encode(text).ids
            )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_are_exact_across_chunk_boundaries(spark, name):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(600))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), chunk_characters=48, overlap=24
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_overlaps_widen_only_for_documents_that_need_it(spark):
    base_text = prose(random.Random(3), 3000)
    rows = [(1, base_text), (2, base_text[:900] + "ab" * 100 + base_text[1100:])]
    counts_df = count_tokens(
        documents(spark, rows),
        tokenizer_path(TOKENIZERS[0]),
        chunk_characters=1000,
        overlap=64,
    )
    counts_by_doc = collect_records_by_key(counts_df, "doc_id")
    assert [counts_by_doc[doc_id]["n_tokens"] for doc_id in (1, 2)] == [
        len(reference_token_ids(TOKENIZERS[0], text)) for _, text in rows
    ]
    assert counts_by_doc[1]["n_chunks"] > counts_by_doc[2]["n_chunks"] > 1


@pytest.fixture
def attempts(monkeypatch):
    """Spy on ``token_counts._sides`` and record the chunk edges encoded in each attempt."""
    results, original_sides = [], token_counts._sides
    monkeypatch.setattr(
        token_counts,
        "_sides",
        lambda *args: results.append(original_sides(*args)) or results[-1],
    )
    return results


def test_reencodes_only_chunks_adjacent_to_failed_boundary(spark, attempts):
    base_text = prose(random.Random(4), 6000)
    text = base_text[:5900] + "ab" * 100 + base_text[6100:]
    counts_df = count_tokens(
        documents(spark, [(1, text)] * 2),
        tokenizer_path(TOKENIZERS[0]),
        2000,
        overlap=64,
    )
    assert (
        collect_sorted_rows(counts_df.select("n_tokens"))
        == [(len(reference_token_ids(TOKENIZERS[0], text)),)] * 2
    )
    _, retry_df = attempts
    assert collect_sorted_rows(retry_df.filter("head is not null").select("seam")) == [
        (2,),
        (2,),
        (3,),
        (3,),
    ]


def test_misalignment_across_all_boundaries_resolves_in_few_attempts(
    spark, tmp_path, attempts
):
    # Digits are split into groups of three, so all chunks but the first agree on the wrong token boundaries.
    config = json.loads(library(TOKENIZERS[0]).to_str())
    text = "1000200" * 400
    pre_tokenizer = {
        "type": "Split",
        "pattern": {"Regex": r"\d{1,3}"},
        "behavior": "Isolated",
        "invert": False,
    }
    (tmp_path / "threes.json").write_text(
        json.dumps(config | {"pre_tokenizer": pre_tokenizer})
    )
    expected_encoding = Tokenizer.from_file(str(tmp_path / "threes.json")).encode(
        text, add_special_tokens=False
    )
    counts_df = count_tokens(
        documents(spark, [(1, text)]), str(tmp_path / "threes.json"), 66, overlap=32
    )
    assert (
        collect_sorted_rows(counts_df.select("n_tokens", "n_chunks"))
        == [(len(expected_encoding), 1)]
        and len(attempts) == 4
    )


def test_word_spanning_several_chunks_does_not_merge_distant_chunks(spark):
    base_text = prose(random.Random(5), 30_000)
    text = f"{base_text} {'ab' * 60_000} {base_text}"
    (result,) = count_tokens(
        documents(spark, [(1, text)]), tokenizer_path(TOKENIZERS[0])
    ).collect()
    assert result.n_tokens == len(reference_token_ids(TOKENIZERS[0], text))
    # Boundaries whose 8,192-character overlap lies within the word are dropped, plus two covered by the next width.
    boundaries = range(0, len(text), 32_768)
    interior_boundaries = [
        boundary
        for boundary in boundaries
        if len(base_text) + 8192 < boundary < len(base_text) + 120_000 - 8192
    ]
    assert result.n_chunks == len(boundaries) - len(interior_boundaries) - 2


def test_token_counts_match_reference_on_sample_documents(spark, sample_dir):
    expected_counts = [
        (doc_id, len(reference_token_ids(TOKENIZERS[0], text)))
        for doc_id, text in read_text_rows(sample_dir)
    ]
    counts_df = queries.document_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        counts_df, [(doc_id, count, count > 512) for doc_id, count in expected_counts]
    )


def reference_token_chunks(rows, max_length):
    for doc_id, text in rows:
        ids = [*reference_token_ids(TOKENIZERS[1], text), 2]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_packing_emits_each_token_once_and_fills_batches_per_bucket(spark, tmp_path):
    sequences_df = pack(
        documents(spark, make_edge_case_rows()),
        tokenizer_path(TOKENIZERS[1]),
        end_id=2,
        max_length=64,
    )
    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
    assert_same_rows(
        sequences_df.select(*columns),
        list(reference_token_chunks(make_edge_case_rows(), 64)),
    )
    assignments = collect_sorted_rows(
        sequences_df.select("sequence_id", "length", "bucket", "batch", "offset")
    )
    assert [row[0] for row in assignments] == list(range(len(assignments)))
    tokens_per_bucket = defaultdict(int)
    for _, length, bucket, batch, offset in assignments:
        assert (length, batch, offset) == (
            2**bucket,
            tokens_per_bucket[bucket] // 64,
            0,
        )
        tokens_per_bucket[bucket] += length
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "buckets")).select(*columns),
        sequences_df.select(*columns),
    )


def test_serials_are_contiguous_and_ordered_by_group_and_slot(spark, as_if_large):
    rows = [
        (doc_id, text, lang)
        for doc_id in [None, *range(40)]
        for text in "aab"
        for lang in (None, "de", "en")
    ]
    docs_df = documents(spark, rows)
    numbered_df = with_serials(docs_df, "lang", ["doc_id"], "serial")
    assert_same_rows(
        numbered_df.drop("serial"), with_slots(docs_df, "lang", ["doc_id"])
    )
    group_slots = [
        (lang, slot) for lang in (None, "de", "en") for slot in range(len(rows) // 3)
    ]
    assert collect_sorted_rows(numbered_df.select("serial", "lang", "slot")) == [
        (n, *group_slot) for n, group_slot in enumerate(group_slots)
    ]


def test_packing_matches_reference_on_sample_documents(spark, sample_dir):
    expected = [
        (*metadata, crc32(ids))
        for *metadata, ids in reference_token_chunks(read_text_rows(sample_dir), 4096)
    ]
    chunks_df = queries.packed_pieces(spark, sample_dir)
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )


def test_empty_tables(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZERS[0])).count() == 0
    )
    assert (
        pack(documents(spark, []), tokenizer_path(TOKENIZERS[1]), end_id=2).count() == 0
    )
