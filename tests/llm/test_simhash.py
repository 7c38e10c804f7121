"""Test SimHash clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import xxhash

from forgelens.llm import queries, simhash
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    prose,
    read_text_rows,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << (63 - pos)
        for pos, bits in enumerate(zip(*hashes))
    )


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_clusters(fingerprints, radius):
    edges = [
        (src, dst)
        for src in fingerprints
        for dst in fingerprints
        if ((src ^ dst) % 2**64).bit_count() <= radius
    ]
    return connected_components(fingerprints, edges)


def reference_simhash_duplicates(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = brute_force_clusters({fingerprint for _, fingerprint in fingerprints}, 4)
    rows_desc = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {clusters[fingerprint]: doc_id for doc_id, fingerprint in rows_desc}
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(clusters[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize(("radius", "claimed_count"), [(4, 0), (0, 0), (3, 10**9)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, radius, claimed_count
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    monkeypatch.setattr(simhash, "SLICE_SIZE", 60)
    rng = random.Random(7)
    fingerprints = {0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(40))}
    while len(fingerprints) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randrange(3, 7)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    edges = collect_sorted_rows(
        simhash.link_fingerprints(
            fingerprints_df, claimed_count or len(fingerprints), radius
        )
    )
    assert connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, radius
    )


def test_clusters_match_reference_on_duplicates_and_edge_case_rows(spark, as_if_large):
    rng = random.Random(8)
    original = prose(rng, 300)
    mutated_words = prose(rng, 800).split()
    rows = [
        *make_edge_case_rows(),
        *((doc_id, original) for doc_id in range(2000, 2060)),
        (None, original.replace("w", "W")),
    ]
    for doc_id in range(80, 0, -1):
        mutated_words[rng.randrange(len(mutated_words))] = f"new{doc_id}"
        rows.append((doc_id, " ".join(mutated_words)))
    result = simhash.find_near_duplicates(documents(spark, rows))
    actual = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id, *_ in collect_sorted_rows(result)
    ]
    assert_same_rows(actual, reference_simhash_duplicates(rows))
    assert collect_sorted_rows(
        result.filter("component_id = 2000 and is_first").select(
            "doc_id", "component_size"
        )
    ) == [(2000, 61)]
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0


def test_clusters_match_reference_on_sample_documents(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir).drop("component_size")
    assert_same_rows(result, reference_simhash_duplicates(read_text_rows(sample_dir)))
