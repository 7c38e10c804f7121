"""Tests for jump consistent hashing and slot assignment within shards."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from forgelens.llm import numbering, queries
from forgelens.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from forgelens.llm.words import mix64
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_text_rows

KEYS = mix64(np.arange(20_000, dtype=np.uint64))


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_jump_hash_matches_published_algorithm(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.15)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 40, rel=0.2)


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    sharded = assign_shards(docs, 3)
    assert_contiguous_slots(sharded)
    assert_same_rows(sharded.drop("shard", "slot"), docs.drop("slot"))
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_slots_for_duplicate_ids_are_independent_of_input_order(spark):
    rows = [(doc_id, f"text {i}") for doc_id in (7, None) for i in range(12)]
    tagged_dfs = (
        documents(spark, input_rows, 1).withColumn("tags", expr("map('a', 1)"))
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        *(
            assign_shards(docs, 3).select("doc_id", "text", "slot")
            for docs in tagged_dfs
        )
    )


def test_hot_key_maps_to_one_shard_and_slots_are_independent_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(3000).select(
        col("id").alias("doc_id"), when(col("id") % 3 > 0, col("id")).alias("site")
    )
    sharded = assign_shards(df, 5, key="site")
    assert_contiguous_slots(sharded)
    assert sharded.filter("site is null").select("shard").distinct().count() == 1
    monkeypatch.setattr(numbering, "LANES_PER_PARTITION", 100)
    assert_same_rows(assign_shards(df.repartition(7), 5, key="site"), sharded)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded = assign_shards(spark.range(500).select(col("id").alias("doc_id")), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in collect_sorted_rows(sharded.groupBy("shard").count()):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
    assert collect_sorted_rows(
        find_rows_to_reshard(sharded, 4).select("new_shard").distinct()
    ) == [(3,)]


def test_shard_manifest_matches_sample_documents(spark, sample_dir):
    manifest = queries.document_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in read_text_rows(sample_dir)
    ]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(manifest)
    assert collect_sorted_rows(
        manifest.filter("grown_shard != shard").select("grown_shard", "law").distinct()
    ) == [(40, "key")]
