"""Test each corpus pipeline stage on its own input. The card number is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from forgelens.llm import cross_scoring, queries
from forgelens.sources.scratch import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import test_decontamination, test_simhash, test_tokens
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    read_text_rows,
    split_words,
)
from tests.running import measure_peak_disk_usage, get_physical_plan


def test_each_stage_processes_previous_stage_output(spark, sample_dir, monkeypatch):
    def capture_input(stage):
        def run(session, docs, data_dir):
            assert docs.dtypes == queries.read_documents(spark, sample_dir).dtypes
            inputs.append(collect_sorted_rows(docs.select("doc_id", "text")))
            return stage(session, docs, data_dir)

        return run

    inputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, sample_dir)
    raw, filtered, deduplicated, decontaminated, pseudonymized = inputs

    trusted_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.read_trusted_ids(spark, sample_dir)
        )
    }
    assert set(filtered) < set(raw) and len(
        trusted_ids & dict(filtered).keys()
    ) > 0.98 * len(trusted_ids)
    assert list(dict(deduplicated)) == sorted(
        {
            component_id
            for *_, component_id in test_simhash.reference_simhash_duplicates(filtered)
        }
    )
    overlaps = test_decontamination.brute_force_contamination(
        deduplicated, read_text_rows(sample_dir, "benchmark", "item_id")
    )
    assert (
        list(dict(decontaminated))
        == list(dict(pseudonymized))
        == [doc_id for doc_id, *_, is_hit in overlaps if not is_hit]
    )
    assert (
        len(decontaminated) < len(deduplicated) < len(filtered)
        and pseudonymized != decontaminated
    )
    chunks = sequences.select("doc_id", "start", "length", "doc_tokens", "ids")
    assert_same_rows(
        chunks, list(test_tokens.reference_token_chunks(pseudonymized, 4096))
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tiny_dir):
    normal_rows = read_text_rows(tiny_dir)[:60]
    leaked_text = read_text_rows(tiny_dir, "benchmark", "item_id")[0][1]
    clean_text = prose(random.Random(1), 50)
    rows = [
        *normal_rows,
        *make_edge_case_rows(),
        (None, leaked_text),
        (7000, leaked_text),
        (7000, clean_text),
        (None, clean_text),
        (7001, "4111111111111111"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text"))
    results = [stage(spark, docs, tiny_dir) for _, stage in corpus_pipeline.STAGES[:-1]]
    assert all(result.dtypes == docs.dtypes for result in results)
    filtered, deduplicated, decontaminated, pseudonymized = (
        collect_sorted_rows(result.select("doc_id", "text")) for result in results
    )

    assert all(split_words(text) for _, text in filtered) and len(filtered) > 45
    assert (
        len(set(deduplicated)) == len(deduplicated)
        and (7000, clean_text) in deduplicated
        and (None, clean_text) not in deduplicated
    )
    assert [row for row in deduplicated if not split_words(row[1])] == [(9000, None)]
    assert_same_rows(
        [row for row in decontaminated if row not in normal_rows],
        [row for row in rows[60:] if row[1] != leaked_text],
    )
    assert len(pseudonymized) == len(rows) and set(rows[60:]) - set(pseudonymized) == {
        rows[-1]
    }
    sequences = corpus_pipeline.pack_sequences(spark, docs, tiny_dir).filter(
        "not pii_protected"
    )
    chunks = sequences.select("doc_id", "start", "length", "doc_tokens", "ids")
    assert_same_rows(chunks, list(test_tokens.reference_token_chunks(rows, 4096)))


def test_quality_stage_trains_on_all_trusted_documents(spark, tmp_path):
    rng = random.Random(2)
    common_texts = [prose(rng, 20, 30) for _ in range(1000)]
    rare_texts = [
        " ".join(f"topic{topic}term{n}" for n in range(30)) for topic in range(5)
    ]
    labels = spark.range(len(common_texts) + 4).select(col("id").alias("doc_id"))
    labels.withColumns({"quality": lit(1), "toxic": lit(0)}).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = documents(
        spark, [*enumerate(common_texts + rare_texts[:4]), *enumerate(rare_texts, 2000)]
    )
    filtered = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert collect_sorted_rows(
        filtered.filter("doc_id >= 2000").select("doc_id", "text")
    ) == list(enumerate(rare_texts[:4], 2000))


def test_quality_stage_disk_usage_is_below_input_text_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cross_scoring, "TURN_BYTES", 1 << 20)
    rng = random.Random(3)
    texts = [prose(rng, 1000) for _ in range(400)]
    labels = spark.range(120).selectExpr("id doc_id", "1 quality", "0 toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = materialize(documents(spark, list(enumerate([*texts, "never seen words"]))))

    def run():
        filtered = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
        assert collect_sorted_rows(filtered.select("doc_id", "text")) == list(
            enumerate(texts)
        )

    assert 0 < measure_peak_disk_usage(spark, run) < len("".join(texts).encode())


def test_near_dedup_avoids_shuffling_text_when_rows_are_unique(spark, tiny_dir):
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, queries.read_documents(spark, tiny_dir), tiny_dir
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated)


def test_packing_with_duplicate_ids_is_independent_of_input_order(spark, tiny_dir):
    rows = [(7, letter) for letter in "abcdefgh"]
    packed = (
        corpus_pipeline.pack_sequences(spark, documents(spark, input_rows, 1), tiny_dir)
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(*packed)


def test_packing_reads_each_text_once_and_stores_token_ids_on_disk_once(
    spark, tiny_dir, tmp_path
):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    rows = list(enumerate(prose(rng, rng.randrange(2000)) for _ in range(300)))
    docs = materialize(documents(spark, rows).select("doc_id", "text"))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def run():
        sequences = corpus_pipeline.pack_sequences(
            spark, docs.mapInArrow(count_rows, docs.schema), tiny_dir
        )
        sequences.write.parquet(str(tmp_path / "sequences"))

    peak_bytes = measure_peak_disk_usage(spark, run)
    expected = list(test_tokens.reference_token_chunks(rows, 4096))
    written = spark.read.parquet(str(tmp_path / "sequences"))
    assert_same_rows(
        written.select("doc_id", "start", "length", "doc_tokens", "ids"), expected
    )
    assert rows_read.value == len(rows)
    assert 0 < peak_bytes < 0.6 * sum(len(ids) for *_, ids in expected)


def test_million_word_document_without_language_passes_all_stages_intact(
    spark, tiny_dir
):
    rows = [(10**6, prose(random.Random(2), 10**6))]
    docs = documents(spark, rows, 1).select("doc_id", "text")
    for _, stage in corpus_pipeline.STAGES:
        assert collect_sorted_rows(docs) == rows
        docs = materialize(stage(spark, docs, tiny_dir))
    ((packed_tokens, doc_tokens),) = collect_sorted_rows(
        docs.agg(F.sum("length"), F.max("doc_tokens"))
    )
    assert packed_tokens == doc_tokens > 10**6


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, tiny_dir, stage):
    assert stage(spark, documents(spark, []), tiny_dir).count() == 0
