"""Test the sharded Kneser-Ney model against the textbook recursion, and its quality predictions against labels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, xxhash64

from forgelens.llm import kneser_ney, perplexity, queries
from forgelens.llm.kneser_ney import FALLBACK_DISCOUNTS, train
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words
from tests.running import measure_peak_disk_usage


class ReferenceKneserNeyModel:
    """In-memory interpolated modified Kneser-Ney model; 0 and 1 are the BOS and EOS tokens."""

    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimated(Counter(ngram_counts.values()))
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def estimated(count_freqs):
        if all(count_freqs[count] for count in (1, 2, 3, 4)):
            ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            discounts = [
                count
                - (count + 1) * ratio * count_freqs[count + 1] / count_freqs[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return FALLBACK_DISCOUNTS

    def grams(self, text):
        tokens = [*[0] * (self.order - 1), *split_words(text), 1]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following.get(ngram[:-1], {})
        discounted = {
            word: count - self.discounts[len(ngram)][min(count, 3) - 1]
            for word, count in counts.items()
        }
        total = max(sum(counts.values()), 1)
        return discounted.get(ngram[-1], 0) / total + (
            1 - sum(discounted.values()) / total
        ) * self.probability(ngram[1:])

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        return math.exp(
            -sum(
                count * math.log(self.probability(ngram))
                for ngram, count in ngrams.items()
            )
            / ngrams.total()
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(perplexity, "SLICE_BYTES", 50_000)
    rng = random.Random(order)
    trusted = [(doc_id, prose(rng, 80, 300), "en") for doc_id in range(40)]
    trusted += [(40, "a b a b c", None), (41, "", None)]
    rows = [(100 + i, prose(rng, 30, 600), "en") for i in range(10)] + [
        (110, "a b w1 c", None),
        trusted[0],
    ]
    rows += [(*row, "en") for row in make_edge_case_rows()]
    ref_models = {
        lang: ReferenceKneserNeyModel(
            [row[1] for row in trusted if row[2] == lang], order
        )
        for lang in ("en", None)
    }
    context = tuple(split_words(trusted[0][1])[: order - 1])
    vocabulary = [*ref_models["en"].following[()], "?"]
    assert sum(
        ref_models["en"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train(documents(spark, trusted), order)
    num_ngrams = sum(
        len(words)
        for ref_model in ref_models.values()
        for words in ref_model.following.values()
    )
    assert model.grams.count() == num_ngrams + len(ref_models) * (order - 1)
    scored = perplexity.score(documents(spark, rows), model)
    actual = sorted(
        value or 0 for (value,) in collect_sorted_rows(scored.select("perplexity"))
    )
    expected = sorted(
        ref_models[lang].perplexity(text) if split_words(text) else 0
        for _, text, lang in rows
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_sampling_thresholds_and_predictions_match_reference(spark):
    rng, expected = random.Random(11), []
    rows = [
        (n, prose(rng, 60, 40 if n < 140 else 3 * n - 380), "de" if n % 3 else None)
        for n in range(180)
    ]
    docs = documents(spark, rows)
    trusted_ids = spark.range(120).select(col("id").alias("doc_id"))
    hash_by_id = dict(
        collect_sorted_rows(trusted_ids.select("doc_id", xxhash64("doc_id")))
    )
    for lang in ("de", None):
        texts = {doc_id: text for doc_id, text, doc_lang in rows if doc_lang == lang}
        trusted = sorted(texts.keys() & hash_by_id.keys(), key=hash_by_id.get)
        model = ReferenceKneserNeyModel([texts[doc_id] for doc_id in trusted], 3)
        scores = {doc_id: model.perplexity(text) for doc_id, text in texts.items()}
        fold_models = [
            ReferenceKneserNeyModel([texts[doc_id] for doc_id in trusted[fold::2]], 3)
            for fold in (1, 0)
        ]
        held_out = sorted(
            fold_models[i % 2].perplexity(texts[doc_id])
            for i, doc_id in enumerate(trusted)
        )
        quantile_bin = math.ceil(
            math.log(held_out[math.ceil(0.9 * len(held_out)) - 1])
            / perplexity.BIN_WIDTH
        )
        threshold = 1.25 * math.exp(quantile_bin * perplexity.BIN_WIDTH)
        expected += [
            (n, pytest.approx(score), pytest.approx(threshold), score <= threshold)
            for n, score in scores.items()
        ]
    classified = perplexity.classify_quality(docs, trusted_ids, quantile=0.9)
    assert collect_sorted_rows(
        classified.select("doc_id", "perplexity", "threshold", "kept")
    ) == sorted(expected)
    assert 10 < sum(not kept for *_, kept in expected) < 60


def test_model_trains_on_all_trusted_documents(spark):
    texts = [f"the word{n} is said once" for n in range(700)]
    docs = documents(spark, list(enumerate(texts * 2)))
    trusted_ids = spark.range(len(texts)).toDF("doc_id")
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_setting = spark.conf.get(cleanup_key)
    classified = perplexity.classify_quality(docs, trusted_ids)
    expected = pytest.approx(ReferenceKneserNeyModel(texts, 3).perplexity(texts[0]))
    assert collect_sorted_rows(classified.select("doc_id", "perplexity")) == [
        (doc_id, expected) for doc_id in range(2 * len(texts))
    ]
    assert spark.conf.get(cleanup_key) == original_setting


def test_classification_disk_usage_is_below_three_times_trusted_text_size(spark):
    rng = random.Random(14)
    texts = [prose(rng, 1000) for _ in range(400)]
    docs = documents(spark, list(enumerate(texts)))
    assert (
        0
        < measure_peak_disk_usage(
            spark, lambda: perplexity.classify_quality(docs, docs)
        )
        < 3 * len("".join(texts).encode())
    )


def test_large_model_uses_more_shards_without_changing_perplexities(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "CELL_BYTES", 300)
    monkeypatch.setattr(perplexity, "FILTERED_GRAMS", 100)
    monkeypatch.setattr(perplexity, "SHARD_GRAMS", 100)
    monkeypatch.setattr(perplexity, "SLICE_BYTES", 1000)
    rng = random.Random(13)
    rows = [(doc_id, prose(rng, 100, 300)) for doc_id in range(40)]
    model = train(documents(spark, rows[:20]))
    ref_model = ReferenceKneserNeyModel([text for _, text in rows[:20]], 3)
    assert (
        perplexity.shard_count(model)
        == model.grams.count() // 100 + 1
        > perplexity.SHARDS
    )
    scored = perplexity.score(documents(spark, rows), model).select(
        "doc_id", "perplexity"
    )
    assert collect_sorted_rows(scored) == [
        (doc_id, pytest.approx(ref_model.perplexity(text))) for doc_id, text in rows
    ]


def test_shard_lookup_count_per_document_is_fixed(spark):
    rng = random.Random(12)
    docs = documents(spark, [(doc_id, prose(rng, 5000)) for doc_id in range(20)])
    assert (
        perplexity.build_shard_lookups(docs, train(docs, 2)).count()
        == 20 * perplexity.SHARDS
    )


def test_thresholds_are_per_language_and_require_training_data(spark, as_if_large):
    rng = random.Random(10)
    rows = [(doc_id, prose(rng, 200, 50), "plain") for doc_id in range(40)]
    rows += [(doc_id, prose(rng, 200, 2000), None) for doc_id in range(40, 80)]
    junk = " ".join(f"#{i}" for i in range(100))
    edge_cases = [
        (100, junk, "plain"),
        (101, junk, None),
        (102, junk, "unseen"),
        (103, None, "plain"),
        (None, junk, None),
    ]
    trusted_ids = spark.range(80).select(col("id").alias("doc_id"))
    classified = perplexity.classify_quality(
        documents(spark, [*rows, *edge_cases, edge_cases[0]]),
        trusted_ids.union(trusted_ids),
    )
    assert collect_sorted_rows(classified.filter("not kept").select("doc_id")) == [
        (None,),
        (100,),
        (100,),
        (101,),
        (103,),
    ]
    thresholds = dict(
        collect_sorted_rows(classified.select("lang", "threshold").distinct())
    )
    assert thresholds["plain"] < thresholds[None] and thresholds["unseen"] is None


def test_trusted_documents_are_split_into_balanced_folds_per_language(spark):
    sizes = {"rare": 5, "some": 20, "much": 100, None: 420, "most": 900}
    rows = [
        (doc_id, "text", lang) for lang, size in sizes.items() for doc_id in range(size)
    ]
    docs = documents(spark, [*rows, rows[0], (None, "text", "rare")])
    folds = perplexity.split_trusted(docs, docs)
    counts = folds.groupBy("language").agg(
        F.count("*"), *(count_if(col("fold") == n) for n in (0, 1))
    )
    expected = [
        (5, 3, 2),
        (20, 10, 10),
        (100, 50, 50),
        (420, 210, 210),
        (900, 450, 450),
    ]
    assert sorted(collect_sorted_rows(counts.drop("language"))) == expected


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert perplexity.classify_quality(empty_df, empty_df).count() == 0
    classified = perplexity.classify_quality(documents(spark, [(1, "a b")]), empty_df)
    assert collect_sorted_rows(classified.select("perplexity", "kept")) == [
        (None, True)
    ]


def test_accuracy_on_held_out_labels(spark, sample_dir):
    is_train = col("doc_id") % 3 > 0
    trusted_ids = queries.read_trusted_ids(spark, sample_dir).filter(is_train)
    classified = perplexity.classify_quality(
        queries.read_documents(spark, sample_dir), trusted_ids
    )
    held_out = classified.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter(~is_train), "doc_id"
    )
    keep_rate = dict(
        collect_sorted_rows(
            held_out.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.5
