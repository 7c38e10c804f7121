"""Queries that run each operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    floor,
    format_string,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from forgelens.llm import packing, sharding
from forgelens.llm.decontamination import find_contamination
from forgelens.llm.documents import text_or_empty
from forgelens.llm.encoding import tokenizer_path
from forgelens.llm.infilling import fill_in_middle, restore_text
from forgelens.llm.licenses import scan_licenses
from forgelens.llm.main_text import extract_main_text
from forgelens.llm.perplexity import classify_quality
from forgelens.llm.pseudonyms import pseudonymize
from forgelens.llm.repetition import measure_repetition
from forgelens.llm.simhash import find_near_duplicates
from forgelens.llm.substrings import remove_repeated_passages
from forgelens.llm.token_counts import count_tokens
from forgelens.llm.whitening import Moments, fit_whitening, compute_moments, whiten

log = logging.getLogger(__name__)

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WHITENED_COMPONENTS = 32

# Scale (steps per unit) and zero point for quantizing embeddings to integers.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.forgelens.pseudonyms.secret"
DEMO_SECRET = "for trials only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the doc_id of each document labelled high quality and not flagged as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to a public one that lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so the pseudonyms protect nothing", SECRET_CONFIG_KEY
        )
    return secret or DEMO_SECRET


def pii_protected_flag(spark: SparkSession) -> Column:
    """Build the ``pii_protected`` column, which is false when the public demo secret is in use."""
    return lit(
        spark.conf.get(SECRET_CONFIG_KEY, None) not in (None, "", DEMO_SECRET)
    ).alias("pii_protected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard if the shard count grows by one."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", sharding.compute_shard_id("doc_id", SHARDS + 1)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII pseudonymized, along with the replaced spans and the ``pii_protected`` flag."""
    pseudonymized = pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_secret(spark),
    )
    return pseudonymized.select(
        "*",
        size("pii_spans").cast("bigint").alias("n_replaced"),
        pii_protected_flag(spark),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose text appears in each document."""
    return scan_licenses(read_documents(spark, data_dir)).drop("text_hash")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents over the limit."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    n_items = size("items").cast("bigint").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "spans"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(read_documents(spark, data_dir)).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = find_near_duplicates(read_documents(spark, data_dir))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clustered.select("doc_id", fingerprint, "component_id", "component_size")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks packed into training sequences, with a checksum in place of their token ids."""
    chunks = packing.decompose(
        read_documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    sequences = packing.assign_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
    placement_columns = ["sequence_id", "offset", "bucket", "batch"]
    return sequences.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *placement_columns
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes from each document, with a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it passes the filter."""
    return classify_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page in ``pages``, joining its blocks with spaces."""
    articles = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    with_text = articles.withColumn("text", array_join("blocks", " "))
    return with_text.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_aligned",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten the valid ``embeddings``, returning one row per vector component with fit diagnostics.

    ``deviation`` is exactly n squared times the vector's squared distance from the mean, or null if that
    overflows a long. ``identity_error`` is measured on the whitened vectors. Values outside the
    quantization range are treated as infinite.
    """

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + GRID_ORIGIN)

    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    model = fit_whitening(vectors, components=WHITENED_COMPONENTS)
    whitened = whiten(vectors, model)
    identity_error = compute_moments(whitened, "whitened").identity_error()
    result = whitened.select(
        "vec_id", _deviation(model.moments).alias("deviation"), "whitened"
    )
    result = result.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return result.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error).alias("identity_error"),
    )


def _deviation(moments: Moments) -> Column:
    """Compute n squared times the squared distance from the mean. Quantized sums are exact in doubles up to 2 ** 53."""
    totals = lit(moments.total.tolist()).try_cast("array<bigint>")
    count = lit(moments.count)
    diffs = zip_with(
        "embedding",
        totals,
        lambda value, total: try_subtract(try_multiply(count, value), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to half of the documents, with digests of the output and restored text."""
    return fill_in_middle(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )
