"""Five-stage pipeline that turns raw documents into training sequences.

Every stage except the last preserves its input columns, regardless of their names, and evaluates only the
documents passed to it. Empty input produces empty output. Null ids and languages are treated as regular values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from forgelens.llm import queries
from forgelens.llm.decontamination import find_contamination
from forgelens.llm.documents import (
    limit_arrow_batch_size,
    filter_and_deduplicate,
    without,
)
from forgelens.llm.encoding import tokenizer_path
from forgelens.llm.packing import pack
from forgelens.llm.perplexity import classify_quality
from forgelens.llm.pseudonyms import with_pseudonyms
from forgelens.llm.simhash import find_near_duplicates
from forgelens.sources.scratch import IterationCheckpoint


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity far exceeds that of trusted documents, or whose text is null or has no words.

    Each ``lang`` value has its own model and threshold. If the column is missing, a single language is assumed.
    """
    docs_with_lang = (
        docs
        if "lang" in map(str.lower, docs.columns)
        else docs.withColumn("lang", lit(None))
    )
    return without(
        docs,
        classify_quality(
            docs_with_lang, queries.read_trusted_ids(spark, sf_dir)
        ).filter(~col("kept")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    return filter_and_deduplicate(
        docs,
        find_near_duplicates(docs).filter(col("component_size") > 1),
        stays="is_first",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with the benchmark. Null and empty texts are kept."""
    return without(
        docs,
        find_contamination(docs, queries.read_benchmark(spark, sf_dir)).filter(
            "contaminated"
        ),
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, keeping all rows. If present, ``n_chars`` is recomputed for changed texts."""
    text = with_pseudonyms(
        col("text").cast("string"), queries.get_pseudonym_secret(spark)
    ).text
    columns = {"text": text}
    if "n_chars" in docs.columns:
        new_length = length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(text != col("text"), new_length).otherwise(
            col("n_chars")
        )
    return limit_arrow_batch_size(docs).withColumns(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into sequences of power-of-two lengths. A null text yields only the end token.

    ``pii_protected`` indicates whether the session had its own secret configured for pseudonymization.
    """
    sequences = pack(docs, tokenizer_path(queries.PACKING_TOKENIZER), queries.END_ID)
    return sequences.select("*", queries.pii_protected_flag(spark))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to the shared directory and deleted once the next stage has written its own.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    checkpoint = IterationCheckpoint(
        first_stage(spark, queries.read_documents(spark, sf_dir), sf_dir)
    )
    for stage in remaining_stages:
        checkpoint.update(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows
