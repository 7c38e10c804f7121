"""Small synthetic corpora and helpers for loading them into Spark."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *("doc", "_doc", "key", "count", "slot", "lane", "place", "language"),
    *("kept", "fingerprint", "text_hash", "n_words", "start", "length", "id"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "nul\x00inside and no break space",
    "İstanbul ΣΊΣΥΦΟΣ straße é 漢字かな交じり文 👩‍👩‍👧",
    "x" * 70_000,
    "again " * 20_000,
]

# Two words crafted to collide under the fast hash.
COLLIDING_WORDS = ["z`&gusto!BybBB1b", 'ya%hvtup"AzaAA0a']


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "en"))) for row in rows], schema
    )
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def read_text_rows(
    data_dir: str, table_name: str = "documents", id_column: str = "doc_id"
) -> list[tuple]:
    """Read (id, text) pairs from a sample table."""
    return [
        (row[id_column], row["text"])
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with skewed word frequencies and varying word lengths."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(f"w{'é' * (rank % 7 // 3 * 3)}{rank}" for rank in ranks)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering the edge-case texts, a duplicate row, two texts sharing an ID and two with null IDs."""
    rng = random.Random(first_id)
    duplicate_row = (first_id - 1, prose(rng, 60))
    shared_id_rows = [
        (doc_id, prose(rng, 45)) for doc_id in (first_id - 2, first_id - 2, None, None)
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
    ]
