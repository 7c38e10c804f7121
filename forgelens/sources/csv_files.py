"""Read newly delivered CSV files as line-aligned chunks.

Files in a directory can be of any size, because Spark reads each input split in its own task. A file in the
``csv_files`` table is a single value, so it must fit in the memory of the task that splits it into chunks.
"""

from __future__ import annotations

import codecs
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from forgelens.functions.values import all_not_null
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_table
from forgelens.sources.text_parts import (
    PART_BYTES,
    TextParts,
    concatenate_lines,
    source,
)
from forgelens.sources.whole_files import list_zero_byte_files


class CsvFiles(NamedTuple):
    """CSV source backed by ``csv_dir``, or by the ``csv_files`` table if no directory is given."""

    spark: SparkSession
    data_dir: str
    csv_dir: str | None = None

    def listing(self) -> DataFrame:
        """List each file's name, size and the metadata ``parts`` needs. Files in a directory are not opened."""
        if self.csv_dir is None:
            return self._table().select("file_name", length("content").alias("size"))
        file_name = substring_index("path", "/", -1).alias("file_name")
        files_df = self.spark.read.load(self.csv_dir, "binaryFile")
        non_empty_df = files_df.select(
            file_name, col("length").alias("size"), "modificationTime", source()
        )
        empty_df = list_zero_byte_files(self.spark, self.csv_dir).select(
            file_name, lit(0).alias("size")
        )
        return non_empty_df.unionByName(empty_df, allowMissingColumns=True)

    def parts(self, selected_df: DataFrame, size: int = PART_BYTES) -> TextParts:
        """Read the files selected from ``listing`` as chunks. Strips BOMs and replaces invalid UTF-8 with U+FFFD."""
        if self.csv_dir is None:
            return TextParts.written(self._table_parts(selected_df, size), size)
        parts = TextParts.written(self._folder_parts(selected_df, size), size)
        return parts._replace(rows=_strip_added_newline(parts.rows))

    def _table(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "csv_files")

    def _table_parts(self, selected_df: DataFrame, size: int) -> DataFrame:
        text = make_valid_utf8(col("content").cast("string"))
        chunks = regexp_extract_all(
            text, lit(rf"(?s)\G(?:\A\x{{FEFF}})?+(.{{1,{size}}}+[^\n]*+\n?+)"), 1
        )
        files_df = self._table().join(selected_df, "file_name", "left_semi")
        chunks_df = files_df.select(
            "file_name", posexplode(chunks).alias("place", "text")
        )
        return chunks_df.select(
            "file_name", (col("place").cast("bigint") * size).alias("position"), "text"
        )

    def _folder_parts(self, selected_df: DataFrame, size: int) -> DataFrame:
        """Read chunks from ``csv_dir`` without opening files older than the oldest selected file."""
        min_mtime = selected_df.agg(unix_micros(F.min("modificationTime"))).first()[0]
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_mtime).cast("bigint")
        )
        lines_df = self.spark.read.text(self.csv_dir, lineSep="\n").filter(is_recent)
        chunks_df = concatenate_lines(lines_df, "\n", size).join(
            selected_df.select("source", "file_name", "size"), "source"
        )
        return chunks_df.select(
            "file_name",
            "size",
            "position",
            length("content").alias("n_bytes"),
            "content",
        )


def _strip_added_newline(chunks_df: DataFrame) -> DataFrame:
    """Strip the trailing LF added to files that had none. Only the file size reveals this, allowing for a BOM."""
    has_added_newline = (
        pmod(F.sum("n_bytes") - F.max("size"), lit(len(codecs.BOM_UTF8))) == 1
    )
    last_chunks_df = chunks_df.groupBy("file_name").agg(
        F.max("position").alias("position"), has_added_newline.alias("overlong")
    )
    flagged_df = chunks_df.join(
        materialize(last_chunks_df.filter("overlong")),
        ["file_name", "position"],
        "left",
    )
    content = substr(
        "content", lit(1), col("n_bytes") - all_not_null("overlong").cast("int")
    )
    return flagged_df.select(
        "file_name", "position", make_valid_utf8(content.cast("string")).alias("text")
    )
