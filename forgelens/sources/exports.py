"""CSV and JSON exports for consumers outside Spark. Each export is a directory of part files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelens.functions.times import format_utc

ENTRIES_PER_JSON_MAP = 1000


@dataclass(frozen=True)
class CsvFormat:
    """A UTF-8 CSV dialect that round-trips whitespace, quotes, line breaks and microsecond timestamps.

    With ``guard_null_text``, strings equal to ``null_text`` apart from leading backslashes get one extra backslash.
    """

    separator: str = ";"
    header: bool = True
    quote_all: bool = True
    escape: str = '"'
    null_text: str = ""
    guard_null_text: bool = False

    def write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        rows = self._where_like_null(rows, lambda col: concat(lit("\\"), col))
        formatted_df = rows.withColumns(
            {
                name: format_utc(name)
                for name, dtype in rows.dtypes
                if dtype == "timestamp"
            }
        )
        formatted_df.write.partitionBy(*partition_by).options(**self._options()).csv(
            path, quoteAll=self.quote_all
        )

    def read(
        self, spark: SparkSession, path: str | list[str], schema: StructType | str
    ) -> DataFrame:
        reader = spark.read.schema(schema).options(**self._options())
        df = reader.csv(
            path,
            multiLine=True,
            mode="FAILFAST",
            timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        )
        return self._where_like_null(df, lambda col: substr(col, lit(2)))

    def _where_like_null(
        self, rows: DataFrame, change: Callable[[Column], Column]
    ) -> DataFrame:
        pattern = rf"^\\*\Q{self.null_text}\E\z"
        string_cols = {
            name: F.col(name)
            for name, dtype in rows.dtypes
            if dtype == "string" and self.guard_null_text
        }
        updates = {
            name: when(col.rlike(pattern), change(col)).otherwise(col)
            for name, col in string_cols.items()
        }
        return rows.withColumns(updates)

    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
            "nullValue": self.null_text,
            "lineSep": "\n",
            "timeZone": "UTC",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


QUOTED_CSV = CsvFormat()
VIEWER_CSV = CsvFormat(separator=",")


def write_json_maps(rows: DataFrame, key: str, value: Column, path: str) -> None:
    """Write one ``{key: value, ...}`` JSON object per line, omitting null fields from the values.

    Keys must be unique. They are hash-partitioned across enough objects to keep each one small.
    """
    num_maps = rows.count() // ENTRIES_PER_JSON_MAP + 1
    entries = sort_array(collect_list(struct(F.col(key), value)))
    grouped = rows.groupBy(pmod(xxhash64(key), lit(num_maps)))
    json_col = to_json(map_from_entries(entries), {"ignoreNullFields": "true"})
    grouped.agg(json_col.alias("json")).select("json").write.text(path)


def read_json_maps(
    spark: SparkSession, path: str, key: str, value_type: str
) -> DataFrame:
    """Read newline-delimited JSON maps and explode them into one (``key``, value) row per entry."""
    maps = from_json("value", f"map<string, {value_type}>", {"mode": "FAILFAST"})
    return spark.read.text(path).select(explode(maps).alias(key, "value"))
