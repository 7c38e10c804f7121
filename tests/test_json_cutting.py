"""Tests that reading JSON maps in chunks yields the same entries as parsing them sequentially."""

from __future__ import annotations

import json
import random

import pytest

from forgelens.operators.json_cutting import read_map_files
from tests.comparing import assert_same_rows

VALUE_SCHEMA = "struct<hour: int, notes: array<string>>"


def generate_json_map(rng, prefix):
    """Generate a map with JSON structural characters in its keys and values, and one entry spanning many chunks."""

    def random_text():
        return "".join(
            rng.choices(
                ['"', "\\", ",", "{", "}", "[", "]", ":", " ", "\n", "é", "🙂"], k=8
            )
        )

    entries = {
        f"{prefix}{n}{random_text()}": {
            "hour": n % 24,
            "notes": [random_text() for _ in range(n % 4)],
        }
        for n in range(60)
    }
    return entries | {
        prefix: {
            "hour": None,
            "notes": ["," * 500, *(random_text() for _ in range(50))],
        }
    }


@pytest.mark.parametrize("size", [1, 300, 100_000])
def test_entries_are_independent_of_chunk_size(spark, tmp_path, size):
    rng, expected = random.Random(size), {}
    for name, dump_options in {
        "line": {"separators": ",:"},
        "indented": {"indent": 1, "ensure_ascii": False},
    }.items():
        entries = generate_json_map(rng, name)
        (tmp_path / f"{name}.json").write_text(
            f" {json.dumps(entries, **dump_options)}\n", encoding="utf-8-sig"
        )
        expected |= entries
    (tmp_path / "nothing.json").write_text("{}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        actual = read_map_files(spark, str(tmp_path), "name", VALUE_SCHEMA, size)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        actual.select("name", "value.*"),
        [(name, *value.values()) for name, value in expected.items()],
    )


# Synthetic files, intentionally malformed.
@pytest.mark.parametrize(
    "content", ['{"a": 1, "b": 2', '{"a": 1,', '{"a": 1}\n{"b": 2}', "[1, 2]"]
)
def test_malformed_file_raises_error(spark, tmp_path, content):
    (tmp_path / "map.json").write_text(content)
    with pytest.raises(Exception, match="one whole JSON object|MALFORMED_RECORD"):
        read_map_files(spark, str(tmp_path), "name", "int").collect()
