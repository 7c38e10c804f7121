"""Tests for output folders, exports, scratch tables and input table resolution."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from forgelens.operators.json_cutting import read_map_files
from forgelens.sources import exports
from forgelens.sources.exports import CsvFormat, read_json_maps, write_json_maps
from forgelens.sources.outputs import MissingTableError, Output
from forgelens.sources.scratch import (
    IterationCheckpoint,
    create_small_dataframe,
    materialize,
    materialize_with_metrics,
    get_shared_folder,
    short_lived,
)
from forgelens.sources.tables import read_table, require_tables
from tests.building import at, tracked
from tests.comparing import collect_sorted_rows

# Synthetic strings that are prone to corruption in a file round trip.
EDGE_CASE_STRINGS = [
    'say "hi"',
    "a;b,c",
    "back\\slash",
    "end\\",
    '\\"',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    'nul \0 and "',
    "null",
    "要確認🙂",
    '"',
]


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_replace_append_and_upsert(spark, output):
    with output.run() as run:
        for name in ("replaced", "appended", "upserted"):
            run.replace(name, make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)))
    with output.run() as run:
        run.replace("replaced", make_key_value_df(spark, ("a", 2)))
        run.append("appended", make_key_value_df(spark, ("a", 2)))
        run.upsert(
            "upserted",
            make_key_value_df(spark, ("a", None), ("d", 2)),
            ["key"],
            remove=make_key_value_df(spark, ("c", 1)),
        )
    reopened = Output(spark, output.folder)
    assert collect_sorted_rows(reopened.read("replaced")) == [("a", 2)]
    assert collect_sorted_rows(reopened.read("appended")) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert collect_sorted_rows(reopened.read("upserted")) == [
        ("a", None),
        ("b", 1),
        ("d", 2),
    ]


def test_interrupted_run_is_not_committed_and_no_files_are_deleted(spark, output):
    with output.run() as run:
        run.replace("table", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), output.run() as run:
        run.replace("table", make_key_value_df(spark, ("a", 2)))
        raise KeyboardInterrupt
    assert collect_sorted_rows(output.read("table")) == [("a", 1)]
    paths_before = set(Path(output.folder).rglob("*"))
    with output.run() as run:
        run.replace("table", make_key_value_df(spark, ("a", 3)))
    assert collect_sorted_rows(output.read("table")) == [("a", 3)]
    assert paths_before < set(Path(output.folder).rglob("*"))


def test_empty_partitioned_table_preserves_columns(spark, output):
    with output.run() as run:
        run.append("table", make_key_value_df(spark), ["key"])
    assert output.read("table").columns == ["key", "value"]
    with pytest.raises(MissingTableError, match="other"):
        output.read("other")


def test_run_report_is_persisted(spark, output):
    with output.run() as run, run.measuring(
        make_key_value_df(spark, ("a", 1), ("b", 2)), total=F.sum("value")
    ) as df:
        run.replace("table", df)
        run.report(note="fine")
    assert Output(spark, output.folder).report() == {"total": 3, "note": "fine"}


@pytest.mark.parametrize(
    "dialect",
    [
        CsvFormat(),
        CsvFormat(quote_all=False),
        CsvFormat(escape="\\"),
        CsvFormat(null_text="\\N"),
    ],
)
def test_csv_round_trip(spark, tmp_path, dialect):
    texts = [*EDGE_CASE_STRINGS, None] + [""] * bool(dialect.null_text)
    rows = [
        (text, at("2012-03-11T05:30:00.000001") if text else None, n / 3, text)
        for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, rows, "first string, at timestamp, number double, last string"
    )
    dialect.write(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        dialect.read(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(rows)


def test_json_maps_are_chunked_and_preserve_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ENTRIES_PER_JSON_MAP", 3)
    rows = [(text, n or None) for n, text in enumerate(EDGE_CASE_STRINGS)]
    path = str(tmp_path / "json")
    write_json_maps(make_key_value_df(spark, *rows), "key", struct("value"), path)
    json_maps = [
        json.loads(line) for (line,) in collect_sorted_rows(spark.read.text(path))
    ]
    assert len(json_maps) > 1
    assert {key: entry for json_map in json_maps for key, entry in json_map.items()}[
        EDGE_CASE_STRINGS[0]
    ] == {}
    entries_df = read_json_maps(spark, path, "key", "struct<value: int>")
    assert collect_sorted_rows(entries_df.select("key", "value.value")) == sorted(rows)


def test_reads_multiline_json_map_file(spark, tmp_path):
    (tmp_path / "map.json").write_text(json.dumps({"ann": 1, "bob": 2}, indent=2))
    assert collect_sorted_rows(read_map_files(spark, str(tmp_path), "key", "int")) == [
        ("ann", 1),
        ("bob", 2),
    ]


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, metrics = materialize_with_metrics(
        make_key_value_df(spark, ("a", 1), ("b", 2)), total=F.sum("value")
    )
    assert metrics == {"total": 3}
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_folder(spark) in file for file in materialize(df).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_updates_and_short_lived_blocks_clean_up_scratch_dirs(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    checkpoint = IterationCheckpoint(make_key_value_df(spark, ("a", 1)))
    initial_dir = get_table_dir(checkpoint.rows)
    checkpoint.update(checkpoint.rows.withColumn("value", lit(2)), total=F.sum("value"))
    with short_lived(spark):
        scoped_dir = get_table_dir(materialize(checkpoint.rows))
    assert not initial_dir.exists() and not scoped_dir.exists()
    assert (collect_sorted_rows(checkpoint.rows), checkpoint.figures) == (
        [("a", 2)],
        {"total": 2},
    )


def test_input_folders_are_searched_in_order(spark, tables, output):
    data_dir = tables(tracked_repos=tracked("ann/app", "bob/lib"))
    with output.run() as run:
        run.replace(
            "tracked_repos",
            read_table(spark, data_dir, "tracked_repos")
            .filter("list_id = 1")
            .withColumn("x", lit(0)),
        )
    search_path = f"{output.folder},{data_dir}"
    assert collect_sorted_rows(read_table(spark, search_path, "tracked_repos")) == [
        (1, "bob", "https://forge.example/bob/lib", "lib")
    ]
    assert read_table(spark, search_path, "projects").count() == 0
    with pytest.raises(MissingTableError, match="one, two"):
        require_tables(spark, search_path, "one", "projects", "two")
