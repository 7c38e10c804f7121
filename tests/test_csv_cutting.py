"""Tests that parsing CSV files in many small splits yields the same records as a sequential reader."""

from __future__ import annotations

import codecs
import os
import random
from itertools import groupby

import pytest

from forgelens.operators import csv_cutting, event_csvs, prefix_scan
from forgelens.plans.event_csvs import import_csv_files
from forgelens.sources.csv_files import CsvFiles
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_job_outputs import reference_split_csv

CSV_SYNTAX_TOKENS = [b'"', b'"', b'""', b",", b";", b"\n", b"\n", b"\r\n"]
CSV_FRAGMENTS = [
    *CSV_SYNTAX_TOKENS,
    b"\r",
    b"a",
    b" ",
    "é".encode(),
    b"\xe2",
    codecs.BOM_UTF8,
]


def generate_csv_files() -> dict[str, bytes]:
    """Generate random, mostly malformed CSV files, plus edge cases for file endings and split boundaries."""
    rng = random.Random(4)
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(1, 400))) for _ in range(40)
    ]
    contents += [
        prefix + body
        for prefix in (b"", codecs.BOM_UTF8)
        for body in (b'a\n"b', b'a\n"b\n', b"a\n\r", b"a\r\n")
    ]
    contents += [
        codecs.BOM_UTF8,
        codecs.BOM_UTF8 * 2,
        b'x\n"' + b"long\n\n" * 200 + b'",y\nz',
    ]
    return {
        f"{('pulls', 'repositories')[n % 2]}-{n} +%é.csv": content
        for n, content in enumerate(contents)
    }


def expected_records(files):
    return [
        (name, *record)
        for name, content in files.items()
        for record in enumerate(
            reference_split_csv(
                content.decode("utf-8-sig", "replace"), ",;"[name[0] == "r"]
            ),
            1,
        )
    ]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 150)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("part_bytes", [1, 40])
def test_imports_csv_files_from_table(spark, tables, part_bytes):
    files = generate_csv_files()
    data_dir = tables(
        csv_files=[
            {"file_name": name, "content": content} for name, content in files.items()
        ]
    )
    records_df = import_csv_files(spark, data_dir, part_bytes=part_bytes)
    assert_same_rows(records_df.drop("record_id", "kind"), expected_records(files))


def test_reads_csv_directory_across_many_tasks(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(prefix_scan, "FAN_OUT", 6)
    files = generate_csv_files()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    source = CsvFiles(spark, "unused", str(tmp_path))
    splits = source.parts(source.listing(), size=16)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(splits.rows.inputFiles()) > len(files)
    separator = event_csvs.get_separator(
        event_csvs.infer_file_kind(splits.rows.file_name)
    )
    assert_same_rows(
        csv_cutting.split_into_records(splits, separator), expected_records(files)
    )


def test_directory_import_reports_skipped_files_and_loads_backdated_files(
    spark, tmp_path, output
):
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()
    for name, content in {
        "pulls.csv": b"a\nb",
        "pushes.csv": b"",
        "issues.csv": b"\n",
        "notes.txt": b"c",
    }.items():
        (csv_dir / name).write_bytes(content)
    import_csv_files(spark, "unused", output.folder, csv_dir=str(csv_dir))
    (csv_dir / "follows.csv").write_bytes(b"d")
    os.utime(csv_dir / "follows.csv", (1000, 1000))
    for _ in range(2):
        imported_df = import_csv_files(
            spark, "unused", output.folder, csv_dir=str(csv_dir)
        )
        assert collect_sorted_rows(imported_df.select("record_id", "raw_text")) == [
            (1, "a"),
            (2, "b"),
            (3, "d"),
        ]
    assert dict(collect_sorted_rows(output.read("skipped_csv_files"))) == {
        "pulls.csv": "already_loaded",
        "follows.csv": "already_loaded",
        "pushes.csv": "zero_bytes",
        "issues.csv": "no_records",
        "notes.txt": "unknown_kind",
    }


def test_records_spanning_splits_are_reassembled_from_fragments_of_any_length(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(csv_cutting, "PIECE_CHARACTERS", 3)
    files = generate_csv_files() | {
        "pulls.csv": 'a\n"👩‍👩‍👧\n👩👩👩👩\n",b\nc'.encode()
    }
    data_dir = tables(
        csv_files=[
            {"file_name": name, "content": content} for name, content in files.items()
        ]
    )
    records_df = import_csv_files(spark, data_dir, part_bytes=4, max_record_bytes=1)
    assert_same_rows(records_df.drop("record_id", "kind"), expected_records(files))


def test_oversize_records_are_quarantined_in_full_exactly_once(
    spark, tmp_path, output, as_if_large
):
    csv_dir = tmp_path / "delivered"
    lines = "é,b\n".encode() * 300
    files = {
        "pulls.csv": b'head\n"short\n'
        + lines[:400]
        + b'"\n"long\n'
        + lines
        + b'",x\nafter\n"unclosed\n'
        + lines,
        "pushes.csv": b'"' + lines,
    }
    csv_dir.mkdir()
    for name, content in files.items():
        (csv_dir / name).write_bytes(content)
    options = {"csv_dir": str(csv_dir), "part_bytes": 100, "max_record_bytes": 1000}
    import_csv_files(spark, "unused", output.folder, **options)
    assert (
        output.report()["oversize_records"] == 3
        and output.read("skipped_csv_files").isEmpty()
    )
    imported_records = collect_sorted_rows(
        import_csv_files(spark, "unused", output.folder, **options).drop(
            "record_id", "kind"
        )
    )
    assert [record_no for _, record_no, _ in imported_records] == [1, 2, 4]
    assert dict(collect_sorted_rows(output.read("skipped_csv_files"))) == dict.fromkeys(
        files, "already_loaded"
    )

    fragments = (
        output.read("oversize_csv_records")
        .orderBy("file_name", "record_no", "seam")
        .collect()
    )
    fragments_by_record = groupby(
        fragments, lambda fragment: (fragment.file_name, fragment.record_no)
    )
    quarantined_records = [
        (*record_key, "".join(fragment.raw_text for fragment in group))
        for record_key, group in fragments_by_record
    ]
    assert_same_rows(imported_records + quarantined_records, expected_records(files))
    assert {fragment.record_bytes for fragment in fragments} == {
        len(text.encode()) for *_, text in quarantined_records
    }
