"""Tests for the full-document store and its field catalog against a JSON traversal. Edge cases are synthetic."""

from __future__ import annotations

import gzip
import io
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, to_json

from forgelens import cli
from forgelens.plans import archive, repos
from forgelens.sources.outputs import Output
from forgelens.sources.splitting import split_json_objects
from forgelens.streaming.archive import stream_archive_ingest
from tests.building import (
    SITE_URL,
    make_archive_file_rows,
    make_gzip_archive,
    read_rows,
    tracked,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}

EDGE_CASE_MEMBERS = [
    '"type": "PushEvent", "payload": {"size": 2, "shas": [["a1", "Fix"], ["b2", null, true]]}',
    f'"type": "PushEvent", "repository": {{"url": "{SITE_URL}/ann/app"}}, "payload": {{"size": "two", "shas": []}}',
    '"type": 7, "a.b": 1, "a": {"b": 2.5}, "c[]": "x", "c": ["y", {}], "": {"": false}',
    '"Key": 1, "key": "one", " k\\u00e9y \\"q\\": ": [1e3, -0.5], "false": "false: 1", "slash\\\\": "\\\\"',
    '"twice": {"gone": 1}, "twice": [{"n": 1, "n": "kept"}]',
    f'"huge": 1e999, "long": {"9" * 60}, "half a pair": "\\ud800"',
    f'"deep": {"[" * 200}1{"]" * 200}',
    f'"deeper": {"[" * 1100}{"]" * 1100}',
]
EDGE_CASE_DOCUMENTS = [
    f'{{"created_at": "2012-{n % 3 + 1:02}-28T23:00:00Z", {members}}}'
    for n, members in enumerate(EDGE_CASE_MEMBERS)
]


def reference_catalog(documents):
    """Build the expected field catalog rows from (month, parsed document) pairs."""
    months_by_field = defaultdict(list)
    counts_by_type = Counter()
    for month, document in documents:
        event_type = (
            document["type"] if isinstance(document.get("type"), str) else "unknown"
        )
        fields = set()
        stack = [(f"$.{key}", value) for key, value in document.items()]
        while stack:
            path, value = stack.pop()
            fields.add((event_type, path, JSON_TYPES.get(type(value), "null")))
            stack += (
                [(f"{path}.{key}", child) for key, child in value.items()]
                if type(value) is dict
                else []
            )
            stack += (
                [(f"{path}[]", child) for child in value] if type(value) is list else []
            )
        counts_by_type[event_type] += 1
        for field in fields:
            months_by_field[field].append(month)
    return [
        (
            *field,
            len(months),
            len(months) / counts_by_type[field[0]],
            min(months),
            max(months),
        )
        for field, months in months_by_field.items()
    ]


@pytest.fixture(scope="module")
def odd_store(spark, tmp_path_factory):
    """Load the edge-case documents in two runs; return the store and the catalog from a third run with no archives."""
    folder = tmp_path_factory.mktemp("documents")
    store = Output(spark, str(folder / "store"))
    for files in (
        make_archive_file_rows(
            a=make_gzip_archive(*EDGE_CASE_DOCUMENTS[:3], '{"undated": 1}')
        ),
        make_archive_file_rows(
            b=make_gzip_archive(EDGE_CASE_DOCUMENTS[0], *EDGE_CASE_DOCUMENTS[3:]),
            c=b"?",
        ),
    ):
        archive.archive_field_catalog(
            spark, write_tables(folder / "data", archive_files=files), store.folder
        )
    return store, archive.archive_field_catalog(
        spark, write_tables(folder / "nothing"), store.folder
    )


def test_catalogs_edge_case_documents_without_source_archives(odd_store):
    store, catalog_df = odd_store
    documents = [
        json.loads(text) for text in [EDGE_CASE_DOCUMENTS[0], *EDGE_CASE_DOCUMENTS]
    ]
    assert_same_rows(
        catalog_df,
        reference_catalog(
            (document["created_at"][:7], document) for document in documents
        ),
    )
    assert collect_sorted_rows(
        store.read("archive_documents_quarantine").select("path", "reason")
    ) == [
        ("a", "undated_object"),
        ("c", "unreadable_file"),
    ]


@pytest.mark.parametrize(
    ("path", "values"),
    [
        ("$.payload.shas[][]", ['"Fix"', '"a1"', '"b2"', "null", "true"] * 2),
        ("$.payload.size", ['"two"', "2", "2"]),
        ("$.a.b", ["1", "2.5"]),
        ("$.c[]", ['"x"', '"y"', "{}"]),
        ("$..", ["false"]),
        ("$.key", ['"one"']),
        ('$. kéy "q": []', ["-0.5", "1000.0"]),
        ("$.twice[].n", ['"kept"']),
        ("$.twice.gone", []),
    ],
)
def test_reads_field_by_path(odd_store, path, values):
    assert collect_sorted_rows(
        archive.read_field(odd_store[0], path).select(to_json("value"))
    ) == sorted(zip(values))


def test_document_store_supports_event_queries_and_cli_lookup(spark, odd_store, capsys):
    store = odd_store[0]
    activity_df = repos.repo_activity(
        spark, f"archive_events={store.folder}/archive_documents"
    )
    assert collect_sorted_rows(activity_df) == [("ann/app", "ann", 1, 0)]
    assert archive.read_field(store, "$.created_at", "PushEvent").count() == 3
    cli.main(["lookup", "--field", "$.twice[].n", "--out-dir", store.folder])
    assert '"kept"' in capsys.readouterr().out


def make_push_event(repo, message):
    """Build a push event with a commits list, a field that is not in the store's schema."""
    base_fields = {
        "created_at": "2012-03-01T00:00:00Z",
        "url": f"{SITE_URL}/{repo}/compare/a...b",
    }
    return {
        "type": "PushEvent",
        **base_fields,
        "payload": {"commits": [{"message": message}]},
    }


def read_commit_messages(store, table):
    values_df = archive.read_field(store, "$.payload.commits[].message", table=table)
    return [
        message
        for (message,) in collect_sorted_rows(
            values_df.select(col("value").cast("string"))
        )
    ]


def test_tracked_import_preserves_full_documents_when_repo_list_changes(
    spark, tmp_path, output, as_if_large
):
    files = make_archive_file_rows(
        a=make_gzip_archive(
            *(make_push_event(f"a/{name}", name) for name in ("stays", "goes", "comes"))
        )
    )
    for names in (["goes", "stays"], ["comes", "stays"]):
        tracked_repos = tracked(*(f"a/{name}" for name in names))
        data_dir = write_tables(
            tmp_path / names[0], archive_files=files, tracked_repos=tracked_repos
        )
        archive.import_tracked_pushes(spark, data_dir, output.folder, whole=True)
        assert read_commit_messages(output, "pushes") == names
    with pytest.raises(ValueError, match="started with whole"):
        archive.import_tracked_pushes(spark, data_dir, output.folder)


def test_streaming_ingest_preserves_full_documents_and_deduplicates(
    spark, tables, output, capsys
):
    tables(
        archive_files=make_archive_file_rows(
            a=make_gzip_archive(make_push_event("a/b", "first"))
        )
    )
    data_dir = tables(
        archive_files=make_archive_file_rows(
            b=make_gzip_archive(
                make_push_event("a/b", "first"), make_push_event("a/b", "second")
            )
        )
    )
    stream_archive_ingest(spark, data_dir, output.folder, whole=True, files_per_batch=1)
    assert read_commit_messages(output, "ingested_events") == ["first", "second"]
    cli.main(
        [
            "lookup",
            "--field",
            "$.payload.commits",
            "--table",
            "ingested_events",
            "--out-dir",
            output.folder,
        ]
    )
    assert "second" in capsys.readouterr().out
    with pytest.raises(ValueError, match="started with whole"):
        stream_archive_ingest(spark, data_dir, output.folder)


def test_catalog_and_field_reads_reject_table_without_full_documents(
    spark, tables, output
):
    data_dir = tables(
        archive_files=make_archive_file_rows(
            a=make_gzip_archive(make_push_event("a/b", "lost"))
        )
    )
    archive.import_archive(spark, data_dir, output.folder)
    with pytest.raises(ValueError, match="started without whole"):
        archive.archive_field_catalog(
            spark, data_dir, output.folder, table="archive_events"
        )
    with pytest.raises(ValueError, match="imported without whole"):
        read_commit_messages(output, "archive_events")


def test_sample_archive_catalog_matches_reference(spark, sample_dir):
    imported_rows = collect_sorted_rows(
        archive.import_archive(spark, sample_dir).select("path", "pos", "created_at")
    )
    content_by_path = {
        file["path"]: file["content"] for file in read_rows(sample_dir, "archive_files")
    }
    documents_by_path = {}
    for path in {path for path, _, _ in imported_rows}:
        json_objects = split_json_objects(
            io.StringIO(
                gzip.decompress(content_by_path[path]).decode(errors="replace"),
                newline="",
            )
        )
        documents_by_path[path] = [
            json.loads(text) for document, text in json_objects if document is not None
        ]
    expected = reference_catalog(
        (f"{created_at:%Y-%m}", documents_by_path[path][pos - 1])
        for path, pos, created_at in imported_rows
    )
    assert_same_rows(archive.archive_field_catalog(spark, sample_dir), expected)
