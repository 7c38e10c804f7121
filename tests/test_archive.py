"""Test hourly archive ingestion. The corrupt files used here are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.plans import archive
from forgelens.plans.repos import repo_activity
from forgelens.plans.study import tracked_archive_study
from forgelens.sources import splitting
from forgelens.sources.splitting import split_json_objects
from forgelens.streaming.archive import stream_archive_ingest, stream_extend_event_store
from tests.building import (
    SITE_URL,
    at,
    make_archive_file_rows,
    make_gzip_archive,
    read_rows,
    tracked,
)
from tests.comparing import (
    assert_same_rows,
    collect_records_by_key,
    collect_sorted_rows,
)

WHEN = "2012-03-10T22:55:43Z"


def reference_split_json(text):
    """Split concatenated JSON in memory, yielding each object's text, or None for a malformed or non-object value."""
    while text := text.lstrip(" \t\r\n"):
        try:
            value, end = json.JSONDecoder(parse_constant=int).raw_decode(text)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            end = text.find("\n{") if "\n{" in text else len(text)
        yield text[:end] if isinstance(value, dict) else None
        text = text[end:]


def decompress_content(content):
    try:
        return gzip.decompress(content).decode() if content else None
    except (OSError, EOFError):
        return None


def field(document, path, expected_type=str):
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document if type(document) is expected_type else None


def first_text(document, *paths):
    return next(filter(None, (field(document, path) for path in paths)), None)


def extract_timestamp(document):
    for timestamp_format in ("%Y-%m-%dT%H:%M:%S%z", "%Y/%m/%d %H:%M:%S %z"):
        try:
            return datetime.strptime(
                field(document, "created_at") or "", timestamp_format
            ).astimezone(UTC)
        except ValueError:
            continue
    return None


def extract_login(document):
    return first_text(
        document, "actor.login", "payload.actor", "actor_attributes.login", "actor"
    )


def extract_repo(document):
    url = first_text(
        document, "repo.url", "repository.url", "head.repo.url", "payload.repo"
    )
    return next(iter(re.findall(r"[^/]+/[^/]+\Z", url or "")), None)


@pytest.fixture(scope="module")
def dated_objects(sample_dir):
    """Return (path, pos, time, document, text) for each sample archive object with a valid timestamp."""
    records = []
    for file in read_rows(sample_dir, "archive_files"):
        for pos, text in enumerate(
            filter(
                None, reference_split_json(decompress_content(file["content"]) or "")
            ),
            1,
        ):
            records.append(
                (
                    file["path"],
                    pos,
                    extract_timestamp(json.loads(text)),
                    json.loads(text),
                    text,
                )
            )
    return [row for row in records if row[2]]


FRAGMENTS = [
    '{"a":"}{\\"\\u00e9"}',
    '{\n"b": [1.5e10, true,\n{}]}',
    '{"a":',
    '{"a":"cut',
    '{"n":NaN}',
    "[1]",
    "x",
    "}",
    " ",
    "\n",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), st.integers(1, 40)
)
def test_json_splitting_is_independent_of_chunk_size(text, chunk_size):
    actual = [
        None if document is None else raw_json
        for document, raw_json in split_json_objects(io.StringIO(text), chunk_size)
    ]
    assert actual == list(reference_split_json(text))


def test_imports_all_events(spark, sample_dir, dated_objects):
    expected = [
        (path, pos, field(doc, "type"), time, extract_login(doc), extract_repo(doc))
        for path, pos, time, doc, _ in dated_objects
    ]
    assert_same_rows(archive.import_archive(spark, sample_dir), expected)


def test_imports_events_by_type(spark, sample_dir, dated_objects):
    tracked_urls = {
        row["repository_url"] for row in read_rows(sample_dir, "tracked_repos")
    } - {None}
    issues, pushes, watches = [], [], []
    for path, pos, time, doc, _ in dated_objects:
        url = field(doc, "url")
        if (
            field(doc, "type") == "IssuesEvent"
            and url
            and (repo := url.split("/issues")[0]) in tracked_urls
        ):
            issue_identifiers = field(doc, "payload.issue", int), field(
                doc, "payload.number", int
            )
            issues.append(
                (
                    path,
                    pos,
                    repo,
                    time,
                    *issue_identifiers,
                    field(doc, "payload.action"),
                )
            )
        if (
            field(doc, "type") == "PushEvent"
            and url
            and (repo := url.split("/compare")[0]) in tracked_urls
        ):
            pushes.append(
                (
                    path,
                    pos,
                    repo,
                    url,
                    time,
                    field(doc, "payload.size", int),
                    field(doc, "payload.head"),
                )
            )
        if field(doc, "type") == "WatchEvent":
            watches.append(
                (
                    path,
                    pos,
                    time,
                    url,
                    extract_login(doc),
                    field(doc, "repository.stargazers", int),
                    url in tracked_urls,
                )
            )
    assert_same_rows(archive.import_tracked_issues(spark, sample_dir), issues)
    assert_same_rows(archive.import_tracked_pushes(spark, sample_dir), pushes)
    assert_same_rows(archive.import_watch_events(spark, sample_dir), watches)


def test_streaming_ingest_deduplicates_by_raw_text(spark, sample_dir, dated_objects):
    events_by_day_and_type = defaultdict(dict)
    for _, _, time, doc, text in dated_objects:
        events_by_day_and_type[time.date(), field(doc, "type") or "unknown"][
            text
        ] = time
    expected = [
        (*key, len(times), max(times.values()))
        for key, times in events_by_day_and_type.items()
    ]
    assert_same_rows(stream_archive_ingest(spark, sample_dir), expected)


def test_extending_event_store_deduplicates_contributions(
    spark, sample_dir, dated_objects, tables
):
    unique_events = {
        text: doc
        for *_, doc, text in dated_objects
        if field(doc, "type") in ("PushEvent", "PullRequestEvent")
    }
    expected_counts = Counter(
        (extract_repo(doc), extract_login(doc)) for doc in unique_events.values()
    )
    data_spec = f"archive_files={sample_dir}/archive_files,{tables()}"
    result_df = stream_extend_event_store(spark, data_spec).select(
        "repo", "login", "n_gained"
    )
    assert_same_rows(
        result_df, [(*key, count) for key, count in expected_counts.items() if all(key)]
    )


def test_study_counts_star_observations_from_tracked_events(
    spark, sample_dir, dated_objects
):
    tracked_urls = {
        row["repository_url"] for row in read_rows(sample_dir, "tracked_repos")
    }
    observations_by_url = defaultdict(list)
    url_separators = {
        "IssuesEvent": "/issues",
        "PushEvent": "/compare",
        "WatchEvent": "\0",
    }
    for _, _, time, doc, _ in dated_objects:
        separator = url_separators.get(field(doc, "type"))
        stars = field(doc, "repository.stargazers", int)
        repo_fields = [
            field(doc, f"repository.{name}") for name in ("url", "owner", "name")
        ]
        if (
            separator
            and (field(doc, "url") or "").split(separator)[0] in tracked_urls
            and None not in [*repo_fields, stars]
        ):
            observations_by_url[repo_fields[0]].append((time, stars))
    result_df = (
        tracked_archive_study(spark, sample_dir)
        .select("repository_url", "n_star_observations", "stars")
        .dropna()
    )
    assert_same_rows(
        result_df,
        [
            (url, len(observations), max(observations)[1])
            for url, observations in observations_by_url.items()
        ],
    )


def test_corrupt_files_are_audited_and_quarantined(spark, tables, output):
    valid_event = {"type": "PushEvent", "created_at": WHEN}
    data_dir = tables(
        archive_files=make_archive_file_rows(
            blank=make_gzip_archive(" \n"),
            cut=make_gzip_archive(*[valid_event] * 50)[:-5],
            damaged=make_gzip_archive(
                valid_event,
                '{"type":"cut\n',
                valid_event,
                " 7 ",
                valid_event,
                "\n",
                {"created_at": "soon"},
            ),
            html=b"<html>",
            members=make_gzip_archive(valid_event) + make_gzip_archive(valid_event),
            nothing=b"",
        )
    )
    time = at(WHEN[:-1])
    assert collect_sorted_rows(archive.archive_file_audit(spark, data_dir)) == [
        ("blank", "empty", 0, 0, 0, None, None),
        ("cut", "unreadable", 0, 0, 0, None, None),
        ("damaged", "damaged", 3, 2, 1, time, time),
        ("html", "unreadable", 0, 0, 0, None, None),
        ("members", "ok", 2, 0, 0, time, time),
        ("nothing", "unreadable", 0, 0, 0, None, None),
    ]
    assert archive.import_archive(spark, data_dir, output.folder).count() == 4
    assert collect_sorted_rows(
        output.read("archive_events_quarantine").groupBy("reason").count()
    ) == [
        ("broken_value", 2),
        ("undated_object", 1),
        ("unreadable_file", 3),
    ]


def test_fields_with_unexpected_types_are_read_as_null(spark, tables, output):
    documents = [
        {
            "type": 5,
            "actor": 7,
            "repo": "a/b",
            "payload": {"actor": {"login": "x"}, "size": "3", "repo": "c/d"},
        },
        {
            "type": "",
            "actor": {"login": ""},
            "actor_attributes": {"login": "null"},
            "repository": {"url": ["a/b"]},
        },
        {
            "type": "MemberEvent",
            "actor": "ann",
            "payload": {"member": {"login": "bob"}, "size": 2.5, "issue": {"id": 1}},
        },
        {
            "type": "MemberEvent",
            "actor": {"login": "cy"},
            "payload": {"member": "dee", "size": 2, "issue": 9},
        },
    ]
    data_dir = tables(
        archive_files=make_archive_file_rows(
            f=make_gzip_archive(
                *({**document, "created_at": WHEN} for document in documents)
            )
        )
    )
    assert collect_sorted_rows(
        archive.import_archive(spark, data_dir, output.folder).select(
            "pos", "type", "login", "repo"
        )
    ) == [
        (1, None, None, "c/d"),
        (2, "", "null", None),
        (3, "MemberEvent", "ann", None),
        (4, "MemberEvent", "cy", None),
    ]
    stored_df = output.read("archive_events").select(
        "pos", "payload.member", "payload.size", "payload_issue"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, "bob", None, None),
        (4, "dee", 2, 9),
    ]


def test_directory_import_is_idempotent(spark, tmp_path, output):
    feed_dir = tmp_path / "the archives" / "feed 1"
    feed_dir.mkdir(parents=True)
    content = make_gzip_archive(
        *[
            {
                "type": "PushEvent",
                "created_at": WHEN,
                "payload": {"repo": "ann/app", "size": 2},
            }
        ]
        * 2,
        "\nx",
    )
    for second_download in (content[:-5], content):
        (feed_dir / "b.json.gz").write_bytes(content)
        (feed_dir / "a.json.gz").write_bytes(second_download)
        for _ in range(2):
            imported_df = archive.import_archive(
                spark, "unused", output.folder, archive_dir=str(feed_dir.parent)
            )
    assert collect_sorted_rows(
        output.read("archive_events").select("event_id", "path", "pos")
    ) == [
        (2**32 + 1, "feed 1/b.json.gz", 1),
        (2**32 + 2, "feed 1/b.json.gz", 2),
        (2 * 2**32 + 1, "feed 1/a.json.gz", 1),
        (2 * 2**32 + 2, "feed 1/a.json.gz", 2),
    ]
    reason_counts_df = (
        output.read("archive_events_quarantine").groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("broken_value", 2),
        ("unreadable_file", 1),
    ]
    assert all(
        "/event_type=PushEvent/month=2012-03/" in file
        for file in imported_df.inputFiles()
    )
    assert collect_sorted_rows(repo_activity(spark, output.folder)) == [
        ("ann/app", "ann", 4, 8)
    ]


def test_zero_byte_download_is_reported_as_gap(spark, tmp_path):
    for hour, content in enumerate([make_gzip_archive({}), b""]):
        (tmp_path / f"2012-02-01-{hour}.json.gz").write_bytes(content)
    gaps = collect_sorted_rows(
        archive.archive_gaps(spark, "unused", archive_dir=str(tmp_path))
    )
    assert gaps[0] == (at("2012-02-01T01:00"), "2012-02-01-1.json.gz")


def test_watch_import_can_be_limited_to_tracked_repositories(spark, tables):
    watches = [
        {"type": "WatchEvent", "created_at": WHEN, "url": url}
        for url in (f"{SITE_URL}/ann/app", f"{SITE_URL}/bob/lib", None)
    ]
    data_dir = tables(
        archive_files=make_archive_file_rows(f=make_gzip_archive(*watches)),
        tracked_repos=tracked("ann/app", "ann/app"),
    )
    assert collect_sorted_rows(
        archive.import_watch_events(spark, data_dir, tracked_only=True).select(
            "pos", "tracked"
        )
    ) == [(1, True)]


def test_gap_detection_handles_leap_years_and_ignores_invalid_filenames(
    spark, tables, output
):
    valid_paths = [
        "a/2012-02-01-0.json.gz",
        "b/2012-02-01-0.json.gz",
        "2012-02-29-23.json.gz",
    ]
    invalid_paths = [
        "a/2012-03-01-05.json.gz",
        "a/2012-04-31-1.json.gz",
        "a/2012-05-01-24.json.gz",
        "a/x2012-06-01-1.json.gz",
    ]
    data_dir = tables(
        archive_files=make_archive_file_rows(
            **dict.fromkeys(valid_paths + invalid_paths, b"")
        )
    )
    gaps = collect_sorted_rows(archive.archive_gaps(spark, data_dir, output.folder))
    assert len(gaps) == 29 * 24 - 2
    assert gaps[0] == (at("2012-02-01T01:00"), "2012-02-01-1.json.gz")
    assert collect_sorted_rows(
        spark.read.text(output.export_path("download_list"))
    ) == sorted((name,) for _, name in gaps)
    assert archive.archive_gaps(spark, data_dir, year=2013, month=2).count() == 28 * 24
    with pytest.raises(ValueError, match="both year and month"):
        archive.archive_gaps(spark, data_dir, year=2013)


def test_streaming_ingest_deduplicates_overlapping_files_across_runs(
    spark, tmp_path, output
):
    first_event, second_event, late_event = (
        {"type": "PushEvent", "created_at": f"2012-0{month}-10T00:00:00Z"}
        for month in (3, 4, 1)
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    options = {"archive_dir": str(feed_dir), "files_per_batch": 1}
    (feed_dir / "a.json.gz").write_bytes(make_gzip_archive(first_event, first_event))
    (feed_dir / "b.json.gz").write_bytes(
        make_gzip_archive(first_event, second_event, {"type": "PushEvent"})
    )
    stream_archive_ingest(spark, "unused", output.folder, **options)
    (feed_dir / "c.json.gz").write_bytes(
        make_gzip_archive(second_event, late_event, json.dumps(late_event, indent=1))
    )
    counts_df = stream_archive_ingest(spark, "unused", output.folder, **options)
    assert [
        (day.month, n_events) for day, _, n_events, _ in collect_sorted_rows(counts_df)
    ] == [(1, 2), (3, 1), (4, 1)]
    assert output.report() == {
        "ingested_events_batch": 2,
        "ingested_events_farthest_at": "2012-04-10T00:00:00Z",
        "ingested_events_last_id": 8,
    }
    assert set(
        collect_records_by_key(output.read("ingested_events"), "event_id")
    ) < set(range(1, 9))
    assert collect_sorted_rows(
        output.read("ingested_events_quarantine").select("path", "reason")
    ) == [("b.json.gz", "undated_object")]


def test_extracts_fields_from_valid_edge_case_json(spark, tables):
    json_suffix = f'"created_at":"{WHEN}","actor":{{"id":1,"id":2,"login":"ann"}},"repo":{{"url":"ann/app"}}}}\n'
    edge_case_values = [
        "[" * 1200 + "]" * 1200,
        '{"]":' * 200_000 + "0" + "}" * 200_000,
        "9" * 5000,
        '"\\ud800"',
        "1e999",
    ]
    malformed_value = "[" * 200_000 + "1 2" + "]" * 200_000
    content = make_gzip_archive(
        *(
            f'{{"odd":{value},{json_suffix}'
            for value in [malformed_value, *edge_case_values]
        )
    )
    imported_df = archive.import_archive(
        spark, tables(archive_files=make_archive_file_rows(f=content))
    )
    assert collect_sorted_rows(imported_df.select("pos", "login", "repo")) == [
        (pos, "ann", "ann/app") for pos in range(1, 6)
    ]


def test_audits_archives_above_in_memory_decompression_limit(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(splitting, "UNPACKED_AT_ONCE", 100)
    content = make_gzip_archive(*[{"created_at": WHEN}] * 50)
    audit_df = archive.archive_file_audit(
        spark,
        tables(archive_files=make_archive_file_rows(cut=content[:-1], whole=content)),
    )
    assert collect_sorted_rows(audit_df.select("state", "n_objects")) == [
        ("ok", 50),
        ("unreadable", 0),
    ]


def test_zero_byte_files_in_directory_are_quarantined_once(spark, tmp_path, output):
    feed_dir = tmp_path / "a feed"
    feed_dir.mkdir()
    (feed_dir / "nothing +%.json.gz").touch()
    for name in ("one +%", "two"):
        (feed_dir / f"{name}.json.gz").write_bytes(
            make_gzip_archive({"created_at": WHEN, "url": name})
        )
        archive.import_archive(
            spark, "unused", output.folder, archive_dir=str(feed_dir)
        )
        stream_archive_ingest(spark, "unused", output.folder, archive_dir=str(feed_dir))
    for table in ("archive_events", "ingested_events"):
        assert output.read(table).count() == 2
        quarantine_df = output.read(f"{table}_quarantine").select("path", "reason")
        assert collect_sorted_rows(quarantine_df) == [
            ("nothing +%.json.gz", "unreadable_file")
        ]
    audit_df = archive.archive_file_audit(spark, "unused", archive_dir=str(feed_dir))
    assert collect_sorted_rows(audit_df.select("state")) == [
        ("ok",),
        ("ok",),
        ("unreadable",),
    ]
