"""Generate a fuzzed copy of the sample tables with synthetic hot keys, ties, empty strings and nulls."""

from __future__ import annotations

import copy
import math
import random
from datetime import timedelta
from pathlib import Path

from forgelens.sources.tables import SCHEMAS
from tests.building import read_rows, write_tables

NON_NULLABLE_COLUMNS = {
    "archive_events": {"event_id", "loaded_at"},
    "archive_files": {"path", "fetched_at", "content"},
    "csv_files": {"file_name", "content"},
    "csv_records": {"record_id", "kind", "file_name", "record_no", "raw_text"},
    "tracked_repos": {"list_id"},
    "issue_pages": {"capture_id", "url", "status"},
    "issue_labels": {"label_doc_id"},
    "push_files": {"capture_id", "push_url", "status"},
    "usage_profiles": {"capture_id", "user_name", "status"},
    "quality_reports": {"report_id", "repository_url", "sha1", "clone_dir"},
    "projects": {"id"},
    "project_sample": set(),
    "language_responses": {"capture_id", "full_name", "status"},
}

# Column groups set to a single value in many rows to simulate skew. Rows are sampled separately for each group.
HOT_KEY_COLUMNS = {
    "archive_events": [
        ("actor", "actor_text", "actor_attributes"),
        ("repo", "repository"),
        ("payload_issue",),
        ("url",),
    ],
    "issue_pages": [("url",)],
    "issue_labels": [("issue",)],
    "push_files": [("push_url",)],
    "usage_profiles": [("user_name",)],
    "projects": [("url",), ("repository_url",)],
    "project_sample": [("repo_id", "repository_url")],
    "language_responses": [("full_name",)],
}


def write_fuzzed_copy(data_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write a fuzzed copy of every table and return the output directory."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        **{
            table: _fuzz_rows(table, read_rows(data_dir, table), rng)
            for table in SCHEMAS
        },
    )


def _fuzz_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if "capture_id" in rows[0]:
        rows = list({row["capture_id"]: row for row in rows}.values())
    for columns in HOT_KEY_COLUMNS.get(table, []):
        hot_key_row = next(
            row
            for row in rows
            if row[columns[-1]] is not None
            and row.get("type", "IssuesEvent") == "IssuesEvent"
        )
        for row in rng.sample(rows, len(rows) // 3):
            row.update(
                {column: copy.deepcopy(hot_key_row[column]) for column in columns}
            )
    for row in rows:
        row.update(
            {
                column: _corrupt_value(row[column], rng)
                for column in row
                if column not in NON_NULLABLE_COLUMNS[table]
            }
        )
        if table == "archive_events" and row["created_at"]:
            hour_start = row["created_at"].replace(minute=0, second=0)
            row["created_at"] = rng.choice(
                [
                    row["created_at"] + timedelta(microseconds=rng.randrange(3)),
                    hour_start,
                ]
            )
        if table == "csv_records" and rng.random() < 0.05:
            row["raw_text"] = row["raw_text"][: rng.randrange(len(row["raw_text"]))]
    allow_duplicates = table in ("issue_pages", "push_files", "project_sample")
    return rows + rng.choices(rows, k=len(rows) // 5 * allow_duplicates)


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.02:
        return rng.choice(
            [
                None,
                (
                    ""
                    if isinstance(value, str)
                    else math.nan if isinstance(value, float) else None
                ),
            ]
        )
    if isinstance(value, dict):
        return {field: _corrupt_value(item, rng) for field, item in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(item, rng) for item in value]
    return value
