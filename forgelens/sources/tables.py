"""Schemas and readers for the input tables.

A table is either ``<data_dir>/<name>.parquet`` (a file or a directory) or, failing that, a job output table
of that name in ``data_dir``. A comma-separated list of directories is searched in order, which allows
jobs to be chained: ``cleaned,raw`` falls back to ``raw`` for any table missing from ``cleaned``.
An entry such as ``archive_events=imports/issues`` aliases a table name to another table in a given directory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelens.sources.files import StoragePath
from forgelens.sources.outputs import MissingTableError, Output
from forgelens.sources.scratch import create_small_dataframe

UNLIMITED_FILE_AGE = "36500d"

_PERSON_SCHEMA = "struct<login: string, followers: bigint, repos: bigint>"

# Unified event schema covering every historical archive format.
EVENT_FIELDS = f"""
    type string, created_at timestamp, url string,
    actor struct<login: string>, actor_text string, actor_attributes struct<login: string>,
    repo struct<url: string, name: string>,
    repository struct<
        url: string, owner: string, name: string, id: bigint, language: string,
        stargazers: bigint, watchers: bigint, forks: bigint, size: bigint, open_issues: bigint,
        fork: boolean, private: boolean, has_wiki: boolean, has_issues: boolean, has_downloads: boolean,
        description: string, homepage: string, organization: string, master_branch: string,
        created_at: string, pushed_at: string>,
    target {_PERSON_SCHEMA}, head struct<repo: struct<url: string>>, payload_issue bigint,
    payload struct<
        action: string, number: bigint, size: bigint, head: string, object: string, ref_type: string,
        actor: string, repo: string, member: string, target: {_PERSON_SCHEMA}, pull_request: struct<commits: bigint>>
"""

SCHEMAS = {
    "archive_events": f"event_id bigint, loaded_at timestamp, {EVENT_FIELDS}",
    "archive_files": "path string, fetched_at timestamp, content binary",
    "csv_files": "file_name string, content binary",
    "csv_records": "record_id bigint, kind string, file_name string, record_no bigint, raw_text string",
    "tracked_repos": "list_id bigint, repository_owner string, repository_url string, repository_name string",
    "issue_pages": "capture_id bigint, url string, status int, html string",
    "issue_labels": """
        label_doc_id bigint, issue bigint, number bigint,
        repository_owner string, repository_name string, repository_url string,
        owner string, name string, url string, labels array<string>""",
    "push_files": "capture_id bigint, push_url string, status int, files array<struct<filename: string>>",
    "usage_profiles": """
        capture_id bigint, user_name string, status int, timezone int,
        usage struct<day: array<bigint>, events: array<struct<type: string, day: array<bigint>>>>""",
    "quality_reports": """
        report_id bigint, repository_url string, sha1 string, clone_dir string,
        reports array<struct<path: string, maintainability: double, aggregate: struct<
            sloc: bigint, cyclomatic: bigint, cyclomatic_density: double,
            halstead: struct<difficulty: double, volume: double, effort: double, bugs: double, time: double>>>>""",
    "projects": """
        id bigint, url string, repository_url string, stargazers_count bigint, repository_fork string,
        repository_has_wiki string, repository_has_issues string, repository_has_downloads string""",
    "project_sample": """
        repo_id bigint, repository_url string, average_work_for_company double, average_followers double""",
    "language_responses": """
        capture_id bigint, full_name string, status int, final_url string, api_url string, body string""",
}


@dataclass(frozen=True)
class Table:
    """A table's location and declared schema. It is plain Parquet if ``is_plain``, otherwise a job output table."""

    spark: SparkSession
    folder: str
    name: str
    columns: str
    is_plain: bool = False

    def paths(self) -> list[str]:
        """Return the files or directories that currently make up the table."""
        if self.is_plain:
            return [f"{self.folder}/{self.name}.parquet"]
        return Output(self.spark, self.folder).paths(self.name)

    def read(self, *optional_cols: str) -> DataFrame:
        """Read the declared columns, plus any ``optional_cols`` present in a job output table."""
        if self.is_plain:
            return self.spark.read.schema(self.columns).parquet(*self.paths())
        df = Output(self.spark, self.folder).read(self.name)
        extra_cols = [name for name in optional_cols if name in df.columns]
        return df.select(*StructType.fromDDL(self.columns).names, *extra_cols)

    def stream(
        self, files_per_batch: int, *optional_cols: str, finished: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``read``, but as a file stream with no limit on file age.

        For a job output table, the stream covers the runs committed so far and skips listing ``finished`` paths.
        """
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.is_plain:
            # Use a glob so the path can also be a single file, which a streaming source otherwise rejects.
            return reader.schema(self.columns).parquet(
                f"{self.folder}/{{{self.name}}}.parquet"
            )
        output = Output(self.spark, self.folder)
        base_path = f"{self.folder}/{self.name}"
        extra_fields = [
            field for field in output.columns(self.name) if field.name in optional_cols
        ]
        schema = StructType([*StructType.fromDDL(self.columns), *extra_fields])
        paths = output.paths(self.name)
        run_dirs = ",".join(
            path.rpartition("/")[2]
            for path in sorted(set(paths) - set(finished)) or paths[-1:]
        )
        return (
            reader.schema(schema)
            .option("basePath", base_path)
            .parquet(f"{base_path}/{{{run_dirs}}}")
            .select(*schema.names)
        )


def _find_table_or_none(
    spark: SparkSession, data_dir: str, name: str, schema: str = ""
) -> Table | None:
    for entry in str(data_dir).split(","):
        alias = re.fullmatch(r"(\w+)=(.+)/([^/]+)", entry)
        if alias and alias[1] != name:
            continue
        folder, stored_as = alias.group(2, 3) if alias else (entry, name)
        is_plain = StoragePath(spark, f"{folder}/{stored_as}.parquet").exists()
        if is_plain or Output(spark, folder).has(stored_as):
            return Table(spark, folder, stored_as, schema, is_plain)
    return None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in any of the directories in ``data_dir``."""
    return _find_table_or_none(spark, data_dir, name) is not None


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast with a ``MissingTableError`` that lists every missing table."""
    missing = [name for name in names if not has_table(spark, data_dir, name)]
    if missing:
        raise MissingTableError(f"missing in {data_dir}: {', '.join(missing)}")


def find_table(
    spark: SparkSession, data_dir: str, name: str, stored_as: str | None = None
) -> Table:
    """Locate an input table; ``stored_as`` is its name on disk if that differs."""
    table = _find_table_or_none(spark, data_dir, stored_as or name, SCHEMAS[name])
    if table is None:
        raise MissingTableError(f"missing in {data_dir}: {stored_as or name}")
    return table


def read_table(
    spark: SparkSession, data_dir: str, name: str, stored_as: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema."""
    return find_table(spark, data_dir, name, stored_as).read()


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it does not exist yet."""
    table = _find_table_or_none(spark, data_dir, name, SCHEMAS[name])
    return table.read() if table else create_small_dataframe(spark, [], SCHEMAS[name])
