"""Builders for hand-made input rows. All people, repositories and addresses in the tests are made up."""

from __future__ import annotations

import gzip
import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.sources.tables import SCHEMAS

SITE_URL = "https://forge.example"
_ids = itertools.count(1)


def at(text: str) -> datetime:
    """A UTC instant from ISO text without an offset."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(
    kind: str | None,
    when: str | datetime | None,
    login: str | None = "ann",
    repo: str | None = "ann/app",
    **fields,
) -> dict:
    """A stored event in the later archive format; ids rise in the order of the calls."""
    owner, _, name = (repo or "").partition("/")
    repository = {
        "url": f"{SITE_URL}/{repo}",
        "owner": owner,
        "name": name,
        **fields.pop("repository", {}),
    }
    return {
        "event_id": next(_ids),
        "loaded_at": at("2014-01-20"),
        "type": kind,
        "created_at": at(when) if isinstance(when, str) else when,
        "actor_text": login,
        "repository": repository if repo else None,
        "payload": {},
        **fields,
    }


def push(
    when: str | datetime | None,
    login: str | None = "ann",
    repo: str | None = "ann/app",
    size: int | None = 1,
    **fields,
) -> dict:
    """A push of ``size`` commits."""
    return event(
        "PushEvent",
        when,
        login,
        repo,
        payload={"size": size, **fields.pop("payload", {})},
        **fields,
    )


def follow(
    when: str | None,
    login: str | None,
    target: str | None,
    followers: int | None = None,
) -> dict:
    """``login`` starts to follow ``target``."""
    return event(
        "FollowEvent",
        when,
        login,
        None,
        payload={"target": {"login": target, "followers": followers}},
    )


def issue_url(issue: int, repo: str = "ann/app") -> str:
    """The address of an issue's page."""
    return f"{SITE_URL}/{repo}/issues/{issue}"


def make_issue_event(
    issue: int,
    action: str | None,
    when: str | datetime | None,
    repo: str = "ann/app",
    login: str = "ann",
) -> dict:
    """One step in an issue's history."""
    payload = {"action": action, "number": issue}
    return event(
        "IssuesEvent",
        when,
        login,
        repo,
        url=issue_url(issue, repo),
        payload_issue=issue,
        payload=payload,
    )


def tracked(*repos: str) -> list[dict]:
    """A list of tracked repositories."""
    return [
        dict(
            zip(
                ("list_id", "repository_url", "repository_owner", "repository_name"),
                (place, f"{SITE_URL}/{repo}", *repo.split("/")),
            )
        )
        for place, repo in enumerate(repos)
    ]


def make_http_capture(status: int = 200, **fields) -> dict:
    """A stored HTTP answer, later than all made before."""
    return {"capture_id": next(_ids), "status": status, **fields}


def page(
    issue: int,
    opened: tuple | None = None,
    closed: tuple | None = None,
    repo: str = "ann/app",
) -> dict:
    """A capture of an issue's page that shows any opening and closing, each as (login, time text)."""
    shown = (
        '<a class="author">{}</a><time class="js-relative-date" datetime="{}"></time>'
    )
    html = shown.format(*opened or ("", ""))
    html += (
        f'<div class="discussion-event-status-closed">{shown.format(*closed)}</div>'
        if closed
        else ""
    )
    return make_http_capture(url=issue_url(issue, repo), html=html)


def make_gzip_archive(*values: str | dict) -> bytes:
    """An archive of JSON objects and literal text."""
    return gzip.compress(
        "".join(
            value if isinstance(value, str) else json.dumps(value) for value in values
        ).encode()
    )


def make_archive_file_rows(**contents: bytes) -> list[dict]:
    """Downloaded archives by path."""
    return [
        {"path": path, "fetched_at": at("2012-06-01"), "content": content}
        for path, content in contents.items()
    ]


def csv_records(kind: str, *texts: str, first_id: int = 1) -> list[dict]:
    """The records of one CSV file, the first being its header."""
    return [
        {
            "record_id": first_id + n,
            "kind": kind,
            "file_name": f"{kind}.csv",
            "record_no": n + 1,
            "raw_text": text,
        }
        for n, text in enumerate(texts)
    ]


def make_javascript_push(
    when: str | None,
    sha1: str | None,
    login: str = "ann",
    repo: str = "ann/app",
    size: int = 1,
) -> dict:
    """A push of a commit that can be measured."""
    return push(
        when,
        login,
        repo,
        size,
        payload={"head": sha1},
        repository={"language": "JavaScript"},
    )


def make_quality_run(sha1: str, *files: tuple, repo: str = "ann/app") -> dict:
    """A run of the complexity tool with (sloc, density, maintainability) per file; without files it failed."""
    reports = [
        {
            "maintainability": index,
            "aggregate": {"sloc": sloc, "cyclomatic_density": density},
        }
        for sloc, density, index in files
    ]
    commit = {"repository_url": f"{SITE_URL}/{repo}", "sha1": sha1}
    return {
        "report_id": next(_ids),
        **commit,
        "clone_dir": "",
        "reports": reports or None,
    }


def make_member_added_event(
    when: str | None, member: str, repo: str = "ann/app"
) -> dict:
    """A collaborator is added to a repository."""
    return event("MemberEvent", when, "admin", repo, payload={"member": member})


def reimported(row: dict) -> dict:
    """An event as a second import stores it."""
    return {**row, "event_id": next(_ids)}


def read_rows(data_dir: str, name: str) -> list[dict]:
    """An input table as dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Add one file to each given table; the other tables are created empty if they do not exist."""
    for name, columns in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(columns))
            )
            # A running stream must not see half a file; it ignores names that start with a dot.
            pq.write_table(rows, path / ".arriving")
            (path / ".arriving").rename(path / f"part-{next(_ids):09}.parquet")
    return str(folder)
