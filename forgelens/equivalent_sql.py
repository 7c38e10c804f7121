"""Reference DuckDB SQL for each job's expected output, stored in the ``sql`` directory next to the job.

The statements favor readability over scalability, and the tests compare each job against its statement.
A ``-- uses: a, b`` line declares dependencies on other statements, which the file reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = [files("forgelens.plans") / "sql", files("forgelens.streaming") / "sql"]


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    )


def build_statement(name: str) -> str:
    """Build a query with its dependencies as CTEs. Input tables must be registered as views under their names."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql_files = [
        file for sql_dir in _SQL_DIRS if (file := sql_dir / f"{name}.sql").is_file()
    ]
    if not sql_files:
        raise KeyError(f"no SQL for {name}")
    sql = sql_files[0].read_text(encoding="utf-8")
    for dependency in re.findall(
        r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    ):
        if dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql
