"""Commit log for an output directory that stays cheap to load regardless of the number of runs.

Run n reserves its number with the marker file ``n.started`` and commits by writing ``n.json``. Periodically,
the marker holds a snapshot of all earlier runs. Readers find the latest snapshot by binary search and
replay only the few commit records after it. Files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from forgelens.sources.files import StoragePath

RUNS_PER_SUMMARY = 32


class RunLog:
    """Cumulative state of all committed runs: the latest metrics (``figures``) and per-table changes (``tables``).

    Changes are keyed by run number, starting from the table's last replacement. Only the latest keeps the schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._last_started = self._last_applied = 0
        self.figures: dict[str, Any] = {}
        self.tables: dict[str, dict[int, dict]] = {}

    def caught_up(self) -> RunLog:
        """Replay the runs committed since the last call and return this log."""
        if not self._last_started:
            self._read_summary()
        for run_number in count(max(self._last_started, 1)):
            if not self._claim(run_number).exists():
                break
            self._last_started = run_number
            if (
                run_number > self._last_applied
                and (commit_file := self._file(f"{run_number}.json")).exists()
            ):
                self._apply(run_number, json.loads(commit_file.read_text()))
        return self

    def start(self) -> int:
        """Reserve the next run number. Earlier runs that are still uncommitted are considered abandoned."""
        run_number = self.caught_up()._last_started + 1
        if run_number % RUNS_PER_SUMMARY:
            self._claim(run_number).create()
        else:
            self._write_at_once(
                self._claim(run_number), {"report": self.figures, "tables": self.tables}
            )
        return run_number

    def publish(
        self, run_number: int, metrics: dict[str, Any], changes: dict[str, dict]
    ) -> None:
        """Commit a run by recording its metrics and table changes."""
        self._write_at_once(
            self._file(f"{run_number}.json"), {"report": metrics, "tables": changes}
        )

    def _apply(self, run_number: int, record: dict) -> None:
        self._last_applied = run_number
        self.figures |= record["report"]
        for name, change in record["tables"].items():
            if change["mode"] == "replace" or name not in self.tables:
                self.tables[name] = {}
            else:
                next(reversed(self.tables[name].values())).pop("schema", None)
            self.tables[name][run_number] = change

    def _read_summary(self) -> None:
        def is_snapshot_missing(index: int) -> bool:
            return not self._claim(index * RUNS_PER_SUMMARY).exists()

        upper_bound = next(
            1 << exponent for exponent in count() if is_snapshot_missing(1 << exponent)
        )
        run_number = (
            bisect_left(range(1, upper_bound), True, key=is_snapshot_missing)
            * RUNS_PER_SUMMARY
        )
        if run_number and (text := self._claim(run_number).read_text()):
            snapshot = json.loads(text)
            self._last_started, self.figures = run_number, snapshot["report"]
            for name, changes in snapshot["tables"].items():
                self.tables[name] = {
                    int(run): change for run, change in changes.items()
                }

    def _write_at_once(self, target: StoragePath, content: dict) -> None:
        temp_file = self._file(f"{uuid.uuid4().hex}.draft")
        temp_file.create(json.dumps(content))
        temp_file.rename_to(target)

    def _claim(self, run_number: int) -> StoragePath:
        return self._file(f"{run_number}.started")

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/{name}")
