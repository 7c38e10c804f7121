"""Write a stream to an output directory with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from forgelens.functions.times import iso_text
from forgelens.operators.events import CURRENT_REPO, EVENT_PARTITIONS
from forgelens.sources.files import StoragePath
from forgelens.sources.outputs import Output, Run
from forgelens.sources.scratch import short_lived
from forgelens.sources.tables import Table

FILES_PER_BATCH = 1000

BatchWriter = Callable[[DataFrame, Run], object]


@dataclass(frozen=True)
class Sink:
    """A stream's output directory and main ``table``, which also names its checkpoint.

    ``mode`` is the stream's output mode.
    """

    output: Output
    table: str
    poll_seconds: int | None = None
    mode: str = "update"
    _finished: dict[Table, list[str]] = field(default_factory=dict)

    def follow(
        self,
        sources: Sequence[Table],
        files_per_batch: int,
        query: Callable[..., DataFrame],
        write_batch: BatchWriter,
    ) -> None:
        """Stream ``sources``, including any ``EVENT_PARTITIONS`` and ``CURRENT_REPO``, and ``consume`` the query.

        For tables written by another job, only published runs may be read. The query is therefore restarted
        from its checkpoint whenever new runs are published, and lists only those runs.
        """

        def open_streams() -> Iterator[DataFrame]:
            for source in sources:
                processed_paths = self._finished.get(source, ())
                yield source.stream(
                    files_per_batch,
                    CURRENT_REPO,
                    *EVENT_PARTITIONS,
                    finished=processed_paths,
                )

        def write_with_lineage(batch: DataFrame, run: Run) -> None:
            write_batch(batch, run)
            run.report(**lineage)

        job_sources = [source for source in sources if not source.is_plain]
        while True:
            paths = {source: source.paths() for source in job_sources}
            if paths != self._finished or len(job_sources) < len(sources):
                lineage = self._checked_origins(paths)
                (replace(self, poll_seconds=None) if job_sources else self).consume(
                    query(*open_streams()), write_with_lineage
                )
                self._finished.update(paths)
            if self.poll_seconds is None or not job_sources:
                break
            time.sleep(self.poll_seconds)
        if not self.output.has(self.table):
            # Sources without files never trigger a batch, so write an empty one to create the table.
            with self.output.run() as run:
                write_batch(query(*(source.read().limit(0) for source in sources)), run)

    def _checked_origins(self, paths: dict[Table, list[str]]) -> dict[str, str]:
        """Return a report entry with each job-written source's first run. Raise if any changed since the first batch."""
        report_key = f"{self.table}_source"
        first_runs = ",".join(runs[0].rpartition("/")[2] for runs in paths.values())
        if paths and self.output.report().get(report_key, first_runs) != first_runs:
            source_names = " or ".join(source.name for source in paths)
            raise ValueError(
                f"{source_names} was replaced, so its rows would count twice; use a new out_dir"
            )
        return {report_key: first_runs} if paths else {}

    def consume(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        afterwards: Callable[[], object] | None = None,
    ) -> None:
        """Publish one run per batch of new or changed rows, calling the optional ``afterwards`` callback after each.

        The batch ID is published together with the tables. If the job stops between publishing a batch
        and checkpointing it, Spark replays that batch, which is then evaluated only to rebuild the state.
        """
        batch_id_key = f"{self.table}_batch"
        checkpoint = f"{self.output.folder}/_checkpoints/{self.table}"
        if (
            batch_id_key in self.output.report()
            and not StoragePath(self.output.spark, checkpoint).exists()
        ):
            raise ValueError(
                f"{checkpoint} is gone, so the stream cannot tell what it has read; use a new out_dir"
            )

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self.output.report().get(batch_id_key, -1):
                batch.write.format("noop").mode("append").save()
                return
            with short_lived(self.output.spark), self.output.run() as run:
                write_batch(batch, run)
                run.report(**{batch_id_key: batch_id})
            if afterwards:
                afterwards()

        polling_trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        writer = stream.writeStream.trigger(
            **({"availableNow": True} if self.poll_seconds is None else polling_trigger)
        )
        writer = writer.option("checkpointLocation", checkpoint).outputMode(self.mode)
        writer.foreachBatch(publish_batch).start().awaitTermination()

    def upserting(self, *keys: str) -> BatchWriter:
        """Return a writer that upserts each batch into the table on ``keys``."""
        return lambda batch, run: run.upsert(self.table, batch, keys)

    def farthest(self, timestamp_col: str) -> dict[str, Column]:
        """Return a high-water mark metric: the maximum timestamp across this batch and all previous batches."""
        report_key = f"{self.table}_farthest_at"
        return {
            report_key: greatest(
                iso_text(F.max(timestamp_col)),
                lit(self.output.report().get(report_key)),
            )
        }
