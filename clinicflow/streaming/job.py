"""Execution, checkpointing and recovery for streaming jobs.

Order-independent aggregations use Spark's state store. Order-dependent state does not: each
state-store key is processed by a single task, and the running totals here have a single key or a
heavily skewed one. Those jobs apply the parallel batch operators to each micro-batch and persist
their state in a table. Every write is tagged with the batch's `WriteToken`, and the state is written
last, so a replayed batch sees the same state and skips the writes it has already committed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clinicflow.scratch import scope
from clinicflow.sources.locations import Location
from clinicflow.sources.tables import ConcurrentModificationError, WriteToken, Table

_MAX_ATTEMPTS_PER_BATCH = 5


@dataclass(frozen=True)
class Job:
    """A streaming job with a dedicated ``folder`` for its checkpoint, state and quarantine.

    With an ``interval`` such as ``"10 seconds"``, the job runs until stopped. Without one, it
    processes the available data and exits. Restarting with the same folder resumes the job.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", key=key)

    def quarantine(self) -> Table:
        """Return the table of rejected input rows, each with a ``reason``."""
        return self.table("quarantine")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.folder}/checkpoint"
        return stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, WriteToken], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch, retrying on concurrent write conflicts.

        Rows with a non-null ``reason`` are counted as rejected in the query's progress reports.
        """
        if "reason" in stream.columns:
            stream = stream.observe("input", count("reason").alias("rejected"))

        @cache
        def get_query_id() -> str:
            """Read the query id from the checkpoint, so it has the same lifetime as the batch ids."""
            metadata = Location(self.spark, f"{self.folder}/checkpoint/metadata")
            return json.loads(metadata.read_text())["id"]

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            for attempts_left in reversed(range(_MAX_ATTEMPTS_PER_BATCH)):
                try:
                    with scope():
                        return handler(batch, WriteToken(get_query_id(), batch_id))
                except ConcurrentModificationError:
                    if not attempts_left:
                        raise

        return self.writer(stream).outputMode(mode).foreachBatch(run_batch).start()

    def keep_rows(
        self, aggregate: DataFrame, path: str, key: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate into a table by ``key``."""
        Table(self.spark, path, key=key).ensure(aggregate.schema)
        return self.start(
            aggregate, lambda batch, _: Table(self.spark, path).append(batch), "update"
        )

    def keep_result(
        self, aggregate: DataFrame, path: str, initial: DataFrame
    ) -> StreamingQuery:
        """Overwrite a table, seeded with ``initial``, with a small streaming aggregate on each batch."""
        table = Table(self.spark, path)
        if not table.exists:
            table.replace(initial)
        return self.start(
            aggregate,
            lambda batch, _: Table(self.spark, path).replace(batch),
            "complete",
        )
