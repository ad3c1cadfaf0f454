"""Deduplicate messages and restore publish order over an unordered, at-least-once transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery

from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import cached, stage
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken
from clinicflow.sources.topics import FileTopic, deduplicate_deliveries
from clinicflow.streaming.job import Job

_RECEIPT_SCHEMA = (
    "writer string, sequence_no bigint, first_delivery bigint, released_by bigint"
)


def start_ordered_delivery(
    deliveries: DataFrame, sink: FileTopic, job: Job
) -> StreamingQuery:
    """Publish each message as soon as it and all earlier messages from its writer have arrived.

    Each writer's sequence numbers start at 1, and writers never block each other. Out-of-order
    messages are buffered until the gap is filled, with no timeout. Unsequenced messages from other
    producers are published immediately. Any number of jobs can consume ``sink``. The state holds
    the buffered messages and one row per writer with the last released sequence number.
    """
    sink.create()
    receipt_columns = schemas.to_struct_type(_RECEIPT_SCHEMA).names

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("held").ensure(schemas.DELIVERIES)
        if state.has(token):
            return
        last_released = (
            state.read().filter("delivery_no IS NULL").select("writer", "sequence_no")
        )
        with cached(batch):
            sequenced = batch.filter("sequence_no IS NOT NULL")
            pending = sequenced.unionByName(
                state.read().filter("delivery_no IS NOT NULL")
            )
            candidates = stage(_with_releasing_delivery(pending, last_released))
            released = candidates.filter("released_by IS NOT NULL")
            unsequenced = batch.filter("sequence_no IS NULL").withColumn(
                "released_by", col("delivery_no")
            )
            output = released.unionByName(unsequenced).withColumnRenamed(
                "delivery_no", "first_delivery"
            )
            sink.publish(output, token, beside=receipt_columns)
        by_writer = (
            released.select(*last_released.columns)
            .union(last_released)
            .groupBy("writer")
        )
        new_last_released = by_writer.agg(F.max("sequence_no").alias("sequence_no"))
        buffered = candidates.filter("released_by IS NULL").drop("released_by")
        state.replace(
            buffered.unionByName(new_last_released, allowMissingColumns=True), token
        )

    return job.start(deliveries, process_batch)


def read_released_messages(sink: FileTopic) -> DataFrame:
    """Read the sink's messages, each with its first delivery and the delivery that released it."""
    reader = sink.spark.read.schema(f"{schemas.MESSAGES}, {_RECEIPT_SCHEMA}")
    return reader.option("recursiveFileLookup", True).parquet(sink.path)


def _with_releasing_delivery(
    deliveries: DataFrame, last_released: DataFrame
) -> DataFrame:
    """Return unreleased messages with the delivery that unblocks each, or null if a gap remains."""
    deduplicated = deduplicate_deliveries(deliveries)
    progress = last_released.toDF("writer", "done")
    with_progress = lookup_join(
        deduplicated, progress, ["writer"], spread_by=["sequence_no"], like=deliveries
    )
    messages = stage(with_progress.fillna(0, ["done"]).filter("sequence_no > done"))
    scanned = ordered.scan(
        messages,
        ["sequence_no"],
        ["writer"],
        place=ordered.position(),
        waited_for=ordered.preceding_max("delivery_no"),
    )
    is_contiguous = col("sequence_no") == col("done") + col("place")
    released_by = when(is_contiguous, greatest("delivery_no", "waited_for"))
    return scanned.select(*deliveries.columns, released_by.alias("released_by"))
