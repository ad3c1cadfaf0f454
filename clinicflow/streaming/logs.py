"""Streaming jobs for container logs. Each container's lines must arrive in order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clinicflow.operators.joins import lookup_join
from clinicflow.plans.logs import entries, reports
from clinicflow.plans.logs.entries import CONTAINER_KEYS, MAX_AGE
from clinicflow.scratch import cached, stage
from clinicflow.sources import schemas
from clinicflow.sources.exports import stream_parquet
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.streaming.job import Job

_ERROR_RATES_SCHEMA = "app string, hour_start timestamp, entries bigint, error_entries bigint, error_share double"
_STREAM_KEYS = [*CONTAINER_KEYS, "log_stream"]
_PROGRESS_SCHEMA = (
    "pod_uid string, container string, log_stream string, line_no bigint, "
    "waiting struct<line_no: bigint, batch: bigint>"
)


def start_log_ingest(
    log_folder: str,
    pods: DataFrame,
    store_path: str,
    job: Job,
    max_age: timedelta = MAX_AGE,
) -> StreamingQuery:
    """Append labelled log entries from known containers to a table partitioned by date.

    ``log_folder`` holds collected lines as Parquet, such as the output of `collect_logs`. Entries
    older than ``max_age`` when first read are quarantined.
    """
    Table(job.spark, store_path, partition_by="log_date").ensure(entries.STORE_SCHEMA)

    def write_entries(labelled: DataFrame, token: WriteToken) -> None:
        too_old = labelled.filter("fate = 'too_old'").withColumnRenamed(
            "fate", "reason"
        )
        job.quarantine().append(too_old, token)
        Table(job.spark, store_path).append(entries.to_store_rows(labelled), token)

    return _start_entry_stream(log_folder, pods, max_age, job, write_entries)


def start_error_rates(
    log_folder: str,
    pods: DataFrame,
    table_path: str,
    job: Job,
    max_age: timedelta = MAX_AGE,
) -> StreamingQuery:
    """Maintain hourly entry counts, error counts and error rates per app, including late entries."""
    keys = ["app", "hour_start"]
    count_columns = ["entries", "error_entries"]
    Table(job.spark, table_path, key=keys).ensure(_ERROR_RATES_SCHEMA)

    def upsert_rates(labelled: DataFrame, token: WriteToken) -> None:
        rates = Table(job.spark, table_path)
        batch_counts = reports.count_errors_per_hour(entries.to_store_rows(labelled))
        prior_counts = (
            rates.read().join(batch_counts, keys, "left_semi").drop("error_share")
        )
        totals = (
            batch_counts.unionByName(prior_counts)
            .groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in count_columns])
        )
        error_share = col("error_entries") / col("entries")
        rates.append(totals.withColumn("error_share", error_share), token)

    return _start_entry_stream(log_folder, pods, max_age, job, upsert_rates)


def _start_entry_stream(
    log_folder: str,
    pods: DataFrame,
    max_age: timedelta,
    job: Job,
    handler: Callable[[DataFrame, WriteToken], None],
) -> StreamingQuery:
    """Reassemble log entries and pass each batch's complete entries to ``handler``.

    The state has one row per container and stream, with its last line number and the location of its
    first pending fragment. Fragments are written once and reread only by the batch that completes
    them. Lines resent by the collector are indistinguishable from late lines, so both are quarantined
    as ``out_of_order``.
    """

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("progress").ensure(_PROGRESS_SCHEMA)
        fragments = job.table("pieces")
        if state.has(token):
            return
        progress = state.read()
        batch_no = state.notes.get("batches", 0)
        with cached(batch):
            last_read = progress.groupBy(*CONTAINER_KEYS).agg(
                F.max("line_no").alias("_last_read")
            )
            with_last_read = lookup_join(
                batch, last_read, CONTAINER_KEYS, spread_by=["line_no"]
            )
            out_of_order = with_last_read.filter("line_no <= _last_read").drop(
                "_last_read"
            )
            job.quarantine().append(
                out_of_order.withColumn("reason", lit("out_of_order")),
                WriteToken(f"{token.writer}-lines", token.position),
            )
            new_lines = with_last_read.filter(
                "_last_read IS NULL OR line_no > _last_read"
            ).drop("_last_read")
            if batch_no:
                new_lines = _union_pending_fragments(
                    new_lines,
                    fragments.read().filter(col("batch") < batch_no),
                    progress,
                )
            merged = stage(entries.merge_fragments(new_lines, like=batch))
        handler(
            entries.extract_complete_entries(
                entries.with_labels(merged, pods, merged, max_age)
            ),
            token,
        )

        processed = merged.drop("pieces").withColumn(
            "batch", lit(batch_no).cast("bigint")
        )
        fragments.append(processed.filter("is_partial"), token)
        state.replace(
            _advance_progress(progress, processed), token, batches=batch_no + 1
        )

    lines = stream_parquet(job.spark, log_folder, schemas.LOG_LINES)
    return job.start(entries.parse_lines(lines), process_batch)


def _union_pending_fragments(
    new_lines: DataFrame, fragments: DataFrame, progress: DataFrame
) -> DataFrame:
    """Union ``new_lines`` with the stored ``fragments`` that they complete."""
    completing_streams = (
        new_lines.filter("NOT is_partial").select(_STREAM_KEYS).distinct()
    )
    pending = (
        progress.filter("waiting IS NOT NULL")
        .join(completing_streams, _STREAM_KEYS)
        .drop("line_no")
    )
    min_batch = pending.agg(F.min("waiting.batch")).first()[0]
    if min_batch is None:
        return new_lines
    recent = lookup_join(
        fragments.filter(col("batch") >= min_batch),
        stage(pending),
        _STREAM_KEYS,
        ["line_no"],
        "inner",
    )
    return new_lines.union(
        recent.filter("line_no >= waiting.line_no").select(new_lines.columns)
    )


def _advance_progress(progress: DataFrame, processed: DataFrame) -> DataFrame:
    """Return each stream's ``progress`` updated with a batch's ``processed`` entries and fragments."""
    is_partial = col("is_partial")
    still_pending = when(count_if(~is_partial) == 0, F.min("waiting"))
    newly_pending = F.min(when(is_partial, struct("line_no", "batch")))
    first_pending = coalesce(still_pending, newly_pending)
    return (
        progress.unionByName(processed, allowMissingColumns=True)
        .groupBy(_STREAM_KEYS)
        .agg(F.max("line_no").alias("line_no"), first_pending.alias("waiting"))
    )
