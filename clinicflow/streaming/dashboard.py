"""Streaming jobs that update the portal's live dashboards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clinicflow.functions import json_fields
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.functions.text import first_non_empty, is_non_empty
from clinicflow.operators import frequent, ordered
from clinicflow.operators.joins import build_pushdown_filter
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.plans.dashboard import figures
from clinicflow.scratch import cached, stage
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import StartingOffsets, Topic
from clinicflow.streaming.job import Job


def start_relay(
    results: Topic, serving_folder: str, job: Job, start: StartingOffsets = "latest"
) -> StreamingQuery:
    """Copy each non-empty message, unparsed, to a Parquet table that can be read at any time."""
    messages = results.stream(job.folder, start).filter(is_non_empty("payload"))
    return job.writer(messages).format("parquet").start(serving_folder)


def start_metrics_panel(results: Topic, panel_path: str, job: Job) -> StreamingQuery:
    """Maintain a single-row table with the latest total and hourly rate."""
    initial_panel = figures.metrics_panel(
        schemas.empty_dataframe(job.spark, schemas.MESSAGES)
    )
    return job.keep_result(
        figures.metrics_panel(results.stream(job.folder)), panel_path, initial_panel
    )


def start_overlay(
    results: Topic, summary: DataFrame, table_path: str, job: Job
) -> StreamingQuery:
    """Maintain a single-row table of the stored ``summary`` with live updates applied."""
    summary_row = summary.first()

    def apply_updates(messages: DataFrame) -> DataFrame:
        return figures.overlay(summary_row, figures.get_latest_update_values(messages))

    initial_summary = apply_updates(
        schemas.empty_dataframe(job.spark, schemas.MESSAGES)
    )
    return job.keep_result(
        apply_updates(results.stream(job.folder)), table_path, initial_summary
    )


def start_updates(bookings: Topic, results: Topic, job: Job) -> StreamingQuery:
    """Publish the booking count and the most-booked doctor after every created event.

    Counts only increase, so the leader at any offset is the doctor with the highest running count
    so far. This allows two parallel scans instead of a sequential pass. Ties go to the lowest id.
    Each batch needs only the previous total and leader, plus the counts for doctors in that batch.
    """

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("counts", ["doctor_id"]).ensure(
            "doctor_id string, bookings bigint"
        )
        if state.has(token):
            return
        with cached(batch):
            # Seed the scan with one prior-count row per doctor; its null offset sorts first.
            prior_counts = state.read().filter(
                build_pushdown_filter(batch, "doctor_id")
            )
            rows = batch.unionByName(prior_counts, allowMissingColumns=True)
            doctor_ordering = ordered.BlockOrdering(
                batch, ["msg_offset"], ["doctor_id"]
            )
            running_counts = doctor_ordering.scan(
                rows, reached=ordered.total("bookings")
            )
            batch_counts = stage(running_counts.filter("msg_offset IS NOT NULL"))
        seeded_counts = batch_counts.unionByName(
            _load_count_summary(state), allowMissingColumns=True
        )
        running_summary = ordered.BlockOrdering(batch_counts, ["msg_offset"]).scan(
            seeded_counts,
            total=ordered.total("bookings"),
            leader=ordered.lowest(_leader_sort_key()),
        )
        payload = json_fields.build_json_object(
            type=lit(figures.UPDATE_TYPE),
            totalAppointments=col("total"),
            popularDoctor=col("leader.doctor_id"),
        )
        with cached(running_summary.filter("msg_offset IS NOT NULL")) as updates:
            results.publish(updates.withColumn("payload", payload), token)
            job.table("updates").append(
                updates.select(
                    "msg_offset",
                    col("total").alias("total_appointments"),
                    col("leader.doctor_id").alias("popular_doctor"),
                    coalesce_zero(-col("leader.deficit")).alias("popular_count"),
                ),
                token,
            )
        updated_counts = batch_counts.groupBy("doctor_id").agg(
            F.max("reached").alias("bookings")
        )
        state.append(
            updated_counts,
            token,
            standing=list(_summarize_counts(seeded_counts).first()),
        )

    created_events = filter_created_messages(bookings.stream(job.folder)).select(
        "msg_offset",
        "arrival_ts",
        first_non_empty("doctor_id").alias("doctor_id"),
        lit(1).cast("bigint").alias("bookings"),
    )
    return job.start(created_events, process_batch)


def _leader_sort_key() -> Column:
    """Build a sort key of descending count, then doctor id. Null for bookings without a doctor."""
    sort_key = struct((-col("reached")).alias("deficit"), "doctor_id")
    return when(col("doctor_id").isNotNull(), sort_key)


def _summarize_counts(counts: DataFrame) -> DataFrame:
    """Return one row with total ``bookings``, the top ``doctor_id`` and their count (``reached``)."""
    summary = counts.agg(
        F.sum("bookings").alias("bookings"), F.min(_leader_sort_key()).alias("leader")
    )
    return summary.select(
        "bookings", "leader.doctor_id", (-col("leader.deficit")).alias("reached")
    )


def _load_count_summary(state: Table) -> DataFrame:
    """Load the summary from the table's notes, falling back to `_summarize_counts` of its rows."""
    summary = _summarize_counts(state.read().withColumn("reached", col("bookings")))
    if "standing" not in state.notes:
        return summary
    saved_fields = zip(state.notes["standing"], summary.dtypes)
    return state.spark.range(1).select(
        [lit(v).cast(dtype).alias(name) for v, (name, dtype) in saved_fields]
    )


def read_published_updates(job: Job) -> DataFrame:
    """Read the updates published by `start_updates`, plus the leader's count that the messages omit."""
    schema = "msg_offset bigint, total_appointments bigint, popular_doctor string, popular_count bigint"
    return job.table("updates").ensure(schema).read()


def start_busiest_doctors(
    bookings: Topic, summary_path: str, job: Job, max_error: float = 0.0005
) -> StreamingQuery:
    """Maintain per-doctor booking estimates that undercount by at most ``max_error`` of all bookings.

    The summary has at most ``1 / max_error`` rows regardless of doctor id cardinality.
    """
    Table(job.spark, summary_path).ensure("doctor_id string, bookings_estimate bigint")
    max_counters = math.ceil(1 / max_error)

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        summary = Table(job.spark, summary_path)
        if summary.has(token):
            return
        with cached(batch):
            total = summary.notes.get("total_bookings", 0) + batch.count()
            counts = summary.read().union(batch.select("doctor_id", lit(1)))
            merged = frequent.merge_counts(
                counts, "doctor_id", "bookings_estimate", max_counters
            )
            summary.replace(merged, token, total_bookings=total)

    created_events = filter_created_messages(bookings.stream(job.folder))
    return job.start(
        created_events.filter(is_non_empty("doctor_id")).select("doctor_id"),
        process_batch,
    )


def find_heavy_hitter_doctors(summary: Table, min_share: float = 0.001) -> DataFrame:
    """Return the doctors whose estimates guarantee at least ``min_share`` of all bookings."""
    total = summary.notes.get("total_bookings", 0)
    heavy_hitters = summary.read().filter(col("bookings_estimate") >= min_share * total)
    return heavy_hitters.withColumn("total_bookings", lit(total).cast("bigint"))
