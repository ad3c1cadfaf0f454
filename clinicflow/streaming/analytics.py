"""Streaming jobs for booking metrics and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from clinicflow.functions.numbers import floor_div
from clinicflow.operators.anchored import STATE_SCHEMA, get_final_state
from clinicflow.operators.joins import build_pushdown_filter
from clinicflow.operators.ordered import BlockOrdering
from clinicflow.plans.bookings import events, metrics, trends
from clinicflow.plans.bookings.audits import MAX_LATENESS_MS
from clinicflow.scratch import cached
from clinicflow.sources.schemas import empty_dataframe
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import StartingOffsets, Topic
from clinicflow.streaming.job import Job

_MINUTE_MS = 60_000
_MINUTE_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, bookings bigint"
_DOCTOR_METRICS_SCHEMA = (
    "msg_offset bigint, doctor_id string, total_events bigint, window_count bigint, "
    "window_start_ms bigint, avg_per_hour double"
)


def _validate_messages(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse and validate messages before caching or shuffling. Only invalid ones keep their payload."""
    return events.decode_messages(messages).select(
        "msg_offset",
        "arrival_ts",
        *extra_columns,
        when(~col("counted"), col("payload")).alias("payload"),
        events.invalid_reason().alias("reason"),
    )


def _filter_valid_events(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("payload", "reason")


def start_booking_metrics(
    bookings: Topic, results: Topic, job: Job, start: StartingOffsets = "latest"
) -> StreamingQuery:
    """Publish the running total and hourly rate after every valid message, in offset order.

    Late messages are always counted. Invalid messages are quarantined.
    """

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("counters")
        if state.has(token):
            return
        prior_state = _load_counters(state)
        with cached(batch):
            job.quarantine().append(events.to_quarantine_rows(batch), token)
            rows = metrics.with_metrics(
                _filter_valid_events(batch),
                BlockOrdering(batch, ["msg_offset"]),
                prior_state,
            )
        results.publish(metrics.metric_messages(rows), token)
        final_state = get_final_state(
            rows.select(*prior_state.columns).union(prior_state)
        ).first()
        state.mark(token, **(final_state.asDict() if final_state else {}))

    return job.start(
        _validate_messages(bookings.stream(job.folder, start)), process_batch
    )


def _load_counters(state: Table) -> DataFrame:
    """Load counters from the table's notes, falling back to its rows. Empty before the first event."""
    if state.notes:
        counters = {
            name: lit(value).cast("bigint") for name, value in state.notes.items()
        }
        return state.spark.sql("VALUES (0)").withColumns(counters).select(*counters)
    return (
        state.read()
        if state.exists and state.schema
        else empty_dataframe(state.spark, STATE_SCHEMA)
    )


def start_doctor_metrics(
    bookings: Topic, table_path: str, job: Job, start: StartingOffsets = "earliest"
) -> StreamingQuery:
    """Append the per-doctor running total and hourly rate after every valid message."""
    columns = Table(job.spark, table_path).ensure(_DOCTOR_METRICS_SCHEMA).schema.names
    keys = ["doctor_id"]

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("counters", keys).ensure(f"doctor_id string, {STATE_SCHEMA}")
        if state.has(token):
            return
        with cached(batch):
            job.quarantine().append(events.to_quarantine_rows(batch), token)
            valid_events = _filter_valid_events(batch)
            stored_state = state.read().filter(
                build_pushdown_filter(valid_events, "doctor_id")
            )
            prior_state = stored_state.join(
                valid_events.select(*keys).distinct(), keys, "left_semi"
            )
            rows = metrics.with_metrics(
                valid_events,
                BlockOrdering(valid_events, ["msg_offset"], keys),
                prior_state,
            )
        Table(job.spark, table_path).append(rows.select(*columns), token)
        state.append(get_final_state(rows, keys), token)

    doctor_id = events.lenient_text("doctorId")
    return job.start(
        _validate_messages(bookings.stream(job.folder, start), doctor_id), process_batch
    )


def _stream_arrival_times(bookings: Topic, job: Job) -> DataFrame:
    return events.filter_valid_messages(bookings.stream(job.folder)).select(
        "arrival_ts"
    )


def start_minute_counts(bookings: Topic, table_path: str, job: Job) -> StreamingQuery:
    """Maintain per-minute counts of valid messages, updating them as late data arrives.

    There is no watermark, so the state grows by one small row per minute regardless of volume.
    """
    counts = trends.count_per_window(_stream_arrival_times(bookings, job), "1 minute")
    return job.keep_rows(counts, table_path, key=["window_start"])


def start_sliding_rate(
    bookings: Topic, table_path: str, job: Job, slide: str = "5 minutes"
) -> StreamingQuery:
    """Maintain counts of valid messages in one-hour sliding windows that advance by ``slide``."""
    counts = trends.count_per_window(
        _stream_arrival_times(bookings, job), "1 hour", slide
    )
    rates = counts.withColumnRenamed("bookings", "bookings_per_hour")
    return job.keep_rows(rates, table_path, key=["window_start"])


def start_final_minute_counts(
    bookings: Topic, table_path: str, job: Job, max_disorder_ms: int = MAX_LATENESS_MS
) -> StreamingQuery:
    """Append each minute's final count once the watermark, delayed by ``max_disorder_ms``, closes it.

    This suits consumers that cannot handle updates, and keeps only open windows in state. Messages
    for a closed window are quarantined as ``late``, along with invalid ones, whereas Spark's built-in
    watermark would silently drop them. Use `start_minute_counts` to include late messages.
    """
    Table(job.spark, table_path).ensure(_MINUTE_COUNTS_SCHEMA)

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        state = job.table("open-minutes").ensure(_MINUTE_COUNTS_SCHEMA)
        if state.has(token):
            return
        watermark = lit(state.notes.get("watermark_ms")).cast("bigint")
        arrival_ms = unix_millis("arrival_ts")
        is_late = (floor_div(arrival_ms, _MINUTE_MS) + 1) * _MINUTE_MS <= watermark
        with cached(
            batch.withColumn("reason", coalesce("reason", when(is_late, "late")))
        ) as validated:
            job.quarantine().append(events.to_quarantine_rows(validated), token)
            on_time = _filter_valid_events(validated)
            new_watermark_ms = on_time.agg(
                greatest(F.max(arrival_ms) - max_disorder_ms, watermark)
            ).first()[0]
            partial_counts = trends.count_per_window(on_time, "1 minute").union(
                state.read()
            )
            counts = partial_counts.groupBy("window_start", "window_end").agg(
                F.sum("bookings").alias("bookings")
            )
            is_closed = unix_millis("window_end") <= lit(new_watermark_ms)
            Table(job.spark, table_path).append(counts.filter(is_closed), token)
            state.replace(
                counts.filter(~is_closed), token, watermark_ms=new_watermark_ms
            )

    return job.start(_validate_messages(bookings.stream(job.folder)), process_batch)
