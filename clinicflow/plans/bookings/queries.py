"""Booking jobs and reports that run on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicflow.plans.bookings import audits, booking, events, metrics, trends
from clinicflow.plans.workbench import (
    create_scratch_table,
    create_scratch_topic,
    create_table_from_export,
)
from clinicflow.scratch import new_folder
from clinicflow.sources.exports import read_export, read_exports


def book_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pending bookings, publish their events and return one row per request with its outcome."""
    return booking.run_booking(
        read_export(spark, data_dir, "api_requests"),
        create_table_from_export(spark, data_dir, "appointments"),
        create_scratch_topic(spark, "events"),
        new_folder(spark, "booking"),
    )


def booking_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid booking messages into a table of typed events."""
    typed_events = create_scratch_table(spark, "events")
    messages = read_export(spark, data_dir, "booking_messages")
    events.store_typed_events(
        messages, typed_events, create_scratch_table(spark, "invalid")
    )
    return typed_events.read()


def booking_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's shape, and whether analytics counts it and billing prices it."""
    return events.classify_messages(read_export(spark, data_dir, "booking_messages"))


def booking_events_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the booking topic from the appointments table and read it back as a consumer."""
    topic = create_scratch_topic(spark, "events")
    events.republish(read_export(spark, data_dir, "appointments"), topic)
    appointment_id = col("appointment_id").cast("bigint").alias("id")
    return events.decode_messages(topic.read()).select(appointment_id, "payload")


def booking_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the running total and hourly rate after each retained message, in time order."""
    history = create_scratch_table(spark, "metrics")
    metrics.backfill_metrics(read_export(spark, data_dir, "booking_messages"), history)
    return history.read()


def anchored_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and final rate of each one-hour window anchored at a booking."""
    return metrics.summarize_windows(read_export(spark, data_dir, "booking_messages"))


def booking_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings with a running total, 7-day moving average and week-over-week change."""
    return trends.compute_daily_trend(read_export(spark, data_dir, "booking_messages"))


def booking_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's booking count against the baseline for that hour of the week."""
    return trends.detect_rate_anomalies(
        read_export(spark, data_dir, "booking_messages")
    )


def late_booking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are more than five seconds out of order."""
    return audits.find_late_messages(read_export(spark, data_dir, "booking_messages"))


def booking_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each appointment has exactly one correct event, and each event a stored appointment."""
    tables = read_exports(spark, data_dir, "appointments", "booking_messages")
    return audits.reconcile_events(*tables)
