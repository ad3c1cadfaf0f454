"""Dashboard reports that run on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.bookings.metrics import parse_metrics
from clinicflow.plans.dashboard import figures, readings
from clinicflow.sources.exports import read_export, read_exports


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count, appointment count and total billed revenue."""
    tables = read_exports(spark, data_dir, "patients", "appointments", "invoices")
    return figures.summary(spark, *tables)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feed of the latest registrations, bookings, invoices and payments, three of each."""
    table_names = ("api_requests", "booking_messages", "invoices", "payments")
    return figures.build_activity_feed(*read_exports(spark, data_dir, *table_names))


def metric_messages_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metrics from the results topic into typed rows, skipping unrelated and malformed messages."""
    return parse_metrics(read_export(spark, data_dir, "metric_messages")).drop(
        "metric_type"
    )


def metric_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing metrics messages on the results topic."""
    return readings.find_delivery_faults(
        read_export(spark, data_dir, "metric_messages")
    )


def metrics_hourly_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the published metrics to a gap-filled hourly series."""
    return readings.downsample_hourly(read_export(spark, data_dir, "metric_messages"))


def metrics_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the runs between resets of the published total, with a cumulative total across runs."""
    return readings.runs(read_export(spark, data_dir, "metric_messages"))
