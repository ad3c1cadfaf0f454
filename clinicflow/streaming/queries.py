"""Run the streaming jobs to completion over a directory of exported tables.

Each function returns what its job stored or published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans import workbench
from clinicflow.plans.bookings.metrics import parse_metrics
from clinicflow.plans.dashboard.queries import dashboard_summary
from clinicflow.scratch import new_folder
from clinicflow.sources import schemas
from clinicflow.sources.exports import export_path, read_export, stream_export
from clinicflow.sources.tables import Table
from clinicflow.sources.topics import FileTopic, open_exported_topic
from clinicflow.streaming import analytics, billing, dashboard, logs, patients, renderer
from clinicflow.streaming.flow import BookingFlow
from clinicflow.streaming.job import Job


def _create_job(spark: SparkSession) -> tuple[Job, str]:
    """Create a job with no prior state and return it with its output path."""
    scratch_dir = new_folder(spark, "stream")
    return Job(spark, f"{scratch_dir}/job"), f"{scratch_dir}/output"


def _get_bookings_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    return open_exported_topic(spark, data_dir, "booking_messages")


def _results(spark: SparkSession, data_dir: str) -> FileTopic:
    return open_exported_topic(spark, data_dir, "metric_messages")


def booking_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total and hourly rate published after each valid booking message."""
    job, output_path = _create_job(spark)
    bookings = _get_bookings_topic(spark, data_dir)
    results = FileTopic(spark, output_path).create()
    analytics.start_booking_metrics(
        bookings, results, job, "earliest"
    ).awaitTermination()
    return parse_metrics(results.read()).drop("msg_offset", "arrival_ts")


def doctor_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-doctor running total and hourly rate after each valid booking message."""
    job, output_path = _create_job(spark)
    analytics.start_doctor_metrics(
        _get_bookings_topic(spark, data_dir), output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def bookings_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid booking messages per minute, including late arrivals."""
    job, output_path = _create_job(spark)
    analytics.start_minute_counts(
        _get_bookings_topic(spark, data_dir), output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def final_minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid booking messages per one-minute window closed by the five-second watermark."""
    job, output_path = _create_job(spark)
    analytics.start_final_minute_counts(
        _get_bookings_topic(spark, data_dir), output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def sliding_hourly_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid booking messages in one-hour windows that slide every five minutes."""
    job, output_path = _create_job(spark)
    analytics.start_sliding_rate(
        _get_bookings_topic(spark, data_dir), output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices created from the booking topic, each with a rendered PDF."""
    job, _ = _create_job(spark)
    invoices_path = workbench.create_table_from_export(spark, data_dir, "invoices").path
    document_store = workbench.create_scratch_document_store(spark)
    billing.start_invoicing(
        _get_bookings_topic(spark, data_dir), invoices_path, document_store, job
    ).awaitTermination()
    new_invoices = Table(spark, invoices_path).read().filter("msg_offset IS NOT NULL")
    return new_invoices.select(
        "msg_offset", *schemas.to_struct_type(schemas.INVOICES).names
    )


def invoice_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices created when each appointment is billed at most once."""
    job, _ = _create_job(spark)
    invoices_path = workbench.create_table_from_export(spark, data_dir, "invoices").path
    billing.start_invoicing(
        _get_bookings_topic(spark, data_dir),
        invoices_path,
        None,
        job,
        once_per_appointment=True,
    ).awaitTermination()
    new_invoices = Table(spark, invoices_path).read().filter("msg_offset IS NOT NULL")
    return new_invoices.select(
        "msg_offset",
        "id",
        "appointment_id",
        "patient_id",
        "amount",
        "status",
        "created_at",
    )


def live_billing_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice counts and sums per status after all payments are processed."""
    job, output_path = _create_job(spark)
    payments = stream_export(spark, data_dir, "payments")
    invoices = read_export(spark, data_dir, "invoices")
    billing.start_live_totals(payments, invoices, output_path, job).awaitTermination()
    return Table(spark, output_path).read()


def render_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renderer latency for each created event, or a timeout if it exceeded a minute."""
    job, output_path = _create_job(spark)
    bookings = _get_bookings_topic(spark, data_dir)
    replies = stream_export(spark, data_dir, "render_replies")
    renderer.start_timeout_watch(bookings, replies, output_path, job).awaitTermination()
    return Table(spark, output_path).read()


def live_metrics_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the results topic to the serving table and return that table."""
    job, output_path = _create_job(spark)
    dashboard.start_relay(
        _results(spark, data_dir), output_path, job, "earliest"
    ).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(output_path)


def latest_metrics_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values shown on the analytics page after the last metrics message."""
    job, output_path = _create_job(spark)
    dashboard.start_metrics_panel(
        _results(spark, data_dir), output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def dashboard_live_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dashboard summary with live updates applied."""
    job, output_path = _create_job(spark)
    summary = dashboard_summary(spark, data_dir)
    dashboard.start_overlay(
        _results(spark, data_dir), summary, output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def dashboard_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking count and most-booked doctor published after each created event."""
    job, output_path = _create_job(spark)
    results = FileTopic(spark, output_path)
    dashboard.start_updates(
        _get_bookings_topic(spark, data_dir), results, job
    ).awaitTermination()
    return dashboard.read_published_updates(job)


def busiest_doctors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the doctors with at least 0.1% of bookings using a fixed-size sketch."""
    job, output_path = _create_job(spark)
    dashboard.start_busiest_doctors(
        _get_bookings_topic(spark, data_dir), output_path, job
    ).awaitTermination()
    return dashboard.find_heavy_hitter_doctors(Table(spark, output_path))


def booking_patient_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each created event enriched with patient details."""
    job, output_path = _create_job(spark)
    bookings = _get_bookings_topic(spark, data_dir)
    patients_path = workbench.create_table_from_export(spark, data_dir, "patients").path
    patients.start_booking_enrichment(
        bookings, patients_path, output_path, job
    ).awaitTermination()
    return Table(spark, output_path).read()


def lab_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload of each lab report and whether it was attached to a patient."""
    job, output_path = _create_job(spark)
    uploads = stream_export(spark, data_dir, "lab_uploads")
    patients_path = workbench.create_table_from_export(spark, data_dir, "patients").path
    reports_path = f"{output_path}/reports"
    attachments_path = f"{output_path}/attachments"
    patients.start_lab_ingest(
        uploads, patients_path, reports_path, attachments_path, job
    ).awaitTermination()
    return Table(spark, reports_path).read()


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw log lines and return the log table."""
    job, output_path = _create_job(spark)
    log_lines_path = export_path(data_dir, "log_lines")
    pods = read_export(spark, data_dir, "pods")
    logs.start_log_ingest(log_lines_path, pods, output_path, job).awaitTermination()
    return Table(spark, output_path).read()


def log_error_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly log error rate for each app."""
    job, output_path = _create_job(spark)
    log_lines_path = export_path(data_dir, "log_lines")
    pods = read_export(spark, data_dir, "pods")
    logs.start_error_rates(log_lines_path, pods, output_path, job).awaitTermination()
    return Table(spark, output_path).read()


def booking_to_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full flow and return each booked request with its appointment, invoice and metrics."""
    flow = BookingFlow(spark, new_folder(spark, "flow"), workbench.DOCUMENT_BASE_URL)
    for table_name in ("appointments", "invoices"):
        flow.table(table_name).adopt(export_path(data_dir, table_name))
    flow.run(read_export(spark, data_dir, "api_requests"))
    return flow.trace()
