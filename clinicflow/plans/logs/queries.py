"""Log reports that run on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.logs import entries, reports, templates
from clinicflow.scratch import new_folder
from clinicflow.sources.exports import read_export, read_exports


def _load_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.build_stored_entries(
        *read_exports(spark, data_dir, "log_lines", "pods")
    )


def log_entries_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw container log lines into complete entries."""
    return entries.parse_entries(read_export(spark, data_dir, "log_lines"))


def log_ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of each container's raw lines."""
    return entries.summarize_ingestion(
        *read_exports(spark, data_dir, "log_lines", "pods")
    )


def log_select_by_labels(
    spark: SparkSession, data_dir: str, app: str = "billing-service"
) -> DataFrame:
    """Return all log entries for the given app."""
    lines, pods = read_exports(spark, data_dir, "log_lines", "pods")
    return reports.select_from_archive(lines, pods, {"app": app}).select(
        *entries.CONTAINER_KEYS,
        "line_no",
        "logged_at",
        "pod_namespace",
        "pod",
        "log_stream",
        "message",
    )


def log_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the index of daily log volume per container and stream."""
    stored_entries = _load_stored_entries(spark, data_dir)
    return reports.rebuild_index(stored_entries, new_folder(spark, "log-index")).read()


def log_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more errors from the same container."""
    return reports.find_error_bursts(_load_stored_entries(spark, data_dir))


def appointment_log_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each appointment's log activity and count its invoices."""
    invoices = read_export(spark, data_dir, "invoices")
    return reports.trace_appointments(_load_stored_entries(spark, data_dir), invoices)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each app's message templates and flag the rare ones."""
    return templates.mine_templates(_load_stored_entries(spark, data_dir))
