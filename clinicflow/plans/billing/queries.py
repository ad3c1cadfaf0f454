"""Entry points that run the billing jobs and reports on a directory of exported tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clinicflow.plans.billing import audits, drafts, replies, reports, upkeep
from clinicflow.plans.workbench import (
    create_scratch_document_store,
    create_scratch_table,
    create_table_from_export,
)
from clinicflow.sources.exports import read_export, read_exports

DEFAULT_AS_OF = date(2024, 5, 1)
DEFAULT_LOAD_TIME = datetime(2024, 7, 1, tzinfo=UTC)
# Base URL of the exported document store.
ARCHIVE_URL = "https://archive-store.example/"


def invoice_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the invoice for each created event without writing anything."""
    return drafts.preview_invoices(read_export(spark, data_dir, "booking_messages"))


def invoice_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renderer's document link, if any, for each created event."""
    tables = read_exports(spark, data_dir, "booking_messages", "render_replies")
    return replies.attach_document_links(*tables)


def renderer_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count renderer replies by day, outcome and error type."""
    return replies.count_daily_outcomes(read_export(spark, data_dir, "render_replies"))


def invoice_table_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load exported invoices, then drafts, into a new table and return each input row's outcome."""
    invoices = create_scratch_table(spark, "invoices")
    rejected = create_scratch_table(spark, "refused")
    exported = read_export(spark, data_dir, "invoices")
    upkeep.load_invoices(invoices, exported, "id", "export", loaded_at, rejected)
    draft_invoices = invoice_drafts(spark, data_dir)
    upkeep.load_invoices(
        invoices, draft_invoices, "msg_offset", "draft", loaded_at, rejected
    )
    audit_columns = ["origin", "origin_key", "outcome"]
    stored = (
        invoices.read()
        .withColumn("outcome", lit("stored"))
        .select(*audit_columns, *exported.columns)
    )
    return stored.unionByName(
        rejected.read().select(*audit_columns), allowMissingColumns=True
    )


def pay_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice table after applying all payments."""
    invoices = create_table_from_export(spark, data_dir, "invoices")
    return upkeep.apply_payments(invoices, read_export(spark, data_dir, "payments"))


def mark_overdue_invoices(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return the invoice table after marking pending invoices older than ``days`` as overdue."""
    return upkeep.mark_overdue(
        create_table_from_export(spark, data_dir, "invoices"), as_of, days
    )


def invoice_patient_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice table after backfilling missing patient ids from appointments."""
    invoices = create_table_from_export(spark, data_dir, "invoices")
    return upkeep.backfill_patients(
        invoices, read_export(spark, data_dir, "appointments")
    )


def invoice_listing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all invoices formatted for the billing page, numbered newest first."""
    return reports.list_invoices(read_export(spark, data_dir, "invoices"), as_of)


def billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid, pending and overdue totals."""
    return reports.sum_by_status(read_export(spark, data_dir, "invoices"))


def revenue_by_doctor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by status for each doctor and month, with subtotals."""
    return reports.aggregate_revenue_by_doctor(
        *read_exports(spark, data_dir, "invoices", "appointments")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each patient's outstanding balance in 30-day aging buckets."""
    return reports.build_aging_report(read_export(spark, data_dir, "invoices"), as_of)


def daily_receivables_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed, collected and outstanding amounts for each day."""
    return reports.build_daily_ledger(
        *read_exports(spark, data_dir, "invoices", "payments")
    )


def payment_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the time to payment, per invoice month."""
    return reports.estimate_payment_delay_quantiles(
        *read_exports(spark, data_dir, "invoices", "payments")
    )


def appointment_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each appointment was billed exactly once and for the expected fee."""
    return audits.reconcile_billing(
        *read_exports(spark, data_dir, "appointments", "invoices")
    )


def duplicate_invoice_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate invoices per appointment, each flagged for refund or cancellation."""
    return audits.find_duplicate_invoices(read_export(spark, data_dir, "invoices"))


def payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with invoice statuses."""
    return audits.audit_payments(*read_exports(spark, data_dir, "payments", "invoices"))
