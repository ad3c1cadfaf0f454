"""Invoice reconciliation against bookings and payments, and duplicate invoice detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from clinicflow.functions.numbers import sum_money, coalesce_zero
from clinicflow.functions.text import first_matching_label
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.billing.drafts import PAID, calculate_fee
from clinicflow.scratch import stage


def reconcile_billing(appointments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return billed and expected amounts and a ``verdict`` for each appointment id in either table.

    Appointments newer than the latest billed one are labeled ``not_yet`` rather than ``unbilled``.
    """
    billed = invoices.groupBy(col("appointment_id").alias("appointment_ref")).agg(
        count("*").alias("invoice_count"), sum_money().alias("billed")
    )
    expected_fees = appointments.select(
        col("id").cast("string").alias("appointment_ref"),
        "id",
        calculate_fee("doctor_id").alias("expected"),
    )
    joined = stage(
        expected_fees.join(billed, "appointment_ref", "full").withColumns(
            {
                "invoice_count": coalesce_zero("invoice_count"),
                "billed": coalesce_zero("billed"),
            }
        )
    )
    max_billed_id = joined.filter("invoice_count > 0").agg(F.max("id")).scalar()
    has_no_invoice = col("invoice_count") == 0
    verdict_conditions = {
        "no_appointment": col("id").isNull(),
        "not_yet": has_no_invoice & (col("id") > max_billed_id),
        "unbilled": has_no_invoice,
        "billed_again": col("invoice_count") > 1,
        "mispriced": ~col("billed").eqNullSafe(col("expected")),
    }
    verdict = first_matching_label(verdict_conditions, "ok").alias("verdict")
    return joined.select(
        "appointment_ref", "invoice_count", "billed", "expected", verdict
    )


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return duplicate invoices per appointment, flagged for refund if paid or cancellation if not.

    The oldest paid invoice, or the oldest overall if none is paid, is kept and is not returned.
    """
    is_paid = col("status") == PAID
    kept_id = coalesce(F.min(when(is_paid, col("id"))), F.min("id"))
    duplicate_groups = (
        invoices.groupBy("appointment_id")
        .agg(kept_id.alias("kept_id"), count("*").alias("invoice_count"))
        .filter("invoice_count > 1")
    )
    remedy = when(is_paid, "refund").otherwise("cancel").alias("remedy")
    return (
        lookup_join(
            invoices,
            duplicate_groups,
            ["appointment_id"],
            spread_by=["id"],
            how="inner",
        )
        .filter("id != kept_id")
        .select("id", "appointment_id", "amount", "status", "kept_id", remedy)
    )


def audit_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each invoice that is marked paid or referenced by a payment."""
    payment_stats = (
        payments.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            count_distinct("paid_at").alias("calls"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    invoice_statuses = invoices.select(
        col("id").alias("invoice_id"), "id", "status", "created_at"
    )
    verdict_conditions = {
        "unknown_invoice": col("id").isNull(),
        "paid_without_call": col("calls").isNull(),
        "before_invoice": col("first_paid_at") < col("created_at"),
        "not_applied": col("status") != PAID,
        "paid_repeatedly": col("calls") > 1,
    }
    return (
        payment_stats.join(invoice_statuses, "invoice_id", "full")
        .filter(col("calls").isNotNull() | (col("status") == PAID))
        .select(
            "invoice_id",
            coalesce_zero("calls").alias("calls"),
            "first_paid_at",
            "last_paid_at",
            first_matching_label(verdict_conditions, "ok").alias("verdict"),
        )
    )
