"""Reports on billed, collected and outstanding amounts. Amounts are summed as exact decimals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    unix_micros,
    when,
)

from clinicflow.functions import numbers, times
from clinicflow.functions.numbers import MONEY_TOTAL_TYPE, sum_money, coalesce_zero
from clinicflow.functions.text import first_non_empty, is_non_empty
from clinicflow.operators import calendar, ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.operators.subtotals import with_subtotals
from clinicflow.plans.billing.documents import invoice_date
from clinicflow.plans.billing.drafts import OVERDUE, PAID, PENDING, status_class

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _sums_by_status() -> dict[str, Column]:
    statuses = (PAID, PENDING, OVERDUE)
    return {
        status.lower(): sum_money(where=col("status") == status) for status in statuses
    }


def list_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return invoices formatted for the billing page, numbered newest first.

    Legacy invoices have no patient id or date, so these default to the appointment id and ``as_of``.
    """
    with_sort_key = invoices.withColumn("_id", bitwise_not("id"))
    return ordered.scan(
        with_sort_key, ["_id"], list_position=ordered.position()
    ).select(
        "id",
        "list_position",
        coalesce(first_non_empty("patient_id"), "appointment_id").alias("patient_ref"),
        col("amount").cast("double").alias("amount"),
        numbers.format_dollars_and_cents("amount").alias("amount_text"),
        "status",
        status_class().alias("status_class"),
        col("status").eqNullSafe(PENDING).alias("payable"),
        "pdf_url",
        is_non_empty("pdf_url").alias("document_ready"),
        invoice_date(as_of).alias("invoice_date"),
    )


def sum_by_status(invoices: DataFrame) -> DataFrame:
    """Return one row with the paid, pending and overdue totals, as numbers and as display text."""
    aggregations = _sums_by_status()
    totals = invoices.agg(
        *[total.alias(f"{name}_total") for name, total in aggregations.items()]
    )
    return totals.withColumns(
        {
            f"{name}_text": numbers.format_dollars(f"{name}_total")
            for name in aggregations
        }
    )


def aggregate_revenue_by_doctor(
    invoices: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Aggregate revenue by doctor and invoice month, with subtotals. Unknown doctors get an empty id."""
    with_join_key = invoices.withColumn(
        "_appointment", numbers.parse_strict_id("appointment_id")
    )
    doctor_lookup = appointments.select(col("id").alias("_appointment"), "doctor_id")
    aggregations = {"billed": sum_money(), **_sums_by_status()}
    monthly_revenue = (
        lookup_join(with_join_key, doctor_lookup, ["_appointment"], spread_by=["id"])
        .groupBy(
            coalesce("doctor_id", lit("")).alias("doctor_id"),
            coalesce(times.utc_month("created_at"), lit("none")).alias("invoice_month"),
        )
        .agg(
            count("*").alias("invoice_count"),
            *[total.alias(name) for name, total in aggregations.items()],
        )
    )
    return with_subtotals(
        monthly_revenue,
        {"doctor": "doctor_id", "month": "invoice_month"},
        invoice_count=F.sum("invoice_count"),
        **{name: sum_money(name) for name in aggregations},
    )


def build_aging_report(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each patient's pending and overdue amounts, bucketed by age in days on ``as_of``."""
    days_old = greatest(datediff(lit(as_of), times.utc_date("created_at")), lit(0))
    age = col("age")
    return (
        invoices.filter(col("status").isin(PENDING, OVERDUE))
        .withColumn("age", days_old)
        .groupBy(coalesce("patient_id", lit("")).alias("patient_id"))
        .agg(
            count("*").alias("open_invoices"),
            F.max(age).alias("oldest_days"),
            sum_money(where=age <= 30).alias("days_0_30"),
            sum_money(where=age.between(31, 60)).alias("days_31_60"),
            sum_money(where=age.between(61, 90)).alias("days_61_90"),
            sum_money(where=age > 90).alias("days_over_90"),
            sum_money().alias("balance"),
        )
    )


def with_first_payment(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each invoice's earliest ``paid_at``, if any, dropping invoices with a null ``created_at``."""
    first_payments = payments.groupBy(col("invoice_id").alias("id")).agg(
        F.min("paid_at").alias("paid_at")
    )
    return invoices.filter("created_at IS NOT NULL").join(first_payments, "id", "left")


def build_daily_ledger(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the billed, collected and outstanding amounts for each day.

    A payment that predates its invoice counts as collected on the invoice date.
    """

    def build_entry(timestamp: Column, is_collection: bool) -> Column:
        day = unix_date(times.utc_date(timestamp))
        return struct(day.alias("day"), lit(is_collection).alias("is_collection"))

    collected_at = when(col("paid_at").isNotNull(), greatest("created_at", "paid_at"))
    entries = array(
        build_entry(col("created_at"), False), build_entry(collected_at, True)
    )
    daily_totals = (
        with_first_payment(invoices, payments)
        .select("amount", inline(entries))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            sum_money(where=~col("is_collection")).alias("billed"),
            sum_money(where=col("is_collection")).alias("collected"),
        )
    )
    outstanding = F.sum(col("billed") - col("collected")).over(
        calendar.cumulative_window("day")
    )
    return calendar.fill_gaps(daily_totals, "day").select(
        date_from_unix_date("day").alias("ledger_date"),
        coalesce_zero("billed").alias("billed"),
        coalesce_zero("collected").alias("collected"),
        outstanding.cast(MONEY_TOTAL_TYPE).alias("outstanding"),
    )


def estimate_payment_delay_quantiles(
    invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Estimate the median, p90 and p99 payment delay in hours, per invoice month and overall."""
    delay_micros = greatest(unix_micros("paid_at") - unix_micros("created_at"), lit(0))
    delays = (
        with_first_payment(invoices, payments)
        .filter("paid_at IS NOT NULL")
        .select(
            explode(array(times.utc_month("created_at"), lit("all"))).alias("period"),
            (delay_micros / times.HOUR_MICROS).alias("hours"),
        )
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "hours", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return delays.groupBy("period").agg(
        count("*").alias("paid_invoices"),
        *[
            estimates[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(percentiles)
        ],
    )
