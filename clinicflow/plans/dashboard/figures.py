"""Metrics for the dashboard and the analytics page, computed from batch or streaming input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
)

from clinicflow.functions import json_fields, numbers
from clinicflow.functions.numbers import sum_money, coalesce_zero
from clinicflow.functions.text import first_non_empty
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.plans.bookings.metrics import parse_metrics
from clinicflow.sources import schemas

# Message type of a live dashboard update, and the doctor card's placeholder until an update sets it.
UPDATE_TYPE = "analytics-update"
NO_DOCTOR = "N/A"


def summary(
    spark: SparkSession,
    patients: DataFrame | None = None,
    appointments: DataFrame | None = None,
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Return one row with patient and appointment counts and revenue across all invoice statuses.

    An omitted input contributes 0, but an unreadable one raises an error.
    """
    aggregates = [spark.sql("SELECT 0L AS patients, 0L AS appointments, 0BD AS amount")]
    if patients is not None:
        aggregates.append(patients.agg(count("*").alias("patients")))
    if appointments is not None:
        aggregates.append(appointments.agg(count("*").alias("appointments")))
    if invoices is not None:
        aggregates.append(invoices.agg(F.sum("amount").alias("amount")))
    totals = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    ).agg(
        F.sum("patients").alias("patient_count"),
        F.sum("appointments").alias("appointment_count"),
        sum_money().alias("total_revenue"),
    )
    return totals.withColumn("revenue_text", numbers.format_dollars("total_revenue"))


def get_latest_update_values(messages: DataFrame) -> DataFrame:
    """Return one row with each update field's latest value, ignoring nulls, zeros and empty strings."""
    updates = (
        json_fields.with_parsed_json_object(messages, "payload")
        .filter(json_fields.string("type") == UPDATE_TYPE)
        .select(
            "msg_offset",
            nullif(json_fields.get_integer("totalAppointments"), lit(0)).alias(
                "live_total"
            ),
            first_non_empty(json_fields.string("popularDoctor")).alias("live_doctor"),
        )
    )

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), col("msg_offset"))).alias(
            column
        )

    return updates.agg(
        get_latest_non_null("live_total"), get_latest_non_null("live_doctor")
    )


def overlay(summary_row: Row, updates: DataFrame) -> DataFrame:
    """Merge the `summary` row with the `get_latest_update_values` row, preferring live values."""
    appointment_count = coalesce("live_total", lit(summary_row.appointment_count))
    return updates.select(
        lit(summary_row.patient_count).cast("bigint").alias("patient_count"),
        appointment_count.alias("appointment_count"),
        lit(summary_row.total_revenue)
        .cast(numbers.MONEY_TOTAL_TYPE)
        .alias("total_revenue"),
        coalesce("live_doctor", lit(NO_DOCTOR)).alias("popular_doctor"),
    )


def metrics_panel(messages: DataFrame) -> DataFrame:
    """Return one row with the latest metrics message by offset and its values formatted for display."""
    metrics = parse_metrics(messages).drop("arrival_ts", "metric_type")
    latest = metrics.agg(max_by(struct("*"), "msg_offset").alias("latest")).select(
        "latest.*"
    )
    return latest.withColumns(
        {
            "total_text": numbers.format_thousands(coalesce_zero("total_events")),
            "rate_text": numbers.format_fixed_point(coalesce_zero("avg_per_hour"), 1),
        }
    )


def build_activity_feed(
    requests: DataFrame,
    messages: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    limit_per_kind: int = 3,
) -> DataFrame:
    """Build a feed of the latest registrations, bookings, invoices and payments, ranked newest first."""
    create_requests = requests.filter(col("route") == schemas.CREATE_PATIENT_ROUTE)
    registrations = json_fields.with_parsed_json_object(
        create_requests, "request_body"
    ).filter("json IS NOT NULL")
    activities = {
        "patient_registered": registrations.select("seq", "received_at"),
        "appointment_booked": filter_created_messages(messages).select(
            "msg_offset", "arrival_ts"
        ),
        "invoice_created": invoices.select("id", "created_at"),
        "invoice_paid": payments.select("invoice_id", "paid_at").distinct(),
    }
    latest_per_kind = [
        df.toDF("ref_id", "happened_at")
        .dropna()
        .orderBy(desc("happened_at"), desc("ref_id"))
        .limit(limit_per_kind)
        .withColumn("kind", lit(kind))
        for kind, df in activities.items()
    ]
    feed_window = Window.orderBy(desc("happened_at"), "kind", desc("ref_id"))
    return reduce(DataFrame.unionByName, latest_per_kind).select(
        row_number().over(feed_window).alias("feed_position"),
        "kind",
        "ref_id",
        "happened_at",
    )
