"""Build priced invoice drafts from booking events and check the invoice table's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, nullif, when

from clinicflow.functions import times
from clinicflow.functions.columns import with_column_computed_once
from clinicflow.functions.numbers import MONEY_TYPE, parse_leading_integer
from clinicflow.functions.text import first_matching_label
from clinicflow.plans.bookings import events
from clinicflow.sources import schemas

# Statuses recognized by the portal. The table itself does not restrict status to these values.
PAID = "PAID"
PENDING = "PENDING"
OVERDUE = "OVERDUE"
OTHER = "OTHER"

# Pricing in dollars: a base fee plus a rate multiplied by the doctor number.
BASE_FEE = 50
FEE_PER_DOCTOR_NUMBER = 10


def status_class() -> Column:
    status = col("status")
    return when(status.isin(PAID, PENDING, OVERDUE), status).otherwise(OTHER)


def calculate_fee(doctor_id: Column | str) -> Column:
    """Return the fee for a visit, or null on overflow.

    The doctor number is the leading integer of ``doctor_id``, or 1 if that is missing or zero.
    """
    doctor_number = coalesce(
        nullif(parse_leading_integer(doctor_id), lit(0.0)), lit(1.0)
    )
    return (
        (BASE_FEE + FEE_PER_DOCTOR_NUMBER * doctor_number)
        .try_cast("bigint")
        .try_cast(MONEY_TYPE)
    )


def constraint_violation() -> Column:
    """Return the first invoice table constraint that a row violates, or null if the row is valid."""
    return first_matching_label(
        {
            "no_appointment_id": col("appointment_id").isNull(),
            "appointment_id_too_long": length("appointment_id")
            > schemas.MAX_TEXT_LENGTH,
            "patient_id_too_long": length("patient_id") > schemas.MAX_TEXT_LENGTH,
            "amount_overflow": col("amount").isNull(),
            "no_status": col("status").isNull(),
            "status_too_long": length("status") > schemas.MAX_STATUS_LENGTH,
        }
    )


def _build_invoice_drafts(decoded_messages: DataFrame) -> DataFrame:
    priced = with_column_computed_once(
        decoded_messages, "amount", calculate_fee("doctor_id")
    )
    return priced.withColumns({"status": lit(PENDING), "created_at": col("arrival_ts")})


def preview_invoices(messages: DataFrame) -> DataFrame:
    """Return the draft invoice for each created event, with its rejection reason, if any."""
    return _build_invoice_drafts(events.filter_created_messages(messages)).select(
        "msg_offset",
        "appointment_id",
        "patient_id",
        "amount",
        times.utc_date("created_at").cast("string").alias("invoice_date"),
        "status",
        constraint_violation().alias("reject_reason"),
    )


def classify_billing_messages(messages: DataFrame) -> DataFrame:
    """Classify billing messages as valid invoice drafts or as rejected with a ``reason``.

    Empty messages and other event types are irrelevant to billing and are filtered out.
    """
    decoded = events.decode_messages(messages)
    billing_messages = decoded.filter(
        col("priced") | col("shape").isin("malformed", "not_object")
    )
    reason = when(col("priced"), constraint_violation()).otherwise(col("shape"))
    return (
        _build_invoice_drafts(billing_messages)
        .withColumn("reason", reason)
        .select(
            "msg_offset",
            "arrival_ts",
            "appointment_id",
            "amount",
            "status",
            "patient_id",
            "created_at",
            "reason",
            when(col("reason").isNotNull(), col("payload")).alias("payload"),
        )
    )


def accepted(classified_messages: DataFrame) -> DataFrame:
    """Return the valid invoice drafts from the output of `classify_billing_messages`."""
    return classified_messages.filter("reason IS NULL").drop(
        "arrival_ts", "reason", "payload"
    )
