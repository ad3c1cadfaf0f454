"""Booking topic audits: late message detection and reconciliation with the appointment table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, unix_millis

from clinicflow.functions.numbers import coalesce_zero
from clinicflow.functions.text import first_matching_label
from clinicflow.operators import ordered
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.scratch import stage

# Producers guarantee that no message lags the latest timestamp by more than this.
MAX_LATENESS_MS = 5_000


def find_late_messages(
    messages: DataFrame, max_lateness_ms: int = MAX_LATENESS_MS
) -> DataFrame:
    """Return messages whose timestamp lags that of an earlier offset by more than ``max_lateness_ms``."""
    with_running_max = ordered.scan(
        messages.select("msg_offset", "arrival_ts"),
        ["msg_offset"],
        newest_before=ordered.preceding_max("arrival_ts"),
    )
    late_ms = unix_millis("newest_before") - unix_millis("arrival_ts")
    return with_running_max.withColumn("late_ms", late_ms).filter(
        col("late_ms") > max_lateness_ms
    )


def reconcile_events(appointments: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a reconciliation ``verdict`` for each appointment id in the table or on the topic.

    Appointments older than the oldest one retained on the topic are ``expired``, not ``no_event``.
    """
    participant_ids = struct("patient_id", "doctor_id")
    # All messages for an id match the table if and only if the min and max structs both match.
    event_summary = (
        filter_created_messages(messages)
        .filter("appointment_id IS NOT NULL")
        .groupBy(col("appointment_id").alias("appointment_ref"))
        .agg(
            count("*").alias("message_count"),
            F.min(participant_ids).alias("least"),
            F.max(participant_ids).alias("greatest"),
        )
    )
    stored = appointments.select(
        col("id").cast("string").alias("appointment_ref"),
        "id",
        participant_ids.alias("stored"),
    )
    joined = stage(
        stored.join(event_summary, "appointment_ref", "full").select(
            "appointment_ref",
            "id",
            coalesce_zero("message_count").alias("message_count"),
            expr("least != stored OR greatest != stored").alias("differs"),
        )
    )
    min_retained_id = joined.filter("message_count > 0").agg(F.min("id")).scalar()
    has_no_event = col("message_count") == 0
    verdict_conditions = {
        "no_row": col("id").isNull(),
        "expired": has_no_event & (col("id") < min_retained_id),
        "no_event": has_no_event,
        "differs": col("differs"),
        "repeated": col("message_count") > 1,
    }
    verdict = first_matching_label(verdict_conditions, "ok").alias("verdict")
    return joined.select("appointment_ref", "message_count", verdict)
