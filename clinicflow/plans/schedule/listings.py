"""Appointment listings for the portal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, concat_ws, lit

from clinicflow.functions import times
from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.patients.directory import names


def list_appointments(appointments: DataFrame) -> DataFrame:
    """Return display fields and ``list_position``: null slots first, then slot and id descending."""
    # Bitwise NOT reverses integer sort order and, unlike negation, cannot overflow.
    with_sort_keys = appointments.withColumns(
        {"_slot": bitwise_not(times.slot_micros("slot_time")), "_id": bitwise_not("id")}
    )
    ranked = ordered.scan(
        with_sort_keys, ["_slot", "_id"], list_position=ordered.position()
    )
    return ranked.select(
        "id",
        "list_position",
        concat_ws("", lit("Patient #"), "patient_id").alias("patient_label"),
        concat_ws("", lit("Doctor #"), "doctor_id").alias("doctor_label"),
        times.format_slot_date("slot_time").alias("slot_date"),
        times.format_slot_time("slot_time").alias("slot_clock"),
        lit("Confirmed").alias("status"),
    )


def list_upcoming_appointments(
    appointments: DataFrame, patients: DataFrame, as_of: datetime
) -> DataFrame:
    """List appointments at or after ``as_of``, with patient name and per-doctor queue position."""
    upcoming = appointments.filter(col("slot_time") >= times.slot_literal(as_of))
    ranked = ordered.scan(
        upcoming, ["slot_time", "id"], ["doctor_id"], queue_position=ordered.position()
    )
    patient_names = names(patients).toDF("patient_id", "patient_name")
    return lookup_join(
        ranked, patient_names, ["patient_id"], spread_by=["id"], like=upcoming
    ).select(
        "id", "patient_id", "patient_name", "doctor_id", "slot_time", "queue_position"
    )
