"""The booking job: store valid requests as appointments and publish an event for each one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, when

from clinicflow.functions import json_fields, times
from clinicflow.functions.text import first_matching_label, is_non_empty
from clinicflow.operators import serials
from clinicflow.plans.bookings.events import build_booking_payload
from clinicflow.scratch import cached
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import Topic

_DECIDED = "booking"
_DELIVERED = "booking-delivered"


def validate_booking_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate booking requests, returning each one's fields and ``outcome``.

    Only the format is validated: requests for an unknown patient or an occupied slot are still booked.
    """
    bookings = requests.filter(col("route") == schemas.BOOK_ROUTE)
    parsed = json_fields.with_parsed_json_object(bookings, "request_body").withColumns(
        {
            "patient_id": json_fields.text("patientId"),
            "doctor_id": json_fields.text("doctorId"),
            "event_time": json_fields.text("time"),
            "slot_time": times.parse_slot(json_fields.text("time")),
        }
    )
    max_id_length = greatest(length("patient_id"), length("doctor_id"))
    rejection_conditions = {
        "bad_body": col("json").isNull(),
        "missing_field": ~(
            is_non_empty("patient_id")
            & is_non_empty("doctor_id")
            & is_non_empty("event_time")
        ),
        "too_long": max_id_length > schemas.MAX_TEXT_LENGTH,
        "bad_time": col("slot_time").isNull(),
    }
    is_booked = col("outcome") == "booked"
    return parsed.withColumn(
        "outcome", first_matching_label(rejection_conditions, "booked")
    ).select(
        "seq",
        "received_at",
        "outcome",
        *[
            when(is_booked, col(name)).alias(name)
            for name in ("patient_id", "doctor_id", "slot_time", "event_time")
        ],
        when(~is_booked, col("request_body")).alias("request_body"),
    )


def run_booking(
    requests: DataFrame, appointments: Table, events: Topic, job_folder: str
) -> DataFrame:
    """Process booking requests after the last processed ``seq`` and return all decisions to date.

    Writing and publishing cannot share a transaction, so ``<job_folder>/decisions`` acts as a
    write-ahead log: decisions and their ids are written there first, and each output is derived
    from it at most once. The next run completes an interrupted one. Rejected requests are written
    to ``<job_folder>/refused``. This job must be the only one that appends to ``appointments``.
    """
    decisions = Table(appointments.spark, f"{job_folder}/decisions")
    rejected_table = Table(appointments.spark, f"{job_folder}/refused")
    appointments.ensure(schemas.APPOINTMENTS)
    _write_booking_outputs(decisions, appointments, events, rejected_table)

    with cached(
        validate_booking_requests(decisions.unseen(requests, _DECIDED, "seq"))
    ) as validated:
        first_seq, last_seq = validated.agg(F.min("seq"), F.max("seq")).first()
        is_booked = col("outcome") == "booked"
        with_ids = serials.assign_sequential_ids(
            validated, "appointment_id", "seq", serials.last_id(appointments), is_booked
        )
        if last_seq is None:
            decisions.ensure(with_ids.schema)
        else:
            decisions.append(
                with_ids, WriteToken(_DECIDED, last_seq), first_seq=first_seq
            )
    _write_booking_outputs(decisions, appointments, events, rejected_table)

    return decisions.read().select(
        "seq",
        "outcome",
        "appointment_id",
        "patient_id",
        "doctor_id",
        "slot_time",
        "event_time",
    )


def _write_booking_outputs(
    decisions: Table, appointments: Table, events: Topic, rejected_table: Table
) -> None:
    last_seq = decisions.position(_DECIDED)
    if last_seq == decisions.position(_DELIVERED):
        return
    write_token = WriteToken(_DECIDED, last_seq)
    pending = decisions.read().filter(col("seq") >= decisions.notes["first_seq"])
    booked = pending.filter("outcome = 'booked'")
    rejected = pending.filter("outcome != 'booked'")

    rejected_table.append(
        rejected.select("seq", "received_at", "request_body", "outcome"), write_token
    )
    appointments.append(
        booked.select(
            col("appointment_id").alias("id"), "patient_id", "doctor_id", "slot_time"
        ),
        write_token,
    )
    messages = booked.select(
        col("seq").alias("msg_offset"),
        col("received_at").alias("arrival_ts"),
        build_booking_payload("appointment_id", col("event_time")).alias("payload"),
    )
    events.publish(messages, write_token)
    decisions.mark(WriteToken(_DELIVERED, last_seq))
