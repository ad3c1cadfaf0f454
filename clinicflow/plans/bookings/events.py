"""Serialize booking topic messages and parse them according to each consumer's rules.

The two consumers accept different messages. Analytics counts any JSON object that has all five keys,
regardless of event type. Billing prices any ``AppointmentCreated`` object, even if other keys are missing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    regexp_extract,
    split,
    when,
)

from clinicflow.functions import json_fields, times
from clinicflow.functions.text import (
    join_matching_labels,
    first_matching_label,
    is_non_empty,
)
from clinicflow.scratch import cached
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import Topic

# Event type published for a new booking, and the keys required in every event.
CREATED_EVENT = "AppointmentCreated"
EVENT_KEYS = ("event", "appointmentId", "patientId", "doctorId", "time")

_TEXT_COLUMNS = ("event_name", "appointment_id", "patient_id", "doctor_id", "slot_text")

# Nearly every message exactly matches the `build_booking_payload` format and has no escape sequences.
# A fast path for that format halves the cost of parsing, the main expense of every consumer.
_FAST_PATH_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_FAST_PATH_PAYLOAD_PATTERN = (
    rf'\A\{{"event":{_FAST_PATH_STRING_PATTERN},"appointmentId":[1-9][0-9]{{0,17}},'
    rf'"patientId":{_FAST_PATH_STRING_PATTERN},"doctorId":{_FAST_PATH_STRING_PATTERN},"time":{_FAST_PATH_STRING_PATTERN}\}}\z'
)
_FAST_PATH_CREATED_PREFIX = f'{{"event":"{CREATED_EVENT}"'
# Expressions that extract the five values from a fast-path payload split on double quotes.
_FAST_PATH_FIELD_EXPRS = (
    "_quoted[3]",
    "btrim(_quoted[6], ':,')",
    "_quoted[9]",
    "_quoted[13]",
    "_quoted[17]",
)


def build_booking_payload(appointment_id_col: str, slot_time: Column) -> Column:
    """Build the JSON event payload for a row with ``patient_id`` and ``doctor_id`` columns."""
    return json_fields.build_json_object(
        event=lit(CREATED_EVENT),
        appointmentId=col(appointment_id_col),
        patientId=col("patient_id"),
        doctorId=col("doctor_id"),
        time=slot_time,
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each field as text, the payload's ``shape`` and ``missing_keys``, and consumer flags.

    ``counted`` is true if analytics accepts the message, and ``priced`` is true if billing does.
    """
    is_fast_path = col("_is_plain")
    flagged = messages.withColumn(
        "_is_plain", col("payload").rlike(_FAST_PATH_PAYLOAD_PATTERN)
    )
    parsed = json_fields.with_parsed_json(flagged, when(~is_fast_path, col("payload")))
    parsed = parsed.withColumn("_quoted", when(is_fast_path, split("payload", '"')))

    missing_key_conditions = {key: ~json_fields.has(key) for key in EVENT_KEYS}
    shape_conditions = {
        "empty": ~is_non_empty("payload"),
        "malformed": col("json").isNull(),
        "not_object": ~json_fields.starts_with_json_object("payload"),
    }
    shape = when(is_fast_path, "object").otherwise(
        first_matching_label(shape_conditions, "object")
    )
    text_columns = {
        column: when(is_fast_path, expr(fast_path_expr)).otherwise(
            json_fields.text(key)
        )
        for column, key, fast_path_expr in zip(
            _TEXT_COLUMNS, EVENT_KEYS, _FAST_PATH_FIELD_EXPRS
        )
    }
    return parsed.withColumns(
        {
            **text_columns,
            "shape": shape,
            "missing_keys": when(is_fast_path, "").when(
                shape == "object", join_matching_labels(missing_key_conditions)
            ),
            "counted": when(is_fast_path, True).otherwise(
                ~reduce(or_, missing_key_conditions.values())
            ),
            "priced": when(
                is_fast_path, col("payload").startswith(_FAST_PATH_CREATED_PREFIX)
            ).otherwise(json_fields.string("event").eqNullSafe(CREATED_EVENT)),
        }
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return those that analytics counts."""
    return decode_messages(messages).filter("counted")


def filter_created_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return those that billing prices."""
    return decode_messages(messages).filter("priced")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's shape and missing keys, and whether analytics and billing accept it."""
    return decode_messages(messages).select(
        "msg_offset", "shape", "missing_keys", "counted", "priced"
    )


def invalid_reason() -> Column:
    """Return the reason analytics rejects a decoded message, or null if it is valid."""
    missing_keys_reason = concat(lit("missing_keys:"), "missing_keys")
    return when(~col("counted"), coalesce(missing_keys_reason, "shape"))


def lenient_text(key: str) -> Column:
    """Coerce a decoded field as analytics does: null to ``"null"``, an object or array to ``""``."""
    column = _TEXT_COLUMNS[EVENT_KEYS.index(key)]
    scalar = coalesce(column, lit("null"))
    return when(json_fields.is_nested(key), "").otherwise(scalar).alias(column)


def _lenient_appointment_id() -> Column:
    """Coerce the ID to bigint: numbers and numeric strings are truncated, true is 1, all else is 0."""
    text = col("appointment_id")
    integer_part = regexp_extract(text, r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z", 1)
    has_exponent = text.rlike(
        r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\s*\z"
    )
    value = (
        when(integer_part != "", integer_part.try_cast("bigint"))
        .when(has_exponent, text.try_cast("double").try_cast("bigint"))
        .when(json_fields.boolean("appointmentId"), 1)
    )
    return coalesce(value, lit(0)).alias("appointment_id")


def store_typed_events(messages: DataFrame, events: Table, invalid: Table) -> None:
    """Decode archived messages into typed ``events`` and quarantine rejected ones in ``invalid``."""
    validated = decode_messages(messages).select(
        "msg_offset",
        "arrival_ts",
        lenient_text("event"),
        _lenient_appointment_id(),
        lenient_text("patientId"),
        lenient_text("doctorId"),
        lenient_text("time"),
        when(~col("counted"), col("payload")).alias("payload"),
        invalid_reason().alias("reason"),
    )
    with cached(validated):
        events.replace(validated.filter("reason IS NULL").drop("payload", "reason"))
        invalid.replace(to_quarantine_rows(validated))


def to_quarantine_rows(messages: DataFrame) -> DataFrame:
    """Return messages that have a rejection ``reason``, in the quarantine table schema."""
    rejected = messages.filter("reason IS NOT NULL")
    return rejected.select("msg_offset", "arrival_ts", "payload", "reason")


def republish(appointments: DataFrame, topic: Topic) -> None:
    """Publish one event per stored appointment to a new topic, in ID order."""
    messages = appointments.select(
        col("id").alias("msg_offset"),
        current_timestamp().alias("arrival_ts"),
        build_booking_payload("id", times.format_slot_iso("slot_time")).alias(
            "payload"
        ),
    )
    topic.publish(messages, WriteToken("republish", 0))
