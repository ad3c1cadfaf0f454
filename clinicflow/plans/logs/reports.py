"""Queries on log entries that follow the log store schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    unix_micros,
)

from clinicflow.functions import times
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.operators import sessions
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.logs.entries import (
    CONTAINER_KEYS,
    ERROR_STREAM,
    POD_LABELS,
    build_stored_entries,
)
from clinicflow.sources.tables import Table

LABELS = (*CONTAINER_KEYS, *POD_LABELS, "log_stream", "job")


def is_error() -> Column:
    return col("log_stream").eqNullSafe(ERROR_STREAM)


def select_entries(
    entries: DataFrame,
    labels: Mapping[str, str],
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return entries matching all labels and the date range, which prunes log store partitions."""
    for label, value in labels.items():
        if label not in LABELS:
            raise ValueError(
                f"{label!r} is not a label; the labels are {', '.join(LABELS)}"
            )
        entries = entries.filter(col(label) == value)
    if first_day:
        entries = entries.filter(col("log_date") >= first_day)
    if last_day:
        entries = entries.filter(col("log_date") <= last_day)
    return entries


def select_from_archive(
    lines: DataFrame,
    pods: DataFrame,
    labels: Mapping[str, str],
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Apply `select_entries` to raw lines, parsing only those from containers that can match."""
    pods = select_entries(
        pods, {name: labels[name] for name in labels if name in pods.columns}
    )
    containers = pods.select(*CONTAINER_KEYS).distinct()
    candidate_lines = lookup_join(
        lines, containers, CONTAINER_KEYS, spread_by=["line_no"], how="left_semi"
    )
    return select_entries(
        build_stored_entries(candidate_lines, pods, like=lines),
        labels,
        first_day,
        last_day,
    )


def rebuild_index(
    entries: DataFrame, index_path: str, days: Sequence[date] | None = None
) -> Table:
    """Overwrite the daily log volume per label set, for ``days`` or all days in ``entries``.

    Other date partitions of the index are left unchanged.
    """
    if days is not None:
        entries = entries.filter(col("log_date").isin(list(days)))
    stream = coalesce("log_stream", lit("")).alias("log_stream")
    volumes = entries.groupBy("log_date", *CONTAINER_KEYS, stream, *POD_LABELS).agg(
        count("*").alias("entries"),
        F.sum(octet_length("message")).alias("message_bytes"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    index = Table(entries.sparkSession, index_path, partition_by="log_date")
    index.replace_partitions(volumes, emptied=days or ())
    return index


def count_errors_per_hour(entries: DataFrame) -> DataFrame:
    """Count total and error entries per app and hour."""
    return entries.groupBy(
        coalesce("app", lit("")).alias("app"),
        times.hour_start(times.epoch_hour("logged_at")).alias("hour_start"),
    ).agg(count("*").alias("entries"), count_if(is_error()).alias("error_entries"))


def find_error_bursts(
    entries: DataFrame, gap_seconds: int = 60, min_entries: int = 5
) -> DataFrame:
    """Find per-container bursts of at least ``min_entries`` errors, at most ``gap_seconds`` apart."""
    gap_micros = gap_seconds * times.SECOND_MICROS
    buckets = (
        entries.filter(is_error())
        .groupBy(
            *CONTAINER_KEYS,
            "app",
            sessions.time_bucket(unix_micros("logged_at"), gap_micros),
        )
        .agg(
            F.min(struct("logged_at", "line_no", "message")).alias("opening"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("errors"),
        )
    )
    start_micros = unix_micros("opening.logged_at")
    end_micros = unix_micros("ended_at")
    return (
        sessions.assign_session_numbers(
            buckets, CONTAINER_KEYS, start_micros, end_micros, gap_micros
        )
        .groupBy(*CONTAINER_KEYS, "app", "session_no")
        .agg(
            F.min("opening").alias("opening"),
            F.max("ended_at").alias("ended_at"),
            F.sum("errors").alias("error_entries"),
        )
        .filter(col("error_entries") >= min_entries)
        .select(
            *CONTAINER_KEYS,
            col("opening.logged_at").alias("started_at"),
            "ended_at",
            "app",
            "error_entries",
            col("opening.message").alias("first_message"),
        )
    )


def trace_appointments(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Where and when the logs mention each ``appointment=<id>``, and how often it was billed."""
    appointment_refs = regexp_extract_all("message", lit("appointment=([0-9]+)"))
    traces = (
        entries.withColumn("appointment_ref", explode(array_distinct(appointment_refs)))
        .groupBy("appointment_ref")
        .agg(
            count("*").alias("entries"),
            count_if(is_error()).alias("error_entries"),
            count_distinct("app").alias("apps"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    invoice_counts = invoices.groupBy(
        col("appointment_id").alias("appointment_ref")
    ).agg(count("*").alias("invoice_count"))
    joined = traces.join(invoice_counts, "appointment_ref", "left")
    return joined.withColumn("invoice_count", coalesce_zero("invoice_count"))
