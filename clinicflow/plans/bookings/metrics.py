"""Booking metrics: the running total and the current window's hourly rate after each message.

Each one-hour window is anchored at its first message; see `clinicflow.operators.anchored`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    row_number,
    unix_millis,
)

from clinicflow.functions import json_fields
from clinicflow.functions.times import HOUR_MS
from clinicflow.operators import ordered
from clinicflow.operators.anchored import assign_anchored_windows
from clinicflow.plans.bookings.events import filter_valid_messages
from clinicflow.scratch import scope, stage
from clinicflow.sources.tables import Table

# Metrics message type, and the minimum elapsed time used as a rate's denominator.
METRIC_TYPE = "AppointmentAnalytics"
MIN_ELAPSED_HOURS = 0.001


def hourly_rate(count_col: str, start_ms_col: str, end_ms_col: str) -> Column:
    """Compute bookings per hour since the window start.

    The `MIN_ELAPSED_HOURS` floor gives the first event of every window a rate of 1000.
    """
    elapsed_hours = (col(end_ms_col) - col(start_ms_col)) / HOUR_MS
    return col(count_col) / greatest(elapsed_hours, lit(MIN_ELAPSED_HOURS))


def with_metrics(
    events: DataFrame,
    ordering: ordered.BlockOrdering,
    previous_state: DataFrame | None = None,
    window_ms: int = HOUR_MS,
) -> DataFrame:
    """Add ``event_ms``, the anchored-window counters and ``avg_per_hour`` to valid messages."""
    timestamped = events.withColumn("event_ms", unix_millis("arrival_ts"))
    windowed = assign_anchored_windows(timestamped, ordering, window_ms, previous_state)
    rate = hourly_rate("window_count", "window_start_ms", "event_ms")
    return windowed.withColumn("avg_per_hour", rate)


def compute_metrics_history(messages: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Compute the metrics after each valid archived message, in arrival time and then offset order."""
    events = stage(filter_valid_messages(messages).select("msg_offset", "arrival_ts"))
    arrival_ordering = ordered.BlockOrdering(events, ["arrival_ts", "msg_offset"])
    return with_metrics(events, arrival_ordering, window_ms=window_ms).select(
        "msg_offset",
        "total_events",
        "window_count",
        "avg_per_hour",
        "window_start_ms",
        col("event_ms").alias("window_end_ms"),
    )


def backfill_metrics(messages: DataFrame, history: Table) -> None:
    """Overwrite ``history`` with the result of `compute_metrics_history`."""
    with scope():
        history.replace(compute_metrics_history(messages))


def summarize_windows(messages: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Return one row per anchored window with its event count, final rate and preceding idle time."""
    windows = (
        compute_metrics_history(messages, window_ms)
        .groupBy("window_start_ms")
        .agg(
            F.max("window_end_ms").alias("last_event_ms"),
            count("*").alias("event_count"),
        )
    )
    # An unpartitioned window spec is safe here: there is at most one row per hour of history.
    window_spec = Window.orderBy("window_start_ms")
    return windows.select(
        row_number().over(window_spec).cast("bigint").alias("window_no"),
        "window_start_ms",
        "last_event_ms",
        "event_count",
        hourly_rate("event_count", "window_start_ms", "last_event_ms").alias(
            "closing_rate"
        ),
        (col("window_start_ms") - lag("last_event_ms").over(window_spec)).alias(
            "idle_before_ms"
        ),
    )


def metric_messages(metrics: DataFrame) -> DataFrame:
    """Serialize `with_metrics` rows as messages, each at the offset of its source booking."""
    payload = json_fields.build_json_object(
        metricType=lit(METRIC_TYPE),
        totalEventsCreated=col("total_events"),
        avgAppointmentsPerHour=col("avg_per_hour"),
        windowStartTime=col("window_start_ms"),
        windowEndTime=col("event_ms"),
        timestamp=col("event_ms"),
    )
    return metrics.select("msg_offset", "arrival_ts", payload.alias("payload"))


def parse_metrics(messages: DataFrame) -> DataFrame:
    """Parse metrics from a results topic. Other messages are skipped; wrongly typed fields are null."""
    metrics = json_fields.with_parsed_json_object(messages, "payload").filter(
        json_fields.string("metricType") == METRIC_TYPE
    )
    return metrics.select(
        "msg_offset",
        "arrival_ts",
        json_fields.string("metricType").alias("metric_type"),
        json_fields.get_integer("totalEventsCreated").alias("total_events"),
        json_fields.number("avgAppointmentsPerHour").alias("avg_per_hour"),
        json_fields.get_integer("windowStartTime").alias("window_start_ms"),
        json_fields.get_integer("windowEndTime").alias("window_end_ms"),
        json_fields.get_integer("timestamp").alias("emitted_ms"),
    )
