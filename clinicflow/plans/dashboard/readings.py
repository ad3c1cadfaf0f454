"""Time series analysis of the metrics on the results topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from clinicflow.functions import times
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.operators import calendar, ordered
from clinicflow.plans.bookings.metrics import parse_metrics
from clinicflow.scratch import stage


def _parse_readings(messages: DataFrame) -> DataFrame:
    return parse_metrics(messages).filter("total_events IS NOT NULL")


def downsample_hourly(messages: DataFrame) -> DataFrame:
    """Downsample to one row per hour, forward-filling the last values into hours without readings."""
    values = struct("total_events", "avg_per_hour")
    hourly_stats = (
        _parse_readings(messages)
        .groupBy(times.epoch_hour("arrival_ts").alias("hour"))
        .agg(
            count("*").alias("readings"),
            F.max("avg_per_hour").alias("peak_rate"),
            max_by(values, "msg_offset").alias("closing"),
        )
    )
    forward_filled = last("closing", ignorenulls=True).over(
        calendar.cumulative_window("hour")
    )
    return calendar.fill_gaps(hourly_stats, "hour").select(
        times.hour_start(col("hour")).alias("hour_start"),
        coalesce_zero("readings").alias("readings"),
        "peak_rate",
        forward_filled["total_events"].alias("last_total"),
        forward_filled["avg_per_hour"].alias("last_rate"),
    )


def _with_adjacent_totals(
    messages: DataFrame, offset_ordering: ordered.BlockOrdering
) -> DataFrame:
    """Return each reading with the previous total as ``before`` and the next total as ``after``."""
    readings = stage(
        _parse_readings(messages).select("msg_offset", "arrival_ts", "total_events")
    )
    return offset_ordering.scan(
        readings,
        before=ordered.previous("total_events"),
        after=ordered.following("total_events"),
    )


def find_delivery_faults(messages: DataFrame) -> DataFrame:
    """Find readings that are duplicate deliveries or that follow a gap of lost readings.

    Each booking increments the total by one, so any other delta within a run is a delivery fault.
    """
    delta = try_subtract("total_events", "before")
    readings = _with_adjacent_totals(
        messages, ordered.BlockOrdering(messages, ["msg_offset"])
    )
    return readings.filter((delta == 0) | (delta > 1)).select(
        "msg_offset",
        "arrival_ts",
        "total_events",
        when(delta == 0, "repeated").otherwise("gap").alias("fault"),
        greatest(delta - 1, lit(0)).alias("readings_lost"),
    )


def runs(messages: DataFrame) -> DataFrame:
    """Summarize the runs between counter resets. A drop in the total means the producer lost its state.

    ``lifetime_total`` is the cumulative sum of the runs' final totals: the count had there been no resets.
    """
    offset_ordering = ordered.BlockOrdering(messages, ["msg_offset"])
    total = col("total_events")
    is_run_start = coalesce(total < col("before"), lit(True))
    is_run_end = coalesce(col("after") < total, lit(True))
    readings_with_runs = offset_ordering.scan(
        stage(_with_adjacent_totals(messages, offset_ordering)),
        run_no=ordered.total(is_run_start.cast("bigint")),
        lifetime=ordered.total(when(is_run_end, total)),
    )
    return readings_with_runs.groupBy("run_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("readings"),
        min_by("arrival_ts", "msg_offset").alias("started_at"),
        F.max(total).alias("final_total"),
        max_by("lifetime", "msg_offset").alias("lifetime_total"),
    )
