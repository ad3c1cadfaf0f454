"""Booking time series: counts, trends and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    greatest,
    lag,
    lit,
    median,
    pmod,
    try_divide,
    unix_date,
    window,
)

from clinicflow.functions import times
from clinicflow.functions.text import first_matching_label
from clinicflow.operators import calendar
from clinicflow.plans.bookings.events import filter_valid_messages


def count_bookings_per_period(messages: DataFrame, period: Column) -> DataFrame:
    """Count valid messages per ``period``. Periods with no valid messages are omitted."""
    return (
        filter_valid_messages(messages)
        .groupBy(period)
        .agg(count("*").alias("bookings"))
    )


def bookings_per_hour(messages: DataFrame) -> DataFrame:
    return count_bookings_per_period(
        messages, times.epoch_hour("arrival_ts").alias("hour")
    )


def count_per_window(
    valid_messages: DataFrame, size: str, slide: str | None = None
) -> DataFrame:
    """Count valid messages per tumbling or sliding time window, for batch or streaming input."""
    counts = valid_messages.groupBy(window("arrival_ts", size, slide)).count()
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        col("count").alias("bookings"),
    )


def compute_daily_trend(messages: DataFrame) -> DataFrame:
    """Compute daily bookings with a running total, 7-day moving average and week-over-week change."""
    day = unix_date(times.utc_date("arrival_ts")).alias("day")
    daily_counts = calendar.fill_gaps(
        count_bookings_per_period(messages, day), "day"
    ).fillna(0)
    day_window = Window.orderBy("day")
    return daily_counts.select(
        date_from_unix_date("day").alias("booking_date"),
        "bookings",
        F.sum("bookings")
        .over(calendar.cumulative_window("day"))
        .alias("running_total"),
        avg("bookings").over(day_window.rowsBetween(-6, 0)).alias("avg_7_days"),
        (try_divide("bookings", lag("bookings", 7).over(day_window)) - 1).alias(
            "week_change"
        ),
    )


def detect_rate_anomalies(messages: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each hour against the baseline for that hour of the week to detect spikes and outages.

    The median and median absolute deviation are used so that outliers do not distort the baseline.
    """
    hourly_counts = calendar.fill_gaps(bookings_per_hour(messages), "hour").fillna(0)
    hourly_counts = hourly_counts.withColumn(
        "hour_of_week", pmod("hour", lit(times.WEEK_HOURS))
    )
    hour_of_week_window = Window.partitionBy("hour_of_week")
    deviation = col("bookings") - col("typical")
    scored = (
        hourly_counts.withColumn(
            "typical", median("bookings").over(hour_of_week_window)
        )
        .withColumn(
            "spread",
            greatest(median(F.abs(deviation)).over(hour_of_week_window), lit(1.0)),
        )
        .withColumn("score", deviation / col("spread"))
    )
    anomaly_conditions = {
        "rush": col("score") > threshold,
        "lull": col("score") < -threshold,
    }
    return scored.select(
        times.hour_start(col("hour")).alias("hour_start"),
        "bookings",
        "typical",
        "spread",
        "score",
        first_matching_label(anomaly_conditions, "normal").alias("verdict"),
    )
