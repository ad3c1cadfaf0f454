"""Appointment slot metrics: double bookings, weekly demand and lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hour,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from clinicflow.functions import times
from clinicflow.functions.numbers import parse_strict_id, floor_div, coalesce_zero
from clinicflow.functions.text import first_non_empty, is_non_empty
from clinicflow.operators import calendar, ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.scratch import stage


def find_double_bookings(appointments: DataFrame) -> DataFrame:
    """Find doctor slots with multiple appointments, which the booking process does not prevent."""
    return (
        appointments.filter(is_non_empty("doctor_id") & col("slot_time").isNotNull())
        .groupBy("doctor_id", "slot_time")
        .agg(
            count("*").alias("bookings"),
            count_distinct(first_non_empty("patient_id")).alias("patient_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("bookings > 1")
    )


def aggregate_weekly_demand(appointments: DataFrame) -> DataFrame:
    """Count appointments and doctors in each of the week's 168 hours; weekday 1 is Monday."""
    hour_of_week = weekday("slot_time") * 24 + hour("slot_time")
    hourly_counts = (
        appointments.filter("slot_time IS NOT NULL")
        .groupBy(hour_of_week.alias("hour"))
        .agg(
            count("*").alias("bookings"),
            count_distinct(first_non_empty("doctor_id")).alias("doctor_count"),
        )
    )
    hour_spine = calendar.generate_periods(
        appointments.sparkSession, "hour", 0, times.WEEK_HOURS
    )
    total_bookings = F.sum("bookings").over(calendar.full_series_window())
    return (
        hour_spine.join(hourly_counts, "hour", "left")
        .fillna(0)
        .select(
            (floor_div(col("hour"), 24) + 1).cast("int").alias("weekday"),
            (col("hour") % 24).cast("int").alias("hour_of_day"),
            "bookings",
            "doctor_count",
            coalesce_zero(try_divide("bookings", total_bookings)).alias("share"),
        )
    )


def compute_lead_times(appointments: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute mean, median and p90 minutes from a booking's first event to its slot, per doctor.

    The quantiles are exact. They are computed from a histogram of the minutes, which avoids
    collecting all of a doctor's appointments in one partition.
    """
    booking_times = (
        filter_created_messages(messages)
        .groupBy(parse_strict_id("appointment_id").alias("id"))
        .agg(F.min("arrival_ts").alias("booked_at"))
    )
    valid_appointments = appointments.filter(
        is_non_empty("doctor_id") & col("slot_time").isNotNull()
    )
    lead_micros = times.slot_micros("slot_time") - unix_micros("booked_at")
    minutes = floor_div(lead_micros, 60 * times.SECOND_MICROS).alias("minutes")
    histogram = stage(
        valid_appointments.join(booking_times, "id")
        .groupBy("doctor_id", minutes)
        .count()
    )

    doctor_totals = histogram.groupBy("doctor_id").agg(F.sum("count").alias("size"))
    cumulative = ordered.scan(
        histogram, ["minutes"], ["doctor_id"], so_far=ordered.total("count")
    )

    def quantile(decile: int) -> Column:
        return F.min(when(col("so_far") * 10 >= col("size") * decile, col("minutes")))

    total_minutes = F.sum(col("minutes").cast("decimal(19,0)") * col("count")).cast(
        "double"
    )
    return (
        lookup_join(
            cumulative,
            doctor_totals,
            ["doctor_id"],
            spread_by=["minutes"],
            like=histogram,
        )
        .groupBy("doctor_id")
        .agg(
            F.sum("count").alias("appointment_count"),
            F.sum(when(col("minutes") < 0, col("count")).otherwise(0)).alias(
                "backdated"
            ),
            (total_minutes / F.sum("count")).alias("mean_minutes"),
            quantile(5).alias("median_minutes"),
            quantile(9).alias("p90_minutes"),
        )
    )
