"""Schedule reports that run on a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.schedule import doctors, listings, slots
from clinicflow.plans.workbench import create_scratch_table
from clinicflow.sources.exports import read_export, read_exports


def appointment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all appointments in the portal's format, numbered in descending slot order."""
    return listings.list_appointments(read_export(spark, data_dir, "appointments"))


def upcoming_appointments(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """List each doctor's queue of upcoming appointments."""
    return listings.list_upcoming_appointments(
        *read_exports(spark, data_dir, "appointments", "patients"), as_of
    )


def popular_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most booked doctors, per month and overall."""
    return doctors.rank_most_booked_doctors(
        read_export(spark, data_dir, "appointments")
    )


def active_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doctors with appointments, per month and overall."""
    return doctors.count_active_doctors(read_export(spark, data_dir, "appointments"))


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients by doctor and month by merging stored HyperLogLog sketches."""
    sketches = create_scratch_table(spark, "sketches")
    sketches.replace(
        doctors.build_patient_sketches(read_export(spark, data_dir, "appointments"))
    )
    return doctors.estimate_distinct_patients(sketches.read())


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each doctor's centrality in the graph of patient transitions between doctors."""
    return doctors.compute_referral_pagerank(
        *read_exports(spark, data_dir, "appointments", "patients")
    )


def doctor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which a doctor has multiple appointments."""
    return slots.find_double_bookings(read_export(spark, data_dir, "appointments"))


def slot_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointment demand by hour of the week."""
    return slots.aggregate_weekly_demand(read_export(spark, data_dir, "appointments"))


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lead times from booking to visit for each doctor."""
    return slots.compute_lead_times(
        *read_exports(spark, data_dir, "appointments", "booking_messages")
    )
