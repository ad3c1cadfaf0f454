"""Train and apply the models on a directory of exported tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.models import demand, late_payment, return_visits, segments
from clinicflow.scratch import new_folder
from clinicflow.sources.exports import read_export, read_exports


def late_payment_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict each invoice's risk of remaining unpaid for 30 days."""
    tables = read_exports(spark, data_dir, "invoices", "payments", "patients")
    return late_payment.predict_late_payment_risk(
        *tables, train_before, new_folder(spark, "models")
    )


def patient_return_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Predict each patient's probability of a visit in the 30 days after the cut-off."""
    tables = read_exports(spark, data_dir, "patients", "appointments")
    return return_visits.predict_return_probability(
        *tables, cut_off, new_folder(spark, "models")
    )


def booking_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2024, 6, 17, tzinfo=UTC),
) -> DataFrame:
    """Return hourly forecast and actual bookings for the two weeks after the cut-off."""
    return demand.forecast_demand(
        read_export(spark, data_dir, "booking_messages"), cut_off
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's care utilization and assign them to one of five segments."""
    tables = read_exports(spark, data_dir, "patients", "appointments", "invoices")
    return segments.segment_patients(segments.care_use(*tables))
