"""Reports on patient care and its cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    months_between,
    trunc,
    when,
)

from clinicflow.functions import json_fields, times
from clinicflow.functions.numbers import parse_strict_id, sum_money, coalesce_zero
from clinicflow.functions.text import first_matching_label, is_non_empty
from clinicflow.operators import ordered, sessions
from clinicflow.operators.joins import join_one_to_many, lookup_join
from clinicflow.operators.subtotals import with_subtotals
from clinicflow.plans.patients.directory import names
from clinicflow.scratch import stage

# Reporting age bands, in whole years, and the gender options on the patient form.
AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 120))
GENDERS = ("Male", "Female", "Other")


def aggregate_patient_activity(
    appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count appointments and invoices and sum billing per ``patient_id``, including unknown ids."""
    activity = appointments.select(
        "patient_id", lit(True).alias("is_visit")
    ).unionByName(
        invoices.select("patient_id", "amount", lit(False).alias("is_visit")),
        allowMissingColumns=True,
    )
    return activity.groupBy("patient_id").agg(
        count_if("is_visit").alias("appointment_count"),
        count_if(~col("is_visit")).alias("invoice_count"),
        sum_money().alias("billed"),
    )


def history(
    patients: DataFrame, appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return every patient with their numbered visits and each visit's invoices, or nulls if none."""
    patient_appointments = appointments.filter(
        "patient_id IS NOT NULL"
    ).withColumnRenamed("id", "appointment_id")
    visits = ordered.scan(
        patient_appointments.withColumn("_is_undated", col("slot_time").isNull()),
        ["_is_undated", "slot_time", "appointment_id"],
        ["patient_id"],
        visit_no=ordered.position(),
    )
    invoice_details = invoices.select(
        parse_strict_id("appointment_id").alias("appointment_id"),
        col("id").alias("invoice_id"),
        "amount",
        "status",
    )
    patient_names = names(patients).withColumnRenamed("id", "patient_id")
    named_visits = lookup_join(
        visits,
        patient_names,
        ["patient_id"],
        ["appointment_id"],
        how="inner",
        like=patient_appointments,
    )
    # Join invoices last so that a later shuffle cannot skew on appointments with many invoices.
    with_invoices = join_one_to_many(
        named_visits, invoice_details, ["appointment_id"], spread_by=["invoice_id"]
    )
    never_booked = patient_names.join(
        patient_appointments.select("patient_id").distinct(), "patient_id", "left_anti"
    )
    return with_invoices.unionByName(never_booked, allowMissingColumns=True).select(
        "patient_id",
        "name",
        "appointment_id",
        "visit_no",
        "doctor_id",
        "slot_time",
        "invoice_id",
        "amount",
        "status",
    )


def _age_band() -> Column:
    age = col("age")
    bands = {
        f"{low}-{high}": (age >= low) & (age < high + 1) for low, high in AGE_BANDS
    }
    return first_matching_label(bands, "unknown")


def summarize_demographics(
    patients: DataFrame, appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate patients, appointments and billing by age band and gender, with all subtotals."""
    demographics = json_fields.with_parsed_json_object(patients, "doc").select(
        col("id").alias("patient_id"),
        json_fields.number("age").alias("age"),
        json_fields.string("gender").alias("gender"),
    )
    gender = when(col("gender").isin(*GENDERS), col("gender")).otherwise("unknown")
    group_totals = (
        demographics.join(
            aggregate_patient_activity(appointments, invoices), "patient_id", "left"
        )
        .groupBy(_age_band().alias("age_band"), gender.alias("gender"))
        .agg(
            count("*").alias("patient_count"),
            coalesce_zero(F.sum("appointment_count")).alias("appointment_count"),
            sum_money("billed").alias("billed"),
        )
    )
    return with_subtotals(
        group_totals,
        {"age": "age_band", "gender": "gender"},
        patient_count=F.sum("patient_count"),
        appointment_count=F.sum("appointment_count"),
        billed=sum_money("billed"),
    ).drop("grain")


def retention(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first visit."""
    month = trunc(col("slot_time").cast("date"), "month").alias("month")
    # Deduplicate by patient and month so each window partition is bounded by the number of months.
    active_months = (
        appointments.filter("slot_time IS NOT NULL")
        .select("patient_id", month)
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
        .join(patients.select(col("id").alias("patient_id")), "patient_id")
    )
    cohort_counts = active_months.groupBy(
        date_format("cohort", "yyyy-MM").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_later"),
    ).agg(count("*").alias("active_patients"))
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    with_cohort_size = cohort_counts.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention", col("active_patients") / col("cohort_size")
    )


def build_care_episodes(
    appointments: DataFrame, invoices: DataFrame, gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's visits at most ``gap_days`` apart, with doctor count and amount billed."""
    gap_micros = gap_days * 24 * times.HOUR_MICROS
    visits = appointments.filter(
        is_non_empty("patient_id") & col("slot_time").isNotNull()
    ).select("*", sessions.time_bucket(times.slot_micros("slot_time"), gap_micros))
    invoice_totals = invoices.groupBy(
        parse_strict_id("appointment_id").alias("id")
    ).agg(F.sum("amount").alias("amount"))
    bucket_keys = ["patient_id", "bucket"]
    episode_keys = ["patient_id", "episode_no"]
    buckets = (
        visits.join(invoice_totals, "id", "left")
        .groupBy(*bucket_keys)
        .agg(
            F.min("slot_time").alias("first_slot"),
            F.max("slot_time").alias("last_slot"),
            count("*").alias("visits"),
            sum_money().alias("amount"),
        )
    )
    start_micros = times.slot_micros("first_slot")
    end_micros = times.slot_micros("last_slot")
    sessionized = sessions.assign_session_numbers(
        buckets, ["patient_id"], start_micros, end_micros, gap_micros
    )
    sessionized = stage(sessionized.withColumnRenamed("session_no", "episode_no"))

    episode_lookup = sessionized.select(*bucket_keys, "episode_no")
    doctor_counts = (
        lookup_join(
            visits.filter(is_non_empty("doctor_id")),
            episode_lookup,
            bucket_keys,
            spread_by=["id"],
        )
        .groupBy(*episode_keys)
        .agg(count_distinct("doctor_id").alias("doctor_count"))
    )
    return (
        sessionized.unionByName(doctor_counts, allowMissingColumns=True)
        .groupBy(*episode_keys)
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            F.sum("visits").alias("visits"),
            coalesce_zero(F.sum("doctor_count")).alias("doctor_count"),
            sum_money().alias("billed"),
        )
    )
