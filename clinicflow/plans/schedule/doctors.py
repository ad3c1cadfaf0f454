"""Doctor activity metrics. Doctors are identified only by the free-text id on a booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
)

from clinicflow.functions import times
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.functions.text import is_non_empty
from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.operators.pagerank import pagerank
from clinicflow.operators.subtotals import with_subtotals
from clinicflow.scratch import stage

# 2^14 registers per sketch: at most 16 KB, with a standard error under 1%.
SKETCH_PRECISION = 14


def _count_monthly_bookings(appointments: DataFrame) -> DataFrame:
    return (
        appointments.filter(is_non_empty("doctor_id"))
        .groupBy("doctor_id", times.slot_month("slot_time").alias("month"))
        .agg(count("*").alias("bookings"), F.min("slot_time").alias("first_slot"))
    )


def _explode_month_and_total() -> Column:
    return explode(array_compact(array("month", lit("all"))))


def rank_most_booked_doctors(appointments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` doctors per month and overall (``all``), with their booking share."""
    counts = (
        _count_monthly_bookings(appointments)
        .withColumn("period", _explode_month_and_total())
        .groupBy("period", "doctor_id")
        .agg(F.sum("bookings").alias("bookings"))
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("period").orderBy(desc("bookings"), "doctor_id")
    ranked = counts.withColumn("place", row_number().over(rank_window))
    totals = counts.groupBy("period").agg(F.sum("bookings").alias("all_bookings"))
    share = (col("bookings") / col("all_bookings")).alias("share")
    top_doctors = ranked.filter(col("place") <= top_n).join(totals, "period")
    return top_doctors.select("period", "place", "doctor_id", "bookings", share)


def count_active_doctors(appointments: DataFrame) -> DataFrame:
    """Count doctors with appointments per month and overall (``all``), and new ones per month."""
    earliest_slot = F.min("first_slot").over(Window.partitionBy("doctor_id"))
    doctor_months = (
        _count_monthly_bookings(appointments)
        .withColumn("is_first", col("first_slot").eqNullSafe(earliest_slot))
        .select(_explode_month_and_total().alias("period"), "bookings", "is_first")
    )
    default_total_row = appointments.sparkSession.sql("SELECT 'all', 0, false")
    # The overall total counts each doctor once, using only their first month.
    is_month = col("period") != "all"
    new_doctor_count = count_if("is_first")
    return (
        doctor_months.union(default_total_row)
        .groupBy("period")
        .agg(
            when(is_month, count("*"))
            .otherwise(new_doctor_count)
            .alias("active_doctors"),
            F.sum("bookings").alias("appointment_count"),
            when(is_month, new_doctor_count).alias("new_doctors"),
        )
    )


def build_patient_sketches(appointments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient ids per doctor and month, to store and merge later."""
    is_complete = (
        is_non_empty("doctor_id")
        & is_non_empty("patient_id")
        & col("slot_time").isNotNull()
    )
    return (
        appointments.filter(is_complete)
        .groupBy("doctor_id", times.slot_month("slot_time").alias("slot_month"))
        .agg(
            count("*").alias("appointment_count"),
            hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by doctor, by month, by both and overall.

    Requires only the output of `build_patient_sketches`.
    """
    return with_subtotals(
        sketches,
        {"doctor": "doctor_id", "month": "slot_month"},
        appointment_count=F.sum("appointment_count"),
        patient_estimate=hll_sketch_estimate(hll_union_agg("patients")),
    )


def compute_referral_pagerank(
    appointments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute PageRank for doctors, where each change of doctor by a known patient is an edge."""
    valid_appointments = appointments.filter(
        is_non_empty("doctor_id")
        & col("slot_time").isNotNull()
        & col("patient_id").isNotNull()
    )
    sequenced = ordered.scan(
        valid_appointments,
        ["slot_time", "id"],
        ["patient_id"],
        source=ordered.previous("doctor_id"),
    )
    patient_ids = patients.select(col("id").alias("patient_id"))
    visits = lookup_join(
        sequenced,
        patient_ids,
        ["patient_id"],
        ["id"],
        how="left_semi",
        like=valid_appointments,
    )
    transitions = stage(
        visits.groupBy("source", col("doctor_id").alias("target")).agg(
            count("*").alias("weight")
        )
    )
    is_doctor_change = col("source") != col("target")
    doctors = transitions.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_doctor_change, col("weight")).otherwise(0)).alias("moves_in")
    )
    edges = transitions.filter(is_doctor_change)
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    scored = doctors.join(pagerank(doctors.select("node"), edges), "node")
    return scored.join(out_weights, "node", "left").select(
        col("node").alias("doctor_id"),
        "moves_in",
        coalesce_zero("moves_out").alias("moves_out"),
        "score",
    )
