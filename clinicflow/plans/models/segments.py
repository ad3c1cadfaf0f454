"""Segment patients by care utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from clinicflow.functions.numbers import sum_money, coalesce_zero
from clinicflow.functions.text import first_non_empty
from clinicflow.scratch import scope, stage

_FEATURE_COLUMNS = ("visits", "doctor_count", "billed")


def care_use(
    patients: DataFrame, appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each patient's visit count, distinct doctor count and total amount billed."""
    patient_key = col("patient_id").alias("id")
    visit_counts = appointments.groupBy(patient_key).agg(
        count("*").alias("visits"),
        count_distinct(first_non_empty("doctor_id")).alias("doctor_count"),
    )
    invoice_totals = invoices.groupBy(patient_key).agg(sum_money().alias("billed"))
    joined = (
        patients.select("id")
        .join(visit_counts, "id", "left")
        .join(invoice_totals, "id", "left")
    )
    return joined.select(
        "id", *[coalesce_zero(name).alias(name) for name in _FEATURE_COLUMNS]
    )


def segment_patients(utilization: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to the output of `care_use`.

    Features are log-transformed and standardized. Patients with identical features are aggregated
    into one weighted point, so each iteration processes far fewer rows than there are patients.
    """
    utilization = stage(utilization)
    if utilization.isEmpty():
        return utilization.withColumn("segment", lit(0))
    feature_vector = array_to_vector(_standardize_features(utilization))
    with scope():
        points = stage(utilization.groupBy(*_FEATURE_COLUMNS).count()).withColumn(
            "features", feature_vector
        )
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            solver="row",
            maxIter=100,
            tol=1e-3,
            seed=0,
        )
        model = k_means.setPredictionCol("segment").fit(points)
    return model.transform(utilization.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardize_features(utilization: DataFrame) -> Column:
    log_features = [log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS]
    stats = utilization.agg(
        *[array(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    return array(
        *[
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_features, stats)
        ]
    )
