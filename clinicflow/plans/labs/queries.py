"""Lab jobs and reports that run on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.labs import results, uploads
from clinicflow.plans.workbench import create_scratch_table, create_table_from_export
from clinicflow.sources.exports import read_export


def lab_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical lab reports stored under multiple object keys or patients."""
    return uploads.find_duplicate_files(read_export(spark, data_dir, "lab_uploads"))


def lab_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lab measurements to the patient documents and return one row per extracted measurement."""
    measurements = create_scratch_table(spark, "lab-results")
    patients = create_table_from_export(spark, data_dir, "patients")
    reports = read_export(spark, data_dir, "lab_uploads")
    results.record_results(
        reports, patients, measurements, create_scratch_table(spark, "unread")
    )
    return measurements.read()
