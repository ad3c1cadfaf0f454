"""Patient jobs and reports that run on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.patients import care, directory, matching, merging, records
from clinicflow.plans.workbench import create_scratch_table, create_table_from_export
from clinicflow.sources.exports import read_export, read_exports


def patient_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending create and replace requests and return the updated patient store."""
    return records.apply_writes(
        create_table_from_export(spark, data_dir, "patients"),
        read_export(spark, data_dir, "api_requests"),
        create_scratch_table(spark, "rejected"),
    )


def patient_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate patients and report each original record's survivor and contributed data."""
    tables = [
        create_table_from_export(spark, data_dir, t)
        for t in ("patients", "appointments", "invoices")
    ]
    merges = create_scratch_table(spark, "merges")
    merging.merge_patients(*tables, merges)
    return merging.build_merge_report(
        read_export(spark, data_dir, "patients"), merges.read()
    )


def patient_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patient document version, with the requests that created and superseded it."""
    history = create_scratch_table(spark, "history")
    records.start_history(history, read_export(spark, data_dir, "patients"))
    records.extend_history(history, read_export(spark, data_dir, "api_requests"))
    return records.read_history(history)


def patient_field_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field values erased by partial updates."""
    return records.find_lost_fields(
        *read_exports(spark, data_dir, "patients", "api_requests")
    )


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, age and gender of every patient."""
    return directory.list_patients(read_export(spark, data_dir, "patients"))


def patient_search(spark: SparkSession, data_dir: str, text: str = "Ada") -> DataFrame:
    """Find patients whose name or id contains ``text``."""
    return directory.search(read_export(spark, data_dir, "patients"), text)


def patient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the patient document for each read request."""
    return directory.resolve_read_requests(
        *read_exports(spark, data_dir, "api_requests", "patients")
    )


def patient_document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types that occur in the patient documents."""
    return directory.profile_documents(read_export(spark, data_dir, "patients"))


def similar_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patients with the same age and names within one edit."""
    return matching.find_similar_pairs(read_export(spark, data_dir, "patients"))


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient to a master record by transitive matching on phone and email."""
    return matching.build_master_index(read_export(spark, data_dir, "patients"))


def unknown_patient_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient ids on appointments and invoices that have no matching patient."""
    tables = read_exports(spark, data_dir, "appointments", "invoices", "patients")
    return matching.find_unknown_patient_ids(*tables)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patients with their appointments and invoices."""
    return care.history(
        *read_exports(spark, data_dir, "patients", "appointments", "invoices")
    )


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patients, visits and billing by age band and gender."""
    return care.summarize_demographics(
        *read_exports(spark, data_dir, "patients", "appointments", "invoices")
    )


def patient_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning patients in each month after their first visit."""
    return care.retention(*read_exports(spark, data_dir, "appointments", "patients"))


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's episodes of care and their cost."""
    return care.build_care_episodes(
        *read_exports(spark, data_dir, "appointments", "invoices")
    )
