"""Streaming jobs that join against the patients table. Each batch reads its latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clinicflow.functions import json_fields
from clinicflow.operators.joins import build_pushdown_filter, lookup_join
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.plans.labs.uploads import (
    validate_uploads,
    current_uploads,
    extract_patient_id,
)
from clinicflow.scratch import cached, stage
from clinicflow.session import setting
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import Topic
from clinicflow.streaming.job import Job

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ENRICHED_SCHEMA = (
    "msg_offset bigint, patient_id string, doctor_id string, known_patient boolean, "
    "patient_name string, gender string, patient_condition string"
)
_REPORTS_SCHEMA = (
    "object_key string, patient_id string, file_name string, uploaded_at timestamp, "
    "size_bytes bigint, sha256 string, outcome string"
)
_ATTACHMENTS_SCHEMA = (
    "patient_id string, file_name string, object_key string, uploaded_at timestamp, "
    "is_attached boolean"
)


def start_booking_enrichment(
    bookings: Topic, patients_path: str, table_path: str, job: Job
) -> StreamingQuery:
    """Append each created event with its patient's name, gender and condition, if known."""
    Table(job.spark, table_path).ensure(_ENRICHED_SCHEMA)

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        patients = (
            Table(job.spark, patients_path).read().withColumnRenamed("id", "patient_id")
        )
        with cached(batch):
            # Parse only the patient documents referenced by this batch, once per patient.
            batch_ids = batch.select("patient_id").distinct()
            matched = patients.filter(
                build_pushdown_filter(batch_ids, "patient_id")
            ).join(batch_ids, "patient_id", "semi")
            details = json_fields.with_parsed_json_object(matched, "doc").select(
                "patient_id",
                lit(True).alias("known_patient"),
                json_fields.text("name").alias("patient_name"),
                json_fields.text("gender").alias("gender"),
                json_fields.text("condition").alias("patient_condition"),
            )
            enriched = lookup_join(
                batch, details, ["patient_id"], spread_by=["msg_offset"]
            )
            Table(job.spark, table_path).append(
                enriched.fillna(False, ["known_patient"]), token
            )

    created_events = filter_created_messages(bookings.stream(job.folder))
    return job.start(
        created_events.select("msg_offset", "patient_id", "doctor_id"), process_batch
    )


def start_lab_ingest(
    uploads: DataFrame,
    patients_path: str,
    reports_path: str,
    attachments_path: str,
    job: Job,
) -> StreamingQuery:
    """Upsert the latest upload and outcome per object key, and each patient's attached reports.

    Attachments are stored as one row per report, so a patient can have any number of them. A report
    is detached when its key is overwritten with a non-PDF file.
    """
    Table(job.spark, reports_path, key=["object_key"]).ensure(_REPORTS_SCHEMA)
    Table(job.spark, attachments_path, key=["patient_id", "file_name"]).ensure(
        _ATTACHMENTS_SCHEMA
    )

    def process_batch(batch: DataFrame, _: WriteToken) -> None:
        batch = stage(batch)
        patient_filter = build_pushdown_filter(
            batch.select(extract_patient_id().alias("id")), "id"
        )
        patients = Table(job.spark, patients_path).read().filter(patient_filter)
        with cached(validate_uploads(batch, patients)) as reports:
            Table(job.spark, reports_path).append(reports)
            patient_reports = reports.filter("patient_id IS NOT NULL")
            attachments = Table(job.spark, attachments_path)
            attachment_rows = patient_reports.withColumn(
                "is_attached", col("outcome") == "attached"
            )
            attachments.append(attachment_rows.select(*attachments.schema.names))

    # Any key can be re-uploaded, so the state never shrinks and must be stored off-heap.
    with setting(uploads.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
        return job.start(current_uploads(uploads), process_batch, "update")


def get_attached_reports(attachments: Table) -> DataFrame:
    """Return each patient's attached reports from the table maintained by `start_lab_ingest`."""
    return attachments.read().filter("is_attached").drop("is_attached")
