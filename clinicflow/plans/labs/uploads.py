"""Deduplicate and validate lab report uploads, and match them to patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    startswith,
    struct,
)

from clinicflow.functions.pdf import PDF_SIGNATURE
from clinicflow.functions.text import first_non_empty, first_matching_label
from clinicflow.operators.joins import lookup_join

_REPORT_KEY_PATTERN = r"\Alab-reports/([^/]+)/([^/]+)\z"


def _extract_key_segment(number: int) -> Column:
    return first_non_empty(regexp_extract("object_key", _REPORT_KEY_PATTERN, number))


def extract_patient_id() -> Column:
    return _extract_key_segment(1)


def is_pdf() -> Column:
    return startswith("file_bytes", lit(PDF_SIGNATURE))


def current_uploads(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest upload per object key, for batch or streaming input.

    Ties are broken by the greatest digest. Files are reduced to their digest, size and any
    ``extra_columns`` before the shuffle.
    """
    upload = struct(
        "uploaded_at",
        sha2("file_bytes", 256).alias("sha256"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        is_pdf().alias("is_pdf"),
        *extra_columns,
    )
    upload_metadata = uploads.select("object_key", upload.alias("upload"))
    latest_uploads = upload_metadata.groupBy("object_key").agg(
        F.max("upload").alias("upload")
    )
    return latest_uploads.select("object_key", "upload.*")


def validate_uploads(latest_uploads: DataFrame, patients: DataFrame) -> DataFrame:
    """Add each key's patient ID and file name, and an ``outcome``: ``attached`` or the rejection reason."""
    parsed = latest_uploads.withColumns(
        {"patient_id": extract_patient_id(), "file_name": _extract_key_segment(2)}
    )
    known_patients = patients.select(
        col("id").alias("patient_id"), lit(True).alias("_is_known")
    )
    rejection_conditions = {
        "bad_path": col("patient_id").isNull(),
        "not_pdf": ~col("is_pdf"),
        "unknown_patient": col("_is_known").isNull(),
    }
    joined = lookup_join(
        parsed, known_patients, ["patient_id"], spread_by=["object_key"]
    )
    validated = joined.withColumn(
        "outcome", first_matching_label(rejection_conditions, "attached")
    )
    return validated.drop("_is_known", "is_pdf")


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find identical files currently stored under multiple keys; ``misfiled`` if they span patients."""
    counts_by_digest = (
        current_uploads(uploads)
        .filter("size_bytes > 0")
        .groupBy("sha256", "size_bytes")
        .agg(
            count("*").alias("key_count"),
            F.min("object_key").alias("first_key"),
            count_distinct(_extract_key_segment(1)).alias("patient_count"),
        )
    )
    return counts_by_digest.filter("key_count > 1").withColumn(
        "misfiled", col("patient_count") > 1
    )
