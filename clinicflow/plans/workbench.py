"""Temporary outputs for running a job on an export directory without modifying it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clinicflow.scratch import new_folder
from clinicflow.sources.documents import DocumentStore
from clinicflow.sources.exports import export_path
from clinicflow.sources.tables import Table
from clinicflow.sources.topics import FileTopic

DOCUMENT_BASE_URL = "https://docs.example/"


def create_scratch_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, new_folder(spark, label))


def create_table_from_export(spark: SparkSession, data_dir: str, table: str) -> Table:
    """Create a writable scratch table initialized with the exported rows."""
    return create_scratch_table(spark, table).adopt(export_path(data_dir, table))


def create_scratch_topic(spark: SparkSession, label: str) -> FileTopic:
    return FileTopic(spark, new_folder(spark, label))


def create_scratch_document_store(
    spark: SparkSession, base_url: str = DOCUMENT_BASE_URL
) -> DocumentStore:
    return DocumentStore(spark, new_folder(spark, "documents"), base_url)
