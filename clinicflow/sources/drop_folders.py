"""Streaming sources for landing directories where upstream systems drop raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from clinicflow.sources.locations import Location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_uploaded_files(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Stream files from an upload directory as rows with the ``lab_uploads`` schema.

    Spark reads each path only once. If keys can be re-uploaded, stream the upload log instead.
    """
    root = Location(spark, upload_dir).uri
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .load(root)
    )
    return files_df.select(
        substr("path", lit(len(root.rstrip("/")) + 2)).alias("object_key"),
        col("modificationTime").alias("uploaded_at"),
        col("content").alias("file_bytes"),
    )
