"""Warehouse export job that runs on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.warehouse.export import export_tables
from clinicflow.scratch import new_folder
from clinicflow.sources.exports import ExportFolder


def relational_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export appointments, invoices and accounts by month; return a manifest row per partition."""
    return export_tables(ExportFolder(spark, data_dir), new_folder(spark, "warehouse"))
