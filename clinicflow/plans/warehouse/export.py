"""Export the relational tables into monthly partitions, with a manifest for verification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from clinicflow.functions import times
from clinicflow.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from clinicflow.sources.exports import Database, ExportFolder
from clinicflow.sources.tables import Table


def export_tables(source: ExportFolder | Database, target: str) -> DataFrame:
    """Overwrite each table under ``target``, dropping password hashes, and return the manifest.

    All sources are validated before anything is written. The manifest is computed from the
    exported data, not from the source, and is stored alongside it.
    """
    partition_exprs = {
        "appointments": times.slot_month("slot_time"),
        "invoices": times.utc_month("created_at"),
        "user_accounts": lit("all"),
    }
    source_dfs = {
        name: source.read(name).drop("password_hash") for name in partition_exprs
    }
    manifest_dfs = []
    for name, df in source_dfs.items():
        target_table = Table(source.spark, f"{target}/{name}", partition_by="period")
        target_table.replace(
            df.withColumn("period", coalesce(partition_exprs[name], lit("none")))
        )
        manifest_dfs.append(_build_manifest(name, target_table.read()))
    manifest = Table(source.spark, f"{target}/manifest")
    manifest.replace(reduce(DataFrame.unionByName, manifest_dfs))
    return manifest.read()


def _build_manifest(table_name: str, exported_df: DataFrame) -> DataFrame:
    amount_total = (
        sum_money() if table_name == "invoices" else lit(None).cast(MONEY_TOTAL_TYPE)
    )
    return exported_df.groupBy(lit(table_name).alias("table_name"), "period").agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        amount_total.alias("amount_total"),
    )
