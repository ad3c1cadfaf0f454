"""Readers for service exports: Parquet tables, JSON Lines files and JDBC tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, trim

from clinicflow.functions import json_fields
from clinicflow.sources import schemas
from clinicflow.sources.locations import Location

# Source table or subquery for exports whose table or column names differ in the service database.
SERVICE_RELATIONS = {
    "appointments": "(SELECT id, patient_id, doctor_id, time AS slot_time FROM appointments) a",
    "user_accounts": "users",
}


def export_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
        export_path(data_dir, table)
    )


def read_exports(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_export(spark, data_dir, table) for table in tables]


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, oldest first, or replay a single file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default the source ignores files a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, path)
    if location.is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, _, file_name = location.uri.rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.parquet(location.uri)


def stream_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(
        spark, export_path(data_dir, table), schemas.TABLE_SCHEMAS[table]
    )


def read_patient_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines dump of the patient store as ``id, doc``, with the raw line in ``doc``.

    A line without a string ``id`` cannot have come from the store, so it fails the read.
    """
    lines_df = spark.read.text(path).filter(trim("value") != "")
    missing_id_error = raise_error(lit(f"A patient document in {path} has no id"))
    return json_fields.with_parsed_json_object(lines_df, "value").select(
        coalesce(json_fields.string("id"), missing_id_error).alias("id"),
        col("value").alias("doc"),
    )


@dataclass(frozen=True)
class ExportFolder:
    """A directory of exported tables, read with their stored schemas to allow validation."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        return schemas.validate_schema(
            self.spark.read.parquet(export_path(self.path, table)), table
        )


@dataclass(frozen=True)
class Database:
    """A JDBC reader for the service database, with parallel reads partitioned by ``id`` range.

    ``options`` are Spark JDBC options such as ``user`` and ``password``. ``relations`` maps a
    table name to the source table or subquery to read instead.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=SERVICE_RELATIONS.copy)
    connections: int = 16

    def read(self, table: str) -> DataFrame:
        relation = self.relations.get(table, table)
        bounds_query = (
            f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {relation}) id_range"
        )
        min_id, max_id = self._load(dbtable=bounds_query).first()
        df = self._load(
            dbtable=relation,
            customSchema=schemas.TABLE_SCHEMAS[table],
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + 1,
            numPartitions=self.connections,
        )
        return schemas.validate_schema(df, table)

    def _load(self, **options: object) -> DataFrame:
        jdbc_options = {"url": self.url, "fetchsize": 10_000, **self.options, **options}
        return self.spark.read.format("jdbc").options(**jdbc_options).load()
