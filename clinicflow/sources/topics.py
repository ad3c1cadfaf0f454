"""Ordered message topics backed by Kafka or files, read as ``msg_offset, arrival_ts, payload``."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    struct,
    when,
)

from clinicflow.operators import ordered
from clinicflow.scratch import cached
from clinicflow.session import get_shuffle_partitions
from clinicflow.sources import schemas
from clinicflow.sources.exports import export_path, stream_parquet
from clinicflow.sources.locations import Location
from clinicflow.sources.tables import WriteToken, Table

StartingOffsets = Literal["earliest", "latest"]
KAFKA_CONNECTOR = "kafka"


class Topic(Protocol):
    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, job_folder: str, start: StartingOffsets = "earliest") -> DataFrame:
        """Stream messages as they arrive. ``start`` applies only to a job's first run."""

    def publish(self, messages: DataFrame, token: WriteToken) -> None:
        """Publish unkeyed messages. Offsets must follow those this writer already published."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files. Publishing is atomic and idempotent per write token.

    Messages keep their publisher-assigned offsets, so ordering is guaranteed per publisher.
    Set ``files_per_batch`` only if each file's offsets are greater than those of all older files.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def create(self) -> FileTopic:
        Location(self.spark, self.path).make_folder()
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def stream(self, job_folder: str, start: StartingOffsets = "earliest") -> DataFrame:
        messages_df = stream_parquet(
            self.spark, self.path, schemas.MESSAGES, self.files_per_batch
        )
        job_dir = Location(self.spark, job_folder)
        if not (job_dir / "start.json").exists():
            skip_existing = _validate_starting_offsets(start) == "latest"
            max_offset = (
                self.read().agg(F.max("msg_offset")).first()[0]
                if skip_existing
                else None
            )
            job_dir.create_file("start.json", json.dumps({"after_offset": max_offset}))
        after_offset = json.loads((job_dir / "start.json").read_text())["after_offset"]
        return (
            messages_df
            if after_offset is None
            else messages_df.filter(col("msg_offset") > after_offset)
        )

    def publish(
        self, messages: DataFrame, token: WriteToken, beside: Sequence[str] = ()
    ) -> None:
        """Publish messages. ``beside`` lists extra columns to store, which readers ignore."""
        root = Location(self.spark, self.path)
        target = root / f"{token.writer}-{token.position:020d}"
        if not target.exists():
            # Spark's readers skip names that start with an underscore.
            staging_dir = root / f"_draft-{uuid.uuid4().hex}"
            messages.select(
                "msg_offset", "arrival_ts", "payload", *beside
            ).write.parquet(staging_dir.uri)
            staging_dir.rename(target)


def open_exported_topic(spark: SparkSession, data_dir: str, table: str) -> FileTopic:
    return FileTopic(spark, export_path(data_dir, table))


@dataclass(frozen=True)
class Credentials:
    """SASL/PLAIN credentials, sent over TLS."""

    username: str
    password: str = field(repr=False)

    def kafka_options(self) -> dict[str, str]:
        username, password = (
            value.replace("\\", "\\\\").replace('"', '\\"')
            for value in (self.username, self.password)
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
            f'required username="{username}" password="{password}";',
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A single-partition Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once and writes large batches from multiple tasks. Each record
    therefore has headers with its writer and a gapless sequence number, which the publisher tracks
    in the table at ``ledger``. To consume these records, pass `deliveries` through the
    ordered-delivery job; use `stream` for topics written by other producers.
    """

    spark: SparkSession
    servers: str
    name: str
    credentials: Credentials | None = None
    messages_per_batch: int | None = None
    ledger: str | None = None

    def connection_options(self) -> dict[str, str]:
        auth_options = self.credentials.kafka_options() if self.credentials else {}
        return {"kafka.bootstrap.servers": self.servers, **auth_options}

    def reader_options(self, start: StartingOffsets = "earliest") -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": _validate_starting_offsets(start),
            "includeHeaders": "true",
            # Split the single partition into offset ranges to read and parse it in parallel.
            "minPartitions": str(get_shuffle_partitions(self.spark)),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**self.connection_options(), **options}

    def read(self) -> DataFrame:
        """Read all retained messages, deduplicated, with their publisher-assigned offsets."""
        reader = self.spark.read.format(KAFKA_CONNECTOR)
        deliveries_df = from_kafka_records(
            reader.options(**self.reader_options()).load()
        )
        return deduplicate_deliveries(deliveries_df).select(
            "msg_offset", "arrival_ts", "payload"
        )

    def deliveries(self, start: StartingOffsets = "earliest") -> DataFrame:
        """Stream records, including duplicates, with the `schemas.DELIVERIES` schema."""
        reader = self.spark.readStream.format(KAFKA_CONNECTOR)
        return from_kafka_records(reader.options(**self.reader_options(start)).load())

    def stream(self, job_folder: str, start: StartingOffsets = "earliest") -> DataFrame:
        ordering_error = raise_error(
            lit("Numbered records must pass the ordered-delivery job first")
        )
        offset = when(isnull("sequence_no"), col("msg_offset")).otherwise(
            ordering_error
        )
        return self.deliveries(start).select(
            offset.alias("msg_offset"), "arrival_ts", "payload"
        )

    def publish(self, messages: DataFrame, token: WriteToken) -> None:
        """Publish messages, unless ``token`` has already been committed.

        Retrying an interrupted publish reuses the same sequence numbers.
        """
        if self.ledger is None:
            raise ValueError(
                "Publishing needs a ledger, the folder in which records are counted"
            )
        ledger = Table(self.spark, f"{self.ledger}/{self.name}/{token.writer}")
        if ledger.has(token):
            return
        sent_count = ledger.notes.get("sent", 0)
        with cached(messages.select("msg_offset", "payload")) as df:
            ordering = ordered.BlockOrdering(df, ["msg_offset"])
            sequenced_df = ordering.scan(
                df, sequence_no=ordered.position(after=sent_count)
            )
            writer = (
                to_kafka_records(sequenced_df, token)
                .write.format(KAFKA_CONNECTOR)
                .mode("append")
            )
            writer.options(**self.connection_options(), topic=self.name).save()
        ledger.mark(token, sent=sent_count + ordering.row_count)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `schemas.DELIVERIES` schema.

    Records without headers get an empty writer and a null sequence number. Offsets order messages
    only within a partition, so a record from any partition other than 0 raises an error.
    """

    def get_header(key: str) -> Column:
        return get(F.filter("headers", lambda h: h["key"] == key), 0)["value"].cast(
            "string"
        )

    partition_error = raise_error(lit("The topic must have a single partition"))
    offset = when(col("partition") == 0, col("offset")).otherwise(partition_error)
    return records.select(
        coalesce(get_header("writer"), lit("")).alias("writer"),
        get_header("sequence").try_cast("bigint").alias("sequence_no"),
        offset.alias("delivery_no"),
        coalesce(get_header("offset").try_cast("bigint"), offset).alias("msg_offset"),
        col("timestamp").alias("arrival_ts"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame, token: WriteToken) -> DataFrame:
    headers = {
        "writer": lit(token.writer),
        "sequence": col("sequence_no"),
        "offset": col("msg_offset"),
    }
    header_structs = [
        struct(
            lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in headers.items()
    ]
    return messages.orderBy("msg_offset").select(
        col("payload").alias("value"), array(*header_structs).alias("headers")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each message. Unsequenced messages are identified by offset."""
    first_delivery = F.min(struct("delivery_no", "arrival_ts", "payload")).alias(
        "first"
    )
    deduplicated_df = deliveries.groupBy("writer", "sequence_no", "msg_offset").agg(
        first_delivery
    )
    return deduplicated_df.select("*", "first.*").select(*deliveries.columns)


def _validate_starting_offsets(start: str) -> str:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    return start
