"""Tests for Kafka topics using a fake file-backed connector that delivers messages out of order."""

from __future__ import annotations

import pickle
import random
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from clinicflow.plans.bookings.metrics import parse_metrics
from clinicflow.sources import schemas, topics
from clinicflow.sources.exports import stream_parquet
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.streaming.analytics import start_booking_metrics
from clinicflow.streaming.billing import start_invoicing
from clinicflow.streaming.delivery import read_released_messages, start_ordered_delivery
from clinicflow.streaming.job import Job
from tests.awkward_rows import at, event
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    def read_records(options):
        messages = [
            r
            for f in sorted(tmp_path.glob(f"{options['subscribe']}.*"))
            for r in pickle.loads(f.read_bytes())
        ]
        random.Random(0).shuffle(messages)
        return [
            (0, n, datetime(2024, 5, 1, tzinfo=UTC), *record)
            for n, record in enumerate(messages)
        ]

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(read_records(self.options))

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = read_records(self.options)
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.topic = options["topic"]

        def write(self, rows):
            messages = [
                (row.value.encode(), [tuple(h) for h in row.headers]) for row in rows
            ]
            (tmp_path / f"{self.topic}.{uuid.uuid4()}").write_bytes(
                pickle.dumps(messages)
            )
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            headers = "headers array<struct<key: string, value: binary>>"
            return f"partition int, offset bigint, timestamp timestamp, value binary, {headers}"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr(topics, "KAFKA_CONNECTOR", Connector.name())
    return lambda name: topics.KafkaTopic(
        spark, "host:1", name, ledger=f"{tmp_path}/ledger"
    )


def test_retried_out_of_order_messages_are_billed_and_counted_once(
    spark, kafka, tmp_path, monkeypatch
):
    def create_job(name):
        return Job(spark, f"{tmp_path}/{name}")

    def publish(batch_id, offsets):
        messages_df = create_df(
            spark, [(n, at(0), event(n)) for n in offsets], "booking_messages"
        )
        kafka("bookings").publish(messages_df, WriteToken("booking", batch_id))

    publish(0, [10, 20, 30])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "mark", lambda *_, **__: 1 / 0)
        publish(1, [40, 50])
    publish(1, [40, 50])
    publish(1, [40, 50])
    published_df = (
        spark.read.format(topics.KAFKA_CONNECTOR).option("subscribe", "bookings").load()
    )
    assert published_df.count() == 7

    ordered_topic = topics.FileTopic(spark, f"{tmp_path}/in-order")
    start_ordered_delivery(
        kafka("bookings").deliveries(), ordered_topic, create_job("deliver")
    ).awaitTermination()
    start_invoicing(
        ordered_topic, f"{tmp_path}/invoices", None, create_job("bill")
    ).awaitTermination()
    invoices_df = Table(spark, f"{tmp_path}/invoices").read()["id", "appointment_id"]
    assert collect_sorted_rows(invoices_df) == [(n, str(10 * n)) for n in range(1, 6)]
    start_booking_metrics(
        ordered_topic, kafka("results"), create_job("count"), "earliest"
    ).awaitTermination()
    totals_df = parse_metrics(kafka("results").read())["msg_offset", "total_events"]
    assert [total for _, total in collect_sorted_rows(totals_df)] == [1, 2, 3, 4, 5]

    unordered_writer = create_job("direct").writer(
        kafka("bookings").stream(f"{tmp_path}/direct")
    )
    with pytest.raises(StreamingQueryException, match="ordered-delivery"):
        unordered_writer.format("noop").start().awaitTermination()


def test_out_of_order_messages_are_buffered_without_blocking_other_writers(
    spark, tmp_path
):
    batches = [
        [("a", 2), ("b", 1), ("a", 4), ("a", 2)],
        [("b", 1), ("a", 1), ("", None)],
        [("a", 3), ("a", 1)],
    ]
    sink = topics.FileTopic(spark, f"{tmp_path}/sink")
    job = Job(spark, f"{tmp_path}/job")
    offsets, released_counts = iter(range(1, 100)), []
    for batch in batches:
        rows = [
            (writer, seq, next(offsets), seq or 0, at(0), None) for writer, seq in batch
        ]
        create_df(spark, rows, schemas.DELIVERIES).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        deliveries_df = stream_parquet(spark, f"{tmp_path}/feed", schemas.DELIVERIES)
        start_ordered_delivery(deliveries_df, sink, job).awaitTermination()
        released_counts.append(sink.read().count())
    assert released_counts == [1, 4, 6]
    assert collect_sorted_rows(
        read_released_messages(sink).drop("msg_offset", "arrival_ts", "payload")
    ) == [
        ("", None, 7, 7),
        ("a", 1, 6, 6),
        ("a", 2, 1, 6),
        ("a", 3, 8, 8),
        ("a", 4, 3, 8),
        ("b", 1, 2, 2),
    ]
