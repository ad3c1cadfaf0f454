"""Resumable end-to-end pipeline from booking requests to invoices and metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicflow.plans.bookings import events, metrics
from clinicflow.plans.bookings.booking import run_booking
from clinicflow.sources.documents import DocumentStore
from clinicflow.sources.tables import Table
from clinicflow.sources.topics import FileTopic
from clinicflow.streaming.analytics import start_booking_metrics
from clinicflow.streaming.billing import start_invoicing
from clinicflow.streaming.job import Job


@dataclass(frozen=True)
class BookingFlow:
    """The booking pipeline, with its tables, topics, documents and checkpoints under ``folder``."""

    spark: SparkSession
    folder: str
    base_url: str

    def table(self, name: str) -> Table:
        """Return the ``appointments`` or ``invoices`` table. Seed each from an export before the first run."""
        return Table(self.spark, f"{self.folder}/{name}")

    def topic(self, name: str) -> FileTopic:
        """Return the ``bookings`` or ``results`` topic, creating it if needed."""
        return FileTopic(self.spark, f"{self.folder}/topics/{name}").create()

    def job(self, name: str) -> Job:
        """Return the ``booking``, ``billing`` or ``analytics`` job."""
        return Job(self.spark, f"{self.folder}/jobs/{name}")

    def run(self, requests: DataFrame) -> None:
        """Book new requests, then run billing and analytics concurrently until they catch up.

        The two jobs are independent, so a failure in one does not block the other. Rerunning after
        any failure completes the remaining work.
        """
        bookings = self.topic("bookings")
        run_booking(
            requests, self.table("appointments"), bookings, self.job("booking").folder
        )
        store = DocumentStore(self.spark, f"{self.folder}/documents", self.base_url)
        billing_query = start_invoicing(
            bookings, self.table("invoices").path, store, self.job("billing")
        )
        try:
            results = self.topic("results")
            job = self.job("analytics")
            start_booking_metrics(bookings, results, job, "earliest").awaitTermination()
        finally:
            billing_query.awaitTermination()

    def trace(self) -> DataFrame:
        """Return each booked request joined to the invoice and metrics for its event."""
        seq = col("msg_offset").alias("seq")
        booking_rows = events.decode_messages(self.topic("bookings").read()).select(
            seq, col("appointment_id").cast("bigint")
        )
        invoices = self.table("invoices").read()
        invoice_rows = invoices.select(seq, col("id").alias("invoice_id"), "amount")
        metric_rows = metrics.parse_metrics(self.topic("results").read()).select(
            seq, "total_events", "window_start_ms", "avg_per_hour"
        )
        return booking_rows.join(invoice_rows, "seq", "left").join(
            metric_rows, "seq", "left"
        )


def run_flow(requests: DataFrame, folder: str, base_url: str) -> DataFrame:
    """Run the pipeline under ``folder`` on new requests and return the trace of all bookings so far."""
    flow = BookingFlow(requests.sparkSession, folder, base_url)
    flow.run(requests)
    return flow.trace()
