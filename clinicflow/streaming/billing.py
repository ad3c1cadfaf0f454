"""Streaming billing jobs for bookings and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from clinicflow.functions.numbers import sum_money
from clinicflow.operators.joins import build_pushdown_filter, lookup_join
from clinicflow.plans.billing import documents, drafts, upkeep
from clinicflow.scratch import cached, stage
from clinicflow.sources.documents import DocumentStore
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import Topic
from clinicflow.streaming.job import Job


def start_invoicing(
    bookings: Topic,
    invoices_path: str,
    store: DocumentStore | None,
    job: Job,
    once_per_appointment: bool = False,
) -> StreamingQuery:
    """Append a pending invoice for each created event, starting from the earliest offset.

    Duplicate events are billed again unless ``once_per_appointment`` is set. Each invoice records its
    event's ``msg_offset``, and its PDF is written to ``store`` before the row is committed. Without a
    store, ``pdf_url`` stays null until the document backfill. Unbilled messages are quarantined.
    """
    upkeep.prepare_table(Table(job.spark, invoices_path)).ensure("msg_offset bigint")

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        invoices = Table(job.spark, invoices_path)
        if invoices.has(token):
            return
        with cached(batch):
            validated = (
                _flag_duplicate_drafts(batch, invoices.read())
                if once_per_appointment
                else batch
            )
            rejected = validated.filter("reason IS NOT NULL")
            job.quarantine().append(rejected.drop("status", "created_at"), token)
            new_invoices = drafts.accepted(validated)
            if store:
                store.write(
                    documents.pages(new_invoices, "msg_offset"), documents.PAGE_LAYOUT
                )
                new_invoices = new_invoices.withColumn(
                    "pdf_url", store.url(documents.document_key())
                )
            upkeep.insert_invoices(invoices, new_invoices, token)

    return job.start(
        drafts.classify_billing_messages(bookings.stream(job.folder, "earliest")),
        process_batch,
    )


def _flag_duplicate_drafts(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Flag valid drafts as ``already_billed``, except the first for each uninvoiced appointment."""
    join_keys = ["appointment_id"]
    first_drafts = (
        drafts.accepted(batch)
        .groupBy(*join_keys)
        .agg(F.min("msg_offset").alias("msg_offset"))
    )
    existing = existing.filter(build_pushdown_filter(first_drafts, "appointment_id"))
    # Use the batch as the lookup side to avoid shuffling the invoices table on every batch.
    billed = (
        lookup_join(
            existing, first_drafts, join_keys, spread_by=["id"], how="left_semi"
        )
        .select(*join_keys)
        .distinct()
    )
    billable = first_drafts.join(billed, join_keys, "left_anti").select(
        "msg_offset", lit(True).alias("_is_due")
    )
    reason = coalesce("reason", when(col("_is_due").isNull(), "already_billed"))
    return stage(
        batch.join(billable, "msg_offset", "left")
        .withColumn("reason", reason)
        .drop("_is_due")
    )


def start_live_totals(
    payments: DataFrame, invoices: DataFrame, totals_path: str, job: Job
) -> StreamingQuery:
    """Maintain the count and total amount of ``invoices`` per status class as payments arrive.

    The invoices are snapshotted on the first run, so a restart cannot reclassify an invoice that
    was never counted. Each batch reclassifies only newly settled invoices.
    """
    snapshot = job.table("opening")
    if not snapshot.exists:
        status_class = drafts.status_class().alias("status_class")
        snapshot.replace(invoices.select("id", status_class, "amount").orderBy("id"))
    classified = snapshot.read()
    totals = Table(job.spark, totals_path)
    if not totals.exists:
        status_classes = lit(
            [drafts.PAID, drafts.PENDING, drafts.OVERDUE, drafts.OTHER]
        )
        zero_totals = job.spark.tvf.explode(status_classes).select(
            "col", lit(0), lit(0)
        )
        totals.replace(
            _merge_totals(
                classified.select("status_class", lit(1), "amount"), zero_totals
            )
        )

    def process_batch(batch: DataFrame, token: WriteToken) -> None:
        settled = job.table("settled").ensure("id bigint")
        if settled.has(token):
            return
        paid_ids = stage(
            batch.select(col("invoice_id").alias("id")).dropna().distinct()
        )
        id_filter = build_pushdown_filter(paid_ids, "id")
        settled_ids = settled.read().filter(id_filter).join(paid_ids, "id", "left_semi")
        unpaid = classified.filter(id_filter & (col("status_class") != drafts.PAID))
        with cached(
            unpaid.join(paid_ids, "id", "left_semi").join(
                settled_ids, "id", "left_anti"
            )
        ) as newly_settled:
            current_totals = Table(job.spark, totals_path)
            decrements = newly_settled.select("status_class", lit(-1), -col("amount"))
            increments = newly_settled.select(lit(drafts.PAID), lit(1), "amount")
            current_totals.replace(
                _merge_totals(current_totals.read(), decrements.union(increments)),
                token,
            )
            settled.append(newly_settled.select("id"), token)

    return job.start(payments.select("invoice_id"), process_batch)


def _merge_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    rows = totals.union(deltas).toDF("status_class", "invoice_count", "amount")
    return rows.groupBy("status_class").agg(
        F.sum("invoice_count").alias("invoice_count"), sum_money().alias("total")
    )
