"""Invoice table maintenance jobs. Each is idempotent and updates the table atomically."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from clinicflow.functions import times
from clinicflow.functions.numbers import parse_strict_id
from clinicflow.functions.text import is_non_empty
from clinicflow.operators import ordered, serials
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.billing.drafts import OVERDUE, PAID, PENDING, constraint_violation
from clinicflow.scratch import cached
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken, Table


def prepare_table(invoices: Table) -> Table:
    """Create the invoice table, or add missing columns to an existing one without rewriting rows."""
    return invoices.ensure(schemas.INVOICES)


def enforce_constraints(rows: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Split incoming invoice rows into valid and rejected DataFrames.

    Values are cast to the table's schema. A missing ``created_at`` column defaults to ``now`` and
    other missing columns to null. Rejected rows get an ``outcome`` category and a specific ``reason``.
    """
    source_columns = {
        "created_at": lit(now),
        **{name: col(name) for name in rows.columns},
    }
    conformed = rows.withColumns(
        {
            field.name: source_columns.get(field.name, lit(None)).try_cast(
                field.dataType
            )
            for field in schemas.to_struct_type(schemas.INVOICES)
        }
    )
    validated = conformed.withColumn("reason", constraint_violation())
    has_missing_value = isnull("appointment_id") | isnull("amount") | isnull("status")
    outcome = when(has_missing_value, "null_value").otherwise("too_long")
    rejected = validated.filter("reason IS NOT NULL").withColumn("outcome", outcome)
    return validated.filter("reason IS NULL").drop("reason"), rejected


def load_invoices(
    invoices: Table,
    rows: DataFrame,
    key: str,
    origin: str,
    loaded_at: datetime,
    refused: Table,
) -> None:
    """Bulk-load rows with any subset of the invoice columns, validated by `enforce_constraints`.

    Every row, stored or rejected, records the load name as ``origin`` and its unique, numeric
    ``key`` as ``origin_key``. If the input has no ``id`` column, valid rows get sequential ids in
    key order. Rerunning a load with the same ``origin`` is a no-op.
    """
    write_token = WriteToken(f"load-{origin}", 0)
    if prepare_table(invoices).has(write_token):
        return
    input_columns = [
        name
        for name in schemas.to_struct_type(schemas.INVOICES).names
        if name in rows.columns
    ]
    lineage_columns = lit(origin).alias("origin"), col(key).cast("bigint").alias(
        "origin_key"
    )
    with cached(rows.select(*input_columns, *lineage_columns)) as batch:
        valid, rejected = enforce_constraints(batch, loaded_at)
        if "id" not in input_columns:
            next_ids = ordered.position(after=serials.last_id(invoices))
            valid = ordered.scan(valid.drop("id"), ["origin_key"], id=next_ids)
        refused.append(rejected, write_token)
        invoices.append(valid, write_token)


def insert_invoices(invoices: Table, drafts: DataFrame, step: WriteToken) -> None:
    """Append drafts, assigning the next sequential ids in ``msg_offset`` order."""
    last_id = serials.last_id(invoices)
    offset_ordering = ordered.BlockOrdering(drafts, ["msg_offset"])
    with_ids = offset_ordering.scan(drafts, id=ordered.position(after=last_id))
    invoices.append(with_ids, step, last_id=last_id + offset_ordering.row_count)


def _set_status(
    invoices: Table, rows: DataFrame, status: str, where: Column
) -> DataFrame:
    should_update = coalesce(where & (col("status") != status), lit(False))
    updated = rows.withColumns(
        {
            "status": when(should_update, status).otherwise(col("status")),
            "changed": should_update,
        }
    )
    return invoices.update(updated.select(*invoices.schema.names, "changed"))


def apply_payments(invoices: Table, payments: DataFrame) -> DataFrame:
    """Mark each invoice that has a payment as paid, regardless of its previous status.

    Returns all invoices with a ``changed`` flag. Duplicate and unmatched payments have no effect.
    """
    paid_ids = payments.select(
        col("invoice_id").alias("id"), lit(True).alias("_paid")
    ).distinct()
    existing = invoices.read()
    is_paid = col("status").eqNullSafe(PAID)
    # Most invoices are already paid, so exclude them from the join to avoid shuffling them.
    joined = existing.filter(~is_paid).join(paid_ids, "id", "left")
    rows = joined.unionByName(existing.filter(is_paid), allowMissingColumns=True)
    return _set_status(invoices, rows, PAID, col("_paid"))


def mark_overdue(invoices: Table, as_of: date, days: int = 30) -> DataFrame:
    """Mark pending invoices older than ``days`` as overdue; return all rows with a ``changed`` flag."""
    age = datediff(lit(as_of), times.utc_date("created_at"))
    is_overdue = (col("status") == PENDING) & (age > days)
    return _set_status(invoices, invoices.read(), OVERDUE, is_overdue)


def backfill_patients(invoices: Table, appointments: DataFrame) -> DataFrame:
    """Backfill missing patient ids from appointments; return all invoices with an ``outcome``."""
    patient_lookup = appointments.filter(is_non_empty("patient_id")).select(
        col("id").alias("_appointment"), col("patient_id").alias("_booked_for")
    )
    existing = invoices.read()
    unchanged = existing.filter(is_non_empty("patient_id")).withColumn(
        "outcome", lit("kept")
    )
    missing_patient = existing.filter(~is_non_empty("patient_id"))
    with_join_key = missing_patient.withColumn(
        "_appointment", parse_strict_id("appointment_id")
    )
    backfilled = lookup_join(
        with_join_key, patient_lookup, ["_appointment"], spread_by=["id"]
    ).withColumns(
        {
            "patient_id": coalesce("_booked_for", "patient_id"),
            "outcome": when(col("_booked_for").isNull(), "unresolved").otherwise(
                "filled"
            ),
        }
    )
    return invoices.update(unchanged.union(backfilled.select(*unchanged.columns)))
