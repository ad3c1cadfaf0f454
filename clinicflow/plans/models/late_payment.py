"""Predict an invoice's late payment risk from features available at issue time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    unix_micros,
    when,
)

from clinicflow.functions import times
from clinicflow.functions.text import is_non_empty
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.billing.reports import with_first_payment
from clinicflow.plans.models import classifier
from clinicflow.scratch import stage


def predict_late_payment_risk(
    invoices: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    train_before: date,
    model_folder: str,
    term_days: int = 30,
) -> DataFrame:
    """Train on invoices issued before ``train_before`` and score all dated invoices.

    The features are patient attributes, the invoice amount and whether a document is attached.
    Payments are used only to derive the ``late`` label, and invoice status is not used.
    """
    delay_micros = unix_micros("paid_at") - unix_micros("created_at")
    is_training = times.utc_date("created_at") < train_before
    labelled = with_first_payment(invoices, payments).select(
        "id",
        "patient_id",
        when(is_training, "train").otherwise("test").alias("data_split"),
        coalesce(delay_micros > term_days * 24 * times.HOUR_MICROS, lit(True)).alias(
            "late"
        ),
        floor(log2(greatest("amount", lit(1)))).alias("amount_doublings"),
        is_non_empty("pdf_url").alias("has_document"),
    )
    attributes = classifier.extract_patient_attributes(patients)
    examples = stage(
        lookup_join(
            labelled, attributes, ["patient_id"], spread_by=["id"], like=invoices
        )
    )
    features = [
        *classifier.patient_features(),
        col("amount_doublings"),
        col("has_document"),
        # Legacy invoices lack both patient and document, which is unrelated to payment behaviour.
        col("patient_id").isNull(),
    ]
    training = examples.filter("data_split = 'train'")
    model_path = classifier.train(training, features, "late", model_folder)
    scored = classifier.score(examples, features, model_path, "risk")
    return scored.select("id", "data_split", "late", "risk")
