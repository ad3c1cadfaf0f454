"""Predict the probability of a return visit from patient attributes and visit history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, log1p

from clinicflow.functions import times
from clinicflow.plans.models import classifier
from clinicflow.scratch import stage


def predict_return_probability(
    patients: DataFrame,
    appointments: DataFrame,
    cut_off: datetime,
    model_folder: str,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Predict each patient's probability (``chance``) of a visit within ``horizon`` after ``cut_off``.

    The model is trained on a snapshot from one horizon earlier, so all labels are known by the
    cut-off. Later appointments are used only for the actual outcome, ``returned``.
    """

    def count_visits_before(offset: int) -> Column:
        return count_if(
            col("slot_time") < times.slot_literal(cut_off + offset * horizon)
        )

    # Cumulative visit counts at four offsets from the cut-off, measured in horizons.
    horizon_offsets = {
        "visits_long_ago": -2,
        "visits_earlier": -1,
        "past_visits": 0,
        "visits_later": 1,
    }
    counts = appointments.groupBy("patient_id").agg(
        *[
            count_visits_before(offset).alias(name)
            for name, offset in horizon_offsets.items()
        ]
    )
    attributes = classifier.extract_patient_attributes(patients)
    examples = stage(
        attributes.join(counts, "patient_id", "left").fillna(0, list(horizon_offsets))
    )

    def build_features(total_col: str, previous_total_col: str) -> list[Column]:
        recent_visits = col(total_col) - col(previous_total_col)
        return [*classifier.patient_features(), log1p(total_col), log1p(recent_visits)]

    training = examples.withColumn(
        "returned", col("past_visits") > col("visits_earlier")
    )
    model_path = classifier.train(
        training,
        build_features("visits_earlier", "visits_long_ago"),
        "returned",
        model_folder,
    )
    scoring_features = build_features("past_visits", "visits_earlier")
    return classifier.score(examples, scoring_features, model_path, "chance").select(
        col("patient_id").alias("id"),
        "past_visits",
        (col("visits_later") > col("past_visits")).alias("returned"),
        "chance",
    )
