"""Train, save and apply a logistic regression model on an array of ``features``."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, floor, lit, when

from clinicflow.functions import json_fields
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.scratch import scope, stage

_MAX_PLAUSIBLE_AGE = 120


def extract_patient_attributes(patients: DataFrame) -> DataFrame:
    """Extract model inputs from patient documents, using null for missing or implausible values."""
    age = json_fields.number("age")
    return json_fields.with_parsed_json_object(patients, "doc").select(
        col("id").alias("patient_id"),
        when(age.between(0, _MAX_PLAUSIBLE_AGE), floor(age)).alias("age"),
        json_fields.boolean("insured").alias("insured"),
        json_fields.has_value("condition").alias("has_condition"),
    )


def patient_features() -> list[Column]:
    return [
        col("age").isNotNull(),
        (col("age") - 45) / 25,
        col("insured"),
        ~col("insured"),
        col("has_condition"),
    ]


def _to_numeric_features(features: list[Column]) -> list[Column]:
    return [
        coalesce_zero(value.cast("double")).alias(f"x{i}")
        for i, value in enumerate(features)
    ]


def train(
    examples: DataFrame, features: list[Column], label_col: str, model_folder: str
) -> str:
    """Fit a model, save it in a new directory under ``model_folder`` and return its path.

    The features have low cardinality, so identical examples are first aggregated into weighted rows.
    The optimizer then iterates over those rows instead of the full table.
    """
    counts = examples.groupBy(*_to_numeric_features(features), label_col).count()
    weighted_examples = counts.select(
        array(*counts.columns[: len(features)]).alias("features"),
        col(label_col).cast("double").alias("label"),
        col("count").alias("weight"),
    )
    # A prior of one all-zero example per class keeps the fit well defined when a class is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(1)
    )
    path = f"{model_folder}/model-{uuid.uuid4().hex}"
    with scope():
        training = stage(weighted_examples.union(prior)).withColumn(
            "features", array_to_vector("features")
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-3, tol=1e-5, maxIter=50
        )
        estimator.fit(training).save(path)
    return path


def score(
    df: DataFrame, features: list[Column], model_path: str, output_col: str
) -> DataFrame:
    """Add the saved model's predicted probability as ``output_col``.

    A column expression is compiled together with the scan, whereas ``transform`` boxes a vector per row.
    """
    model = LogisticRegressionModel.load(model_path)
    terms = zip(
        _to_numeric_features(features),
        model.coefficients.toArray().tolist(),
        strict=True,
    )
    log_odds = sum((value * weight for value, weight in terms), lit(model.intercept))
    return df.withColumn(output_col, 1 / (1 + exp(-log_odds)))
