"""Queries over the patient store. Documents are schemaless: fields and their types may vary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    when,
)

from clinicflow.functions import json_fields
from clinicflow.functions.numbers import parse_leading_integer
from clinicflow.functions.text import first_matching_label, short_id
from clinicflow.operators.joins import lookup_join
from clinicflow.sources import schemas


def names(patients: DataFrame) -> DataFrame:
    """Return ``id, name`` for each patient. Non-string names become null."""
    parsed = json_fields.with_parsed_json_object(patients, "doc")
    return parsed.select("id", json_fields.string("name").alias("name"))


def list_patients(patients: DataFrame) -> DataFrame:
    """Return the typed columns listed in the portal. An age such as ``41 years`` parses as 41."""
    parsed = json_fields.with_parsed_json_object(patients, "doc").withColumn(
        "age_text", json_fields.text("age")
    )
    return parsed.select(
        "id",
        short_id("id").alias("short_id"),
        json_fields.text("name").alias("name"),
        "age_text",
        parse_leading_integer("age_text").try_cast("int").alias("age"),
        json_fields.text("gender").alias("gender"),
    )


def search(patients: DataFrame, text: str) -> DataFrame:
    """Return patients whose name or id contains ``text`` (literal, case-insensitive match)."""
    search_term = lower(lit(text))
    in_name = lower("name").contains(search_term)
    in_id = lower("id").contains(search_term)
    matched_on = first_matching_label(
        {"both": in_name & in_id, "name": in_name, "id": in_id}
    )
    return names(patients).filter(in_name | in_id).withColumn("matched_on", matched_on)


def resolve_read_requests(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Look up the stored document for each read request; ``found`` is false if there is none."""
    read_requests = requests.filter(col("route") == schemas.READ_PATIENT_ROUTE).select(
        "seq", col("path_id").alias("patient_id")
    )
    documents = patients.select(col("id").alias("patient_id"), "id", "doc")
    return lookup_join(
        read_requests, documents, ["patient_id"], spread_by=["seq"]
    ).select("seq", "patient_id", col("id").isNotNull().alias("found"), "doc")


def profile_documents(patients: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, with statistics for string values."""
    fields = json_fields.explode_json_members(
        json_fields.with_parsed_json_object(patients, "doc")
    )
    is_string = col("json_type") == "string"
    typed_fields = fields.withColumn(
        "json_type", json_fields.type_name("value")
    ).select(
        col("key").alias("field_name"),
        "json_type",
        when(is_string, col("value").cast("string")).alias("content"),
    )
    total_patients = patients.agg(count("*")).scalar()
    profile = typed_fields.groupBy("field_name", "json_type").agg(
        count("*").alias("patient_count"),
        when(is_string, count_distinct("content")).alias("distinct_values"),
        when(is_string, count_if(col("content") == "")).alias("empty_values"),
        F.max(length("content")).alias("max_length"),
    )
    return profile.select(
        "field_name",
        "json_type",
        "patient_count",
        (col("patient_count") / total_patients).alias("share"),
        "distinct_values",
        "empty_values",
        "max_length",
    )
