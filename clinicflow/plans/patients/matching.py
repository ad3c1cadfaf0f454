"""Patient entity resolution: match duplicate records and mistyped ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
)

from clinicflow.functions import json_fields
from clinicflow.functions.text import first_non_empty, normalize_text, is_non_empty
from clinicflow.operators.components import connected_components
from clinicflow.operators.joins import lookup_join
from clinicflow.operators.near_matches import find_pairs_within_one_edit
from clinicflow.plans.patients.care import aggregate_patient_activity
from clinicflow.scratch import stage

CONTACT_FIELDS = ("phone", "email")


def find_similar_pairs(patients: DataFrame) -> DataFrame:
    """Pair patients of equal age whose names are within one edit, ignoring case and padding."""
    records = json_fields.with_parsed_json_object(patients, "doc").select(
        "id",
        json_fields.number("age").alias("block"),
        normalize_text(json_fields.string("name")).alias("text"),
    )
    return find_pairs_within_one_edit(
        records.filter(col("block").isNotNull() & is_non_empty("text"))
    )


def _explode_contacts() -> Column:
    """Explode a parsed document into one row per contact field; null if missing or empty."""
    contacts = [
        concat(
            lit(f"{field}:"), first_non_empty(normalize_text(json_fields.string(field)))
        )
        for field in CONTACT_FIELDS
    ]
    return explode(array(*contacts))


def cluster_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Cluster records that match as in `find_similar_pairs` and also share a phone or email.

    Returns ``node, component``. Exact duplicates on age, contact and name are linked to their
    minimum id, and only those representatives are fuzzy matched, so the edge count grows linearly
    with the number of exact duplicates.
    """
    records = stage(
        json_fields.with_parsed_json_object(patients, "doc")
        .select(
            "id",
            (json_fields.number("age") + 0.0).alias("age"),
            first_non_empty(normalize_text(json_fields.string("name"))).alias("text"),
            _explode_contacts().alias("contact"),
        )
        .dropna()
        .select("id", concat_ws(" ", "age", "contact").alias("block"), "text")
    )
    min_ids = stage(records.groupBy("block", "text").agg(F.min("id").alias("lowest")))
    exact_edges = lookup_join(
        records, min_ids, ["block", "text"], spread_by=["id"]
    ).select("id", "lowest")
    fuzzy_edges = find_pairs_within_one_edit(
        min_ids.withColumnRenamed("lowest", "id")
    ).drop("edits")
    return connected_components(exact_edges.union(fuzzy_edges).toDF("a", "b"))


def build_master_index(patients: DataFrame) -> DataFrame:
    """Cluster patients who share a phone or an email, directly or transitively.

    Each patient is linked only to the minimum id with the same contact, not pairwise, so a widely
    shared desk phone adds one edge per patient. ``master_id`` is the minimum id in the cluster.
    """
    parsed = json_fields.with_parsed_json_object(patients, "doc")
    contacts = parsed.select("id", _explode_contacts().alias("contact"))
    contacts = stage(contacts.filter("contact IS NOT NULL"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("lowest_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(
        contacts, shared_contacts, ["contact"], spread_by=["id"], how="inner"
    )
    components = connected_components(
        edges.select("id", "lowest_holder").toDF("a", "b")
    )
    cluster_sizes = components.groupBy("component").agg(count("*").alias("size"))
    clusters = lookup_join(components, cluster_sizes, ["component"], spread_by=["node"])
    return patients.join(clusters, col("id") == col("node"), "left").select(
        "id",
        coalesce("component", "id").alias("master_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def find_unknown_patient_ids(
    appointments: DataFrame, invoices: DataFrame, patients: DataFrame
) -> DataFrame:
    """Find referenced patient ids missing from the store and suggest a match by normalized id."""
    unknown_ids = (
        aggregate_patient_activity(appointments, invoices)
        .filter(is_non_empty("patient_id"))
        .join(patients, col("patient_id") == col("id"), "left_anti")
        .withColumn("spelling", normalize_text("patient_id"))
    )
    suggestions = patients.groupBy(normalize_text("id").alias("spelling")).agg(
        F.min("id").alias("suggested_id")
    )
    return unknown_ids.join(suggestions, "spelling", "left").drop("spelling")
