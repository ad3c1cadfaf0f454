"""Merge the duplicate records of patients who were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    create_map,
    format_string,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from clinicflow.functions import json_fields
from clinicflow.functions.text import is_non_empty
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.patients.matching import cluster_duplicate_patients
from clinicflow.scratch import scope, stage
from clinicflow.sources.tables import WriteToken, Table

_PLANNED = "merge-planned"
_APPLIED = "merge-applied"
_MERGE_PLAN_DEFAULTS = {
    "fields_given": "",
    "appointments_moved": 0,
    "invoices_moved": 0,
}


def merge_patients(
    patients: Table, appointments: Table, invoices: Table, merges: Table
) -> None:
    """Merge duplicates into the lowest id, filling its empty fields and remapping foreign keys.

    The full plan is first written to ``merges``: every affected record, with its original document
    and its ``survivor_id``. A run that finds an unfinished merge resumes it instead of planning a
    new one. Duplicates are deleted last, so the merge never creates dangling references.
    """
    if merges.position(_PLANNED) == merges.position(_APPLIED):
        merge_no = (merges.position(_PLANNED) or 0) + 1
        with scope():
            plan = _build_merge_plan(
                patients.read(), appointments.read(), invoices.read()
            )
            merges.append(
                plan.withColumn("merge_no", lit(merge_no)),
                WriteToken(_PLANNED, merge_no),
            )

    merge_no = merges.position(_PLANNED)
    plan = merges.read().filter(col("merge_no") == merge_no)
    if not plan.isEmpty():
        id_mapping = plan.filter("id != survivor_id").selectExpr(
            "id AS patient_id", "survivor_id"
        )
        for table in (appointments, invoices):
            joined = lookup_join(
                table.read(), id_mapping, ["patient_id"], spread_by=["id"]
            )
            remapped = joined.withColumn(
                "patient_id", coalesce("survivor_id", "patient_id")
            )
            table.replace(remapped.select(*table.schema.names), **table.notes)
        records = patients.read().join(plan.drop("doc"), "id", "left")
        deduplicated = records.filter("survivor_id IS NULL OR survivor_id = id")
        merged = deduplicated.withColumn("doc", coalesce("merged_doc", "doc"))
        patients.replace(merged.select(*patients.schema.names))
    merges.mark(WriteToken(_APPLIED, merge_no))


def build_merge_report(patients: DataFrame, merges: DataFrame) -> DataFrame:
    """Report the survivor, contributed fields and moved row counts for pre-merge ``patients``."""
    return (
        patients.join(merges, "id", "left")
        .select(
            "id",
            coalesce("survivor_id", "id").alias("survivor_id"),
            *_MERGE_PLAN_DEFAULTS,
        )
        .fillna(_MERGE_PLAN_DEFAULTS)
    )


def _build_merge_plan(
    patients: DataFrame, appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    clusters = cluster_duplicate_patients(patients).toDF("id", "survivor_id")
    records = stage(patients.select("id", "doc").join(clusters, "id"))
    fields = stage(_select_surviving_fields(records))
    is_duplicate = col("id") != col("survivor_id")
    field_names = array_join(sort_array(collect_list("key")), ",")
    contributions = (
        fields.filter(is_duplicate).groupBy("id").agg(field_names.alias("fields_given"))
    )
    merged_doc = format_string(
        "{%s}", array_join(sort_array(collect_list("member")), ",")
    )
    documents = fields.groupBy("survivor_id").agg(
        when(bool_or(is_duplicate), merged_doc)
    )

    plan = records.join(contributions, "id", "left").join(
        documents.toDF("id", "merged_doc"), "id", "left"
    )
    for count_col, df in (
        ("appointments_moved", appointments),
        ("invoices_moved", invoices),
    ):
        counts = df.groupBy("patient_id").count().toDF("id", count_col)
        plan = plan.join(counts, "id", "left").withColumn(
            count_col, when(is_duplicate, col(count_col))
        )
    return plan.fillna(_MERGE_PLAN_DEFAULTS)


def _select_surviving_fields(records: DataFrame) -> DataFrame:
    """Select the JSON ``member`` to keep, and its source ``id``, for each survivor and ``key``."""
    is_empty = ~is_non_empty(col("value").try_cast("string"))
    json_member = regexp_extract(
        to_json(create_map("key", "value")), r"(?s)\A.(.*).\z", 1
    )
    best_candidate = F.min(
        struct(is_empty.alias("is_empty"), "id", json_member.alias("member"))
    )
    return (
        json_fields.explode_json_members(
            json_fields.with_parsed_json_object(records, "doc")
        )
        .filter(~is_empty | (col("id") == col("survivor_id")))
        .groupBy("survivor_id", "key")
        .agg(best_candidate.alias("choice"))
        .select("survivor_id", "key", "choice.id", "choice.member")
    )
