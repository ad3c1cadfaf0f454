"""Upsert into the patient store and maintain a version history of overwritten documents.

A write replaces the whole document with its body, so omitted fields are lost. An ``id`` in the
body takes precedence over the id in the path, and a write to an unknown id inserts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    max_by,
    regexp_replace,
    sha2,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from clinicflow.functions import json_fields
from clinicflow.functions.text import first_matching_label, is_non_empty
from clinicflow.operators import ordered
from clinicflow.scratch import cached, scope, stage
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken, Table

_STORE_SCHEMA = f"{schemas.PATIENTS}, last_seq bigint, record_ref string"
_HISTORY_COLUMNS = (
    "id",
    "record_ref",
    "version_no",
    "doc",
    "from_seq",
    "valid_from",
    "to_seq",
)
_WRITER_ID = "patient-writes"


def _filter_write_requests(requests: DataFrame) -> DataFrame:
    routes = (schemas.CREATE_PATIENT_ROUTE, schemas.REPLACE_PATIENT_ROUTE)
    return requests.filter(col("route").isin(*routes))


def _deterministic_uuid() -> Column:
    """Hash the request into a UUID in version 4 format, so that retries generate the same id."""
    hash_input = concat_ws("\n", "seq", unix_micros("received_at"), "request_body")
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(hash_input, 256), uuid_pattern, "$1-$2-4$3-8$4-$5")


def _stored_record_ref() -> Column:
    return concat(lit("id:"), "id")


def validate_write_requests(requests: DataFrame) -> DataFrame:
    """Return each create or replace request with its target ``id`` or a rejection ``reason``.

    ``record_ref`` identifies the record from the client's side: ``id:<id>``, or ``new:<seq>`` when
    the id is generated and the client does not know it yet.
    """
    parsed = json_fields.with_parsed_json_object(
        _filter_write_requests(requests), "request_body"
    )
    has_body_id = json_fields.has("id")
    needs_id = ~has_body_id & (col("route") == schemas.CREATE_PATIENT_ROUTE)
    target_id = (
        when(needs_id, _deterministic_uuid())
        .when(has_body_id, json_fields.string("id"))
        .otherwise(col("path_id"))
    )
    record_ref = when(needs_id, concat(lit("new:"), "seq")).otherwise(
        _stored_record_ref()
    )
    rejection_rules = {
        "bad_body": col("json").isNull(),
        "bad_target": ~is_non_empty("id"),
    }
    return parsed.withColumn("id", target_id).select(
        "seq",
        "received_at",
        "id",
        record_ref.alias("record_ref"),
        col("request_body").alias("doc"),
        first_matching_label(rejection_rules).alias("reason"),
    )


def apply_writes(patients: Table, requests: DataFrame, rejected: Table) -> DataFrame:
    """Upsert writes after the last processed ``seq`` into ``patients``; return the full store."""
    patients.ensure(_STORE_SCHEMA)
    with cached(
        validate_write_requests(patients.unseen(requests, _WRITER_ID, "seq"))
    ) as writes:
        last_seq = writes.agg(F.max("seq")).first()[0]
        if last_seq is not None:
            token = WriteToken(_WRITER_ID, last_seq)
            invalid_writes = rejected.unseen(writes, _WRITER_ID, "seq").filter(
                "reason IS NOT NULL"
            )
            rejected.append(
                invalid_writes.select("seq", "received_at", "doc", "reason"), token
            )

            payload = struct("doc", col("seq").alias("last_seq"), "record_ref")
            latest_writes = (
                writes.filter("reason IS NULL")
                .groupBy("id")
                .agg(max_by(payload, "seq").alias("written"))
                .select("id", "written.*")
            )
            unchanged = patients.read().join(latest_writes, "id", "left_anti")
            patients.replace(
                unchanged.unionByName(latest_writes, allowMissingColumns=True), token
            )
    record_ref = coalesce("record_ref", _stored_record_ref()).alias("record_ref")
    return patients.read().select(record_ref, "id", "doc", "last_seq")


def _build_initial_versions(patients: DataFrame) -> DataFrame:
    return patients.select(
        "id",
        _stored_record_ref().alias("record_ref"),
        lit(1).cast("bigint").alias("version_no"),
        "doc",
        lit(None).cast("bigint").alias("from_seq"),
        lit(None).cast("timestamp").alias("valid_from"),
        lit(None).cast("bigint").alias("to_seq"),
    )


def _build_new_versions(requests: DataFrame) -> DataFrame:
    accepted = validate_write_requests(requests).filter("reason IS NULL").drop("reason")
    return stage(
        accepted.withColumnsRenamed({"seq": "from_seq", "received_at": "valid_from"})
    )


def _merge_with_current_versions(
    current: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Union ``new_versions`` with the ``current`` versions that they supersede."""
    superseded = current.join(new_versions.select("id").distinct(), "id", "left_semi")
    return superseded.drop("to_seq").unionByName(new_versions, allowMissingColumns=True)


def start_history(history: Table, patients: DataFrame) -> None:
    """Create the history table, if missing, with each stored document as version 1."""
    if not history.exists:
        history.replace(_build_initial_versions(patients))


def extend_history(history: Table, requests: DataFrame) -> None:
    """Add a version for each unprocessed write and close the previous version (SCD Type 2)."""
    with scope():
        new_versions = _build_new_versions(history.unseen(requests, _WRITER_ID, "seq"))
        last_seq = new_versions.agg(F.max("from_seq")).first()[0]
        if last_seq is None:
            return
        existing = history.read()
        current = existing.filter("to_seq IS NULL")
        closed = existing.filter("to_seq IS NOT NULL")
        # version_no is a running sum: the superseded version's number, plus 1 per new version.
        affected = _merge_with_current_versions(
            current, new_versions
        ).withColumnRenamed("version_no", "_versions")
        updated = ordered.BlockOrdering(new_versions, ["from_seq"], ["id"]).scan(
            affected,
            version_no=ordered.total(coalesce("_versions", lit(1))),
            to_seq=ordered.following("from_seq"),
        )
        unchanged = current.join(
            new_versions.select("id").distinct(), "id", "left_anti"
        )
        merged = closed.unionByName(unchanged).unionByName(
            updated.select(*_HISTORY_COLUMNS)
        )
        history.replace(merged, WriteToken(_WRITER_ID, last_seq))


def read_history(history: Table) -> DataFrame:
    return history.read().drop("id").withColumn("is_current", col("to_seq").isNull())


def find_lost_fields(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """Find fields that had a value until a write omitted them or set them to null."""
    new_versions = _build_new_versions(requests)
    versions = ordered.BlockOrdering(new_versions, ["from_seq"], ["id"]).scan(
        _merge_with_current_versions(_build_initial_versions(patients), new_versions),
        earlier=ordered.previous("doc"),
    )
    updates = json_fields.with_parsed_json_object(
        versions.filter("earlier IS NOT NULL"), "doc"
    )
    updates_with_fields = updates.withColumn("kept", json_fields.members("string"))
    # Sort object keys so that equal objects render identically; keep other values as written.
    raw_value = json_fields.extract_with_full_precision(
        "earlier",
        lambda doc: try_element_at(from_json(doc, "map<string,string>"), "field_name"),
    )
    value = col("value")
    lost_value = when(value.rlike(r"\A[-0-9]"), raw_value).otherwise(value)
    return (
        json_fields.with_parsed_json_object(updates_with_fields, "earlier")
        .select(
            "*", explode(json_fields.members("string")).alias("field_name", "value")
        )
        .filter("field_name != 'id' AND value IS NOT NULL")
        .filter(try_element_at("kept", "field_name").isNull())
        .select(
            col("from_seq").alias("seq"),
            "field_name",
            col("id").alias("patient_id"),
            lost_value.alias("lost_value"),
        )
    )
