"""Extract measurements from lab PDFs and write them to the patient documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    get,
    lit,
    lower,
    map_concat,
    map_filter,
    parse_json,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    unix_millis,
    when,
)

from clinicflow.functions import json_fields, pdf
from clinicflow.functions.text import first_non_empty
from clinicflow.plans.labs import uploads as lab_uploads
from clinicflow.scratch import scope, stage
from clinicflow.sources.tables import Table

RESULTS_FIELD = "labResults"

# Patterns for a report heading ("blood panel 17"), a result line ("HIV: positive"), and the
# comparator, number, unit and remark of a numeric result ("<0.01 ng/mL LOW").
_HEADING_PATTERN = r"(?i)\A\s*(\S.*?) panel\b"
_RESULT_LINE_PATTERN = r"(?s)\A\s*([^:]*[^:\s])\s*:\s*(.*\S)"
_MEASUREMENT_PATTERN = r"(?s)\A([<>]=?|)\s*([+-]?[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?)(?:\s+(\S+)\s*(.*))?\z"
_REPORT_COLUMNS = ("patient_id", "object_key", "uploaded_at")


def parse_reports(uploads: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the latest upload of each report with its ``outcome``, text ``lines`` and any ``flaw``.

    Files are parsed before deduplication so that their raw bytes are never shuffled.
    """
    content = col("file_bytes")
    parsed = uploads.withColumns(
        {
            "lines": pdf.lines_of(when(lab_uploads.is_pdf(), content)),
            "flaw": pdf.flaw_of(content),
        }
    )
    latest_uploads = stage(lab_uploads.current_uploads(parsed, "lines", "flaw"))
    return lab_uploads.validate_uploads(latest_uploads, patients)


def extract_results(reports: DataFrame) -> DataFrame:
    """Extract one row per ``marker: raw_value`` line of the attached reports, parsing numeric values."""
    headings = F.filter(
        "lines",
        lambda line: line.rlike(_HEADING_PATTERN) & ~line.rlike(_RESULT_LINE_PATTERN),
    )
    panel = coalesce(
        lower(regexp_extract(get(headings, 0), _HEADING_PATTERN, 1)), lit("other")
    )
    result_lines = posexplode(
        F.filter("lines", lambda line: line.rlike(_RESULT_LINE_PATTERN))
    ).alias("at", "line")
    comparator, number, unit, remark = (
        first_non_empty(regexp_extract("raw_value", _MEASUREMENT_PATTERN, group))
        for group in range(1, 5)
    )
    return (
        reports.filter("outcome = 'attached'")
        .withColumn("panel", panel)
        .select(*_REPORT_COLUMNS, "panel", result_lines)
        .withColumn("raw_value", regexp_extract("line", _RESULT_LINE_PATTERN, 2))
        .select(
            *_REPORT_COLUMNS,
            "panel",
            (col("at") + 1).alias("result_no"),
            regexp_extract("line", _RESULT_LINE_PATTERN, 1).alias("marker"),
            number.try_cast("double").alias("value"),
            unit.alias("unit"),
            comparator.alias("comparator"),
            remark.alias("remark"),
            "raw_value",
        )
    )


def find_unparsed_content(reports: DataFrame) -> DataFrame:
    """Return unattached, truncated or textless reports and each unparsed ``line``, with a ``reason``."""
    is_attached = col("outcome") == "attached"
    no_text_reason = when(size("lines") == 0, "no_text")
    reason = coalesce(when(~is_attached, col("outcome")), "flaw", no_text_reason)
    report_errors = reports.select(*_REPORT_COLUMNS, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    line = col("line")
    unparsed_lines = (
        reports.filter(is_attached)
        .select(
            *_REPORT_COLUMNS,
            lit("unread_line").alias("reason"),
            explode("lines").alias("line"),
        )
        .filter(
            line.rlike(r"\S")
            & ~line.rlike(_RESULT_LINE_PATTERN)
            & ~line.rlike(_HEADING_PATTERN)
        )
    )
    return report_errors.unionByName(unparsed_lines, allowMissingColumns=True)


def record_results(
    uploads: DataFrame, patients: Table, results: Table, unread: Table
) -> None:
    """Store all measurements in ``results`` and the latest ones in the patient documents.

    Each document gets one entry per panel and marker under `RESULTS_FIELD`, so it does not grow with
    the number of reports. Its other fields keep their values. Unparsed content is written to ``unread``.
    """
    existing_patients = patients.read()
    with scope():
        reports = stage(parse_reports(uploads, existing_patients))
        results.replace(extract_results(reports))
        unread.replace(find_unparsed_content(reports))

    measurement = struct(
        "uploaded_at", "object_key", "result_no", "value", "unit", "raw_value"
    )
    entry = struct(
        "panel",
        "marker",
        "latest.value",
        "latest.unit",
        col("latest.raw_value").alias("text"),
        col("latest.object_key").alias("report"),
        unix_millis("latest.uploaded_at").alias("uploadedAt"),
    )
    latest_results = (
        results.read()
        .groupBy(col("patient_id").alias("id"), "panel", "marker")
        .agg(F.max(measurement).alias("latest"))
        .groupBy("id")
        .agg(to_json(sort_array(collect_list(entry))).alias("_results"))
    )
    joined = existing_patients.join(latest_results, "id", "left")
    doc_to_update = when(col("_results").isNotNull(), col("doc"))
    parsed = json_fields.with_parsed_json_object(
        joined.withColumn("_changing", doc_to_update), "_changing"
    )
    updated_doc = coalesce(
        _set_json_field(RESULTS_FIELD, parse_json("_results")), "doc"
    )
    patients.replace(
        parsed.withColumn("doc", updated_doc).select(*existing_patients.columns)
    )


def _set_json_field(key: str, value: Column) -> Column:
    other_fields = map_filter(
        json_fields.members("variant"), lambda name, _: name != key
    )
    return to_json(map_concat(other_fields, create_map(lit(key), value)))
