"""Parse raw container log lines into complete, labelled entries.

The container runtime writes ``<time> <stream> <flag> <content>`` and splits a long entry into
fragments: partial lines flagged ``P``, terminated by a later ``F`` line on the same stream.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    lag,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    unix_micros,
    when,
)

from clinicflow.functions import json_fields, times
from clinicflow.functions.columns import with_column_computed_once
from clinicflow.functions.text import first_matching_label
from clinicflow.operators.joins import lookup_join
from clinicflow.operators.ordered import BLOCK_COLUMN, BlockOrdering

CONTAINER_KEYS = ("pod_uid", "container")
POD_LABELS = ("pod_namespace", "pod", "node", "app")

# The sandbox container name, the job label applied to all entries, and the maximum entry age.
SANDBOX_CONTAINER = "POD"
JOB_LABEL = "kubernetes-pods"
MAX_AGE = timedelta(hours=168)
ERROR_STREAM = "stderr"

STORE_SCHEMA = (
    "pod_uid string, container string, line_no bigint, logged_at timestamp, log_date date, "
    "log_stream string, message string, pod_namespace string, pod string, node string, "
    "app string, job string"
)
LINE_SCHEMA = (
    "pod_uid string, container string, line_no bigint, logged_at timestamp, "
    "ingested_at timestamp, log_stream string, message string, is_partial boolean"
)

_RUNTIME_HEADER_PATTERN = rf"\A{times.RFC_3339_PATTERN} std(?:out|err) [PF] "


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into fields. Unrecognised lines become complete entries with a null stream."""
    raw = col("raw_line")
    timestamp = when(
        raw.rlike(_RUNTIME_HEADER_PATTERN),
        times.parse_instant(substring_index(raw, " ", 1)),
    )
    header = when(col("_stamp").isNotNull(), substring_index(raw, " ", 3))
    with_header = with_column_computed_once(lines, "_stamp", timestamp).withColumn(
        "_header", header
    )
    return with_header.select(
        *CONTAINER_KEYS,
        "line_no",
        coalesce("_stamp", "ingested_at").alias("logged_at"),
        "ingested_at",
        substring("_header", -len("stdout F"), len("stdout")).alias("log_stream"),
        coalesce(substr(raw, octet_length("_header") + 2), raw).alias("message"),
        coalesce(col("_header").endswith("P"), lit(False)).alias("is_partial"),
    )


def merge_fragments(lines: DataFrame, like: DataFrame) -> DataFrame:
    """Deduplicate `parse_lines` rows and merge them into entries, counting fragments in ``pieces``.

    Unterminated fragments remain separate rows, with ``is_partial`` still true.
    ``like`` holds the raw lines, used to compute block boundaries for large container logs.
    """
    ordering = BlockOrdering(like, ["line_no"], CONTAINER_KEYS)
    if ordering.has_large_ties:
        # A heavily duplicated line would skew its window partition, so deduplicate first.
        lines = lines.distinct()
    partition_keys = [*CONTAINER_KEYS, BLOCK_COLUMN, "log_stream"]
    final_line_no = when(~col("is_partial"), col("line_no"))
    descending_window = Window.partitionBy(*partition_keys).orderBy(desc("line_no"))
    next_final_line_no = F.min(final_line_no).over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    assigned = _assign_fragment_blocks(lines, ordering).withColumns(
        {
            "_entry": coalesce(next_final_line_no, "line_no"),
            "_is_repeat": lag("line_no")
            .over(descending_window)
            .eqNullSafe(col("line_no")),
        }
    )
    # The grouping keys include the window's partition keys, so no extra shuffle is needed.
    fragment = struct(
        "line_no",
        *[name for name in lines.columns if name not in ("line_no", *partition_keys)],
    )
    entries = (
        assigned.filter("NOT _is_repeat")
        .groupBy("_entry", *partition_keys)
        .agg(sort_array(collect_list(fragment)).alias("_pieces"))
        .withColumn("_last", element_at("_pieces", -1))
        .select("*", "_last.*")
    )
    merged = entries.withColumn("message", array_join("_pieces.message", ""))
    return merged.select(*lines.columns, size("_pieces").cast("bigint").alias("pieces"))


def _assign_fragment_blocks(lines: DataFrame, ordering: BlockOrdering) -> DataFrame:
    """Add `BLOCK_COLUMN`, assigning each fragment to the block that holds its entry's final line."""
    with_blocks = ordering.with_block(lines)
    if not ordering.has_cuts:
        return with_blocks
    stream_keys = [*CONTAINER_KEYS, "log_stream"]
    final_line_no = when(~col("is_partial"), col("line_no"))
    later_blocks_window = (
        Window.partitionBy(*stream_keys)
        .orderBy(desc(BLOCK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    final_line_block = when(col("_last_finish").isNotNull(), col(BLOCK_COLUMN))
    boundaries = (
        with_blocks.filter(ordering.is_split())
        .groupBy(*stream_keys, BLOCK_COLUMN)
        .agg(F.max(final_line_no).alias("_last_finish"))
        .withColumn("_next_block", F.min(final_line_block).over(later_blocks_window))
    )
    # The broadcast is bounded: each block boundary adds a few rows, and the boundary count is capped.
    joined = with_blocks.join(
        broadcast(boundaries), [*stream_keys, BLOCK_COLUMN], "left"
    )
    keep_block = (col("line_no") <= col("_last_finish")) | col("_next_block").isNull()
    return joined.withColumn(
        BLOCK_COLUMN, when(keep_block, col(BLOCK_COLUMN)).otherwise(col("_next_block"))
    )


def unwrap_json_entries(entries: DataFrame) -> DataFrame:
    """Replace a JSON entry's message and stream with its ``log`` and ``stream`` strings, if present."""
    unwrapped = {
        "message": coalesce(json_fields.string("log"), "message"),
        "log_stream": coalesce(json_fields.string("stream"), "log_stream"),
    }
    parsed = json_fields.with_parsed_json_object(entries, "message")
    return parsed.withColumns(unwrapped).select(*entries.columns)


def extract_complete_entries(entries: DataFrame) -> DataFrame:
    """Filter `merge_fragments` output to complete entries and unwrap their JSON envelopes."""
    return unwrap_json_entries(entries.filter("NOT is_partial").drop("is_partial"))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Return all complete entries in an archive of raw lines."""
    return extract_complete_entries(merge_fragments(parse_lines(lines), like=lines))


def with_labels(
    entries: DataFrame, pods: DataFrame, like: DataFrame, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Add container labels and the ingestion outcome (``fate``): sandbox, unknown, too_old or stored.

    Call this before unwrapping JSON to avoid parsing entries that will be dropped.
    """
    pod_labels = pods.select(
        *CONTAINER_KEYS, *POD_LABELS, lit(True).alias("_is_known")
    ).distinct()
    age_micros = unix_micros("ingested_at") - unix_micros("logged_at")
    drop_conditions = {
        "sandbox": col("container") == SANDBOX_CONTAINER,
        "unknown": col("_is_known").isNull(),
        "too_old": age_micros > max_age // timedelta(microseconds=1),
    }
    labelled = lookup_join(
        entries, pod_labels, CONTAINER_KEYS, spread_by=["line_no"], like=like
    )
    return labelled.withColumn(
        "fate", first_matching_label(drop_conditions, "stored")
    ).drop("_is_known")


def to_store_rows(labelled: DataFrame) -> DataFrame:
    """Filter `with_labels` output to accepted rows and project them to the log store schema."""
    return labelled.filter("fate = 'stored'").select(
        *CONTAINER_KEYS,
        "line_no",
        "logged_at",
        times.utc_date("logged_at").alias("log_date"),
        "log_stream",
        "message",
        *POD_LABELS,
        lit(JOB_LABEL).alias("job"),
    )


def build_stored_entries(
    lines: DataFrame,
    pods: DataFrame,
    max_age: timedelta = MAX_AGE,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build log store rows from raw ``lines``, which may be a subset of the archive ``like``."""
    like = lines if like is None else like
    entries = merge_fragments(
        parse_lines(lines.filter(col("container") != SANDBOX_CONTAINER)), like
    )
    return to_store_rows(
        extract_complete_entries(with_labels(entries, pods, like, max_age))
    )


def summarize_ingestion(
    lines: DataFrame, pods: DataFrame, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Count raw, duplicate and unterminated lines, and entries by outcome, for each container."""
    labelled = with_labels(
        merge_fragments(parse_lines(lines), like=lines), pods, lines, max_age
    )
    outcomes = ("sandbox", "unknown", "too_old", "stored")
    outcome_counts = labelled.groupBy(*CONTAINER_KEYS).agg(
        F.sum("pieces").alias("distinct_lines"),
        count_if("is_partial").alias("unfinished_lines"),
        *[
            count_if(~col("is_partial") & (col("fate") == outcome)).alias(
                f"{outcome}_entries"
            )
            for outcome in outcomes
        ],
    )
    raw_counts = lines.groupBy(*CONTAINER_KEYS).agg(count("*").alias("raw_rows"))
    return raw_counts.join(outcome_counts, list(CONTAINER_KEYS)).select(
        *CONTAINER_KEYS,
        "raw_rows",
        (col("raw_rows") - col("distinct_lines")).alias("repeated_rows"),
        "unfinished_lines",
        *[f"{outcome}_entries" for outcome in outcomes],
    )
