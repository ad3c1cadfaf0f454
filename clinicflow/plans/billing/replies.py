"""Process replies from a remote invoice renderer, for deployments that do not render on Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    struct,
    unix_micros,
)

from clinicflow.functions import json_fields, times
from clinicflow.functions.numbers import floor_div
from clinicflow.functions.text import (
    first_non_empty,
    first_matching_label,
    is_non_empty,
)
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.bookings.events import filter_created_messages


def _link_candidates() -> dict[str, Column]:
    """Return expressions for a reply's link, which may be top-level or nested in ``body``."""
    return {
        "top": json_fields.string("pdfUrl"),
        "body": json_fields.string("body.pdfUrl"),
    }


def attach_document_links(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each created event with the link from its latest reply and the link's source field."""
    latest_replies = replies.groupBy("msg_offset").agg(
        F.max("reply_id").alias("reply_id"), max_by("reply", "reply_id").alias("reply")
    )
    links = json_fields.with_parsed_json_object(latest_replies, "reply").withColumns(
        _link_candidates()
    )
    source_conditions = {
        "no_reply": col("reply_id").isNull(),
        "top": is_non_empty("top"),
        "body": is_non_empty("body"),
    }
    calls = filter_created_messages(messages).select("msg_offset")
    return calls.join(links, "msg_offset", "left").select(
        "msg_offset",
        "reply_id",
        first_non_empty("top", "body").alias("pdf_url"),
        first_matching_label(source_conditions, "none").alias("url_source"),
    )


def match_calls_to_replies(
    calls: DataFrame, replies: DataFrame, timeout_seconds: int = 60
) -> DataFrame:
    """Match each call to its first reply within the timeout, or flag it as ``timed_out``."""
    latency_micros = unix_micros("replied_at") - unix_micros("arrival_ts")
    first_replies = (
        lookup_join(replies, calls, ["msg_offset"], spread_by=["reply_id"], how="inner")
        .filter(latency_micros.between(0, timeout_seconds * times.SECOND_MICROS))
        .groupBy("msg_offset")
        .agg(F.min(struct(latency_micros.alias("micros"), "reply_id")).alias("first"))
    )
    return calls.join(first_replies, "msg_offset", "left").select(
        "msg_offset",
        "arrival_ts",
        "first.reply_id",
        floor_div(col("first.micros"), 1_000).alias("latency_ms"),
        col("first").isNull().alias("timed_out"),
    )


def count_daily_outcomes(replies: DataFrame) -> DataFrame:
    """Count replies and distinct calls per day and outcome: linked, error, no_link or unreadable."""
    error_type = first_non_empty(json_fields.string("errorType"))
    outcome_conditions = {
        "unreadable": col("json").isNull(),
        "linked": first_non_empty(*_link_candidates().values()).isNotNull(),
        "error": error_type.isNotNull(),
    }
    return (
        json_fields.with_parsed_json_object(replies, "reply")
        .groupBy(
            times.utc_date("replied_at").alias("reply_date"),
            first_matching_label(outcome_conditions, "no_link").alias("outcome"),
            error_type.alias("error_type"),
        )
        .agg(count("*").alias("replies"), count_distinct("msg_offset").alias("calls"))
    )
