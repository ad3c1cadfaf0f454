"""Streaming timeout detection for invoice renderer calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicflow.operators.joins import build_pushdown_filter, lookup_join
from clinicflow.plans.billing.replies import match_calls_to_replies
from clinicflow.plans.bookings.events import filter_created_messages
from clinicflow.scratch import cached
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import Topic
from clinicflow.streaming.job import Job

_REPLY_STATE_SCHEMA = (
    "msg_offset bigint, arrival_ts timestamp, reply_id bigint, replied_at timestamp"
)


def start_timeout_watch(
    bookings: Topic,
    replies: DataFrame,
    table_path: str,
    job: Job,
    timeout_seconds: int = 60,
) -> StreamingQuery:
    """Maintain one row per created event recording whether the renderer replied in time.

    A stream-stream outer join would need a watermark, which drops late rows and withholds the most
    recent ones. Instead, both streams are stored in a narrow state table, and each micro-batch
    recomputes the matches for its offsets. A call therefore counts as timed out until its reply is
    available, and the two may arrive in either order.
    """

    def match_replies(events: DataFrame) -> DataFrame:
        call_events = events.filter("reply_id IS NULL").select(
            "msg_offset", "arrival_ts"
        )
        reply_events = events.filter("reply_id IS NOT NULL").drop("arrival_ts")
        return match_calls_to_replies(call_events, reply_events, timeout_seconds)

    def process_batch(batch: DataFrame, write_token: WriteToken) -> None:
        state_table = job.table("seen")
        if state_table.has(write_token):
            return
        with cached(batch):
            batch_offsets = batch.select("msg_offset").distinct()
            pruned_state = state_table.read().filter(
                build_pushdown_filter(batch_offsets, "msg_offset")
            )
            prior_events = lookup_join(
                pruned_state,
                batch_offsets,
                ["msg_offset"],
                ["reply_id"],
                how="left_semi",
            )
            Table(job.spark, table_path).append(
                match_replies(batch.unionByName(prior_events)), write_token
            )
            state_table.append(batch, write_token)

    output_schema = match_replies(
        job.table("seen").ensure(_REPLY_STATE_SCHEMA).read().limit(0)
    ).schema
    Table(job.spark, table_path, key=["msg_offset"]).ensure(output_schema)
    call_events = filter_created_messages(bookings.stream(job.folder)).select(
        "msg_offset", "arrival_ts"
    )
    reply_events = replies.select("msg_offset", "reply_id", "replied_at")
    return job.start(
        call_events.unionByName(reply_events, allowMissingColumns=True), process_batch
    )
