"""Sessionize events by inactivity gap using pre-aggregated time buckets.

A bucket as wide as the allowed gap cannot contain a session break. Events are therefore first
aggregated map-side into such buckets, so a key has at most one bucket per gap interval regardless
of its event count. Unlike ``session_window``, this never sorts all of a key's events in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit

from clinicflow.functions.numbers import floor_div


def time_bucket(time: Column, gap: int) -> Column:
    return floor_div(time, gap).alias("bucket")


def assign_session_numbers(
    buckets: DataFrame,
    keys: Sequence[str],
    min_time: Column,
    max_time: Column,
    gap: int,
) -> DataFrame:
    """Add ``session_no``, from 1 per key; inactivity longer than ``gap`` starts a new session.

    ``min_time`` and ``max_time`` are each bucket's earliest and latest times, in the unit of ``gap``.
    """
    window = Window.partitionBy(*keys).orderBy("bucket")
    is_new_session = coalesce(min_time - lag(max_time).over(window) > gap, lit(True))
    flagged = buckets.withColumn("session_no", is_new_session.cast("bigint"))
    return flagged.withColumn("session_no", F.sum("session_no").over(window))
