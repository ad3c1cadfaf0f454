"""Frequent items in bounded space: the mergeable Misra-Gries summary (Agarwal et al., 2012)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, nth_value


def merge_counts(
    counts: DataFrame, item_col: str, count_col: str, capacity: int
) -> DataFrame:
    """Merge exact counts and previous summaries into at most ``capacity`` rows.

    The largest evicted count is subtracted from every count. After any number of merges, estimates
    never overcount, and undercount by at most ``1 / (capacity + 1)`` of the total observed count.
    """
    sort_order = [desc(count_col), asc(item_col)]
    totals = counts.groupBy(item_col).agg(F.sum(count_col).alias(count_col))
    top_items = totals.orderBy(*sort_order).limit(capacity + 1)
    full_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value(count_col, capacity + 1).over(full_window), lit(0))
    return top_items.withColumn(count_col, col(count_col) - decrement).filter(
        col(count_col) > 0
    )
