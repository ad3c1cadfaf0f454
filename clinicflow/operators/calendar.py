"""Gap-free daily and hourly time series.

A series has one row per period, so its size depends on the date range rather than the data volume:
under 9,000 hourly rows per year. Its windows therefore need no partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

_PERIODS_PER_ARRAY = 4_096


def generate_periods(
    spark: SparkSession, period_col: str, start: int, count: int
) -> DataFrame:
    """Generate ``count`` consecutive periods beginning at ``start``."""
    return spark.range(start, start + count, numPartitions=1).toDF(period_col)


def fill_gaps(series: DataFrame, period_col: str) -> DataFrame:
    """Add a row of nulls for each missing integer between the min and max of ``period_col``."""
    next_period = lead(period_col).over(Window.orderBy(period_col))
    ranges = series.withColumn("_until", coalesce(next_period - 1, col(period_col)))
    # Explode in two steps to keep arrays small, even with an outlier date centuries away.
    chunks = ranges.withColumn(
        "_from", explode(sequence(period_col, "_until", lit(_PERIODS_PER_ARRAY)))
    )
    chunk_end = least("_until", col("_from") + (_PERIODS_PER_ARRAY - 1))
    filled = chunks.withColumn("_period", explode(sequence("_from", chunk_end)))
    is_original = col("_period") == col(period_col)
    return filled.select(
        col("_period").alias(period_col),
        *[
            when(is_original, col(name)).alias(name)
            for name in series.columns
            if name != period_col
        ],
    )


def cumulative_window(period_col: str) -> WindowSpec:
    """Return a window from the start of the series through the current period."""
    return Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window() -> WindowSpec:
    return Window.partitionBy()
