"""Sequential IDs for new rows, like an auto-increment column in a relational table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clinicflow.operators import ordered
from clinicflow.sources.tables import Table


def last_id(table: Table) -> int:
    """Return the maximum ``id``, or 0. Skip the scan if a writer saved ``last_id`` in the notes."""
    if "last_id" in table.notes:
        return table.notes["last_id"]
    return table.read().agg(F.max("id")).first()[0] or 0


def assign_sequential_ids(
    df: DataFrame, id_col: str, order_col: str, offset: int, condition: Column
) -> DataFrame:
    """Assign consecutive IDs from ``offset + 1`` to rows matching ``condition``; others get null."""
    counted = ordered.scan(
        df, [order_col], **{id_col: ordered.total(condition.cast("bigint"))}
    )
    return counted.withColumn(id_col, when(condition, col(id_col) + offset))
