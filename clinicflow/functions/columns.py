"""Helpers that stop the optimizer from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Those filters are not pushed through a generator, so ``explode`` acts as an optimization barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
