"""Subtotals over two dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, grouping, when

ALL = "ALL"


def with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], **aggregations: Column
) -> DataFrame:
    """Roll up pre-aggregated ``df`` to every grain of the ``{grain name: column}`` dimensions.

    Rolled-up dimensions are set to `ALL`. ``grain`` names the remaining dimensions, or is ``total``
    if none remain. Cubing pre-aggregated data avoids duplicating every raw row once per grain.
    """
    grouping_flags = {
        name: grouping(column) == 0 for name, column in dimensions.items()
    }
    cube = df.cube(*dimensions.values()).agg(
        *[
            is_grouped.alias(f"_by_{name}")
            for name, is_grouped in grouping_flags.items()
        ],
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    grain = concat_ws("_", *[when(col(f"_by_{name}"), name) for name in dimensions])
    return cube.select(
        when(grain == "", "total").otherwise(grain).alias("grain"),
        *[
            when(col(f"_by_{name}"), col(column)).otherwise(ALL).alias(column)
            for name, column in dimensions.items()
        ],
        *aggregations,
    )
