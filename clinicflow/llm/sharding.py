"""Size-balanced shards of documents with similar metadata, built as the leaves of a k-d tree.

Each cell covers a range of shard numbers. All cells at a level are split together, each along its
widest dimension, so that both children get bytes in proportion to their shard count. The split point
is an exact weighted median, computed from distributed running totals to avoid a single-task sort.
Only metadata is shuffled; the texts are read once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    crc32,
    floor,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from clinicflow.llm.corpus import deduplicate_by_id, text_or_empty
from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, release, stage

_SORT_COLUMNS = ["number", "label", "doc_id"]
_PARTITION_COLUMNS = ["shard", "shard_part"]


@materialized
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Assign documents to shards of up to roughly ``target_bytes`` each.

    Returns ``doc_id, size, text_crc32, shard, slot``. Pass ``shards`` to fix the shard count instead.
    A document's size is its UTF-8 byte length plus a separator, and slots are numbered from 0 in id
    order. A dimension's width is its range if numeric and its cardinality otherwise, both relative
    to the whole table.

    Null text is treated as empty, and null metadata sorts first. Ties are broken by ``doc_id``, so
    documents with identical metadata can be split across shards. A text larger than a shard is not
    split, which may leave other shards empty. Rows with a null ``doc_id`` are dropped, and duplicate
    ids keep the greatest text. Other columns are ignored, and empty input gives empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Give at least one dimension, and a positive size or number of shards."
        )
    is_numeric = [
        isinstance(docs.schema[name].dataType, NumericType) for name in dimensions
    ]
    axes = {f"axis_{index}": numeric for index, numeric in enumerate(is_numeric)}
    staged_df = stage(
        deduplicate_by_id(docs).select(
            col("doc_id").cast("long"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            *[
                _coordinate(name, axes[axis]).alias(axis)
                for name, axis in zip(dimensions, axes)
            ],
        )
    )
    total_bytes, *full_widths = staged_df.agg(
        F.sum("size"), *_axis_widths(axes)
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)

    cells = staged_df.withColumns({"shard": lit(0), "leaves": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        cells = _split_cells(cells, axes, full_widths)
        release(staged_df)
        staged_df = cells
    leaves = cells.select("doc_id", "size", "text_crc32", "shard")
    return ordered.scan(leaves, ["doc_id"], ["shard"], slot=ordered.position(after=-1))


def write_shards(
    docs: DataFrame, assignment: DataFrame, output_dir: str, part_bytes: int = 1 << 28
) -> None:
    """Write the rows in slot order, one Parquet file per ``shard=<n>/shard_part=<k>`` partition.

    Part ``k`` holds the texts that start in the shard's ``k``-th range of ``part_bytes``, so large
    shards are spread across tasks. Existing ``shard``, ``shard_part`` and ``slot`` columns are replaced.
    """
    if part_bytes < 1:
        raise ValueError("A part must hold at least one byte.")
    cumulative_df = ordered.scan(
        assignment, ["slot"], ["shard"], reached=ordered.total("size")
    )
    part = floor((col("reached") - col("size")) / part_bytes)
    parts_df = cumulative_df.withColumn("shard_part", part).select(
        "doc_id", *_PARTITION_COLUMNS, "slot"
    )
    joined_df = (
        deduplicate_by_id(docs)
        .drop(*_PARTITION_COLUMNS, "slot")
        .join(parts_df, "doc_id")
    )
    sorted_df = joined_df.repartition(*_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, "slot"
    )
    sorted_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(output_dir)


def _coordinate(name: str, is_numeric: bool) -> Column:
    if not is_numeric:
        return col(name).cast("string")
    number = col(name).cast("double")
    return when(F.abs(number) < math.inf, number)


def _axis_widths(axes: dict[str, bool]) -> list[Column]:
    return [
        F.max(axis) - F.min(axis) if numeric else count_distinct(struct(axis)) - 1
        for axis, numeric in axes.items()
    ]


@materialized
def _split_cells(
    cells: DataFrame, axes: dict[str, bool], full_widths: Sequence[float]
) -> DataFrame:
    """Split each cell with multiple ``leaves`` in two. A cell is identified by its first ``shard``."""
    widths = array(
        *[width / (full or 1) for width, full in zip(_axis_widths(axes), full_widths)]
    )
    widest = array_position(widths, array_max(widths))
    cell_stats = stage(
        cells.groupBy("shard").agg(widest.alias("widest"), F.sum("size").alias("bytes"))
    )

    def get_widest_axis_value(numeric: bool) -> Column:
        choices = [
            when(col("widest") == position, col(axis))
            for position, axis in enumerate(axes, 1)
            if axes[axis] == numeric
        ]
        return coalesce(*choices, lit(None).cast("double" if numeric else "string"))

    keyed_df = lookup_join(
        cells, cell_stats, ["shard"], spread_by=["doc_id"]
    ).withColumns(
        {"number": get_widest_axis_value(True), "label": get_widest_axis_value(False)}
    )
    cumulative_df = ordered.scan(
        keyed_df, _SORT_COLUMNS, ["shard"], reached=ordered.total("size")
    )
    leaves = col("leaves")
    left_leaves = shiftright(leaves + 1, 1)
    is_left = (col("reached") - col("size") / 2) / col("bytes") <= left_leaves / leaves
    child_columns = {
        "shard": col("shard") + when(is_left, 0).otherwise(left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    return cumulative_df.withColumns(child_columns).select(*cells.columns)
