"""Row numbers, running totals and neighbours, without sending a whole key to one task.

A window function sorts each of its partitions in a single task, which fails for a table-wide
order or a key that holds a third of the rows. Here sampled cut points split the sort order into
blocks. Each block is windowed on its own, and what the other blocks contribute comes from a
summary of at most two rows per cut. The cuts affect only the balance, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clinicflow.functions.columns import with_column_computed_once
from clinicflow.functions.numbers import coalesce_zero
from clinicflow.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"

_MIN_BLOCKS = 16
_MAX_BLOCKS = 32_768
_MIN_BLOCK_ROWS = 2_048
_SAMPLES_PER_BLOCK = 8
# Blocks are hashed to tasks, and it takes many per task for the loads to even out.
_BLOCKS_PER_TASK = 16
# A key that spans fewer cuts is a small part of one task's load, and stays whole.
_MIN_BOUNDARIES_PER_KEY = 3
# Cuts travel as JSON, which by default would drop the microseconds of a time.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function, split into its parts within and across blocks."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def position(after: int = 0) -> BlockWindowFunction:
    """Consecutive numbers that start at ``after + 1``."""
    return BlockWindowFunction(
        within=lambda window: row_number().over(window).cast("bigint"),
        summary=lambda order: count("*"),
        across=lambda size, window: F.sum(size).over(_preceding_frame(window)),
        combine=lambda here, earlier: coalesce_zero(earlier) + here + after,
    )


def total(value: Column | str) -> BlockWindowFunction:
    """The sum of ``value`` up to and including the row."""
    return BlockWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda order: F.sum(value),
        across=lambda part, window: F.sum(part).over(_preceding_frame(window)),
        combine=lambda here, earlier: coalesce_zero(earlier) + coalesce_zero(here),
    )


def lowest(value: Column | str) -> BlockWindowFunction:
    """The least ``value`` up to and including the row."""
    return BlockWindowFunction(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=lambda order: F.min(value),
        across=lambda part, window: F.min(part).over(_preceding_frame(window)),
        combine=least,
    )


def preceding_max(value: Column | str) -> BlockWindowFunction:
    """The greatest ``value`` among the earlier rows."""
    return BlockWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda order: F.max(value),
        across=lambda part, window: F.max(part).over(_preceding_frame(window)),
        combine=greatest,
    )


def previous(column: str) -> BlockWindowFunction:
    """The value in the row before."""
    return _build_offset_function(column, lag, max_by)


def following(column: str) -> BlockWindowFunction:
    """The value in the row after."""
    return _build_offset_function(column, lead, min_by)


def _build_offset_function(
    column: str, shift: Callable, at_edge: Callable
) -> BlockWindowFunction:
    # The struct tells a neighbour whose value is null from no neighbour in this block.
    boxed = struct(column)
    return BlockWindowFunction(
        within=lambda window: shift(boxed).over(window),
        summary=lambda order: at_edge(boxed, order),
        across=lambda edge, window: shift(edge).over(window),
        combine=lambda here, elsewhere: coalesce(here, elsewhere)[column],
    )


class BlockOrdering:
    """The ascending ``order`` (nulls first) of the rows of each ``keys`` group, cut into blocks.

    ``like`` is counted and sampled to place the cuts, and only large keys are cut. It need only
    resemble the rows scanned later, so pass the cheapest frame with the key and order columns.
    """

    def __init__(self, like: DataFrame, order: Sequence[str], keys: Sequence[str] = ()):
        self.order, self.keys = list(order), list(keys)
        self._key_hash = xxhash64(*keys) if keys else lit(0)
        places = like.select(*keys, *order)
        self._cuts_type = ArrayType(places.schema)
        self.row_count = places.count()

        most = min(
            _MAX_BLOCKS, _BLOCKS_PER_TASK * get_shuffle_partitions(like.sparkSession)
        )
        blocks = max(_MIN_BLOCKS, min(most, self.row_count // _MIN_BLOCK_ROWS))
        wanted = blocks * _SAMPLES_PER_BLOCK
        sample = (
            places.sample(min(1.0, wanted / max(self.row_count, 1)), seed=0)
            .orderBy(*keys, *order)
            .limit(2 * wanted)
            .select(self._key_hash, to_json(struct("*"), _LOSSLESS_TIMESTAMP_OPTIONS))
            .collect()
        )
        evenly_spaced = sample[:: max(1, len(sample) // blocks)]
        cuts_per_key = Counter(key for key, _ in evenly_spaced)
        self._split_keys = {
            key for key, cuts in cuts_per_key.items() if cuts >= _MIN_BOUNDARIES_PER_KEY
        }
        self._cuts = [place for key, place in evenly_spaced if key in self._split_keys]
        # No cut can part rows that tie, and a place that is cut twice holds a block of them.
        self.has_large_ties = len(set(self._cuts)) < len(self._cuts)

    @property
    def has_cuts(self) -> bool:
        return bool(self._cuts)

    def is_split(self) -> Column:
        """Whether a row's key is spread over several blocks."""
        return self._key_hash.isin(sorted(self._split_keys))

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK`: for a split key the number of cuts at or before the row, otherwise 0.

        This is a binary search, unrolled into one projection per level so that it is compiled.
        Whatever the cuts are, a later row never gets an earlier block.
        """
        place = when(self.is_split(), struct(*self.keys, *self.order))
        searching = rows.withColumns({"_place": place, BLOCK_COLUMN: lit(0)})
        for level in reversed(range(len(self._cuts).bit_length())):
            probes = ",".join(self._cuts[(1 << level) - 1 :: 2 << level])
            level_cuts = from_json(
                lit(f"[{probes}]"), self._cuts_type, _LOSSLESS_TIMESTAMP_OPTIONS
            )
            is_past = when(get(level_cuts, BLOCK_COLUMN) <= col("_place"), 1).otherwise(
                0
            )
            searching = searching.withColumn(
                BLOCK_COLUMN, col(BLOCK_COLUMN) * 2 + is_past
            )
        return with_column_computed_once(
            searching.drop("_place"), BLOCK_COLUMN, col(BLOCK_COLUMN)
        )

    def scan(self, rows: DataFrame, **measures: BlockWindowFunction) -> DataFrame:
        """Add one column per measure. The order must have no ties within a key."""
        blocked = self.with_block(rows)
        in_block = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)
        local = blocked.withColumns(
            {f"_in_{n}": m.within(in_block) for n, m in measures.items()}
        )
        carries = {name: lit(None) for name in measures}
        if self.has_cuts:
            # At most two rows per cut, and the cuts are capped, so the broadcast is bounded.
            summary = broadcast(self._carries(blocked, measures))
            local = local.join(
                summary, struct(*self.keys, BLOCK_COLUMN) == col("_group"), "left"
            )
            carries = {name: col(f"_carry_{name}") for name in measures}
        return local.select(
            *rows.columns,
            *[
                m.combine(col(f"_in_{n}"), carries[n]).alias(n)
                for n, m in measures.items()
            ],
        )

    def _carries(
        self, blocked: DataFrame, measures: dict[str, BlockWindowFunction]
    ) -> DataFrame:
        """For each block of a split key, what the key's other blocks contribute to it."""
        order = struct(*self.order)
        summaries = (
            blocked.filter(self.is_split())
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(
                *[
                    measure.summary(order).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        by_block = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        return summaries.select(
            struct(*self.keys, BLOCK_COLUMN).alias("_group"),
            *[
                m.across(name, by_block).alias(f"_carry_{name}")
                for name, m in measures.items()
            ],
        )


def scan(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    **measures: BlockWindowFunction,
) -> DataFrame:
    """`Ordering.scan` for rows that are cheap to read again, such as a stored table."""
    return BlockOrdering(rows, order, keys).scan(rows, **measures)
