"""Compute windows anchored at their first event in parallel.

The first event opens a window, and the first event more than one window length after that start
opens the next. Each start depends on the previous one, so no built-in window expresses this, and a
sequential fold would send all events through one task. Three properties allow parallelism:

1. Only an event later than all preceding events can open a window. There is at most one such event
   per millisecond, so a chunk of a few window lengths has a bounded size regardless of volume.
2. The chain of window starts can enter a chunk only near its beginning. For each candidate entry
   point, a chunk computes the end time of the last window opened inside it.
3. These summaries form a smaller instance of the same problem. Solving it, recursively while any
   key exceeds the chunk capacity, gives each chunk's actual entry point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from clinicflow.functions.numbers import floor_div
from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import stage
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

STATE_SCHEMA = "total_events bigint, window_start_ms bigint, window_count bigint"

# Window lengths per chunk, and chunks per parent chunk at the next level.
_FAN_IN = 4
_MIN_TIME_MS = -(2**62)


def assign_anchored_windows(
    events: DataFrame,
    ordering: ordered.BlockOrdering,
    length_ms: int,
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Add ``total_events``, ``window_start_ms`` and ``window_count`` to timestamped events.

    Events are processed per key in the given order, using ``event_ms`` as event time. Out-of-order
    events stay in the open window. ``previous_state`` is `get_final_state` of the earlier events.
    ``ordering`` must have been built from at least as many rows as there are events.
    """
    if length_ms < 1:
        raise ValueError("A window must last at least a millisecond")
    df = events.withColumns(
        {"_events": lit(1), "_in_window": lit(1), "_is_carried": lit(False)}
    )
    if previous_state is not None:
        # Represent the state as one event that opens its window; its null sort key places it first.
        state_rows = previous_state.select(
            *ordering.keys,
            col("window_start_ms").alias("event_ms"),
            col("total_events").alias("_events"),
            col("window_count").alias("_in_window"),
            lit(True).alias("_is_carried"),
        )
        df = df.unionByName(state_rows, allowMissingColumns=True)
    if (
        previous_state is None
        or previous_state.isEmpty()
        or _opens_new_window(df, ordering.keys, length_ms)
    ):
        counted = _count_across_windows(df, ordering, length_ms)
    else:
        counted = _count_in_open_windows(df, ordering)
    state_cols = ("total_events", "window_start_ms", "window_count")
    return counted.filter("NOT _is_carried").select(*events.columns, *state_cols)


def get_final_state(windowed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each key's window state after its last event."""
    events_before_window = col("total_events") - col("window_count")
    return (
        windowed.groupBy(*keys)
        .agg(
            F.max("total_events").alias("total_events"),
            F.max("window_start_ms").alias("window_start_ms"),
            (F.max("total_events") - F.max(events_before_window)).alias("window_count"),
        )
        .filter("total_events IS NOT NULL")
    )


def _carried_window_start() -> Column:
    return when(col("_is_carried"), col("event_ms"))


def _opens_new_window(df: DataFrame, keys: Sequence[str], length_ms: int) -> bool:
    elapsed = df.groupBy(*keys).agg(
        (F.max("event_ms") - F.max(_carried_window_start())).alias("ms")
    )
    return not elapsed.filter(col("ms").isNull() | (col("ms") > length_ms)).isEmpty()


def _count_in_open_windows(df: DataFrame, ordering: ordered.BlockOrdering) -> DataFrame:
    """Increment the counts when no new window opens, the fast path for most streaming batches."""
    counted = ordering.scan(
        df,
        total_events=ordered.total("_events"),
        window_start_ms=ordered.lowest(_carried_window_start()),
        window_count=ordered.total("_in_window"),
    )
    return stage(counted)


def _count_across_windows(
    df: DataFrame, ordering: ordered.BlockOrdering, length_ms: int
) -> DataFrame:
    keys = ordering.keys
    scanned = stage(
        ordering.scan(
            df,
            total_events=ordered.total("_events"),
            _newest=ordered.preceding_max("event_ms"),
        )
    )
    candidate_starts = scanned.filter("_newest IS NULL OR event_ms > _newest").select(
        *keys,
        col("event_ms").alias("_start"),
        (col("event_ms") + length_ms).alias("_reach"),
        (col("total_events") - col("_in_window")).alias("_events_before"),
    )
    starts = _WindowChain(keys, length_ms).links(
        candidate_starts, most_per_key=ordering.row_count + 1
    )

    # A window overlaps two time buckets of its own length, turning the range join into an equi-join.
    def build_join_key(time: Column) -> Column:
        return struct(*keys, floor_div(time, length_ms).alias("_period"))

    join_keys = explode(
        array(build_join_key(col("_start")), build_join_key(col("_reach")))
    )
    windows = stage(
        starts.select(join_keys.alias("_place"), "_start", "_events_before")
    )
    max_event_time = greatest("event_ms", "_newest")
    keyed_events = scanned.withColumn("_place", build_join_key(max_event_time))
    return (
        lookup_join(
            keyed_events, windows, ["_place"], spread_by=["total_events"], how="inner"
        )
        .filter((max_event_time - col("_start")).between(0, length_ms))
        .withColumnRenamed("_start", "window_start_ms")
        .withColumn("window_count", col("total_events") - col("_events_before"))
    )


class _WindowChain:
    """Selects each key's earliest ``_start``, then repeatedly the first one after its ``_reach``."""

    def __init__(self, keys: Sequence[str], length_ms: int):
        self.keys, self.length_ms = keys, length_ms
        self.chunk_capacity = _FAN_IN * length_ms

    def links(
        self, intervals: DataFrame, most_per_key: int, child_span: int = 0
    ) -> DataFrame:
        """Return the selected intervals with ``_covered``, the end time of the previous one."""
        # If no key can exceed the chunk capacity, wider chunks shorten the final sequential pass.
        span_factor = _FAN_IN if most_per_key > self.chunk_capacity else _FAN_IN**2
        span = (child_span or self.length_ms) * span_factor
        chunk = floor_div(col("_start"), span)
        chunked = intervals.withColumn("_chunk", chunk)
        chunk_keys = ["_chunk", *self.keys]
        summarise = partial(_summarise_chunks, span=span, length_ms=self.length_ms)
        summaries = _sort_into_groups(chunked, chunk_keys).mapInArrow(
            summarise, intervals.schema
        )

        if most_per_key > self.chunk_capacity:
            summaries = stage(summaries)
            key_counts = summaries.groupBy(*self.keys).count()
            most_per_key = key_counts.agg(F.max("count")).first()[0] or 0
        if most_per_key > self.chunk_capacity:
            summary_chain = self.links(summaries, most_per_key, span)
        else:
            summary_chain = self._follow(summaries, self.keys, only_entered=False)

        # Mark each chunk's entry point with a sentinel that sorts first and ends with the open window.
        sentinels = summary_chain.select(
            *self.keys,
            chunk.alias("_chunk"),
            lit(_MIN_TIME_MS).alias("_start"),
            col("_covered").alias("_reach"),
        )
        with_sentinels = chunked.unionByName(sentinels, allowMissingColumns=True)
        return self._follow(with_sentinels, chunk_keys, only_entered=True)

    @staticmethod
    def _follow(
        intervals: DataFrame, group_cols: Sequence[str], only_entered: bool
    ) -> DataFrame:
        schema = intervals.drop("_chunk").withColumn("_covered", col("_reach")).schema
        traverse = partial(_follow, only_entered=only_entered)
        return _sort_into_groups(intervals, group_cols).mapInArrow(traverse, schema)


def _sort_into_groups(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sort by group and flag each ``_first`` row, so one NumPy call can process many groups."""
    group_window = Window.partitionBy(*group_cols).orderBy("_start")
    flagged = intervals.withColumn("_first", row_number().over(group_window) == 1)
    return flagged.sortWithinPartitions(*group_cols, "_start").drop("_chunk")


class _GroupBatch:
    """A batch of complete interval groups, stored as arrays."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        self.items = table.drop_columns("_first")
        self.first = table["_first"].to_numpy()
        self.reach = table["_reach"].to_numpy()
        # NumPy orders complex numbers by real, then imaginary part, giving a (group, start) sort key.
        self._places = np.cumsum(self.first) + 1j * table["_start"].to_numpy()
        self.group, self.start = self._places.real, self._places.imag

    def successors(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each interval's next non-overlapping one in its group; return a mask and indices."""
        end_keys = self.group[indices] + 1j * self.reach[indices]
        next_indices = np.searchsorted(self._places, end_keys, side="right")
        has_next = ~np.append(self.first, True)[next_indices]
        return has_next, next_indices[has_next]


def _iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_GroupBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
        if len(group_starts) and buffered:
            yield _GroupBatch([*buffered, batch.slice(0, group_starts[-1])])
            buffered = []
            batch = batch.slice(group_starts[-1])
        buffered.append(batch)
    if buffered:
        yield _GroupBatch(buffered)


def _summarise_chunks(
    batches: Iterator[pa.RecordBatch], span: int, length_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's candidate entry points, each with the end time of its last window."""
    for groups in _iter_complete_groups(batches):
        may_be_covered = np.mod(groups.start, span) < length_ms
        entry_indices = np.flatnonzero(groups.first | np.roll(may_be_covered, 1))
        last_indices = entry_indices.copy()
        active = np.arange(len(entry_indices))
        while len(active):
            has_next, next_indices = groups.successors(last_indices[active])
            active = active[has_next]
            last_indices[active] = next_indices
        # Deduplicate adjacent entry points that lead to the same last window, keeping the latest.
        keep_mask = np.diff(last_indices, append=-1) != 0
        entries = groups.items.take(entry_indices[keep_mask])
        end_times = pa.array(groups.reach[last_indices[keep_mask]])
        yield from entries.set_column(
            entries.column_names.index("_reach"), "_reach", end_times
        ).to_batches()


def _follow(
    batches: Iterator[pa.RecordBatch], only_entered: bool
) -> Iterator[pa.RecordBatch]:
    """Traverse each group's chain from its first row, or from its sentinel if ``only_entered``."""
    for groups in _iter_complete_groups(batches):
        indices = np.flatnonzero(groups.first)
        if only_entered:
            indices = indices[groups.start[indices] == _MIN_TIME_MS]
        selected = [indices[:0] if only_entered else indices]
        previous_ends = [np.full(len(selected[0]), _MIN_TIME_MS)]
        while len(indices):
            has_next, next_indices = groups.successors(indices)
            previous_ends.append(groups.reach[indices[has_next]])
            selected.append(next_indices)
            indices = next_indices
        chain = groups.items.take(np.concatenate(selected))
        yield from chain.append_column(
            "_covered", pa.array(np.concatenate(previous_ends))
        ).to_batches()
