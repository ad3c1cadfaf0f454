"""Find hashed text spans that occur in more than one document.

Occurrences are shuffled into buckets by key. A key is hot once it is seen `HOT_KEY_THRESHOLD` times
in one batch before the shuffle, or in one bucket after it. Its occurrences are emitted immediately
and partitioned by document, and a single sentinel record marks the key as hot for the rest of its
bucket. This limits how many occurrences of one key any task has to buffer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicflow.llm import arrays, blocks
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

HOT_KEY_THRESHOLD = 64
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("state", "u1"),
    ]
)
RESOLVED_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("first_id", "i8"),
        ("first_start", "i4"),
    ]
)
_OPEN, _CROWDED, _STAND_IN = range(3)
_RECORDS_AT_ONCE = 500_000
_OCCURRENCES_SCHEMA = (
    "doc_id long, start int, length int, key long, first_id long, first_start int"
)
_PACKS_SCHEMA = "key long, first_id long, first_start int, count long, placed binary"
# Limit each pack to a few kilobytes, because readers load thousands of rows per batch.
_RECORDS_PER_PACK = 128
# A bucket buffers up to this many occurrences per key so they can be packed with the first position.
_PLACED_CROWD = 65_536
# Fraction of buckets a hot key is salted across. Using all of them would leave its packs nearly empty.
_HOT_KEY_SPREAD = 1 / 8


def find_shared_occurrences(
    rows: DataFrame, producer: blocks.RecordProducer, estimated_count: float
) -> DataFrame:
    """Return the occurrences of keys that appear in more than one document.

    ``producer`` yields approximately ``estimated_count`` `OCCURRENCE_DTYPE` records from ``rows``.
    ``first_id`` and ``first_start`` locate the key's first occurrence. They are null for a hot key,
    which is returned even if all its occurrences are in one document.
    """
    n_buckets = blocks.compute_bucket_count(
        rows.sparkSession, estimated_count, _RECORDS_AT_ONCE // 2
    )
    return blocks.shuffle_by_bucket(
        rows,
        _with_hot_key_combiner(producer),
        _reduce_to_rows,
        _OCCURRENCES_SCHEMA,
        OCCURRENCE_DTYPE,
        _partition_keys,
        n_buckets,
    )


def find_packed_occurrences(
    rows: DataFrame, producer: blocks.RecordProducer, estimated_count: float
) -> DataFrame:
    """Like `find_shared_occurrences`, but pack multiple records per row for very large outputs.

    Each row holds ``count`` `RESOLVED_DTYPE` records. A pack with a non-null ``key`` contains only
    that hot key. Its records omit the first position, which is the minimum ``first_id, first_start``
    across the key's packs. These three columns are null for all other packs.
    """
    n_buckets = blocks.compute_bucket_count(
        rows.sparkSession, estimated_count, _RECORDS_AT_ONCE // 2
    )
    partitioner = partial(
        _partition_keys_for_packs, spread=math.ceil(n_buckets * _HOT_KEY_SPREAD)
    )
    mapper = _with_counting_hot_key_combiner(producer)
    return blocks.shuffle_by_bucket(
        rows,
        mapper,
        _reduce_to_packs,
        _PACKS_SCHEMA,
        OCCURRENCE_DTYPE,
        partitioner,
        n_buckets,
        bytewise=True,
    )


def unpack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack `find_packed_occurrences` output. Hot-key records inherit their pack's first position."""
    for batch in arrays.slice_batches(batches, "placed"):
        records = arrays.unpack_column(batch["placed"])[0].copy().view(RESOLVED_DTYPE)
        hot_packs = batch.drop_null()
        is_unresolved = np.repeat(
            batch["first_id"].is_valid().to_numpy(False), batch["count"]
        )
        for name in ("first_id", "first_start"):
            records[name][is_unresolved] = np.repeat(
                hot_packs[name].to_numpy(), hot_packs["count"]
            )
        yield records


def _with_hot_key_combiner(producer: blocks.RecordProducer) -> blocks.RecordProducer:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for records in blocks.rebatch_records(producer(batches), _RECORDS_AT_ONCE):
            yield from _split_hot_keys(records)

    return map_partition


def _with_counting_hot_key_combiner(
    producer: blocks.RecordProducer,
) -> blocks.RecordProducer:
    """Like `_with_hot_key_combiner`, but sort only keys whose low bits are frequent enough to be hot."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for records in blocks.rebatch_records(producer(batches), _RECORDS_AT_ONCE):
            low_bits = records["key"].view(np.int64) & 0xFFFF
            candidate_indices = np.flatnonzero(
                (np.bincount(low_bits) >= HOT_KEY_THRESHOLD).take(low_bits)
            )
            combined = blocks.concat_records(
                list(_split_hot_keys(records.take(candidate_indices)))
            )
            records.put(candidate_indices, combined[: len(candidate_indices)])
            yield records
            yield combined[len(candidate_indices) :]

    return map_partition


def _partition_keys(records: np.ndarray) -> np.ndarray:
    return np.where(
        records["state"] == _CROWDED, arrays.mix64(records["doc_id"]), records["key"]
    )


def _partition_keys_for_packs(records: np.ndarray, spread: int) -> np.ndarray:
    partition_keys = records["key"].copy()
    hot_indices = np.flatnonzero(records["state"] == _CROWDED)
    partition_keys[hot_indices] += arrays.mix64(records["doc_id"][hot_indices]) % spread
    return partition_keys


def _split_hot_keys(
    records: np.ndarray, threshold: int = HOT_KEY_THRESHOLD, is_complete: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split records into hot-key occurrences and the remainder, both sorted by key.

    The remainder includes one sentinel per hot key. When ``is_complete`` is true, the bucket has no
    more records to match against, so sentinels and keys seen only once are dropped.
    """
    order, keys = _sort_keys(records["key"])
    shifted_keys = keys[threshold - 1 :]
    flagged_keys = records["key"][records["state"] != _OPEN]
    hot_keys = np.union1d(
        shifted_keys[shifted_keys == keys[: len(shifted_keys)]], flagged_keys
    )
    starts = np.searchsorted(keys, hot_keys)
    sizes = np.searchsorted(keys, hot_keys, "right") - starts
    hot_records = records.take(order[arrays.concat_ranges(starts, sizes)])
    hot_records = hot_records.compress(hot_records["state"] != _STAND_IN)
    hot_records["state"] = _CROWDED
    if is_complete:
        is_repeat = keys[1:] == keys[:-1]
        is_shared = np.append(False, is_repeat) | np.append(is_repeat, False)
        is_shared[arrays.concat_ranges(starts, sizes)] = False
        return hot_records, records.take(order.compress(is_shared))
    remaining = records.take(
        np.delete(order, arrays.concat_ranges(starts + 1, sizes - 1))
    )
    remaining["state"][starts - arrays.lengths_to_bounds(sizes - 1)[:-1]] = _STAND_IN
    return hot_records, remaining


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    Sorting the high bits with the index packed into the low bits is fast, and leaves hashed keys
    nearly sorted for the final stable sort.
    """
    index_bits = len(keys).bit_length()
    order = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = order.view(np.int64) & (1 << index_bits) - 1
    keys = keys.take(order)
    fixup_order = np.argsort(keys, kind="stable")
    return order.take(fixup_order), keys.take(fixup_order)


def _reduce_to_rows(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffered = np.zeros(0, OCCURRENCE_DTYPE)
    for chunk in blocks.rebatch_records(parts, _RECORDS_AT_ONCE):
        hot_records, buffered = _split_hot_keys(
            blocks.concat_records([buffered, chunk])
        )
        yield _build_occurrences_batch(
            hot_records,
            pa.nulls(len(hot_records), pa.int64()),
            pa.nulls(len(hot_records), pa.int32()),
        )
    yield _build_occurrences_batch(*_resolve_first_occurrences(buffered))


def _reduce_to_packs(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffered = np.zeros(0, OCCURRENCE_DTYPE)
    for chunk, next_chunk in pairwise(
        chain(blocks.rebatch_records(parts, _RECORDS_AT_ONCE), [None])
    ):
        records = blocks.concat_records([buffered, chunk]) if len(buffered) else chunk
        hot_records, buffered = _split_hot_keys(
            records, _PLACED_CROWD, is_complete=next_chunk is None
        )
        bounds = arrays.find_run_bounds(
            hot_records["key"], np.arange(len(hot_records)) // _RECORDS_PER_PACK
        )
        key = hot_records["key"][bounds[:-1]].view(np.int64)
        yield _build_packs_batch(
            _make_resolved_records(hot_records, 0, 0),
            bounds,
            key,
            *_min_position_per_group(hot_records, bounds),
        )
    resolved = _make_resolved_records(*_resolve_first_occurrences(buffered))
    bounds = np.append(np.arange(0, len(resolved), _RECORDS_PER_PACK), len(resolved))
    nulls = [
        pa.nulls(len(bounds) - 1, dtype)
        for dtype in (pa.int64(), pa.int64(), pa.int32())
    ]
    yield _build_packs_batch(resolved, bounds, *nulls)


def _resolve_first_occurrences(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return records with shared or frequent keys, along with their key's first position.

    The input must be sorted by key.
    """
    sizes = np.diff(arrays.find_run_bounds(records["key"]))
    records = records.compress(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    bounds = arrays.lengths_to_bounds(sizes)
    first_id, first_start = _min_position_per_group(records, bounds)
    keep_mask = (first_id != np.maximum.reduceat(records["doc_id"], bounds[:-1])) | (
        sizes >= HOT_KEY_THRESHOLD
    )
    output_sizes = sizes * keep_mask
    return (
        records.compress(keep_mask.repeat(sizes)),
        first_id.repeat(output_sizes),
        first_start.repeat(output_sizes),
    )


def _min_position_per_group(
    records: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``doc_id, start`` of each group delimited by ``bounds``."""
    first_id = np.minimum.reduceat(records["doc_id"], bounds[:-1])
    in_first_doc = records["doc_id"] == np.repeat(first_id, np.diff(bounds))
    starts = np.where(in_first_doc, records["start"], np.iinfo(np.int32).max)
    return first_id, np.minimum.reduceat(starts, bounds[:-1])


def _make_resolved_records(records: np.ndarray, first_id, first_start) -> np.ndarray:
    fields = {name: records[name] for name in ("doc_id", "start", "length")}
    return blocks.make_records(
        RESOLVED_DTYPE, **fields, first_id=first_id, first_start=first_start
    )


def _build_packs_batch(
    placed: np.ndarray, bounds: np.ndarray, key, first_id, first_start
) -> pa.RecordBatch:
    columns = {
        "key": key,
        "first_id": first_id,
        "first_start": first_start,
        "count": np.diff(bounds),
    }
    return pa.record_batch({**columns, "placed": arrays.pack_column(placed, bounds)})


def _build_occurrences_batch(
    records: np.ndarray, first_id, first_start
) -> pa.RecordBatch:
    columns = {name: records[name] for name in ("doc_id", "start", "length")}
    key = records["key"].view(np.int64)
    return pa.record_batch(
        {**columns, "key": key, "first_id": first_id, "first_start": first_start}
    )
