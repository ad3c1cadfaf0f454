"""Shuffle many small records by packing them into one row per task and bucket.

Seeds and suffixes are a few bytes each and outnumber documents by hundreds to one. Shuffling them
as individual rows would take more space than shuffling the source text.

A single task has too few records to fill blocks for millions of buckets, so large shuffles use
multiple hops: records first go to a relay for their bucket range, which repacks them by subrange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from clinicflow.llm import arrays
from clinicflow.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_BLOCK_SCHEMA = "bucket long, records long, block binary"

# Buckets are hash-partitioned across tasks, so each task needs several to avoid skew.
_MIN_BUCKETS_PER_TASK = 6
_MAX_BUCKETS_PER_TASK = 64
_BUCKETS_PER_RELAY = 8
_MAX_FAN_OUT = 16_384
_GATHERED_BYTES = 8 << 20
_RELAYED_BYTES = 32 << 20

RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def compute_bucket_count(spark: SparkSession, load: float, load_per_bucket: int) -> int:
    """Return a bucket count that keeps the load per bucket bounded for any input size."""
    return max(
        _MIN_BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        math.ceil(load / load_per_bucket),
    )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of one dtype as raw bytes, which is faster than copying field by field."""
    byte_views = [
        np.frombuffer(np.ascontiguousarray(chunk), np.uint8) for chunk in chunks
    ]
    return np.concatenate(byte_views).view(chunks[0].dtype)


def rebatch_records(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Combine chunks into arrays of roughly ``size`` records."""
    buffered, count = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        count += len(chunk)
        if count >= size:
            combined = concat_records(buffered)
            buffered = []
            count = 0
            yield combined
    if count:
        yield concat_records(buffered)


def shuffle_by_bucket(
    rows: DataFrame,
    map_fn: RecordProducer,
    reduce_fn: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
    schema: str,
    dtype: np.dtype,
    route: Callable[[np.ndarray], np.ndarray],
    num_buckets: int,
    bytewise: bool = False,
) -> DataFrame:
    """Shuffle records into buckets and apply ``reduce_fn`` to each, returning rows with ``schema``.

    ``map_fn`` converts a partition's rows into large arrays of ``dtype`` records. Records with the
    same ``route`` hash go to the same bucket. Use ``bytewise`` for records of small integers and
    rarely repeated hashes: byte transposition puts high bytes in long runs that compress much faster.
    """
    decode = _decode_blocks_bytewise if bytewise else _decode_blocks

    def encode_for_hop(
        chunks: Iterable[np.ndarray], width: int, sender_id: int
    ) -> Iterator[pa.RecordBatch]:
        # The relay depends only on the sender, so routing is deterministic across task retries.
        relay_offset = sender_id % math.ceil(width / _BUCKETS_PER_RELAY)
        for records in chunks:
            yield _encode_blocks(
                records,
                route(records) % num_buckets // width * width + relay_offset,
                bytewise,
            )

    def add_relay_hop(blocks_df: DataFrame, width: int) -> DataFrame:
        def repack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches)
            chunks = rebatch_records(
                decode(chain([first_batch], batches), dtype),
                _RELAYED_BYTES // dtype.itemsize,
            )
            return encode_for_hop(chunks, width, first_batch["bucket"][0].as_py())

        return _group_by_bucket(blocks_df, num_buckets).applyInArrow(
            repack_blocks, _BLOCK_SCHEMA
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_for_hop(
            map_fn(batches), first_width, TaskContext.get().partitionId()
        )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_fn(decode(batches, dtype))

    first_width, *remaining_widths = _bucket_widths_per_hop(num_buckets)
    blocks_df = rows.mapInArrow(map_partition, _BLOCK_SCHEMA)
    for width in remaining_widths:
        blocks_df = add_relay_hop(blocks_df, width)
    return _group_by_bucket(blocks_df, num_buckets).applyInArrow(reduce_bucket, schema)


def _bucket_widths_per_hop(num_buckets: int) -> list[int]:
    """Return the number of buckets per destination at each hop, using as few hops as possible."""
    num_hops = max(1, math.ceil(math.log(num_buckets, _MAX_FAN_OUT)))
    fan_out = math.ceil(num_buckets ** (1 / num_hops))
    return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]


def _group_by_bucket(blocks_df: DataFrame, num_buckets: int) -> GroupedData:
    """Group blocks by bucket, repartitioning if the default shuffle partitions would be too large."""
    num_partitions = math.ceil(num_buckets / _MAX_BUCKETS_PER_TASK)
    if num_partitions > get_shuffle_partitions(blocks_df.sparkSession):
        blocks_df = blocks_df.repartition(num_partitions, "bucket")
    return blocks_df.groupBy("bucket")


def _encode_blocks(
    records: np.ndarray, bucket: np.ndarray, bytewise: bool
) -> pa.RecordBatch:
    """Encode records as one compressed block per bucket, in columnar or byte-transposed layout."""
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    bounds = arrays.find_run_bounds(bucket[order])
    bucket_spans = pairwise(bounds.tolist())
    if bytewise:
        byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
        raw_blocks = (
            byte_matrix.take(order[start:stop], axis=0).T.ravel()
            for start, stop in bucket_spans
        )
    else:
        fields = [records[name].take(order, axis=0) for name in records.dtype.names]
        raw_blocks = (
            b"".join(field[start:stop] for field in fields)
            for start, stop in bucket_spans
        )
    codec = pa.Codec("lz4_raw" if bytewise else "zstd")
    blocks = [codec.compress(block, asbytes=True) for block in raw_blocks]
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int64),
            "records": np.diff(bounds),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decode columnar blocks from `_encode_blocks` into records, several blocks at a time."""
    codec = pa.Codec("zstd")
    for batch in batches:
        counts, blocks = batch["records"].to_numpy(), batch["block"].to_numpy(False)
        sizes = counts * dtype.itemsize
        for start, stop in pairwise(
            arrays.find_run_bounds(np.cumsum(sizes) // _GATHERED_BYTES)
        ):
            decompressed = [
                (count, codec.decompress(block, count * dtype.itemsize, asbytes=True))
                for count, block in zip(counts[start:stop].tolist(), blocks[start:stop])
            ]
            records = np.empty(counts[start:stop].sum(), dtype)
            for name, (field_dtype, offset) in dtype.fields.items():
                end = offset + field_dtype.itemsize
                field_bytes = b"".join(
                    data[count * offset : count * end] for count, data in decompressed
                )
                records[name] = np.frombuffer(field_bytes, field_dtype)
            yield records


def _decode_blocks_bytewise(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decode byte-transposed blocks from `_encode_blocks` into records, one block at a time."""
    codec = pa.Codec("lz4_raw")
    for batch in batches:
        for count, block in zip(
            batch["records"].to_numpy().tolist(), batch["block"].to_numpy(False)
        ):
            data = np.frombuffer(
                codec.decompress(block, count * dtype.itemsize), np.uint8
            )
            yield np.frombuffer(data.reshape(-1, count).T.ravel(), dtype)
