"""NumPy views of Arrow batches, and the few array steps that tasks build on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Working arrays take tens of bytes per byte of text, so tasks take this much text at a time.
_SLICE_BYTES = 1 << 20
# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def unpack_column(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column without nulls as one flat array, and the bounds of its rows."""
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return flat.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def pack_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary column that `unpacked` reads as these values and bounds."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches that pass ``size`` bytes of ``column`` by one row at most."""
    for batch in batches:
        _, bounds = unpack_column(batch[column])
        for first, stop in pairwise(find_run_bounds(bounds[:-1] // size)):
            yield batch.slice(first, stop - first)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and where the last ends."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_bound)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the row that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs, in order, that these half-open spans cover."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > ends[:-1]
    return starts[is_break[:-1]], ends[is_break[1:]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, whether it lies in one of these half-open spans."""
    starts, ends = merge_spans(starts, ends)
    inside = np.zeros(size, bool)
    inside[concat_ranges(starts, ends - starts)] = True
    return inside


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """What is left of ``data`` without these ordered, disjoint spans."""
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as one number, lowest byte first."""
    padded = np.concatenate([data.ravel(), np.zeros(8, np.uint8)])
    return np.ndarray(data.size, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all of them."""
    values = values.view(np.uint64)
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``size`` consecutive values, built up by doubling."""
    values = values.astype(np.uint64, copy=False)
    grams, done = values, 1
    for bit in f"{size:b}"[1:]:
        grams = grams[:-done] * pow(GOLDEN_RATIO_64, done, 1 << 64) + grams[done:]
        done *= 2
        if bit == "1":
            grams = grams[:-1] * GOLDEN_RATIO_64 + values[done:]
            done += 1
    return mix64(grams + size)


def sliding_min(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` consecutive values."""
    done = 1
    while done < window:
        step = min(done, window - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the position of one, chosen by content alone."""
    low_half = (1 << 32) - 1
    ranked = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_min(ranked, window) & low_half).view(np.int64)
