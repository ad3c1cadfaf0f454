"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first ``window`` bytes only, most significant digit first; groups that
are still equal at that depth are the repeated windows. To sort in independent buckets, suffixes are
partitioned by their anchor (minimizer): the half-window with the smallest hash within the window.
Equal windows have equal anchors, so a suffix whose anchor occurs in no other document cannot be a
duplicate and is not shuffled. The rest are bucketed by the zone (byte range) where their anchor first
occurs, so a copied passage is shuffled as just a few segments. Hashes are used only for partitioning;
equality is checked on the bytes.

Hot anchors are salted across buckets, and the representatives of their equal groups are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from clinicflow.llm import arrays, blocks
from clinicflow.llm.corpus import prepare_texts, total_text_bytes
from clinicflow.llm.occurrences import (
    HOT_KEY_THRESHOLD,
    OCCURRENCE_DTYPE,
    find_shared_occurrences,
)
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ANCHOR_STRIDE = 1 << 15
_ZONE_BYTES = 128
_SUFFIXES_PER_BUCKET = 150_000
_SEGMENTS_PER_BATCH = 100_000
_RUN_COLUMNS = ["doc_id", "start", "length", "recurs"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal runs of UTF-8 bytes, end
    exclusive) and the ``kept`` bytes, which may begin or end mid-character. Windows are compared on
    the original input, never cross documents, and are not removed for repeating within one document.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and
    empty input gives empty output. Texts are read in full, so memory is linear in the longest text.
    """
    if window < 2:
        raise ValueError("The window must be at least two bytes long.")
    texts = prepare_texts(docs)
    texts_with_runs = texts.join(_find_repeated_runs(texts, window), "doc_id", "left")
    return texts_with_runs.mapInArrow(
        partial(_remove_window_spans, window=window),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def group_equal_windows(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at ``starts`` by their first ``depth`` bytes, dropping unique ones.

    Returns the remaining suffixes' indices into ``starts``, in sort order, and their group bounds.
    """
    uint64_view = arrays.sliding_uint64(data)
    # Pack each suffix's current group id and next digit into one 64-bit sort key.
    digit_bytes = (63 - len(starts).bit_length()) // 8
    active = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        keys = (group_ids << bits) | (
            uint64_view[offset:][starts[active]].byteswap() >> (64 - bits)
        )
        num_descents = np.count_nonzero(keys[1:] < keys[:-1])
        if num_descents:
            # The stable merge sort is faster once only a few groups are still being split.
            order = np.argsort(
                keys, kind="stable" if 8 * num_descents < len(keys) else None
            )
            active, keys = active[order], keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        has_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        active = active[has_duplicate]
        group_ids = np.cumsum(is_boundary[:-1][has_duplicate], dtype=np.uint64)
    return active, arrays.find_run_bounds(group_ids)


@materialized
def _find_repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``runs`` of start offsets of the windows to remove, for each affected document."""
    bucket_results = _sort_suffixes(texts, window)
    representatives = bucket_results.filter("bytes IS NOT NULL")
    shared_windows = (
        representatives.groupBy("bytes")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    matches = lookup_join(
        representatives,
        stage(shared_windows),
        ["bytes"],
        spread_by=["doc_id"],
        how="inner",
    )
    duplicates = matches.filter("doc_id > first_id").select(_RUN_COLUMNS)
    return _collect_runs_per_document(
        bucket_results.filter("bytes IS NULL").select(_RUN_COLUMNS).union(duplicates)
    )


@materialized
def _sort_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Return runs of repeated windows, plus hot-anchor group representatives with their ``bytes``.

    ``recurs`` marks a representative that also covers equal windows in its own document.
    """
    runs = _find_shared_runs(texts, window)
    num_suffixes = runs.agg(F.sum("length")).first()[0] or 0
    num_buckets = blocks.compute_bucket_count(
        texts.sparkSession, num_suffixes, _SUFFIXES_PER_BUCKET
    )
    hot_runs = runs.filter("crowded")
    counted_runs = lookup_join(
        hot_runs, hot_runs.groupBy("route").count(), ["route"], ["doc_id", "start"]
    )
    salt = pmod(
        xxhash64("doc_id", "start"), ceil(col("count") / (8 * HOT_KEY_THRESHOLD))
    )
    salted_runs = counted_runs.withColumn("route", F.hash("route", salt)).select(
        runs.columns
    )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return blocks.rebatch_records(
            _extract_segments(batches, window), _SEGMENTS_PER_BATCH
        )

    def sort_segments(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return _sort_bucket(np.concatenate(list(parts)), window)

    texts_with_runs = texts.join(
        _collect_runs_per_document(runs.filter("NOT crowded").union(salted_runs)),
        "doc_id",
    )
    schema = "doc_id long, start int, length int, recurs boolean, bytes binary"
    dtype = _segment_dtype(window)
    return blocks.shuffle_by_bucket(
        texts_with_runs,
        emit_segments,
        sort_segments,
        schema,
        dtype,
        itemgetter("route"),
        num_buckets,
    )


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return runs of candidate duplicate suffixes, with a ``route`` key derived from their anchor."""
    estimated_anchors = (
        2 * total_text_bytes(texts) / (_count_anchor_positions(window) + 1)
    )
    shared_runs = find_shared_occurrences(
        texts, partial(_generate_anchored_runs, window=window), estimated_anchors
    )
    is_hot_key = isnull("first_id")
    zone = F.hash("first_id", floor(col("first_start") / _ZONE_BYTES))
    partition_key = when(is_hot_key, F.hash("key")).otherwise(zone)
    keyed_runs = shared_runs.withColumns(
        {"route": partition_key, "crowded": is_hot_key}
    )
    return stage(keyed_runs.select("doc_id", "start", "length", "route", "crowded"))


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(
        collect_list(struct(*runs.columns[1:])).alias("runs")
    )


def _count_anchor_positions(window: int) -> int:
    """Count the half-windows in a window, which is also the most suffixes that can share an anchor."""
    return window - window // 2 + 1


def _segment_dtype(window: int) -> np.dtype:
    """Return the dtype for ``length`` consecutive suffixes of a document and their window bytes."""
    location_fields = [("doc_id", "i8"), ("start", "i4"), ("length", "i4")]
    size = _ZONE_BYTES + _count_anchor_positions(window) + window - 1
    return np.dtype(
        [*location_fields, ("route", "i4"), ("crowded", "?"), ("bytes", "u1", size)]
    )


def _generate_anchored_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield an anchor occurrence record for each run of consecutive suffixes that share an anchor."""
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.unpack_column(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for base in range(0, len(data) - window + 1, _ANCHOR_STRIDE):
            hashes = arrays.ngram_hashes(
                data[base : base + _ANCHOR_STRIDE + window - 1], window // 2
            )
            anchors = arrays.minimizers(hashes, _count_anchor_positions(window))
            inner_bounds = bounds[
                slice(*np.searchsorted(bounds, [base, base + len(anchors)]))
            ]
            run_bounds = np.sort(
                np.concatenate([base + arrays.find_run_bounds(anchors), inner_bounds])
            )
            starts = run_bounds[:-1]
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            lengths = (
                np.minimum(run_bounds[1:], bounds[text_idx + 1] - window + 1) - starts
            )
            yield blocks.make_records(
                OCCURRENCE_DTYPE,
                key=hashes[anchors[starts - base]],
                doc_id=doc_ids[text_idx],
                start=starts - bounds[text_idx],
                length=lengths,
            ).compress(lengths > 0)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield the runs as segments with their bytes, merging adjacent runs with the same ``route``."""
    dtype = _segment_dtype(window)
    size = dtype["bytes"].itemsize
    max_suffixes = size - window + 1
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.unpack_column(batch["text"])
        start, *other_fields = map(np.asarray, batch["runs"].flatten().flatten())
        positions = start + np.repeat(bounds[:-1], batch["runs"].value_lengths())
        order = np.argsort(positions)
        positions, lengths, route, is_hot_key = (
            values[order] for values in (positions, *other_fields)
        )

        merged_idx = arrays.find_run_bounds(
            route, is_hot_key, positions - arrays.lengths_to_bounds(lengths)[:-1]
        )[:-1]
        merged_lengths = np.add.reduceat(lengths, merged_idx)
        segment_counts = -(-merged_lengths // max_suffixes)
        run_idx = np.repeat(merged_idx, segment_counts)
        offsets = max_suffixes * arrays.concat_ranges(0, segment_counts)
        positions, lengths = positions[run_idx] + offsets, np.minimum(
            np.repeat(merged_lengths, segment_counts) - offsets, max_suffixes
        )

        text_idx = np.searchsorted(bounds, positions, "right") - 1
        segment_bytes = sliding_window_view(np.pad(data, (0, size)), size)[positions]
        yield blocks.make_records(
            dtype,
            doc_id=batch["doc_id"].to_numpy()[text_idx],
            start=positions - bounds[text_idx],
            length=lengths,
            route=route[run_idx],
            crowded=is_hot_key[run_idx],
            bytes=segment_bytes * (np.arange(size) < lengths[:, None] + window - 1),
        )


def _sort_bucket(segments: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    size = segments.dtype["bytes"].itemsize
    data = segments["bytes"].ravel()
    starts = arrays.concat_ranges(size * np.arange(len(segments)), segments["length"])
    match_idx, group_bounds = group_equal_windows(data, starts, window)
    doc_ids = np.repeat(segments["doc_id"], segments["length"])[match_idx]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )

    def build_batch(
        positions: np.ndarray,
        lengths: np.ndarray,
        recurs: np.ndarray,
        windows: pa.Array,
    ):
        segment_idx, offsets = np.divmod(positions, size)
        location = segments["doc_id"][segment_idx], np.int32(
            segments["start"][segment_idx] + offsets
        )
        return pa.record_batch(
            [*location, np.int32(lengths), recurs, windows], [*_RUN_COLUMNS, "bytes"]
        )

    duplicate_starts = starts[np.sort(match_idx[is_duplicate])]
    run_bounds = arrays.find_run_bounds(
        duplicate_starts - np.arange(len(duplicate_starts))
    )
    count = len(run_bounds) - 1
    yield build_batch(
        duplicate_starts[run_bounds[:-1]],
        np.diff(run_bounds),
        np.zeros(count, bool),
        pa.nulls(count, pa.binary()),
    )

    # Pick one representative per group from the document with the smallest id.
    first_doc_idx = match_idx[~is_duplicate]
    first_doc_bounds = arrays.find_run_bounds(
        arrays.bounds_to_row_indices(group_bounds)[~is_duplicate]
    )
    is_representative = np.ones(len(starts), bool)
    recurs = np.zeros(len(starts), bool)
    is_representative[match_idx] = False
    is_representative[first_doc_idx[first_doc_bounds[:-1]]] = True
    recurs[first_doc_idx[first_doc_bounds[:-1]]] = np.diff(first_doc_bounds) > 1
    is_representative &= np.repeat(segments["crowded"], segments["length"])
    windows = sliding_window_view(data, window)[starts[is_representative]]
    window_bytes = arrays.pack_column(
        windows.ravel(), window * np.arange(len(windows) + 1)
    )
    yield build_batch(
        starts[is_representative],
        np.ones(len(windows)),
        recurs[is_representative],
        window_bytes,
    )


def _remove_window_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        start, length, recurs = map(np.asarray, batch["runs"].flatten().flatten())
        bounds = arrays.lengths_to_bounds(
            batch["runs"].value_lengths().fill_null(0).to_numpy()
        )
        spans = [[] for _ in texts]
        deduped_texts = list(texts)
        for row in np.flatnonzero(np.diff(bounds)):
            row_slice = slice(bounds[row], bounds[row + 1])
            run_starts = start[row_slice]
            run_lengths = length[row_slice]
            if recurs[row_slice].any():
                run_starts = _add_duplicate_window_starts(
                    texts[row], arrays.concat_ranges(run_starts, run_lengths), window
                )
                run_lengths = 1
            starts, ends = arrays.merge_spans(
                run_starts, run_starts + run_lengths + window - 1
            )
            spans[row] = list(zip(starts.tolist(), ends.tolist()))
            deduped_texts[row] = arrays.remove_spans(texts[row], starts, ends)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _add_duplicate_window_starts(
    text: bytes, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return ``starts`` plus the start offsets of all identical windows elsewhere in the text."""
    is_selected = np.zeros(len(text) - window + 1, bool)
    is_selected[starts] = True
    match_idx, group_bounds = group_equal_windows(
        np.frombuffer(text, np.uint8), np.arange(len(is_selected)), window
    )
    is_selected[match_idx] = np.repeat(
        np.logical_or.reduceat(is_selected[match_idx], group_bounds[:-1]),
        np.diff(group_bounds),
    )
    return np.flatnonzero(is_selected)
