"""Match seeds that no passage covers yet against every earlier document that contains them.

Every occurrence of a seed references its first occurrence, so occurrences are grouped by the page
of that first occurrence. Each row carries a *segment* of consecutive seeds and its context words.
Large groups are hashed into bands, and each pair of bands forms a tile, which covers all pairs while
keeping tasks small. Pairs that share too few word bigrams to form a passage skip alignment. Most
segments share too few even with all their earlier sources combined, so a prefilter over many tiles
prunes them first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clinicflow.llm import arrays
from clinicflow.llm.chaining import MAX_GAP, Match, passage_around
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, release, stage, stage_with_compression
from clinicflow.session import register_pickle_by_value, get_shuffle_partitions

if TYPE_CHECKING:
    from clinicflow.llm.passage_dedup import PassageConfig

register_pickle_by_value(__name__)

_SEEDS_PER_PAGE = 128
_BAND_STRETCHES = 4_096
_SEGMENTS_PER_TASK = 50_000
# Estimated shuffle size in bytes, per segment and per attached word.
_STRETCH_BYTES, _WORD_BYTES = 48, 2
# Query segments are padded to a common length, so longer ones are searched individually.
_MAX_PADDED_WORDS = 512
# Bigrams found in more than this fraction of a band are assumed shared by all until few pairs remain.
_COMMON_FRACTION = 1 / 32
_ROUNDING_TOLERANCE = 1e-3
# The prefilter reads tiles in chunks of about this many words, into a hash table with more slots than words.
_SIEVED_WORDS = 1 << 15
_SLOTS_PER_WORD = 8
_MAX_SLOT_BITS = 24

_GROUP_KEYS = ["first_id", "page"]
# A run of one repeated word is stored as a single-seed segment plus its number of extra ``repeats``.
_SEGMENT_COLUMNS = ["doc_id", "start", "seeds", "repeats", "first_start", "is_open"]
_SEGMENTS_SCHEMA = (
    "first_id long, page long, doc_id long, start long, seeds long, repeats long, first_start long, "
    "is_open boolean"
)
_SPAN_COLUMNS = ("start", "end", "source_start", "source_end")
# A run of equal-sized seeds at consecutive word positions, both here and at their first occurrence.
RUN_DTYPE = np.dtype(
    [("first_id", "i8")]
    + [(name, "i4") for name in ("first_start", "start", "length", "seed_words")]
)
CHAINS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("source_id", pa.int64())]
    + [(name, pa.int32()) for name in _SPAN_COLUMNS]
    + [("matches", pa.binary())]
)


@materialized
def promising_matches(
    hashed: DataFrame,
    runs: DataFrame,
    removed: DataFrame,
    rule: PassageConfig,
    room: float,
) -> DataFrame:
    """Return single-match chains (`CHAINS_SCHEMA`) whose passages cover every coverable seed in ``runs``.

    ``hashed`` has one row per document, with its ``words`` as packed 32-bit hashes.
    ``runs`` has one row per document, with its packed `RUN_DTYPE` records; only short-seed runs are used.
    Seeds within a ``removed`` passage serve as sources only. Words are compared as 16-bit hashes here,
    so the passages still need verification. The tile count is quadratic in the group size, so tiles
    are searched in passes that each shuffle at most roughly ``room`` bytes.
    """
    segments = _select_candidate_segments(runs, removed, rule)
    word_count = col("seeds") + col("repeats") + rule.seed_words + 2 * rule.reach
    shuffle_bytes = col("bands") * (_STRETCH_BYTES + _WORD_BYTES * word_count)
    total_rows, total_bytes = (
        total or 0
        for total in segments.agg(F.sum("bands"), F.sum(shuffle_bytes)).first()
    )
    num_passes = max(1, math.ceil(total_bytes / room))
    num_partitions = max(
        get_shuffle_partitions(hashed.sparkSession),
        total_rows // num_passes // _SEGMENTS_PER_TASK,
    )
    tile_keys = [*_GROUP_KEYS, "low", "high"]
    member = struct(*_SEGMENT_COLUMNS, "band", "words")
    members = (
        _attach_context_words(segments, hashed, rule)
        .withColumn("other", explode(sequence(lit(0), col("bands") - 1)))
        .withColumn("band", pmod(xxhash64("doc_id", "start"), "bands"))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
    )

    def build_search_pass(pass_index: int) -> DataFrame:
        return (
            members.where(pmod(xxhash64(*tile_keys), num_passes) == pass_index)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .agg(collect_list(member).alias("members"))
            .mapInArrow(
                partial(_search_tiles, rule=rule), from_arrow_schema(CHAINS_SCHEMA)
            )
        )

    matches = stage(*map(build_search_pass, range(num_passes)))
    dedup_keys = ["doc_id", "source_id", "start", "source_start"]
    longest = F.max(struct("end", "source_end", "matches")).alias("longest")
    return matches.groupBy(*dedup_keys).agg(longest).select(*dedup_keys, "longest.*")


def _select_candidate_segments(
    runs: DataFrame, removed: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Return open (uncovered) segments and their potential sources, with each group's ``bands`` count."""
    removed_spans = removed.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    segments = stage(
        runs.join(removed_spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .mapInArrow(
            partial(_split_runs_into_segments, size=rule.seed_words), _SEGMENTS_SCHEMA
        )
    )
    seed_start = col("first_start")
    seed_end = col("first_start") + col("seeds")
    query_ranges = stage(
        segments.where("is_open")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.min(seed_start).alias("low"),
            F.max(seed_end).alias("high"),
            F.max("doc_id").alias("last_id"),
        )
    )
    first_occurrences = query_ranges.selectExpr(
        *_GROUP_KEYS, "first_id", "low", "high - low", "0", "low", "false"
    )
    candidates = stage(
        lookup_join(
            segments, query_ranges, _GROUP_KEYS, spread_by=["doc_id"], how="inner"
        )
        .where(
            (seed_start < col("high"))
            & (seed_end > col("low"))
            & (col("doc_id") <= col("last_id"))
        )
        .select(*_GROUP_KEYS, *_SEGMENT_COLUMNS)
        .union(first_occurrences)
    )
    band_counts = candidates.groupBy(*_GROUP_KEYS).agg(
        ceil(count("*") / _BAND_STRETCHES).alias("bands")
    )
    large_groups = stage(band_counts.where("bands > 1"))
    release(segments, query_ranges)
    return lookup_join(
        candidates, large_groups, _GROUP_KEYS, spread_by=["doc_id"]
    ).fillna({"bands": 1})


@materialized
def _attach_context_words(
    stretches: DataFrame, hashed: DataFrame, rule: PassageConfig
) -> DataFrame:
    segments_by_doc = stretches.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("stretches")
    )
    schema = f"{stretches.schema.toNullable().toDDL()}, words binary"
    with_context = hashed.join(segments_by_doc, "doc_id").mapInArrow(
        partial(_extract_context_words, rule=rule), schema
    )
    return stage_with_compression("snappy", with_context)


def _split_runs_into_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split runs at the page boundaries of their first occurrence and where removed seeds begin or end."""
    for batch in arrays.slice_batches(batches, "runs"):
        # Give each document its own 32-bit range so that positions are unique across the batch.
        doc_offsets = np.arange(len(batch)) << 32
        span_offsets = np.repeat(doc_offsets, batch["spans"].value_lengths())
        spans = (
            np.append(-1, span_offsets + field.to_numpy())
            for field in batch["spans"].flatten().flatten()
        )
        removed_starts, removed_ends = arrays.merge_spans(*spans)
        runs, bounds = arrays.unpack_column(batch["runs"], RUN_DTYPE)
        short_seed_idx = np.flatnonzero(runs["seed_words"] == size)
        first_id, first_start, start, length, _ = (
            runs[name][short_seed_idx] for name in RUN_DTYPE.names
        )
        row_idx = arrays.bounds_to_row_indices(bounds)[short_seed_idx]
        doc_id = batch["doc_id"].to_numpy()[row_idx]
        seed_counts = length - size + 1
        run_idx, seed_idx = np.repeat(
            np.arange(len(row_idx)), seed_counts
        ), arrays.concat_ranges(0, seed_counts)
        positions = (doc_offsets[row_idx] + start)[run_idx] + seed_idx
        order = np.argsort(positions, kind="stable")
        run_idx, seed_idx, positions = run_idx[order], seed_idx[order], positions[order]
        is_open = (
            removed_ends[np.searchsorted(removed_starts, positions, "right") - 1]
            < positions + size
        )
        is_open &= (doc_id != first_id)[run_idx]
        first_pos = first_start[run_idx] + seed_idx
        repeat_counts = np.diff(
            arrays.find_run_bounds(
                first_id[run_idx], first_pos, positions - np.arange(len(positions))
            )
        )
        repeat_group = np.repeat(
            (repeat_counts > 1) * np.arange(1, len(repeat_counts) + 1), repeat_counts
        )
        is_unrepeated, page = repeat_group == 0, first_pos // _SEEDS_PER_PAGE
        bounds = arrays.find_run_bounds(
            repeat_group, run_idx * is_unrepeated, page, is_open & is_unrepeated
        )
        run_idx, seed_idx, page, first_pos = (
            values[bounds[:-1]] for values in (run_idx, seed_idx, page, first_pos)
        )
        seed_counts = np.where(is_unrepeated[bounds[:-1]], np.diff(bounds), 1)
        is_open = np.diff(arrays.lengths_to_bounds(is_open)[bounds]) > 0
        columns = [
            doc_id[run_idx],
            start[run_idx] + seed_idx,
            seed_counts,
            np.diff(bounds) - seed_counts,
            first_pos,
            is_open,
        ]
        yield pa.record_batch(
            [first_id[run_idx], page, *columns], [*_GROUP_KEYS, *_SEGMENT_COLUMNS]
        )


def _extract_context_words(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "words"):
        words, bounds = arrays.unpack_column(batch["words"], np.uint32)
        segments = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        doc_idx = np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths())
        start = bounds[doc_idx] + segments["start"].to_numpy()
        end = (
            start + np.add(segments["seeds"], segments["repeats"]) + rule.seed_words - 1
        )
        context_start = np.maximum(start - rule.reach, bounds[doc_idx])
        lengths = np.minimum(end + rule.reach, bounds[doc_idx + 1]) - context_start
        context_words = words.astype(np.uint16).take(
            arrays.concat_ranges(context_start, lengths)
        )
        yield segments.append_column(
            "words",
            arrays.pack_column(context_words, arrays.lengths_to_bounds(lengths)),
        )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *fields, packed_words = batch["members"].flatten().flatten()
        words, bounds = arrays.unpack_column(packed_words, np.uint16)
        columns = [*map(np.asarray, fields), bounds[:-1], np.diff(bounds)]
        members = np.asarray(
            np.rec.fromarrays(
                columns, names=[*_SEGMENT_COLUMNS, "band", "offset", "size"]
            )
        )
        tile_bounds = arrays.lengths_to_bounds(
            batch["members"].value_lengths().to_numpy()
        )
        lows = batch["low"].to_numpy()
        highs = batch["high"].to_numpy()
        tile_indices = arrays.bounds_to_row_indices(tile_bounds)
        for start, stop in pairwise(
            tile_bounds[
                arrays.find_run_bounds(bounds[tile_bounds[:-1]] // _SIEVED_WORDS)
            ]
        ):
            chunk = members[start:stop]
            tile_idx = tile_indices[start:stop]
            side = 2 * tile_idx + (chunk["band"] != lows[tile_idx])
            probe_side = 2 * tile_idx + (chunk["band"] != highs[tile_idx])
            chunk["is_open"] = _is_alignment_candidate(
                chunk, side, probe_side, words, rule
            )
        rows = []
        for tile_idx in np.unique(tile_indices[members["is_open"]]):
            tile = members[tile_bounds[tile_idx] : tile_bounds[tile_idx + 1]]
            low = lows[tile_idx]
            high = highs[tile_idx]
            tile = tile[
                np.lexsort((tile["first_start"], tile["start"], tile["doc_id"]))
            ]
            for query_band, source_band in {(low, high), (high, low)}:
                queries = tile[tile["is_open"] & (tile["band"] == query_band)]
                sources = tile[tile["band"] == source_band]
                is_long = queries["size"] > _MAX_PADDED_WORDS
                for chunk in [queries[~is_long], *queries[is_long, None]]:
                    for query, candidates in _candidates(chunk, sources, words, rule):
                        rows += _find_covering_matches(query, candidates, words, rule)
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(CHAINS_SCHEMA)))


def _is_alignment_candidate(
    members: np.ndarray,
    side: np.ndarray,
    probe_side: np.ndarray,
    words: np.ndarray,
    rule: PassageConfig,
) -> np.ndarray:
    """Flag open members that may align with earlier members whose ``side`` equals their ``probe_side``.

    Applies the `_may_align` test to the combined bigrams of those sources. The members' words must be
    contiguous. A hash table records the earliest document containing each bigram on each side.
    Collisions can only make a bigram appear to occur earlier, so there are no false negatives.
    """
    size = members["size"]
    offset = members["offset"] - members["offset"][0]
    bigrams = words[members["offset"][0] :][: size.sum()].astype(np.uint32)
    bigrams[:-1] |= bigrams[1:] << 16
    slot_bits = min((_SLOTS_PER_WORD * len(bigrams)).bit_length(), _MAX_SLOT_BITS)
    hashes = bigrams * np.uint32(arrays.GOLDEN_RATIO_64 >> 32) >> (32 - slot_bits)

    def compute_slots(sides: np.ndarray) -> np.ndarray:
        return (
            np.repeat((arrays.mix64(sides) >> (64 - slot_bits)).view(np.int64), size)
            ^ hashes
        )

    doc_ids, doc_rank = np.unique(members["doc_id"], return_inverse=True)
    earliest_rank = np.full(
        1 << slot_bits, len(doc_ids), np.min_scalar_type(len(doc_ids))
    )
    doc_rank = np.repeat(doc_rank.astype(earliest_rank.dtype), size)
    np.minimum.at(earliest_rank, compute_slots(side), doc_rank)
    is_shared = earliest_rank.take(compute_slots(probe_side)) < doc_rank

    min_span = max(rule.min_words - 2, 0)
    slack = 2 * (1 - rule.min_identity)
    # Most members share fewer bigrams in total than the shortest passage requires.
    min_shared = min_span * (1 - slack) - 2 * slack - _ROUNDING_TOLERANCE
    is_candidate = members["is_open"] & (
        np.add.reduceat(is_shared, offset, dtype=np.int32) >= min_shared
    )
    if len(candidate_idx := np.flatnonzero(is_candidate)):
        is_candidate[candidate_idx] = _may_align_ragged(
            members.take(candidate_idx), is_shared[is_candidate.repeat(size)], rule
        )
    return is_candidate


def _may_align_ragged(
    members: np.ndarray, is_shared: np.ndarray, rule: PassageConfig
) -> np.ndarray:
    """Apply the `_may_align` test to variable-length members whose flags are concatenated."""
    min_span = max(rule.min_words - 2, 0)
    slack = 2 * (1 - rule.min_identity)
    size = members["size"]
    offset = arrays.lengths_to_bounds(members["size"])[:-1]
    deltas = is_shared + (slack - 1)
    # Start each member below all previous scores to reset the running minimum.
    deltas[offset[1:]] -= 2 * size[:-1]
    scores = np.cumsum(deltas, out=deltas)
    seed_start = np.minimum(members["start"], rule.reach)
    num_starts = seed_start + members["seeds"]
    running_min = np.tile([0, np.inf], len(size)).repeat(
        np.column_stack([num_starts, size - num_starts]).ravel()
    )
    running_min += scores
    running_min = np.fmin.accumulate(running_min, out=running_min)[
        : max(len(is_shared) - min_span, 0)
    ]
    ends = min_span + np.flatnonzero(
        (scores[min_span:] + (2 * slack + _ROUNDING_TOLERANCE) >= running_min)
        & is_shared[min_span:]
    )
    return np.searchsorted(ends, offset + seed_start) < np.searchsorted(
        ends, offset + size
    )


def _candidates(
    askers: np.ndarray, sources: np.ndarray, words: np.ndarray, rule: PassageConfig
) -> Iterator[tuple[np.void, np.ndarray]]:
    """Yield each query segment in ``askers`` with earlier sources that pass `_may_align`, most similar first."""

    def encode_bigrams(offsets: np.ndarray) -> np.ndarray:
        left, right = (
            words.take(idx, mode="clip").astype(np.int64)
            for idx in (offsets, offsets + 1)
        )
        return left << 47 | right << 31

    if not len(askers) or not len(sources):
        return
    # Each inverted index entry packs a bigram into the high bits and a source index into the low bits.
    source_idx = np.repeat(np.arange(len(sources)), sources["size"] - 1)
    index = np.sort(
        encode_bigrams(arrays.concat_ranges(sources["offset"], sources["size"] - 1))
        | source_idx
    )
    entry_bounds = arrays.find_run_bounds(index)
    index = index[entry_bounds[:-1]]
    source_freqs = np.diff(entry_bounds)
    postings = index & (1 << 31) - 1
    positions = np.arange(askers["size"].max() - 1)
    query_bigrams = encode_bigrams(askers["offset"][:, None] + positions)
    num_earlier = np.searchsorted(sources["doc_id"], askers["doc_id"])[:, None]
    order = (
        np.sort(query_bigrams.ravel() | np.arange(query_bigrams.size)) & (1 << 31) - 1
    )
    starts = np.empty_like(query_bigrams)
    stops = np.empty_like(query_bigrams)
    starts.ravel()[order] = np.searchsorted(index, query_bigrams.ravel()[order])
    stops.ravel()[order] = np.searchsorted(
        index, (query_bigrams | num_earlier).ravel()[order]
    )
    counts = (stops - starts) * (positions < askers["size"][:, None] - 1)

    seed_start = np.minimum(askers["start"], rule.reach)[:, None]
    may_start = positions < seed_start + askers["seeds"][:, None]
    may_end = positions >= seed_start
    query_indices = np.flatnonzero(_may_align(counts > 0, may_start, may_end, rule))
    if not len(query_indices):
        return
    is_common = counts > num_earlier * _COMMON_FRACTION
    min_shared = rule.min_words * (2 * rule.min_identity - 1) - 1 - _ROUNDING_TOLERANCE
    min_rare_shared = np.maximum(min_shared - is_common.sum(axis=1), 1)
    min_rare_shared[_may_align(is_common, may_start, may_end, rule)] = 0
    rare_counts = counts * ~is_common
    for i in query_indices:
        rare_postings = postings[arrays.concat_ranges(starts[i], rare_counts[i])]
        is_candidate = (
            np.bincount(rare_postings, minlength=num_earlier[i, 0])
            >= min_rare_shared[i]
        )
        if min_rare_shared[i] <= 1:
            # A text that repeats one line flags many bigrams, so check that the source has enough occurrences too.
            _, unique_idx, query_freqs = np.unique(
                query_bigrams[i], return_index=True, return_counts=True
            )
            entry_idx = arrays.concat_ranges(
                starts[i, unique_idx], counts[i, unique_idx]
            )
            overlap = np.minimum(
                source_freqs[entry_idx], np.repeat(query_freqs, counts[i, unique_idx])
            )
            is_candidate &= (
                np.bincount(postings[entry_idx], overlap, num_earlier[i, 0])
                >= min_shared
            )
        candidate_idx = np.flatnonzero(is_candidate)
        if not len(candidate_idx):
            continue
        is_shared = np.tile(is_common[i], (len(candidate_idx), 1))
        posting_mask = is_candidate[rare_postings]
        rare_positions = np.repeat(positions, rare_counts[i])[posting_mask]
        is_shared[
            np.searchsorted(candidate_idx, rare_postings[posting_mask]), rare_positions
        ] = True
        candidate_idx = candidate_idx[
            _may_align(is_shared, may_start[i], may_end[i], rule)
        ]
        shift = sources["first_start"][candidate_idx] - askers["first_start"][i]
        candidate_idx = candidate_idx[
            (shift < askers["seeds"][i]) & (shift + sources["seeds"][candidate_idx] > 0)
        ]
        if not len(candidate_idx):
            continue
        entries = query_bigrams[i][:, None] | candidate_idx
        is_shared = (
            index.take(np.searchsorted(index, entries), mode="clip") == entries
        ).T
        is_shared &= counts[i] > 0
        is_alignable = _may_align(is_shared, may_start[i], may_end[i], rule)
        if is_alignable.any():
            yield askers[i], sources[
                candidate_idx[is_alignable][
                    np.argsort(-is_shared[is_alignable].sum(1), kind="stable")
                ]
            ]


def _may_align(
    is_shared: np.ndarray,
    may_start: np.ndarray,
    may_end: np.ndarray,
    rule: PassageConfig,
) -> np.ndarray:
    """Check whether each row of ``is_shared`` flags enough shared bigrams to allow a passage.

    A passage begins and ends with a shared bigram, and each edit breaks at most two bigrams.
    """
    min_span = max(rule.min_words - 2, 0)
    if is_shared.shape[1] <= min_span:
        return np.zeros(len(is_shared), bool)
    slack = np.float32(2 * (1 - rule.min_identity))
    allowed_misses = slack * np.arange(is_shared.shape[1], dtype=np.float32)
    scores = allowed_misses - np.cumsum(~is_shared, axis=1, dtype=np.int32).astype(
        np.float32
    )
    running_min = np.minimum.accumulate(
        np.where(is_shared & may_start, scores, np.inf), axis=1
    )
    meets_threshold = (
        scores[:, min_span:] + (2 * slack + _ROUNDING_TOLERANCE)
        >= running_min[:, : is_shared.shape[1] - min_span]
    )
    return (meets_threshold & (is_shared & may_end)[:, min_span:]).any(axis=1)


def _find_covering_matches(
    query: np.void, candidates: np.ndarray, words: np.ndarray, rule: PassageConfig
) -> Iterator[tuple]:
    """Align the query segment with each candidate in turn until passages cover all its seeds."""
    doc_id, start, seeds, repeats, _, _, _, offset, size = query.item()
    query_words = words[offset : offset + size].tolist()
    x = max(start - rule.reach, 0)
    is_open, seen = np.zeros(size, bool), set()
    is_open[start - x : start - x + seeds + repeats] = True
    for source_id, y, offset, size, *match_fields in _find_extensible_matches(
        query, candidates, words, rule
    ).tolist():
        match = Match(*match_fields)
        source_words = words[offset : offset + size]
        match_key = match, source_words.tobytes()
        if (
            match_key in seen
            or not is_open[match.x : match.x_end - rule.seed_words + 1].any()
        ):
            continue
        seen.add(match_key)
        passages = passage_around(
            query_words,
            source_words.tolist(),
            [match],
            rule.min_words,
            rule.min_identity,
        )
        for first, last, _ in passages:
            packed_match = np.int32([x + match.x, y + match.y, match.length]).tobytes()
            yield doc_id, source_id, x + first.x, x + last.x_end, y + first.y, y + last.y_end, packed_match
            is_open[first.x : last.x_end - rule.seed_words + 1] = False
        if not is_open.any():
            return


def _find_extensible_matches(
    query: np.void, candidates: np.ndarray, words: np.ndarray, rule: PassageConfig
) -> np.ndarray:
    """Return candidate matches that already form a passage or that an alignment can extend.

    Each row holds the candidate's document id, first word position, offset and size, then the `Match`.
    Repeated-word runs of unequal length are matched twice: left-aligned and right-aligned.
    """
    shift = candidates["first_start"] - query["first_start"]
    overlap_start = np.maximum(shift, 0)
    repeats = np.minimum(query["repeats"], candidates["repeats"])
    length = (
        np.minimum(shift + candidates["seeds"], query["seeds"])
        - overlap_start
        + repeats
        + rule.seed_words
        - 1
    )
    x = min(query["start"], rule.reach) + overlap_start
    context_start = np.maximum(candidates["start"] - rule.reach, 0)
    y = candidates["start"] - context_start + overlap_start - shift
    source_columns = [
        candidates["doc_id"],
        context_start,
        candidates["offset"],
        candidates["size"],
    ]
    right_starts = x + query["repeats"] - repeats, y + candidates["repeats"] - repeats
    right_aligned = np.column_stack([*source_columns, *right_starts, length])[
        query["repeats"] != candidates["repeats"]
    ]
    matches = np.concatenate(
        [np.column_stack([*source_columns, x, y, length]), right_aligned]
    )

    _, _, offset, _, x, y, length = matches.T
    steps = np.arange(MAX_GAP + 2)[:, None]
    flank_offsets = np.stack(np.broadcast_arrays(-1 - steps, length + steps), axis=1)
    query_flanks, source_flanks = (
        words.take(start + flank_offsets, mode="clip")
        for start in (query["offset"] + x, offset + y)
    )
    is_equal = query_flanks[:, None] == source_flanks
    can_extend = is_equal[0, 0] | (is_equal[:-1, :-1] & is_equal[1:, 1:]).any(
        axis=(0, 1)
    )
    return matches[can_extend.any(axis=0) | (length >= rule.min_words)]
