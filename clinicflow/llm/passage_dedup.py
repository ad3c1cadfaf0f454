"""Fuzzy substring deduplication by collinear chaining.

1. Use all short word k-mers and the minimizers of long k-mers as seeds. Join each occurrence of a
   shared seed to its first occurrence, so a passage in n documents produces n - 1 pairs.
2. Chain the matches between a document and a source in order, applying a gap penalty.
3. Fetch the pages of words around each chain from both texts and align them, so the cost of a pair
   scales with its overlap rather than with the length of the texts.
4. Seeds can miss a duplicate by pointing to documents that contain only parts of it. To catch these,
   also match all passage-length windows around shared long seeds and add those no alignment covers.
5. Check each remaining shared seed against all earlier documents that contain it.

Texts are tokenized once; all five steps read the staged 32-bit word hashes.
Seeds, matches and the tiles of step 5 are larger than the texts, so each is shuffled in several passes.
There is roughly one match per word, so matches stay packed, many per row, between steps.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clinicflow.llm import arrays, blocks
from clinicflow.llm.chaining import (
    Match,
    aligned_passages,
    find_best_chains,
    passage_around,
)
from clinicflow.llm.corpus import prepare_texts
from clinicflow.llm.holders import CHAINS_SCHEMA, RUN_DTYPE, promising_matches
from clinicflow.llm.occurrences import (
    OCCURRENCE_DTYPE,
    RESOLVED_DTYPE,
    find_packed_occurrences,
    unpack_occurrences,
)
from clinicflow.llm.words import find_whitespace_word_offsets, spaced_words
from clinicflow.operators.joins import can_broadcast, lookup_join
from clinicflow.scratch import materialized, release, stage, stage_with_compression
from clinicflow.session import setting, register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_PER_PAGE = 128
_BYTES_PER_WORD = 6
# Minimizer window size: one seed is selected from each window of this many consecutive long k-mers.
_LONG_SEED_SPACING = 15
# Each pass shuffles about this fraction of the text bytes. Below the minimum, splitting doesn't pay off.
_PASS_SHARE, _MIN_PASS_BYTES = 0.8, 256 << 20
_SEED_BYTES, _MATCH_BYTES = 12, 11
_MATCHES_PER_BATCH = 500_000
# Hash words in chunks of this many bytes so the working arrays fit in the CPU cache.
_CACHED_BYTES = 1 << 18
# Keep Arrow batches small: rows are kilobytes each, and several copies of a batch are held off-heap.
_SMALL_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"

_PAIR_FIELDS = [("doc_id", pa.int64()), ("source_id", pa.int64())]
_SPAN_FIELDS = [
    (name, pa.int32()) for name in ("start", "end", "source_start", "source_end")
]
_HASHED_SCHEMA = "doc_id long, n_bytes long, words binary, anchor_steps binary"
_RUNS_SCHEMA = "doc_id long, runs binary, anchors array<int>"
_PASSAGES_SCHEMA = pa.schema([*_PAIR_FIELDS, *_SPAN_FIELDS, ("identity", pa.float64())])


@dataclass(frozen=True)
class PassageConfig:
    """Duplicate passage thresholds: at least ``min_words`` words and ``min_identity`` with the source."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5

    @property
    def anchor_words(self) -> int:
        """Length of the long seeds (anchors). Identical ``min_words`` windows select the same anchor."""
        return max(self.min_words - _LONG_SEED_SPACING + 1, 1)

    @property
    def reach(self) -> int:
        """Search radius around a seed, in words. Any longer passage can be split into two passages."""
        return 2 * self.min_words

    @property
    def seeds(self) -> list[tuple[int, int]]:
        """Seed lengths and spacings. Short seeds tolerate edits; long seeds rarely match by chance."""
        anchor_spacing = self.min_words - self.anchor_words + 1
        return [(self.seed_words, 1), (self.anchor_words, anchor_spacing)]


def remove_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` (words), the remaining ``text`` and the
    ``passages``: ``start, end, source_id, source_start, source_end, identity``, as word offsets with
    exclusive ends. Words are split on ASCII whitespace and compared with A-Z lowercased. All exact
    duplicates are removed; near duplicates are searched for in every earlier document sharing a seed.

    Null text is treated as empty. Texts shorter than a passage are unchanged, as is the first of a
    set of identical texts. Rows with a null ``doc_id`` are dropped; for duplicate ids, the greatest
    text is used. Other columns are ignored, empty input gives empty output, and no text is truncated.
    """
    texts = prepare_texts(docs)
    passage = struct(
        "start", "end", "source_id", "source_start", "source_end", "identity"
    )
    with setting(docs.sparkSession, *_SMALL_BATCH_CONF):
        passages = _find_passages(texts, rule)
    passages = passages.groupBy("doc_id").agg(collect_list(passage).alias("passages"))
    annotated = texts.join(passages, "doc_id", "left").select(
        "doc_id", sort_array(coalesce("passages", F.array())).alias("passages"), "text"
    )
    passages_type = annotated.schema["passages"].dataType.simpleString()
    return annotated.mapInArrow(
        _remove_passage_spans,
        f"doc_id long, n_words long, n_removed long, passages {passages_type}, text string",
    )


@materialized
def _find_passages(texts: DataFrame, rule: PassageConfig) -> DataFrame:
    seeds_per_word = sum(2 / (spacing + 1) for _, spacing in rule.seeds)
    hashed = stage_with_compression(
        "none", texts.mapInArrow(partial(_hash_texts, rule=rule), _HASHED_SCHEMA)
    )
    words = hashed.select("doc_id", "words")
    text_bytes = hashed.agg(F.sum("n_bytes")).first()[0] or 0
    expected_seeds = seeds_per_word * text_bytes / _BYTES_PER_WORD
    max_pass_bytes = max(_PASS_SHARE * text_bytes, _MIN_PASS_BYTES)
    seeds = _find_shared_in_passes(
        hashed, partial(_generate_seeds, rule=rule), expected_seeds, max_pass_bytes
    )
    predicate = partial(_is_repeat_or_anchor, rule=rule)
    runs = _merge_occurrences(
        seeds, predicate, partial(_merge_seeds, rule=rule), _RUNS_SCHEMA, max_pass_bytes
    )
    release(seeds)
    chains = _build_chains(runs, rule)
    aligned = _align_chains(words, chains, rule, aligned_passages)
    anchors_and_passages = _collect_anchors_and_passages(runs, aligned)
    release(chains)
    removed = aligned.union(
        _find_remaining_exact_passages(
            words, anchors_and_passages, rule, max_pass_bytes
        )
    )
    return removed.union(
        _find_remaining_fuzzy_passages(words, runs, removed, rule, max_pass_bytes)
    )


@materialized
def _find_shared_in_passes(
    rows: DataFrame, find: Callable, expected: float, room: float
) -> DataFrame:
    """Run `find_packed_occurrences` in passes that each shuffle at most about ``room`` bytes.

    ``find`` receives the pass ``number`` and the total ``passes``, and assigns each key to one pass.
    """
    passes = max(1, math.ceil(expected * _SEED_BYTES / room))

    def build_pass(number: int) -> DataFrame:
        find_in_pass = partial(find, number=number, passes=passes)
        return find_packed_occurrences(rows, find_in_pass, expected / passes)

    return stage(*map(build_pass, range(passes)))


@materialized
def _merge_occurrences(
    shared: DataFrame, is_wanted: Callable, fuse: Callable, schema: str, room: float
) -> DataFrame:
    """Filter `_find_shared_in_passes` output with ``is_wanted`` and merge it into ``schema`` rows.

    ``fuse`` receives the occurrences with their first position resolved, co-located by document.
    Documents are split across passes that each shuffle at most about ``room`` bytes.
    """
    count = shared.agg(F.sum("count")).first()[0] or 0
    passes = max(1, math.ceil(count * _MATCH_BYTES / room))
    n_buckets = blocks.compute_bucket_count(
        shared.sparkSession, count / passes, _MATCHES_PER_BATCH // 2
    )
    hot_key_rows = shared.where("key IS NOT NULL")
    position_cols = ["first_id", "first_start"]
    first_positions = (
        hot_key_rows.groupBy("key")
        .agg(F.min(struct(*position_cols)).alias("at"))
        .select("key", "at.*")
    )
    resolved = lookup_join(
        hot_key_rows.drop(*position_cols),
        stage(first_positions),
        ["key"],
        spread_by=["placed"],
        how="inner",
    )
    packed = shared.where("key IS NULL").unionByName(resolved)

    def build_pass(number: int) -> DataFrame:
        def emit_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            selected = (
                matches.compress(
                    is_wanted(matches)
                    & _is_in_pass(_document_partition_key(matches), number, passes)
                )
                for matches in unpack_occurrences(batches)
            )
            return blocks.rebatch_records(selected, _MATCHES_PER_BATCH)

        return blocks.shuffle_by_bucket(
            packed,
            emit_matches,
            fuse,
            schema,
            RESOLVED_DTYPE,
            _document_partition_key,
            n_buckets,
            bytewise=True,
        )

    return stage(*map(build_pass, range(passes)))


@materialized
def _build_chains(runs: DataFrame, rule: PassageConfig) -> DataFrame:
    """Build chains for high-overlap pairs. `_find_remaining_fuzzy_passages` is cheaper for the rest."""
    chain_fn = partial(_chain_batches, least=2 * rule.seed_words, rule=rule)
    return runs.drop("anchors").mapInArrow(chain_fn, from_arrow_schema(CHAINS_SCHEMA))


@materialized
def _align_chains(
    words: DataFrame, chains: DataFrame, rule: PassageConfig, aligner: Callable
) -> DataFrame:
    chain_keys = ["doc_id", "source_id", "start", "source_start"]

    def get_surrounding_pages(id_col: str, start_col: str, end_col: str) -> DataFrame:
        first_page = floor(
            greatest(col(start_col) - rule.min_words, lit(0)) / _WORDS_PER_PAGE
        )
        last_page = floor((col(end_col) + rule.min_words) / _WORDS_PER_PAGE)
        page = explode(sequence(first_page, last_page))
        return chains.select(
            *chain_keys, col(id_col).alias("owner"), page.alias("page")
        )

    required_pages = get_surrounding_pages("doc_id", "start", "end").union(
        get_surrounding_pages("source_id", "source_start", "source_end")
    )
    if can_broadcast(chains):
        doc_ids = chains.select(explode(F.array("doc_id", "source_id")).alias("doc_id"))
        words = words.join(doc_ids, "doc_id", "left_semi")
    pages = words.mapInArrow(_split_into_pages, "owner long, page long, words binary")
    excerpts = (
        lookup_join(
            required_pages, pages, ["owner", "page"], spread_by=chain_keys, how="inner"
        )
        .groupBy(*chain_keys)
        .agg(sort_array(collect_list(struct("owner", "page", "words"))).alias("pages"))
    )
    return chains.join(excerpts, chain_keys).mapInArrow(
        partial(_align_batches, rule=rule, aligner=aligner),
        from_arrow_schema(_PASSAGES_SCHEMA),
    )


def _collect_anchors_and_passages(runs: DataFrame, aligned: DataFrame) -> DataFrame:
    """Collect ``anchors`` (start offsets) and ``passages`` for each document with shared long seeds."""
    passage = struct("start", "end", "identity")
    passages = aligned.groupBy("doc_id").agg(collect_list(passage).alias("passages"))
    joined = (
        runs.drop("runs").where(size("anchors") > 0).join(passages, "doc_id", "left")
    )
    return stage(joined.withColumn("passages", coalesce("passages", F.array())))


@materialized
def _find_remaining_exact_passages(
    words: DataFrame, marks: DataFrame, rule: PassageConfig, room: float
) -> DataFrame:
    """Return passages for windows that occur in an earlier document and are not yet fully removed."""
    n_anchors = marks.agg(F.sum(size("anchors"))).first()[0] or 0
    expected_windows = n_anchors * (_LONG_SEED_SPACING + 1) / 2
    windows = _find_shared_in_passes(
        words.join(marks, "doc_id"),
        partial(_generate_windows, rule=rule),
        expected_windows,
        room,
    )
    return _merge_occurrences(
        windows,
        _is_unremoved_duplicate,
        _merge_windows,
        from_arrow_schema(_PASSAGES_SCHEMA).toDDL(),
        room,
    )


def _find_remaining_fuzzy_passages(
    words: DataFrame,
    runs: DataFrame,
    removed: DataFrame,
    rule: PassageConfig,
    room: float,
) -> DataFrame:
    """Find passages around short seeds not yet ``removed``, dropping any contained in another."""
    matches = promising_matches(words, runs.drop("anchors"), removed, rule, room)
    passages = _align_chains(words, matches, rule, passage_around)
    sort_cols = [
        "start",
        desc("end"),
        desc("identity"),
        "source_id",
        "source_start",
        "source_end",
    ]
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = coalesce(F.max("end").over(preceding_rows), lit(0))
    return (
        passages.withColumn("is_new", col("end") > max_prev_end)
        .where("is_new")
        .drop("is_new")
    )


def _is_in_pass(
    keys: np.ndarray, number: int, passes: int, reserved: float = 0
) -> np.ndarray:
    """Return a mask of the keys assigned to this pass.

    The first ``reserved`` fraction of the total capacity is set aside for other records.
    """
    # Partition on the high 32 bits of the key so that each pass still fills all buckets.
    low, high = (
        int(max(i / passes - reserved, 0) / (1 - reserved) * 2**32)
        for i in (number, number + 1)
    )
    high_bits = keys >> 32
    return (high_bits >= low) & (high_bits < high)


def _hash_texts(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's 32-bit word hashes and the delta-encoded start offsets of its long seeds."""
    _, (_, spacing) = rule.seeds
    for batch in arrays.slice_batches(batches, size=_CACHED_BYTES):
        words = spaced_words(batch["text"])
        hashes = arrays.ngram_hashes(words.hashes, rule.anchor_words)
        positions = arrays.minimizers(hashes, spacing)[
            words.window_starts(rule.min_words)
        ]
        positions = positions[arrays.find_run_bounds(positions)[:-1]]
        bounds = np.searchsorted(positions, words.bounds)
        starts = positions - np.repeat(words.bounds[:-1], np.diff(bounds))
        deltas = np.minimum(np.diff(positions, prepend=0), starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(arrays.unpack_column(batch["text"])[1]),
                "words": arrays.pack_column(
                    words.hashes.astype(np.uint32), words.bounds
                ),
                "anchor_steps": arrays.pack_column(deltas.astype(np.uint8), bounds),
            }
        )


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig, number: int, passes: int
) -> Iterator[np.ndarray]:
    """Yield the seeds for one pass. Long seeds are few and expensive to compute, so all go in pass 0."""
    _, (_, spacing) = rule.seeds
    long_seed_fraction = 2 / (spacing + 3)
    for batch in arrays.slice_batches(batches, "words", _CACHED_BYTES):
        (words, bounds), doc_id = (
            arrays.unpack_column(batch["words"], np.uint32),
            batch["doc_id"].to_numpy(),
        )
        hashes = arrays.ngram_hashes(words, rule.seed_words)
        positions = np.flatnonzero(
            _is_in_pass(hashes, number, passes, long_seed_fraction)
        )
        yield _build_seed_occurrences(
            bounds, doc_id, hashes, positions, rule.seed_words
        )
        if number == 0:
            deltas, delta_bounds = arrays.unpack_column(batch["anchor_steps"])
            prefix_sums = arrays.lengths_to_bounds(deltas)
            positions = prefix_sums[1:] + np.repeat(
                (bounds - prefix_sums[delta_bounds])[:-1], np.diff(delta_bounds)
            )
            hashes = arrays.ngram_hashes(words, rule.anchor_words)
            yield _build_seed_occurrences(
                bounds, doc_id, hashes, positions, rule.anchor_words
            )


def _build_seed_occurrences(
    bounds: np.ndarray,
    doc_id: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> np.ndarray:
    """Build records for the seeds at the sorted word ``positions`` that end within their document."""
    first_indices = np.searchsorted(positions, bounds[:-1])
    counts = np.maximum(
        np.searchsorted(positions, bounds[1:] - length, "right") - first_indices, 0
    )
    positions = positions[arrays.concat_ranges(first_indices, counts)]
    return blocks.make_records(
        OCCURRENCE_DTYPE,
        key=hashes[positions],
        doc_id=np.repeat(doc_id, counts),
        start=positions - np.repeat(bounds[:-1], counts),
        length=length,
    )


def _document_partition_key(matches: np.ndarray) -> np.ndarray:
    return arrays.mix64(matches["doc_id"])


def _is_repeat(matches: np.ndarray) -> np.ndarray:
    return (matches["doc_id"] != matches["first_id"]) | (
        matches["start"] != matches["first_start"]
    )


def _is_repeat_or_anchor(matches: np.ndarray, rule: PassageConfig) -> np.ndarray:
    return _is_repeat(matches) | (matches["length"] == rule.anchor_words)


def _is_unremoved_duplicate(windows: np.ndarray) -> np.ndarray:
    return (windows["doc_id"] != windows["first_id"]) & (windows["length"] > 0)


def _group_by_document(parts: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches grouped by document and sorted by length and start, plus the group bounds.

    Assumes at most two distinct match lengths.
    """
    matches = blocks.concat_records(list(parts))
    doc_idx = (
        pa.array(matches["doc_id"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    is_long = matches["length"] > matches["length"].min()
    matches = matches.take(np.argsort((2 * doc_idx + is_long) << 32 | matches["start"]))
    return matches, arrays.find_run_bounds(matches["doc_id"])


def _merge_seeds(
    parts: Iterator[np.ndarray], rule: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's repeated seeds as packed `RUN_DTYPE` records, plus its long seed offsets."""
    matches, doc_bounds = _group_by_document(parts)
    doc_id, start, length, first_id, first_start = (
        matches[name] for name in RESOLVED_DTYPE.names
    )
    consecutive_key = start - np.arange(len(start))
    run_bounds = arrays.find_run_bounds(
        doc_id, length, first_id, start - first_start, consecutive_key
    )
    is_repeat = _is_repeat(matches)[run_bounds[:-1]]
    first = run_bounds[:-1][is_repeat]
    last = run_bounds[1:][is_repeat] - 1
    runs = blocks.make_records(
        RUN_DTYPE,
        first_id=first_id[first],
        first_start=first_start[first],
        start=start[first],
        length=start[last] + length[last] - start[first],
        seed_words=length[first],
    )
    anchors = np.flatnonzero(length == rule.anchor_words)
    yield pa.record_batch(
        {
            "doc_id": doc_id[doc_bounds[:-1]],
            "runs": arrays.pack_column(runs, np.searchsorted(first, doc_bounds)),
            "anchors": pa.ListArray.from_arrays(
                np.searchsorted(anchors, doc_bounds), start[anchors]
            ),
        }
    )


def _generate_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig, number: int, passes: int
) -> Iterator[np.ndarray]:
    """Yield the windows that contain an anchor and are not known exact duplicates.

    A fully removed window can still be a first occurrence, so it is emitted with length 0.
    """
    window_size = rule.min_words
    for batch in arrays.slice_batches(batches, "words", _CACHED_BYTES):
        words, bounds = arrays.unpack_column(batch["words"], np.uint32)
        build_mask = partial(arrays.covered, size=len(words))
        anchors = np.repeat(bounds[:-1], batch["anchors"].value_lengths())
        anchors += batch["anchors"].flatten().to_numpy()
        start, end, identity = map(np.asarray, batch["passages"].flatten().flatten())
        doc_offsets = np.repeat(bounds[:-1], batch["passages"].value_lengths())
        start = doc_offsets + start
        end = doc_offsets + end
        is_exact = identity == 1

        has_anchor = build_mask(
            np.maximum(anchors + rule.anchor_words - window_size, 0), anchors + 1
        )
        is_duplicate = build_mask(start[is_exact], end[is_exact] - window_size + 1)
        positions = arrays.concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0)
        )
        positions = positions[has_anchor[positions] & ~is_duplicate[positions]]
        hashes = arrays.ngram_hashes(words, window_size)
        positions = positions.compress(_is_in_pass(hashes[positions], number, passes))
        retained_cumsum = arrays.lengths_to_bounds(~build_mask(start, end))
        doc_idx = arrays.bounds_to_row_indices(bounds)[positions]
        yield blocks.make_records(
            OCCURRENCE_DTYPE,
            key=hashes[positions],
            doc_id=batch["doc_id"].to_numpy()[doc_idx],
            start=positions - bounds[doc_idx],
            length=window_size
            * (retained_cumsum[positions + window_size] > retained_cumsum[positions]),
        )


def _merge_windows(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    matches, doc_bounds = _group_by_document(parts)
    windows = np.column_stack(
        [matches[name] for name in RESOLVED_DTYPE.names if name != "doc_id"]
    )
    rows = [
        (doc_id, source_id, *_get_match_span(run, run), 1.0)
        for doc_id, (first, stop) in zip(
            matches["doc_id"][doc_bounds[:-1]].tolist(), pairwise(doc_bounds)
        )
        for source_id, run in _find_covering_runs(windows[first:stop].tolist())
    ]
    yield _to_record_batch(rows, _PASSAGES_SCHEMA)


def _find_covering_runs(windows: list[list[int]]) -> list[tuple[int, Match]]:
    """Merge sorted windows with the same source and diagonal, dropping runs their neighbours cover."""
    runs: list[tuple[int, Match]] = []
    for x, length, source_id, y in windows:
        prev_source_id, prev_run = runs[-1] if runs else (None, None)
        if (
            prev_source_id == source_id
            and x <= prev_run.x_end
            and x - prev_run.x == y - prev_run.y
        ):
            runs[-1] = source_id, prev_run._replace(length=x + length - prev_run.x)
            continue
        if len(runs) > 1 and x <= runs[-2][1].x_end:
            runs.pop()
        runs.append((source_id, Match(x, y, length)))
    return runs


def _chain_batches(
    batches: Iterator[pa.RecordBatch], least: int, rule: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "runs"):
        runs, bounds = arrays.unpack_column(batch["runs"], RUN_DTYPE)
        row_idx = arrays.bounds_to_row_indices(bounds)
        runs = runs.take(np.lexsort((runs["first_id"], row_idx)))
        bounds = arrays.find_run_bounds(row_idx, runs["first_id"])
        doc_id = batch["doc_id"].to_numpy()[row_idx[bounds[:-1]]]
        source_id = runs["first_id"][bounds[:-1]]
        matched_words = np.diff(arrays.lengths_to_bounds(runs["length"])[bounds])
        run_counts = np.diff(bounds)
        is_candidate = (doc_id != source_id) & (matched_words >= rule.min_words)
        merged, bounds = _merge_maximal_matches(
            runs.compress(is_candidate.repeat(run_counts)), run_counts[is_candidate]
        )
        pairs = np.column_stack(
            [doc_id[is_candidate], source_id[is_candidate], bounds[:-1], bounds[1:]]
        )
        rows = []
        for *pair, first, stop in pairs.tolist():
            for chain in find_best_chains(
                merged[first:stop].tolist(), least, wide_gap=rule.min_words
            ):
                packed = np.int32(
                    [value for match in chain for value in match]
                ).tobytes()
                rows.append((*pair, *_get_match_span(chain[0], chain[-1]), packed))
        yield _to_record_batch(rows, CHAINS_SCHEMA)


def _merge_maximal_matches(
    runs: np.ndarray, run_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent runs on the same diagonal, given ``run_counts`` per document pair.

    Returns rows of `Match` fields sorted by pair, diagonal and start, plus the bounds of each pair.
    """
    pair_idx = np.repeat(np.arange(len(run_counts)), run_counts)
    diagonal = runs["start"] - runs["first_start"]
    _, first_indices, group_idx = np.unique(
        (pair_idx << 32) + diagonal, return_index=True, return_inverse=True
    )
    starts = (group_idx << 32) + runs["start"]
    starts, ends = arrays.merge_spans(starts, starts + runs["length"])
    run_idx = first_indices[starts >> 32]
    x = starts & (1 << 32) - 1
    bounds = np.searchsorted(pair_idx[run_idx], np.arange(len(run_counts) + 1))
    return np.column_stack([x, x - diagonal[run_idx], ends - starts]), bounds


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into pages of 32-bit word hashes."""
    for batch in arrays.slice_batches(batches, "words"):
        words, bounds = arrays.unpack_column(batch["words"], np.uint32)
        page_counts = -(-np.diff(bounds) // _WORDS_PER_PAGE)
        page_idx = arrays.concat_ranges(0, page_counts)
        page_starts = np.repeat(bounds[:-1], page_counts) + page_idx * _WORDS_PER_PAGE
        hashes = arrays.pack_column(words, np.append(page_starts, len(words)))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), page_counts)
        yield pa.record_batch({"owner": doc_ids, "page": page_idx, "words": hashes})


def _align_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig, aligner: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "source_id", "matches"))
        )
        rows = []
        for (doc_id, source_id, matches), (x, text, y, source) in zip(
            chains, _extract_excerpts(batch)
        ):
            absolute_matches = np.frombuffer(matches, np.int32).reshape(-1, 3).tolist()
            chain = [
                Match(start - x, source_start - y, length)
                for start, source_start, length in absolute_matches
            ]
            passages = aligner(text, source, chain, rule.min_words, rule.min_identity)
            rows += [
                (doc_id, source_id, *_get_match_span(first, last, x, y), identity)
                for first, last, identity in passages
            ]
        yield _to_record_batch(rows, _PASSAGES_SCHEMA)


def _extract_excerpts(batch: pa.RecordBatch) -> Iterator[tuple[int, array, int, array]]:
    """Yield the start offset and word hashes of each chain's document excerpt and source excerpt.

    Pages are sorted by ``owner``, so the source's pages come first.
    """
    doc_ids, page_idx, packed = batch["pages"].flatten().flatten()
    words, word_bounds = arrays.unpack_column(packed, np.uint32)
    bounds = arrays.find_run_bounds(
        batch["pages"].value_parent_indices().to_numpy(), doc_ids.to_numpy()
    )
    offsets = (
        (page_idx.to_numpy()[bounds[:-1]] * _WORDS_PER_PAGE).reshape(-1, 2).tolist()
    )
    words = array("I", words.tobytes())
    splits = word_bounds[bounds].tolist()
    for (x_source, x_doc), first, middle, stop in zip(
        offsets, splits[::2], splits[1::2], splits[2::2]
    ):
        yield x_doc, words[middle:stop], x_source, words[first:middle]


def _get_match_span(
    first: Match, last: Match, x_offset: int = 0, y_offset: int = 0
) -> tuple[int, int, int, int]:
    return (
        x_offset + first.x,
        x_offset + last.x_end,
        y_offset + first.y,
        y_offset + last.y_end,
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _remove_passage_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        word_bounds, byte_starts, byte_ends = find_whitespace_word_offsets(
            batch["text"]
        )
        _, text_bounds = arrays.unpack_column(batch["text"])
        start, end = (
            batch["passages"].flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        bounds = arrays.lengths_to_bounds(batch["passages"].value_lengths().to_numpy())
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(np.diff(bounds)):
            row_slice = slice(bounds[row], bounds[row + 1])
            span_starts, span_ends = np.add(
                arrays.merge_spans(start[row_slice], end[row_slice]), word_bounds[row]
            )
            n_removed[row] = (span_ends - span_starts).sum()
            byte_spans = byte_starts[span_starts], byte_ends[span_ends - 1]
            texts[row] = arrays.remove_spans(
                texts[row], *np.subtract(byte_spans, text_bounds[row])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_bounds),
                "n_removed": n_removed,
                "passages": batch["passages"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )
