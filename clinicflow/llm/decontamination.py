"""Benchmark decontamination by greedy string tiling.

Word sequences shared by a document and a benchmark item are marked as non-overlapping tiles, longest
first. Tiles can occur at any position and in any order, so tile coverage detects an item even if its
sentences were reordered or spread across the document.

A fixed-size Bloom filter reduces each document to the spans that may contain a seed (an n-gram of the
minimum tile length). These are joined to the benchmark seeds, so neither side has to fit on one node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clinicflow.llm import arrays
from clinicflow.llm.corpus import (
    prepare_texts,
    deduplicate_by_id,
    text_or_empty,
    exclude_documents,
)
from clinicflow.llm.words import split_alphanumeric_words
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinels for marked words and for gaps between spans. They differ per side so they never match.
_ITEM_MARK, _TEXT_MARK = 0, 1
_ITEMS_PER_ROW = 256
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "item_start", "length")]
)
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


@dataclass(frozen=True)
class Tiling:
    """Settings for contamination detection.

    An item is leaked if tiles of ``min_match`` or more words cover at least ``min_coverage`` of it.
    The seed filter has ``2 ** filter_bits`` bits. Its size affects performance but not results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 27


@materialized
def leaked_items(
    docs: DataFrame, benchmark: DataFrame, rule: Tiling = Tiling()
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each benchmark item found in each document.

    Texts are tokenised with `split_alphanumeric_words`. A tile's ``start``, ``item_start`` and ``length``
    are measured in words. Ties in match length are broken by earliest item offset, then document offset.

    Null texts are treated as empty, and texts shorter than ``min_match`` words never match. Documents
    with a null id are dropped; for duplicate ids, the lexicographically greatest text is used. Each
    distinct benchmark row is a separate item, even if its id is null or repeated. Other columns are
    ignored, the result is empty if either input is empty, and texts are never truncated.
    """
    distinct_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    keyed_df = distinct_df.withColumn("item", xxhash64("item_id", "text"))
    schema = "item long, item_id long, words binary, seeds array<long>"
    items_df = stage(
        keyed_df.mapInArrow(partial(_hash_benchmark_items, rule=rule), schema)
    )
    seeds_df = items_df.select("item", posexplode("seeds").alias("place", "seed"))
    find_spans = partial(
        _find_candidate_spans, seed_filter=_build_seed_filter(seeds_df, rule), rule=rule
    )
    schema = "doc_id long, stretches binary, places binary, seeds array<long>"
    spans_df = stage(prepare_texts(docs).mapInArrow(find_spans, schema))

    doc_seeds_df = spans_df.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )
    index_df = stage(_select_distinctive_seeds(seeds_df, rule))
    pairs_df = (
        lookup_join(doc_seeds_df, index_df, ["seed"], spread_by=["doc_id"], how="inner")
        .drop("seed")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    candidates_df = (
        lookup_join(
            stage(pairs_df),
            items_df.drop("seeds"),
            ["item"],
            spread_by=["doc_id"],
            how="inner",
        )
        .withColumn("row", floor(row_number / _ITEMS_PER_ROW))
        .groupBy("doc_id", "row")
        .agg(collect_list(struct("item_id", "words")).alias("items"))
    )
    return candidates_df.join(spans_df.drop("seeds"), "doc_id").mapInArrow(
        partial(_tile_candidates, rule=rule), from_arrow_schema(_LEAKS_SCHEMA)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: Tiling = Tiling()
) -> DataFrame:
    """Apply `deduplicate_by_id` and drop documents flagged by `leaked_items`, preserving all columns."""
    return exclude_documents(
        deduplicate_by_id(docs), leaked_items(docs, benchmark, rule)
    )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of word hashes, returning ``(text_start, item_start, length)`` tuples.

    Compares Karp-Rabin hashes of unmarked windows to find the longest match length, verifies and marks
    the matches of that length, then repeats for shorter lengths down to ``min_match``.
    """
    item, text = item.copy(), text.copy()

    def has_no_match(length: int) -> bool:
        item_hashes = set(arrays.ngram_hashes(item, length).tolist())
        return item_hashes.isdisjoint(arrays.ngram_hashes(text, length).tolist())

    tiles = []
    length = min(len(item), len(text))
    while length >= min_match:
        if has_no_match(length):
            length = (
                bisect_left(range(length), True, lo=min_match, key=has_no_match) - 1
            )
            continue
        text_hashes = arrays.ngram_hashes(text, length)
        for i, item_hash in enumerate(arrays.ngram_hashes(item, length)):
            is_unmarked = _ITEM_MARK not in (item[i], item[i + length - 1])
            for j in np.flatnonzero(text_hashes == item_hash) if is_unmarked else ():
                if np.array_equal(item[i : i + length], text[j : j + length]):
                    item[i : i + length], text[j : j + length] = _ITEM_MARK, _TEXT_MARK
                    tiles.append((int(j), i, length))
                    break
        length = min(length - 1, np.count_nonzero(item != _ITEM_MARK))
    return tiles


def _build_seed_filter(seeds_df: DataFrame, rule: Tiling) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of the seeds.

    Bits are aggregated on the executors, so the driver collects at most the filter itself.
    """
    bit_index = col("seed").bitwiseAND((1 << rule.filter_bits) - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        seeds_df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(max(1, (1 << rule.filter_bits) // 64), np.int64)
    bitset[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bitset)


def _select_distinctive_seeds(seeds_df: DataFrame, rule: Tiling) -> DataFrame:
    """Return ``seed, item`` pairs, pruning each item's most frequent seeds (prefix filtering).

    The pruned seeds together cover less than ``min_coverage`` of the item, so any leak must contain a
    remaining seed. This keeps boilerplate, such as a shared prefix, from generating candidate pairs.
    """
    counts_df = lookup_join(
        seeds_df, seeds_df.groupBy("seed").count(), ["seed"], spread_by=["item"]
    )
    ranked_df = counts_df.withColumn("rank", struct(-col("count"), "place"))
    covered_position = explode(sequence("place", col("place") + rule.min_match - 1))
    sorted_ranks = sort_array(collect_list("rank"))
    word_ranks_df = (
        ranked_df.select("item", "rank", covered_position.alias("word"))
        .groupBy("item", "word")
        .agg(F.min("rank").alias("rank"))
        .groupBy("item")
        .agg(sorted_ranks.alias("ranks"))
    )
    word_count = size("ranks")
    qualifying_ranks = F.filter(
        "ranks", lambda _, i: (i + 1) / word_count >= rule.min_coverage
    )
    cutoffs_df = word_ranks_df.select("item", get(qualifying_ranks, 0).alias("needed"))
    return (
        ranked_df.join(cutoffs_df, "item")
        .where("rank >= needed")
        .select("seed", "item")
        .distinct()
    )


def _hash_benchmark_items(
    batches: Iterator[pa.RecordBatch], rule: Tiling
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        words = split_alphanumeric_words(batch["text"])
        starts = words.window_starts(rule.min_match)
        seeds = arrays.ngram_hashes(words.hashes, rule.min_match)[starts].view(np.int64)
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "words": arrays.pack_column(words.hashes, words.bounds),
                "seeds": pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.bounds), seeds
                ),
            }
        )


def _find_candidate_spans(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, rule: Tiling
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the filter, with the hashes and positions of the words they cover.

    Documents with no passing seeds are dropped.
    """
    for batch in arrays.slice_batches(batches):
        words = split_alphanumeric_words(batch["text"])
        starts = words.window_starts(rule.min_match)
        seeds = arrays.ngram_hashes(words.hashes, rule.min_match)[starts].view(np.int64)
        bit_indices = seeds & ((1 << rule.filter_bits) - 1)
        in_filter = (
            seed_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        ).astype(bool)
        starts = starts[in_filter]
        seeds = seeds[in_filter]
        span_starts, span_stops = arrays.merge_spans(starts, starts + rule.min_match)
        word_indices = arrays.concat_ranges(span_starts, span_stops - span_starts)
        bounds = np.searchsorted(word_indices, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "stretches": arrays.pack_column(words.hashes[word_indices], bounds),
                "places": arrays.pack_column(
                    word_indices - words.bounds[arrays.bounds_to_row_indices(bounds)],
                    bounds,
                ),
                "seeds": pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.bounds), seeds
                ),
            }
        ).filter(np.diff(bounds) > 0)


def _tile_candidates(
    batches: Iterator[pa.RecordBatch], rule: Tiling
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = []
        for row in map(pa.StructScalar.as_py, batch.to_struct_array()):
            positions = np.frombuffer(row["places"], np.int64)
            gap_indices = np.flatnonzero(np.diff(positions) > 1) + 1
            text = np.insert(
                np.frombuffer(row["stretches"], np.uint64), gap_indices, _TEXT_MARK
            )
            positions = np.insert(positions, gap_indices, -1)
            for candidate in row["items"]:
                item = np.frombuffer(candidate["words"], np.uint64)
                tiles = greedy_string_tiling(item, text, rule.min_match)
                coverage = sum(length for _, _, length in tiles) / len(item)
                if coverage >= rule.min_coverage:
                    doc_tiles = sorted(
                        (positions[start], item_start, length)
                        for start, item_start, length in tiles
                    )
                    leaks.append(
                        (row["doc_id"], candidate["item_id"], coverage, doc_tiles)
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaks, pa.struct(_LEAKS_SCHEMA))
        )
