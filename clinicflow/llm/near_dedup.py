"""Near-duplicate detection using a MinHash LSH forest.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each tree of the forest is one sort order of the signatures. A node's neighbours in a tree must
   share its region's prefix, which is longer in dense regions. Each node is paired with its
   longest-prefix neighbour and with the most central node under each minimum-depth prefix. These
   candidate pairs are verified against the full shingle sets.
3. That connects most of each cluster with linear work. Nodes that share a centre but remain in
   different components are compared exactly, in bounded-size tiles, so no link is missed between
   nodes that share a minimum-depth prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from clinicflow.llm import arrays, blocks
from clinicflow.llm.corpus import prepare_texts, deduplicate_by_id, exclude_documents
from clinicflow.llm.occurrences import OCCURRENCE_DTYPE, find_shared_occurrences
from clinicflow.llm.words import shingle_sets
from clinicflow.operators.components import connected_components
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate limits on nodes and shingles per block (one side of a tile), whichever is hit first.
_BLOCK_POINTS, _BLOCK_SHINGLES = 1_000, 600_000
_BITSET_BITS = 1 << 13


@dataclass(frozen=True)
class Forest:
    """Similarity threshold and LSH forest parameters.

    The tree count is chosen so that a pair exactly at ``threshold`` is missed with probability at
    most ``miss_probability``. A region is the shortest prefix shared by at most ``region_size`` nodes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    min_depth: int = 5
    max_depth: int = 12
    region_size: int = 8

    @property
    def trees(self) -> int:
        tree_miss_prob = 1 - self.threshold**self.min_depth
        return (
            math.ceil(math.log(self.miss_probability, tree_miss_prob))
            if tree_miss_prob
            else 1
        )

    def links(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator


@materialized
def near_duplicate_classes(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Two documents are linked when the Jaccard similarity of their `shingle_sets` is at least the
    threshold. ``component_id`` is the minimum ``doc_id`` in each connected component. Shingles are
    compared by their 64-bit hashes.

    A text that is null or has no words has no shingles and is never linked. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the maximum text. Other columns are ignored, and
    empty input produces empty output. Texts are never truncated.
    """
    texts = prepare_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signatures = stage(
        texts.mapInArrow(partial(_compute_signatures, forest=forest), schema)
    )
    nodes = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), first("signature").alias("signature"))
    )
    components = _find_components(nodes, texts, forest)
    clusters = _assign_components(nodes.select("digest", "node"), components).drop(
        "node"
    )
    return lookup_join(
        signatures.drop("signature"), clusters, ["digest"], spread_by=["doc_id"]
    ).select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Keep the lowest-id row of each `near_duplicate_classes` cluster, with all its columns."""
    clusters = near_duplicate_classes(docs, forest)
    return exclude_documents(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_components(nodes: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    prefix_entries = stage(_places(nodes, forest))
    candidate_groups = stage(_build_candidate_groups(prefix_entries))
    node_shingles = _get_linkable_shingle_sets(texts, candidate_groups, forest)
    candidates = stage(
        prefix_entries.dropna()
        .groupBy("node")
        .agg(max_by("neighbour", struct("depth", "neighbour")).alias("neighbour"))
        .union(candidate_groups.select("node", "centre"))
        .filter("node != neighbour")
        .select(
            least("node", "neighbour").alias("a"),
            greatest("node", "neighbour").alias("b"),
        )
        .distinct()
    )
    links = stage(_verify_candidate_pairs(candidates, node_shingles, forest))
    components = connected_components(links)
    cross_links = stage(
        _find_cross_component_links(candidate_groups, components, node_shingles, forest)
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(links.union(cross_links))
    )


def _places(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Sort all trees in one shuffle and return each node's prefixes, depths and neighbours.

    Range partitioning spreads a dense prefix across many tasks to avoid skew.
    """
    path_bytes = 2 * (forest.max_depth + 1)
    starts = explode(sequence(lit(1), lit(path_bytes * forest.trees), lit(path_bytes)))
    paths = nodes.select("node", "signature", starts.alias("start")).select(
        substring("signature", "start", path_bytes).alias("path"), "node"
    )
    sorted_paths = paths.repartitionByRange("path", "node").sortWithinPartitions(
        "path", "node"
    )
    return sorted_paths.mapInArrow(
        partial(_find_prefix_neighbours, forest=forest),
        "node long, prefix long, depth long, neighbour long",
    )


def _build_candidate_groups(places: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``centre`` of every minimum-depth prefix it shares.

    The centre is the node with the highest total prefix depth, because an original document shares
    longer prefixes with its edited copies than they do with each other.
    """
    centrality = places.groupBy("node").agg(F.sum("depth").alias("centrality"))
    centre = max_by("node", struct("centrality", bitwise_not("node")))
    centres = (
        places.join(centrality, "node")
        .groupBy("prefix")
        .agg(centre.alias("centre"), count("*").alias("points"))
        .filter("points > 1")
    )
    members = lookup_join(places, centres, ["prefix"], spread_by=["node"], how="inner")
    return members.select("centre", "node").distinct()


@materialized
def _get_linkable_shingle_sets(
    texts: DataFrame, circles: DataFrame, forest: Forest
) -> DataFrame:
    """Return ``node, size, shingles`` for the nodes in the candidate groups (``circles``).

    Nodes with too few shared shingles to meet the threshold are dropped. This prunes documents that
    overlap only in a common passage before any pairs are generated.
    """
    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        circles, "node", "left_semi"
    )
    schema = "node long, size long, shingles binary"
    node_shingles = stage(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, forest=forest), schema
        )
    )
    total_shingles = node_shingles.agg(F.sum("size")).first()[0] or 0
    shared = find_shared_occurrences(
        node_shingles, _shingle_occurrences, total_shingles
    )
    counts = shared.groupBy(col("doc_id").alias("node")).count()
    return (
        node_shingles.join(counts, "node")
        .filter(forest.links(col("count"), col("size")))
        .drop("count")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, node_shingles: DataFrame, forest: Forest
) -> DataFrame:
    pairs = candidates
    for join_key, other_key in ("ab", "ba"):
        lookup = node_shingles.select(
            col("node").alias(join_key), col("shingles").alias(f"set_{join_key}")
        )
        pairs = lookup_join(
            pairs,
            lookup,
            [join_key],
            spread_by=[other_key],
            how="inner",
            like=candidates,
        )
    return pairs.mapInArrow(
        partial(_verify_pair_batches, forest=forest), "a long, b long"
    )


def _find_cross_component_links(
    circles: DataFrame, components: DataFrame, node_shingles: DataFrame, forest: Forest
) -> DataFrame:
    """Find links between different components within each candidate group (``circles``).

    When a group spans multiple blocks, comparisons within its largest component are skipped.
    """
    load = greatest(lit(1 / _BLOCK_POINTS), col("size") / _BLOCK_SHINGLES)
    node_loads = _assign_components(
        node_shingles.select("node", least(load, lit(1.0)).alias("load")), components
    )
    members = stage(circles.join(node_loads, "node"))
    total_load = F.sum("load")
    max_load = F.max("load")
    unresolved_groups = stage(
        members.groupBy("centre", "component")
        .agg(F.sum("load").alias("load"), count("*").alias("points"))
        .groupBy("centre")
        .agg(
            max_by("component", "load").alias("main"),
            when(total_load > 1, ceil(total_load - max_load))
            .otherwise(1)
            .alias("outer_blocks"),
            when(total_load > 1, ceil(max_load)).otherwise(0).alias("main_blocks"),
            ((count("*") > 1) & (F.sum("points") > 1)).alias("is_open"),
        )
        .filter("is_open")
    )
    n_outer = col("outer_blocks")
    n_main = col("main_blocks")
    block = col("block")
    in_main = (col("component") == col("main")) & (n_main > 0)
    node_hash = xxhash64("node")
    last_partner_block = when(block < n_outer, n_outer + n_main - 1).otherwise(
        n_outer - 1
    )
    tiled = (
        lookup_join(
            members, unresolved_groups, ["centre"], spread_by=["node"], how="inner"
        )
        .withColumn(
            "block",
            when(in_main, n_outer + pmod(node_hash, n_main)).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .join(node_shingles, "node")
        .withColumn("partner", explode(sequence(lit(0), last_partner_block)))
        .withColumns(
            {"row": least(block, "partner"), "column": greatest(block, "partner")}
        )
        .select("centre", "row", "column", "block", "node", "component", "shingles")
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, forest)

    return tiled.groupBy("centre", "row", "column").applyInArrow(
        find_links, "a long, b long"
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, shingle set digest and MinHash signature.

    For each tree, the signature stores the tree index followed by 16 bits of each of its MinHashes.
    """
    multipliers = (
        arrays.mix64(np.arange(forest.trees * forest.max_depth) + 1).astype(np.uint32)
        | 1
    )
    for batch in arrays.slice_batches(batches, size=1 << 19):
        shingles, bounds = shingle_sets(batch["text"], forest.shingle_words)
        non_empty = np.flatnonzero(np.diff(bounds))
        starts, values = bounds[non_empty], shingles.astype(np.uint32)
        minhashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers], 1
        )
        paths = np.zeros((len(batch), forest.trees, forest.max_depth + 1), np.uint16)
        paths[:, :, 0] = np.arange(forest.trees)
        paths[non_empty, :, 1:] = minhashes.reshape(-1, forest.trees, forest.max_depth)
        digests = np.zeros((len(batch), 2), np.uint64)
        for half, hashes in enumerate([shingles, arrays.mix64(shingles)]):
            digests[non_empty, half] = np.add.reduceat(hashes, starts)
        row_bounds = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": arrays.pack_column(digests.ravel(), row_bounds * 2),
                "signature": arrays.pack_column(
                    paths.ravel(), row_bounds * paths[0].size
                ),
            }
        )


def _find_prefix_neighbours(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Yield nodes that may share a minimum-depth prefix, each with its predecessor in its region."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        paths = arrays.unpack_column(batch["path"], np.uint16)[0].reshape(
            len(nodes), -1
        )
        # Length of the longest common prefix (LCP) with the previous node, excluding the tree index.
        lcp = np.zeros(len(nodes) + 1, np.int64)
        lcp[1:-1] = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        # A node's region starts one level below its longest prefix with more than region_size nodes.
        region_size = forest.region_size
        window_lcp = arrays.sliding_min(np.pad(lcp, region_size - 1), region_size)
        region_depth = 1 - arrays.sliding_min(-window_lcp, region_size + 1)
        is_region_start = lcp[:-1] < region_depth.clip(
            forest.min_depth, forest.max_depth
        )

        depth = np.maximum(lcp[:-1], lcp[1:])
        is_candidate = depth >= forest.min_depth
        # Keep the first and last nodes, which may share a prefix with a node in another batch.
        is_candidate[[0, -1]] = True
        width = forest.min_depth + 1
        prefixes = arrays.ngram_hashes(paths[is_candidate, :width].ravel(), width)[
            ::width
        ]
        yield pa.record_batch(
            {
                "node": nodes[is_candidate],
                "prefix": prefixes.view(np.int64),
                "depth": depth[is_candidate],
                "neighbour": pa.array(
                    np.roll(nodes, 1)[is_candidate], mask=is_region_start[is_candidate]
                ),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        shingles, bounds = shingle_sets(batch["text"], forest.shingle_words)
        packed = arrays.pack_column(shingles, bounds)
        yield pa.record_batch(
            {"node": batch["node"], "size": np.diff(bounds), "shingles": packed}
        )


def _shingle_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in arrays.slice_batches(batches, "shingles"):
        shingles, bounds = arrays.unpack_column(batch["shingles"], np.uint64)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(bounds))
        yield blocks.make_records(OCCURRENCE_DTYPE, key=shingles, doc_id=nodes)


def _verify_pair_batches(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_linked = []
        for pair in zip(batch["set_a"], batch["set_b"]):
            combined = np.concatenate(
                [np.frombuffer(packed.as_buffer(), np.uint64) for packed in pair]
            )
            combined.sort(kind="stable")
            intersection = int(np.count_nonzero(combined[1:] == combined[:-1]))
            is_linked.append(forest.links(intersection, len(combined) - intersection))
        yield batch.select(["a", "b"]).filter(pa.array(is_linked, pa.bool_()))


def _find_tile_links(tile: pa.Table, forest: Forest) -> pa.Table:
    """Compare the tile's two blocks and return only the links needed to merge matching components."""
    block = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[axis][0].as_py()) for axis in ("row", "column")
    )
    shingles, bounds = arrays.unpack_column(
        tile["shingles"].combine_chunks(), np.uint64
    )
    sizes = np.diff(bounds)
    component = tile["component"].to_numpy().copy()
    links = []
    for left_idx, intersections in zip(
        left, _count_intersections(shingles, bounds, left, right)
    ):
        matches = right[
            forest.links(intersections, sizes[left_idx] + sizes[right] - intersections)
        ]
        matches = matches[component[matches] != component[left_idx]]
        if len(matches):
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            links += [
                (nodes[left_idx], right_node)
                for right_node in nodes[matches[first_indices]]
            ]
            component[np.isin(component, matched_components)] = component[left_idx]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _count_intersections(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every left-right pair, using bitsets of the shared shingles."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    bit_idx = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    set_idx = arrays.bounds_to_row_indices(bounds)[is_shared]
    intersections = np.zeros((len(left), len(right)), np.int64)
    n_shared = np.count_nonzero(counts > 1)
    for chunk_start in range(0, n_shared, _BITSET_BITS):
        width = 64 * math.ceil(min(_BITSET_BITS, n_shared - chunk_start) / 64)
        in_chunk = (chunk_start <= bit_idx) & (bit_idx < chunk_start + width)
        membership = np.zeros((len(bounds) - 1, width), bool)
        membership[set_idx[in_chunk], bit_idx[in_chunk] - chunk_start] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        right_bitsets = bitsets[right]
        for row, left_bitset in enumerate(bitsets[left]):
            intersections[row] += np.bitwise_count(right_bitsets & left_bitset).sum(
                axis=1, dtype=np.int64
            )
    return intersections
