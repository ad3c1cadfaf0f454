"""Scaled MinHash (FracMinHash) sketches: all shingle hashes below a fixed fraction of the hash range.

Each shingle is sampled based on its own hash, so sketch size grows with text length and sketches can
be merged by set union. Unlike fixed-size sketches, they support containment queries between texts of
very different sizes, such as finding a paragraph in a book or an entire corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from clinicflow.llm import arrays
from clinicflow.llm.corpus import text_or_empty
from clinicflow.llm.words import shingle_sets
from clinicflow.operators.joins import lookup_join
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_SAMPLE_FRACTION = 1 / 8


def _max_retained_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must lie above 0 and be at most 1.")
    return int(fraction * 2**63) - 1


def sketch(
    text: Column | str, fraction: float = DEFAULT_SAMPLE_FRACTION, shingle_size: int = 5
) -> Column:
    """Return the sorted 63-bit `shingle_sets` hashes in the lowest ``fraction`` of the hash range.

    Sketches are deterministic and texts are never truncated. Null or empty text produces an empty
    sketch, and very short text may too. This is a column expression, so duplicate rows, other columns
    and empty DataFrames are unaffected.
    """
    max_hash = _max_retained_hash(fraction)

    @arrow_udf("array<long>")
    def threshold_sketch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int64()))]
        for batch in arrays.slice_batches([pa.record_batch({"text": texts})]):
            shingles, bounds = shingle_sets(batch["text"], shingle_size)
            hashes = (shingles >> 1).view(np.int64)
            sampled_indices = np.flatnonzero(hashes <= max_hash)
            chunks.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(sampled_indices, bounds), hashes[sampled_indices]
                )
            )
        return pa.concat_arrays(chunks)

    return threshold_sketch(text_or_empty(text))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` without rehashing the text."""
    return F.filter(hashes, lambda value: value <= _max_retained_hash(fraction))


def union_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def format_sketch(hashes: Column | str) -> Column:
    """Format a sketch as comma-separated hexadecimal hashes."""
    return lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))


def get_comparable_hashes(
    left_sketch: str,
    right_sketch: str,
    left_text: str,
    right_text: str,
    shingle_size: int = 5,
) -> tuple[Column, Column]:
    """Return both sketches, falling back to all shingle hashes of both texts if the left is empty.

    An empty sketch carries no information about its text. With the fallback, `containment` and
    `estimate_jaccard` are exact for those rows.
    """
    is_empty = size(left_sketch) == 0

    def select_hashes(sketch_column: str, text_column: str) -> Column:
        # Spark evaluates the UDF on every row, so null out the texts that do not need hashing.
        all_hashes = sketch(when(is_empty, col(text_column)), 1, shingle_size)
        return when(is_empty, all_hashes).otherwise(col(sketch_column))

    return select_hashes(left_sketch, left_text), select_hashes(
        right_sketch, right_text
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` sketch gives 0, or 1 if both are empty. When the texts are available, use
    `get_comparable_hashes` first so that unrelated short texts are not scored as duplicates.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches, or return 1 if both are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def merge_sketches(sketches_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``sketch`` column per group, returning one row per ``hash`` as the size is unbounded."""
    return sketches_df.select(*group_by, explode("sketch").alias("hash")).distinct()


def estimate_collection_containment(
    sketches_df: DataFrame, collection_df: DataFrame
) -> DataFrame:
    """Return ``doc_id, containment``: the fraction of each ``sketch`` found in a `merge_sketches` result."""
    hashes_df = sketches_df.select("doc_id", explode_outer("sketch").alias("hash"))
    lookup_df = collection_df.select("hash", lit(1.0).alias("known")).distinct()
    joined_df = lookup_join(
        hashes_df, lookup_df, ["hash"], spread_by=["doc_id"]
    ).fillna({"known": 0.0})
    return joined_df.groupBy("doc_id").agg(avg("known").alias("containment"))
