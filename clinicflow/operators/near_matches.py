"""Find text pairs within edit distance 1, at a cost linear in the number of texts and matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import stage

# Split records with the same text into tiles, so no single task emits all of a group's pairs.
_RECORDS_PER_TILE = 512


def find_pairs_within_one_edit(
    records: DataFrame, tile_records: int = _RECORDS_PER_TILE
) -> DataFrame:
    """Pair ``id, block, text`` rows in the same block with 0 or 1 ``edits``, as ``id_a < id_b``.

    Distinct texts are matched first, then joined back to their records.
    """
    records = stage(records.select("id", "block", "text"))
    distinct_texts = records.groupBy("block", "text").agg(
        (count("*") > 1).alias("is_shared"),
        ceil(count("*") / tile_records).alias("tiles"),
    )
    exact_matches = distinct_texts.filter("is_shared").select(
        "block", "text", "tiles", "text", "tiles", lit(0)
    )
    matches = (
        _match_distinct_texts(distinct_texts)
        .withColumn("edits", lit(1))
        .union(exact_matches)
    )
    for side in "ab":
        tile = explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        matches = matches.withColumn(f"tile_{side}", tile)

    tiled = lookup_join(
        records, distinct_texts.filter("tiles > 1"), ["text", "block"], spread_by=["id"]
    )
    tile = pmod(xxhash64("id"), coalesce("tiles", lit(1)))
    for side in "ab":
        tile_members = tiled.select("id", "text", "block", tile)
        join_keys = [f"text_{side}", "block", f"tile_{side}"]
        matches = matches.join(tile_members.toDF(f"id_{side}", *join_keys), join_keys)
    return matches.filter("edits = 1 OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "edits",
    )


def _match_distinct_texts(distinct_texts: DataFrame) -> DataFrame:
    """Return each pair of distinct texts at edit distance 1 exactly once.

    A pattern is a text with one wildcard, either replacing a character or inserted between two.
    Texts are one edit apart if and only if they share a pattern, so every joined pair is a true
    match, and the number of texts per pattern is bounded by the alphabet size.
    """
    text = col("text")
    offset = col("at")
    width = col("width")
    wildcards = _find_candidate_wildcard_ranges(distinct_texts).withColumn(
        "at", explode(sequence("first", "last"))
    )
    prefix = left(text, offset)
    suffix = substr(text, offset + width + 1)
    patterns = wildcards.select(
        xxhash64("block", offset, prefix, suffix).alias("pattern"),
        substr(text, offset + 1, width).alias("filler"),
        "block",
        "text",
        "at",
        "tiles",
    )
    return (
        patterns.alias("a")
        .join(patterns.alias("b").hint("merge"), "pattern")
        .filter("a.filler < b.filler")
        # Filter out hash collisions.
        .filter("a.block = b.block AND a.at = b.at")
        .filter("overlay(a.text, b.filler, a.at + 1, length(a.filler)) = b.text")
        # Inserting a repeated character matches at several positions; keep only the first.
        .filter("a.filler != '' OR NOT endswith(left(b.text, b.at), b.filler)")
        .select("a.block", "a.text", "a.tiles", "b.text", "b.tiles")
        .toDF("block", "text_a", "tiles_a", "text_b", "tiles_b")
    )


def _find_candidate_wildcard_ranges(distinct_texts: DataFrame) -> DataFrame:
    """Return the ranges of candidate wildcard positions for each text.

    Texts that share a pattern also share the half without the wildcard. A half that is unique to
    one text therefore prunes every position in the other half, leaving most texts no candidates.
    """
    with_size = distinct_texts.withColumn("width", explode(lit([0, 1]))).withColumn(
        "size", length("text") + 1 - col("width")
    )
    size = col("size")
    midpoint = shiftright("size", 1)

    def build_candidate(half: Column, first: Column, last: Column) -> Column:
        key = xxhash64("block", size, first, half)
        return struct(key.alias("half"), first.alias("first"), last.alias("last"))

    candidates = array(
        build_candidate(left("text", midpoint), midpoint, size - 1),
        build_candidate(right("text", size - midpoint), lit(0), midpoint - 1),
    )
    halves = with_size.select("*", inline(candidates)).filter("first <= last")
    shared_halves = halves.groupBy("half").count().filter("count > 1").select("half")
    return stage(
        lookup_join(
            halves, shared_halves, ["half"], spread_by=["text"], how="left_semi"
        )
    )
