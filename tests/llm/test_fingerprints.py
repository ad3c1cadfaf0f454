from __future__ import annotations

import pytest

from clinicflow.llm.fingerprints import (
    containment,
    estimate_collection_containment,
    merge_sketches,
    union_sketches,
    estimate_jaccard,
    downsample_sketch,
    sketch,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df


def test_sketch_keeps_all_hashes_below_sampling_threshold(spark):
    sketches_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", sketch("text", 1).alias("all"), sketch("text")
    )
    rows = sketches_df.withColumn("scaled", downsample_sketch("all", 1 / 8)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, all_hashes, sampled_hashes, downsampled_hashes in rows:
        words = (text or "").split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        assert len(all_hashes) == len(shingles)
        assert (
            sampled_hashes
            == downsampled_hashes
            == sorted(value for value in all_hashes if value < 2**60)
        )


def test_excerpt_has_high_containment_but_low_jaccard_similarity(spark):
    excerpt = " ".join(LONG_TEXT.split()[5_000:7_000])
    texts = [
        excerpt,
        f"{excerpt} {generate_text(1, 2_000)}",
        generate_text(2, 2_000),
        None,
    ]
    pairs = [*((text, LONG_TEXT) for text in texts), ("", None)]
    sketches_df = create_df(spark, pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    containments, similarities = zip(
        *sketches_df.select(containment("a", "b"), estimate_jaccard("a", "b")).collect()
    )
    assert containments == (1, pytest.approx(0.5, abs=0.07), 0, 0, 1)
    assert similarities == pytest.approx((0.01, 0.01, 0, 0, 1), abs=0.003)


def test_merged_sketch_contains_input_sketches(spark):
    rows = [(i, generate_text(i, 400)) for i in range(4)] + [(4, None)]
    sketches_df = documents(spark, rows).withColumn("sketch", sketch("text"))
    merged_df = merge_sketches(sketches_df.filter("doc_id < 2"))
    assert dict(estimate_collection_containment(sketches_df, merged_df).collect()) == {
        0: 1,
        1: 1,
        2: 0,
        3: 0,
        4: 0,
    }
    pair_df = create_df(spark, [(rows[0][1], rows[1][1])], "a string, b string")
    union_hashes = pair_df.select(union_sketches(sketch("a"), sketch("b"))).first()[0]
    assert union_hashes == sorted(row.hash for row in merged_df.collect())


def test_empty_input(spark):
    assert documents(spark, []).select(sketch("text")).collect() == []
