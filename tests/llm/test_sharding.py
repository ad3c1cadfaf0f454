from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from clinicflow.llm import queries
from clinicflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import supplied

SHARDING_COLUMNS = ["lang", "source", "n_chars"]


def compute_expected_shards(rows, n_shards):
    def row_size(row):
        return len((row[1] or "").encode()) + 1

    def compute_widths(partition):
        lengths = [row[4] for row in partition if row[4] is not None] or [0]
        return [
            *(len({row[i] for row in partition}) - 1 for i in (2, 3)),
            max(lengths) - min(lengths),
        ]

    def split(partition, first_shard, n_leaves):
        if n_leaves == 1 or not partition:
            return {
                i: (first_shard, slot)
                for slot, i in enumerate(sorted(row[0] for row in partition))
            }
        relative_widths = [
            width / (full_width or 1)
            for width, full_width in zip(
                compute_widths(partition), compute_widths(rows)
            )
        ]
        axis = 2 + relative_widths.index(max(relative_widths))
        partition = sorted(
            partition, key=lambda row: (row[axis] is not None, row[axis] or 0, row[0])
        )
        end_offsets = list(accumulate(map(row_size, partition)))
        n_left = (n_leaves + 1) // 2
        split_idx = sum(
            (end - row_size(row) / 2) / end_offsets[-1] <= n_left / n_leaves
            for row, end in zip(partition, end_offsets)
        )
        return split(partition[:split_idx], first_shard, n_left) | split(
            partition[split_idx:], first_shard + n_left, n_leaves - n_left
        )

    return split(rows, 0, n_shards)


def places(rows_by_id):
    return {doc_id: (row.shard, row.slot) for doc_id, row in rows_by_id.items()}


def test_shards_meet_target_size_with_skewed_source_and_null_metadata(harsh_spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            "é" * rng.randrange(50),
            rng.choice(["de", "en", None]),
            "hot" if i % 3 else f"s{i % 7}",
            rng.choice([None, i % 90]),
        )
        for i in range(3_000)
    ]
    results = collect_by_id(
        assign_shards(
            documents(harsh_spark, rows), SHARDING_COLUMNS, target_bytes=32_000
        )
    )
    assert places(results) == compute_expected_shards(rows, 5)
    shard_sizes = Counter()
    for row in results.values():
        shard_sizes[row.shard] += row.size
    assert (
        max(shard_sizes.values()) <= 32_000
        and max(shard_sizes.values()) - min(shard_sizes.values()) < 200
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    texts = normalize_texts_by_id(EDGE_CASE_ROWS)
    assignment_df = assign_shards(docs_df, ["lang", "size"], shards=2)
    expected = {
        i: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in texts.items()
    }
    assert {
        i: (r.size, r.text_crc32) for i, r in collect_by_id(assignment_df).items()
    } == expected
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_rows = collect_by_id(spark.read.parquet(str(tmp_path / "shards")))
    assert places(written_rows) == places(collect_by_id(assignment_df))
    assert {i: row.text or "" for i, row in written_rows.items()} == texts


def test_writes_large_shard_as_ordered_parts_of_bounded_size(spark, tmp_path):
    docs_df = documents(spark, [(i, "x" * 99) for i in range(100)]).selectExpr(
        "*", "7 AS shard_part"
    )
    write_shards(
        docs_df,
        assign_shards(docs_df, ["lang"], shards=1),
        str(tmp_path / "out"),
        part_bytes=2_000,
    )
    files = sorted(tmp_path.glob("out/shard=0/shard_part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(start, start + 20)) for start in range(0, 100, 20)]


def test_accepts_empty_input_and_rejects_empty_sharding_columns(spark):
    assert assign_shards(documents(spark, []), SHARDING_COLUMNS, shards=2).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), [])


def test_query_matches_reference_on_sample_data(spark):
    results = collect_by_id(queries.metadata_shards(spark, supplied("sf0.01")))
    assert places(results) == compute_expected_shards(load_sample_rows("documents"), 8)
    assert {(row.law, row.grown_shard) for row in results.values()} == {("bytes", None)}
