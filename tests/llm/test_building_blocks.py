"""Test word hashing, array operations and shared-key detection against pure Python references."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicflow.llm import arrays, blocks, occurrences
from clinicflow.llm.occurrences import (
    HOT_KEY_THRESHOLD,
    OCCURRENCE_DTYPE,
    find_shared_occurrences,
)
from clinicflow.llm.words import split_alphanumeric_words, spaced_words
from tests.support import get_query_plan


def assert_hashes_match_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@settings(deadline=None)
@given(st.lists(st.text("aAé \t\n\x00\x1c ", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = spaced_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [
        re.findall(r"[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert_hashes_match_one_to_one(words.hashes.tolist(), sum(expected, []))


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    words = split_alphanumeric_words(pa.array(["“Größe”, ÉTÉ—x2!", "größe été x2"]))
    first, second = (
        words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)
    )
    assert first == second and len(first) == 3


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 20))
def test_sliding_windows(values, size):
    windows = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    values_array = np.array(values, np.uint64)
    assert_hashes_match_one_to_one(
        arrays.ngram_hashes(values_array, size).tolist(), windows
    )
    assert arrays.sliding_min(values_array, size).tolist() == list(map(min, windows))


@pytest.mark.parametrize("fan_out, hops", [(1_000, 1), (20, 2), (7, 3)])
def test_shuffle_routes_records_to_buckets_for_any_hop_count(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(blocks, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "_RELAYED_BYTES", 500)
    dtype = np.dtype([("number", "i8")])
    num_buckets = 300
    num_records = 5_000

    def emit_records(batches):
        return (
            blocks.make_records(dtype, number=batch["id"].to_numpy())
            for batch in batches
        )

    def reduce_bucket(chunks):
        yield pa.record_batch(
            {"numbers": [np.sort(np.concatenate(list(chunks))["number"])]}
        )

    df = spark.range(0, num_records, 1, 5)
    schema = "numbers array<long>"
    shuffled = blocks.shuffle_by_bucket(
        df,
        emit_records,
        reduce_bucket,
        schema,
        dtype,
        itemgetter("number"),
        num_buckets,
    )
    assert get_query_plan(shuffled).count("Exchange") == hops
    expected = [
        list(range(bucket, num_records, num_buckets)) for bucket in range(num_buckets)
    ]
    assert sorted(row.numbers for row in shuffled.collect()) == expected


@pytest.mark.parametrize("fan_out", [1_000, 5], ids=["direct", "relayed"])
def test_finds_shared_keys_in_skewed_data_across_partitions(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(occurrences, "_RECORDS_AT_ONCE", 300)
    monkeypatch.setattr(blocks, "_GATHERED_BYTES", 1_000)
    keys = np.random.default_rng(0).zipf(1.3, 6_000).astype(np.uint64)

    def emit_occurrences(batches):
        for batch in batches:
            for indices in np.array_split(batch["id"].to_numpy(), 5):
                yield blocks.make_records(
                    OCCURRENCE_DTYPE,
                    key=keys[indices],
                    doc_id=indices // 40,
                    start=indices % 40,
                )

    positions_by_key = defaultdict(list)
    for i, key in enumerate(keys.tolist()):
        positions_by_key[key].append(divmod(i, 40))
    expected = {
        position: (None, None) if len(group) >= HOT_KEY_THRESHOLD else group[0]
        for group in positions_by_key.values()
        if len(group) >= HOT_KEY_THRESHOLD or group[0][0] != group[-1][0]
        for position in group
    }
    actual = find_shared_occurrences(
        spark.range(0, len(keys), 1, 4), emit_occurrences, len(keys)
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (r.doc_id, r.start): (r.first_id, r.first_start) for r in actual
    } == expected


def test_packed_occurrences_are_complete_after_multi_hop_shuffle_and_chunking(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MAX_FAN_OUT", 5)
    monkeypatch.setattr(occurrences, "_RECORDS_AT_ONCE", 100)
    keys = arrays.mix64(np.random.default_rng(1).zipf(1.3, 6_000))

    def emit_occurrences(batches):
        for indices in (batch["id"].to_numpy() for batch in batches):
            yield blocks.make_records(
                OCCURRENCE_DTYPE,
                key=keys[indices],
                doc_id=(indices - 3_000) << 40,
                start=indices,
            )

    packed = occurrences.find_packed_occurrences(
        spark.range(0, len(keys), 1, 4), emit_occurrences, 100
    ).toArrow()
    actual = blocks.concat_records(
        list(occurrences.unpack_occurrences(packed.to_batches()))
    )
    _, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    expected = [
        ((i - 3_000) << 40, i) for i in np.flatnonzero(counts[key_indices] > 1).tolist()
    ]
    assert sorted(actual[["doc_id", "start"]].tolist()) == expected


def test_packs_all_shared_occurrences_into_few_rows(spark, monkeypatch):
    monkeypatch.setattr(occurrences, "_PLACED_CROWD", 150)
    keys = np.random.default_rng(0).zipf(1.3, 6_000).astype(np.uint64)

    def emit_occurrences(batches):
        for indices in (batch["id"].to_numpy() for batch in batches):
            yield blocks.make_records(
                OCCURRENCE_DTYPE,
                key=keys[indices],
                doc_id=indices // 40,
                start=indices % 40,
            )

    positions_by_key = defaultdict(list)
    for i, key in enumerate(keys.tolist()):
        positions_by_key[key].append(divmod(i, 40))
    shared_groups = [
        group for group in positions_by_key.values() if group[0][0] != group[-1][0]
    ]
    expected = sorted(
        (*position, 0, *group[0]) for group in shared_groups for position in group
    )

    packed = occurrences.find_packed_occurrences(
        spark.range(0, len(keys), 1, 4), emit_occurrences, len(keys)
    ).toArrow()
    rows, first_row_by_key = packed.to_pylist(), {}
    hot_key_rows = [row for row in rows if row["key"] is not None]
    for row in sorted(hot_key_rows, key=itemgetter("first_id", "first_start")):
        first_row = first_row_by_key.setdefault(row["key"], row)
        row.update(first_id=first_row["first_id"], first_start=first_row["first_start"])
    unpacked = occurrences.unpack_occurrences(
        [pa.RecordBatch.from_pylist(rows, packed.schema)]
    )
    assert sorted(blocks.concat_records(list(unpacked)).tolist()) == expected
    assert 0 < len(hot_key_rows) < len(rows) < len(expected) / 10
