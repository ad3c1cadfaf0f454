from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicflow.llm import arrays, queries
from clinicflow.llm.decontamination import Tiling, greedy_string_tiling, leaked_items
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import create_df, supplied

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        pairs = zip(item[i:], text[j : j + len(item)])
        return [*(a == b for a, b in pairs), False].index(False)

    while True:
        starts = [
            (i, j) for i, a in enumerate(item) for j, b in enumerate(text) if a == b
        ]
        i, j = max(
            starts, key=lambda start: match_length(*start), default=(len(item), 0)
        )
        length = match_length(i, j)
        if length < min_match:
            return tiles
        item[i : i + length], text[j : j + length] = [False] * length, [None] * length
        tiles.append((j, i, length))


def compute_expected_leaks(rows, benchmark):
    def extract_words_and_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return words, set(zip(words, words[1:], words[2:], words[3:]))

    items = [
        (item_id, *extract_words_and_ngrams(text)) for item_id, text in set(benchmark)
    ]
    leaks = []
    for doc_id, text in normalize_texts_by_id(rows).items():
        words, ngrams = extract_words_and_ngrams(text)
        for item_id, item_words, item_ngrams in items:
            tiles = (
                reference_greedy_tiling(item_words, words, 4)
                if ngrams & item_ngrams
                else []
            )
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item_words))
                >= 0.5
            ):
                leaks.append((doc_id, item_id, coverage, sorted(tiles)))
    return leaks


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_greedy_tiling_marks_longest_matches_first(item, text, min_match):
    word_hashes = [arrays.mix64(np.array(words, np.uint64)) for words in (item, text)]
    assert greedy_string_tiling(*word_hashes, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.parametrize("filter_bits", [27, 6])
def test_detects_reordered_partial_and_edge_case_leaks(harsh_spark, filter_bits):
    words = generate_text(1, 40).split()
    common_prefix = "which of the following is true of"
    sentences = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    benchmark = [(1, " ".join(words))] * 2 + [
        (1, generate_text(2, 9)),
        (None, generate_text(3, 8)),
    ]
    benchmark += [(4, None), (5, "one"), (6, " ".join(LONG_TEXT.split()[-6:]))]
    benchmark += [(i, f"{common_prefix} {generate_text(i, 9)}") for i in range(10, 300)]
    rows = [
        (
            1,
            f". {generate_text(4, 3)} ".join(
                random.Random(0).sample(sentences, 8)
            ).upper(),
        ),
        (2, " ".join(words[:20])),
        (3, f"{' '.join(words[:19])} again " * 3),
        (4, " ".join(reversed(words))),
        (5, common_prefix),
        (6, f"{common_prefix} {generate_text(10, 1)}"),
        (7, " ".join(text or "" for _, text in benchmark)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(harsh_spark, rows)
    benchmark_df = create_df(harsh_spark, benchmark, BENCHMARK_SCHEMA)
    results = leaked_items(
        docs_df, benchmark_df, Tiling(filter_bits=filter_bits)
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.tiles))) for row in results]
    assert sorted(actual, key=str) == sorted(
        compute_expected_leaks(rows, benchmark), key=str
    )
    assert {row.doc_id for row in results} == {1, 2, 6, 7, 1006}


@pytest.mark.parametrize(
    "rows, benchmark", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, benchmark):
    assert (
        leaked_items(
            documents(spark, rows), create_df(spark, benchmark, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_on_sample_data(spark):
    rows = load_sample_rows("documents")
    expected_leaks = compute_expected_leaks(rows, load_sample_rows("benchmark"))
    results = collect_by_id(queries.benchmark_leaks(spark, supplied("sf0.01")))
    assert expected_leaks and len(results) == len(rows)
    for doc_id, row in results.items():
        coverages = [coverage for i, _, coverage, _ in expected_leaks if i == doc_id]
        assert (row.n_items, row.coverage, row.contaminated) == (
            len(coverages),
            max([0, *coverages]),
            bool(coverages),
        )
