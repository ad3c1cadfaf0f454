from __future__ import annotations

from itertools import combinations

import pyarrow as pa

from clinicflow.llm import near_dedup, queries
from clinicflow.llm.near_dedup import Forest, near_duplicate_classes
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import supplied


def compute_expected_clusters(rows, threshold_pct):
    shingles = {}
    for doc_id, text in normalize_texts_by_id(rows).items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            if min_label != max_label:
                labels = {
                    i: min_label if label == max_label else label
                    for i, label in labels.items()
                }
    return {i: (i, len(shingles[i]), labels[i]) for i in shingles}


def test_clusters_edge_cases_threshold_ties_and_transitive_matches(spark):
    words = generate_text(1, 104).split()
    chain_words = generate_text(2, 500).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "ONE\n"),
        (5, "É"),
        (6, "é"),
        (7, "a b a b a b a b"),
        (8, "a b a b a b"),
        *[(90 - i, " ".join(chain_words[10 * i : 10 * i + 104])) for i in range(40)],
        (2000, apply_random_edits(LONG_TEXT, 1, 50)),
        *EDGE_CASE_ROWS,
    ]
    results = collect_by_id(near_duplicate_classes(documents(spark, rows)))
    assert results == compute_expected_clusters(rows, 80)
    assert [results[i].component_id for i in (2, 3, 1002, 1001, 90)] == [
        1,
        3,
        4,
        1001,
        51,
    ]


def test_large_clusters_near_threshold_match_reference(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_POINTS", 40)
    original = generate_text(3, 150)
    passage = generate_text(4, 90)
    rows = [(i, original) for i in range(300, 400)]
    rows += [
        (
            i,
            apply_random_edits(
                apply_random_edits(original, i % 50, i % 50 % 6), i, i % 4
            ),
        )
        for i in range(300)
    ]
    rows += [(i, f"{passage} {generate_text(i, i % 30 + 2)}") for i in range(400, 600)]
    results = collect_by_id(
        near_duplicate_classes(documents(spark, rows), Forest(threshold=0.85))
    )
    assert results == compute_expected_clusters(rows, 85)


def test_dense_regions_use_longer_prefixes():
    dense_paths = [[0, 1, digit // 2, digit] for digit in range(6)]
    sparse_paths = [[0, 2, 0, 0], [0, 2, 1, 0], [0, 3, 0, 0]]
    paths = [
        b"".join(digit.to_bytes(2) for digit in path)
        for path in dense_paths + sparse_paths
    ]
    batch = pa.record_batch({"path": paths, "node": range(9)})
    [result_batch] = near_dedup._find_prefix_neighbours(
        [batch], Forest(min_depth=1, max_depth=3, region_size=2)
    )
    assert result_batch["neighbour"].to_pylist() == [
        None,
        0,
        None,
        2,
        None,
        4,
        None,
        6,
        None,
    ]


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    expected = compute_expected_clusters(load_sample_rows("documents"), 85)
    results = collect_by_id(queries.near_duplicates(spark, supplied("sf0.01")))
    assert results == {i: (*row, row[2] == i) for i, row in expected.items()}
