from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicflow.llm import queries, suffix_dedup
from clinicflow.llm.suffix_dedup import group_equal_windows, remove_repeated_windows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import supplied


def compute_expected_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in normalize_texts_by_id(rows).items():
        data = text.encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        duplicate_mask = bytearray(len(data))
        for i in (i for i, window_bytes in enumerate(windows) if window_bytes in seen):
            duplicate_mask[i : i + window] = b"\1" * window
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return results


def assert_matches_reference(spark, rows, window):
    results = collect_by_id(remove_repeated_windows(documents(spark, rows), window))
    actual = {
        i: (r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for i, r in results.items()
    }
    assert actual == compute_expected_dedup(rows, window)


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 23))
def test_radix_sort_groups_equal_windows_in_order(text, window_size):
    data = (text + text[:40]).encode()
    windows = [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
    order, bounds = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), window_size
    )
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[i] for i in order] == duplicates
    assert [windows[order[i]] for i in bounds[:-1]] == sorted(set(duplicates))


def test_handles_edge_case_rows_and_window_boundaries(spark):
    shared_text = generate_text(1, 40)
    rows = [
        (1, shared_text[:49]),
        (2, shared_text[:49]),
        (3, shared_text[60:110]),
        (4, f"#{shared_text[60:110]}#"),
        (5, generate_text(2, 20) * 2),
        (6, generate_text(3, 20)[:30]),
        (7, generate_text(3, 20)[30:60]),
        (8, generate_text(3, 20)),
        (2000, "é" + "Größe 😀 naïve 東京 " * 3),
        (2001, LONG_TEXT[30_000:140_000]),
    ]
    assert_matches_reference(spark, EDGE_CASE_ROWS + rows, 50)


def test_handles_frequent_passages_and_periodic_text(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_BUCKET", 5_000)
    passage = generate_text(4, 30)
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {passage} {generate_text(i + 1, 9)} {passage * (i % 2)}",
        )
        for i in range(600, 1800)
    ]
    rows += [
        (500, "=" * 49),
        (501, "=" * 30_000),
        (502, "x" + "=" * 20_000),
        (503, "ab" * 900),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [2, 13])
def test_handles_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("abé", k=rng.randrange(300)))) for i in range(120)]
    assert_matches_reference(spark, rows, window)


def test_empty_input(spark):
    assert_matches_reference(spark, [], 50)


def test_query_matches_reference_on_sample_data(spark):
    expected = {
        i: (
            i,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for i, (n_bytes, spans, retained_bytes) in compute_expected_dedup(
            load_sample_rows("documents"), 50
        ).items()
    }
    assert (
        collect_by_id(queries.repeated_windows(spark, supplied("sf0.01"))) == expected
    )
