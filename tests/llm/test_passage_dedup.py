from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicflow.llm import holders, passage_dedup, queries
from clinicflow.llm.chaining import Match, score_chains
from clinicflow.llm.passage_dedup import PassageConfig, remove_repeated_passages
from clinicflow.llm.words import spaced_words
from clinicflow.scratch import stage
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

PASSAGE = generate_text(1, 120)
OTHER = generate_text(2, 200)


def take_first_words(text, count):
    return " ".join(text.split()[:count])


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (word_a != word_b))
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 9))
    )
)
def test_fenwick_tree_chain_scores_match_reference(matches):
    matches.sort()
    best_scores = []
    for match in matches:
        gains = [
            score - 0.1 * (match.x - prev_match.x_end + match.y - prev_match.y_end)
            for prev_match, score in zip(matches, best_scores)
            if prev_match.x_end <= match.x and prev_match.y_end <= match.y
        ]
        best_scores.append(match.length + max([0, *gains]))
    assert score_chains(matches)[0] == pytest.approx(best_scores)


@pytest.fixture(scope="module")
def cleaned(spark):
    shared_words = generate_text(3, 70).split()
    rows = [
        (1, f"{generate_text(11, 300)} {PASSAGE} {generate_text(12, 40)} {OTHER}"),
        (2, f"before {PASSAGE.upper()} after"),
        (
            3,
            f"{generate_text(13, 30)} {apply_random_edits(PASSAGE, 1, 10)} {generate_text(14, 30)}",
        ),
        (4, f"x {take_first_words(PASSAGE, 49)} y"),
        (5, f"z {take_first_words(PASSAGE, 50)} z"),
        (6, f"{OTHER} between {PASSAGE}"),
        (7, f"{PASSAGE} {generate_text(15, 40)} {OTHER}"),
        (
            8,
            " ".join(
                f"new{i}" if i % 3 == 0 else word
                for i, word in enumerate(OTHER.split())
            ),
        ),
        (10, " ".join(shared_words[:40])),
        (11, " ".join(shared_words[30:])),
        (12, " ".join(shared_words)),
        (13, " ".join(shared_words)),
        (14, "again " * 3_000),
        (15, "again " * 2_000),
        (
            16,
            f"{generate_text(16, 300)} {generate_text(17, 300)} {generate_text(18, 90)}",
        ),
        (
            17,
            f"{generate_text(16, 300)} {apply_random_edits(generate_text(18, 90), 2, 5)} {generate_text(17, 300)}",
        ),
        *[
            (
                i,
                f"{generate_text(i, 20)} {generate_text(4, 60)} {generate_text(i + 400, 20)}",
            )
            for i in range(100, 400)
        ],
        (2000, f"opening {' '.join(LONG_TEXT.split()[150_000:153_000])}"),
    ]
    rows += EDGE_CASE_ROWS
    return normalize_texts_by_id(rows), collect_by_id(
        remove_repeated_passages(documents(spark, rows))
    )


def test_removes_exact_duplicate_passages_and_keeps_source(cleaned):
    texts, results = cleaned
    assert (results[1].text, results[2].text) == (texts[1], "before  after")
    assert list(map(tuple, results[2].passages)) == [(1, 121, 1, 300, 420, 1.0)]
    assert (results[4].n_removed, results[5].n_removed) == (0, 50)


def test_removes_edited_passages_unless_below_min_identity(cleaned):
    _, results = cleaned
    [passage] = results[3].passages
    assert 110 <= results[3].n_removed <= 130 and 0.88 <= passage.identity < 1
    assert results[8].n_removed == 0


def test_keeps_text_between_passages_regardless_of_order(cleaned):
    _, results = cleaned
    assert (results[6].text, results[7].text) == (
        " between ",
        f" {generate_text(15, 40)} ",
    )


def test_detects_duplicate_despite_earlier_partial_matches(cleaned):
    _, results = cleaned
    assert [results[i].n_removed for i in (10, 11, 12, 13)] == [0, 0, 0, 70]


def test_detects_edited_passage_in_gap_of_longer_chain(cleaned):
    _, results = cleaned
    _, moved, _ = results[17].passages
    assert (
        moved.source_start >= 600
        and moved.end - moved.start >= 80
        and moved.identity < 1
    )


@pytest.mark.parametrize("size", [50, 12])
def test_removes_all_exact_duplicates_in_overlapping_and_periodic_text(
    harsh_spark, size
):
    rng = random.Random(size)
    shared_words = generate_text(5, 8 * size).split()

    def generate_segment():
        start = rng.randrange(len(shared_words))
        length = rng.randint(size - 6, size + 12)
        periodic_words = rng.choices(shared_words[:4], k=rng.randint(1, 3)) * length
        return rng.choice([shared_words[start:], periodic_words])[:length]

    words_by_doc = {
        i: [*generate_segment(), f"own{i}", *generate_segment(), *generate_segment()]
        for i in range(300)
    }
    docs_df = documents(
        harsh_spark, [(i, " ".join(words)) for i, words in words_by_doc.items()]
    )
    results = collect_by_id(
        remove_repeated_passages(docs_df, PassageConfig(min_words=size, min_identity=1))
    )
    seen = set()
    for doc_id, words in words_by_doc.items():
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        duplicate_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(size)
        }
        passages = results[doc_id].passages
        assert {
            pos for p in passages for pos in range(p.start, p.end)
        } == duplicate_positions
        for p in passages:
            assert (
                words[p.start : p.end]
                == words_by_doc[p.source_id][p.source_start : p.source_end]
            )
        seen.update(windows)


def changed(words, positions, prefix="changed"):
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def run_passage_dedup(spark, words_by_doc):
    rows = [(i, " ".join(words)) for i, words in enumerate(words_by_doc)]
    return collect_by_id(remove_repeated_passages(documents(spark, rows)))


def test_detects_edited_copy_among_many_partial_matches(harsh_spark, monkeypatch):
    monkeypatch.setattr(holders, "_BAND_STRETCHES", 16)
    words_by_doc, expected = [], []
    for case, n_partial_copies in enumerate([1, 1, 3, 80]):
        passage = generate_text(30 + case, 70).split()
        group = [passage[:40], passage[30:]] * n_partial_copies + [passage]
        group += [
            changed(passage, {35}),
            changed(passage, range(3 + case, 66, 7), "other"),
        ]
        group.append(changed(passage, range(8, 70, 3), "unlike"))
        for i, words in enumerate(group):
            is_duplicate = len(words) >= 50 and any(
                edit_distance(words, earlier) <= 14 for earlier in group[:i]
            )
            expected.append(70 * is_duplicate)
        words_by_doc += group
    results = run_passage_dedup(harsh_spark, words_by_doc)
    assert [results[i].n_removed for i in range(len(words_by_doc))] == expected and sum(
        expected
    ) == 8 * 70


def test_multi_pass_result_matches_single_pass(spark, monkeypatch):
    def stage_spy(*dfs):
        pass_counts.append(len(dfs))
        return stage(*dfs)

    passage = generate_text(40, 70).split()
    pass_counts = []
    words_by_doc = [passage[:40], passage[30:]] * 80 + [
        passage,
        passage,
        changed(passage, {35}),
    ]
    monkeypatch.setattr(holders, "_BAND_STRETCHES", 48)
    single_pass_results = run_passage_dedup(spark, words_by_doc)
    for module in (holders, passage_dedup):
        monkeypatch.setattr(module, "stage", stage_spy)
    monkeypatch.setattr(passage_dedup, "_MIN_PASS_BYTES", 60_000)
    assert run_passage_dedup(spark, words_by_doc) == single_pass_results
    assert [single_pass_results[i].n_removed for i in (160, 161, 162)] == [0, 70, 70]
    assert sum(count > 1 for count in pass_counts) == 3


def test_does_not_stage_one_row_per_matched_seed(spark, monkeypatch):
    def stage_spy(*dfs):
        staged_df = stage(*dfs)
        row_counts.append(staged_df.count())
        return staged_df

    row_counts = []
    monkeypatch.setattr(passage_dedup, "stage", stage_spy)
    results = run_passage_dedup(spark, [generate_text(41, 1_000).split()] * 20)
    assert [results[i].n_removed for i in range(20)] == [0] + [1_000] * 19
    assert max(row_counts) < 1_000


def test_hashes_each_text_once_across_multiple_passes(spark, monkeypatch):
    def spaced_words_spy(texts):
        hashed_count.add(len(texts))
        return spaced_words(texts)

    hashed_count = spark.sparkContext.accumulator(0)
    passage = generate_text(42, 70).split()
    words_by_doc = [
        passage[:40],
        passage[30:],
        [],
        passage,
        passage,
        changed(passage, {35}),
    ]
    monkeypatch.setattr(passage_dedup, "spaced_words", spaced_words_spy)
    monkeypatch.setattr(passage_dedup, "_MIN_PASS_BYTES", 2_500)
    results = run_passage_dedup(spark, words_by_doc)
    assert [results[i].n_removed for i in range(len(words_by_doc))] == [
        0,
        0,
        0,
        0,
        70,
        70,
    ]
    assert hashed_count.value == len(words_by_doc)


def test_candidate_search_skips_documents_that_cannot_match(monkeypatch):
    def candidates_spy(query_members, *args):
        searched_ids.extend(query_members["doc_id"].tolist())
        return original_candidates(query_members, *args)

    # Each of the 200 tiles has three texts sharing a seed. In every tenth tile, two also share an edited passage.
    words = np.random.default_rng(0).integers(
        1 << 16, size=(200, 3, 205), dtype=np.uint16
    )
    words[:, :, 100:105] = words[:, :1, 100:105]
    copied_positions = [pos for pos in range(100, 150) if pos not in range(105, 145, 4)]
    words[::10, 1, copied_positions] = words[::10, 0, copied_positions]
    doc_ids = np.arange(600)
    span_fields = {
        "start": 100,
        "seeds": 1,
        "repeats": 0,
        "first_start": 100,
        "is_open": True,
    }
    members = {
        "doc_id": doc_ids,
        **{name: [value] * 600 for name, value in span_fields.items()},
    }
    members |= {
        "band": doc_ids % 2,
        "words": [doc_words.tobytes() for doc_words in words.reshape(600, -1)],
    }
    members = pa.ListArray.from_arrays(
        range(0, 601, 3), pa.record_batch(members).to_struct_array()
    )
    tiles = pa.record_batch({"low": [0] * 200, "high": [1] * 200, "members": members})
    searched_ids = []
    original_candidates = holders._candidates
    monkeypatch.setattr(holders, "_candidates", candidates_spy)
    [result_batch] = holders._search_tiles([tiles], PassageConfig())
    passages = [tuple(row.values())[:4] for row in result_batch.to_pylist()]
    assert passages == [(i + 1, i, 100, 150) for i in range(0, 600, 30)]
    assert searched_ids == list(range(1, 600, 30))


def test_removes_short_passages_down_to_min_identity(spark):
    rng, words_by_doc = random.Random(0), []
    cases = [(size, range(3, size - 2, 6)) for size in (60, 100)] * 30
    # In these cases, the first five words are the only shared seed.
    cases += [(55, range(5, 55, 5))] * 30
    for size in [*range(50, 101)] * 4:
        n_edits = rng.randint(-(-size * 15 // 100), size // 5)
        cases.append((size, rng.sample(range(2, size - 2), n_edits)))
    for case, (size, edit_positions) in enumerate(cases):
        passage = generate_text(5_000 + case, size).split()
        words_by_doc.append(
            [*generate_text(6_000 + case, 20).split(), *passage, "first"]
        )
        words_by_doc.append(
            [
                "second",
                *changed(passage, edit_positions),
                *generate_text(7_000 + case, 20).split(),
            ]
        )
    results = run_passage_dedup(spark, words_by_doc)
    n_fully_removed = sum(
        results[2 * case + 1].n_removed == size for case, (size, _) in enumerate(cases)
    )
    assert n_fully_removed == len(cases)
    assert not any(results[i].n_removed for i in range(0, len(words_by_doc), 2))


def test_keeps_only_first_occurrence_of_frequent_passages(cleaned):
    _, results = cleaned
    # Documents 251 and 341 happen to share a word adjacent to the passage with 112 and 219, respectively.
    expected = dict.fromkeys(range(100, 400), 60) | {100: 0, 251: 61, 341: 61}
    assert {i: results[i].n_removed for i in expected} == expected
    assert results[14].n_removed == 0 and results[15].n_removed == 2_000


def test_handles_edge_case_rows(cleaned):
    texts, results = cleaned
    assert results.keys() == texts.keys()
    assert all(results[i].text == texts[i] for i in (-5, *range(1000, 1007)))
    assert (results[2**62].text, results[2000].text) == ("", "opening ")


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_finds_all_exact_duplicates_without_false_positives(spark):
    words_by_doc = {
        i: text.encode().lower().split()
        for i, text in normalize_texts_by_id(load_sample_rows("documents")).items()
    }
    results = collect_by_id(queries.repeated_passages(spark, supplied("sf0.01")))
    seen = set()
    for doc_id, words in words_by_doc.items():
        passages = json.loads(results[doc_id].passages)
        removed_positions = {
            pos for p in passages for pos in range(p["start"], p["end"])
        }
        windows = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        assert all(
            {i, i + 49} <= removed_positions
            for i, window in enumerate(windows)
            if window in seen
        )
        assert results[doc_id].n_removed == len(removed_positions)
        seen.update(windows)
        for p in passages:
            removed_words = words[p["start"] : p["end"]]
            source_words = words_by_doc[p["source_id"]][
                p["source_start"] : p["source_end"]
            ]
            assert p["source_id"] < doc_id and len(removed_words) >= 50
            assert removed_words == source_words or edit_distance(
                removed_words, source_words
            ) <= 0.25 * len(removed_words)
