from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clinicflow.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_rows,
)
from tests.support import create_arrow_table, supplied

BENCHMARK_ITEM = generate_text(7, 30)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_ITEM)], "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    texts = {i: generate_text(i, 300) for i in range(10, 30)}
    texts |= {
        1: "12 34 ###",
        40: apply_random_edits(texts[10], 1, 2),
        41: f"{generate_text(41, 99)} {BENCHMARK_ITEM}",
    }
    # The email address is synthetic.
    texts |= {42: f"{generate_text(42, 99)} someone@example.org"}
    docs_df = documents(
        spark, [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    )
    input_dtypes, removed_ids = docs_df.dtypes, []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = collect_by_id(docs_df), stage(
            apply(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        removed_ids.append(input_rows.keys() - collect_by_id(docs_df).keys())
    assert removed_ids == [{1}, {40}, {41}, set()]

    results = collect_by_id(docs_df)
    assert all(results[i].text == texts[i] for i in range(10, 30))
    assert results[42].text.endswith("[EMAIL]") and results[42].n_chars == len(
        results[42].text
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    } == results.keys()


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, apply
):
    dropped_ids = {"language_id": {-5, 1000, 1001}, "near_dedup": {2**62}}.get(
        name, set()
    )
    result_df = apply(spark, documents(spark, EDGE_CASE_ROWS), data_dir)
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert (
        collect_by_id(per_doc_df).keys()
        == {row[0] for row in EDGE_CASE_ROWS} - {None} - dropped_ids
    )
    assert apply(spark, documents(spark, []), data_dir).collect() == []


def test_end_to_end_run_fills_all_sequences_except_last(spark):
    chunks_df = corpus_pipeline.run(spark, supplied("sf0.001"))
    sequence_lengths = [
        size
        for _, size in sorted(chunks_df.groupBy("sequence_id").sum("length").collect())
    ]
    assert set(sequence_lengths[:-1]) == {2048}
    retention_rate = chunks_df.select("doc_id").distinct().count() / len(
        load_sample_rows("documents", "sf0.001")
    )
    assert 0.75 < retention_rate < 1
