from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinicflow.llm import queries
from clinicflow.llm.packing import assemble_sequences, pack_documents
from clinicflow.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import supplied

EDGE_CASE_FRAGMENTS = [*"aZ.,' \n\t\r1é́  Σİ😀\0", "'s", "<|endoftext|>", "...", "^"]


def compute_expected_packing(rows, vocabulary, eos_id, seq_len):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    chunks = []
    position = 0
    for doc_id, text in normalize_texts_by_id(rows).items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        start = 0
        while start < len(token_ids):
            chunk = token_ids[start : start + seq_len - position % seq_len]
            chunk_bytes = np.array(chunk, "<u4").tobytes()
            chunks.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    len(token_ids),
                    *divmod(position, seq_len),
                    chunk_bytes,
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    return chunks


@pytest.fixture(scope="module")
def encoders(spark):
    return [
        Encoder(spark, vocabulary_path(queries.VOCABULARY_FILE), per_word)
        for per_word in (True, False)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word_output, full_text_output = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert [array.tolist() for array in per_word_output] == [
        array.tolist() for array in full_text_output
    ]


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_packs_and_assembles_edge_case_rows(spark, vocabulary):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoder = Encoder(
        session, vocabulary_path(vocabulary), vocabulary == queries.VOCABULARY_FILE
    )
    chunks_df = pack_documents(
        documents(session, EDGE_CASE_ROWS), encoder, end_id=7, length=1_000
    )
    expected = compute_expected_packing(EDGE_CASE_ROWS, vocabulary, 7, 1_000)
    assert sorted(map(tuple, chunks_df.collect())) == expected

    sequences = sorted(assemble_sequences(chunks_df, pad_id=9, length=1_000).collect())
    token_bytes = b"".join(chunk[-1] for chunk in expected)
    padding = (9).to_bytes(4, "little") * (-len(token_bytes) // 4 % 1_000)
    assert b"".join(row.ids for row in sequences) == token_bytes + padding
    assert [(b.doc_id, b.start) for row in sequences for b in row.boundaries] == [
        chunk[:2] for chunk in expected
    ]


def test_sequence_with_power_of_two_length_is_not_padded(spark, encoders):
    chunks_df = pack_documents(
        documents(spark, [(1, "the cat"), (2, None)]), encoders[0], end_id=1
    )
    assert len(assemble_sequences(chunks_df, pad_id=0).first().ids) == 4 * 4


def test_empty_input(spark, encoders):
    assert pack_documents(documents(spark, []), encoders[0], end_id=1).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    chunks = compute_expected_packing(
        load_sample_rows("documents"), queries.VOCABULARY_FILE, 1, 2048
    )
    expected = [(*chunk[:3], zlib.crc32(chunk[6]), *chunk[3:6]) for chunk in chunks]
    assert (
        sorted(queries.packed_pieces(spark, supplied("sf0.01")).collect()) == expected
    )
