from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest

from clinicflow.llm.cli import main
from clinicflow.llm.queries import VOCABULARY_FILE
from clinicflow.llm.tokenizing import vocabulary_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_arrow_table

# The email address is synthetic.
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200),
    3: f"{generate_text(3, 200)} someone@example.org",
    4: "12 ###",
}


@pytest.fixture
def run(spark, tmp_path):
    docs_path = tmp_path / "docs.parquet"
    output_path = tmp_path / "out"
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in TEXTS.items()]
    pq.write_table(create_arrow_table(rows, DOCUMENTS_SCHEMA), docs_path)

    def run_job(*args, key="doc_id"):
        main([*args, f"--docs={docs_path}", f"--out={output_path}"])
        return {row[key]: row for row in pq.read_table(output_path).to_pylist()}

    return run_job


@pytest.mark.parametrize("job, dropped", [("identify-language", 4), ("deduplicate", 2)])
def test_filter_jobs_drop_expected_document(run, job, dropped):
    assert run(job).keys() == TEXTS.keys() - {dropped}


def test_decontaminate(run, tmp_path):
    benchmark_path = tmp_path / "items.parquet"
    pq.write_table(
        create_arrow_table([(1, generate_text(3, 30))], "item_id long, text string"),
        benchmark_path,
    )
    assert run("decontaminate", f"--benchmark={benchmark_path}").keys() == {1, 2, 4}


@pytest.mark.parametrize(
    "job, cuts", [("remove-passages", "passages"), ("remove-windows", "spans")]
)
def test_removes_text_only_from_duplicate_document(run, job, cuts):
    assert [doc_id for doc_id, row in run(job).items() if row[cuts]] == [2]


def test_hide_personal_data(run):
    rows = run("hide-personal-data")
    assert rows[3]["text"].endswith("[EMAIL]") and rows[1]["text"] == TEXTS[1]


def test_fingerprints_are_written_and_never_overwritten(run):
    rows = run("fingerprint", "--fraction=1")
    assert rows[1]["sketch"] == rows[2]["sketch"] and len(rows[1]["sketch"]) == 196
    with pytest.raises(Exception, match="already exists"):
        run("fingerprint")


def test_shard(run):
    rows = run("shard", "--by=lang,n_chars", "--target-bytes=3000")
    assert rows.keys() == TEXTS.keys() and {row["shard"] for row in rows.values()} == {
        0,
        1,
    }


def test_pack(run):
    options = [
        f"--vocabulary={vocabulary_path(VOCABULARY_FILE)}",
        "--end-id=1",
        "--pad-id=0",
        "--length=64",
    ]
    sequences = run("pack", *options, key="sequence_id")
    assert {sequences[i]["tokens"] for i in range(len(sequences) - 1)} == {64}


def test_store_and_restore_crawl_round_trip(spark, tmp_path):
    warc_bytes = 2 * b"WARC/1.1\r\nContent-Length: 4\r\n\r\npage\r\n\r\n"
    (tmp_path / "crawl.warc").write_bytes(warc_bytes)
    main(["store-crawl", f"--crawl={tmp_path}/crawl.warc", f"--out={tmp_path}/archive"])
    main(["restore-crawl", f"--archive={tmp_path}/archive", f"--out={tmp_path}/out"])
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
        )
        == warc_bytes
    )
