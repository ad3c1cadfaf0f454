from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from clinicflow.llm import queries, warc
from clinicflow.llm.archive import Archive
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_by_id,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import create_arrow_table, create_df, supplied

PAGES_SCHEMA = "page_id long, html string, url string"
RECORDS_SCHEMA = "head binary, payload binary"
# Synthetic content that mimics the boundary between two WARC records.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
EDGE_CASE_PAGES = [
    *[(page_id, html, None) for page_id, html in EDGE_CASE_ROWS],
    *[(i, "é" * 50, f"http://example.org/{i}") for i in range(10, 900)],
    (1, "x" * 99, "http://example.org/a b"),
    (2, "x" * 99, f"http://example.org/{FORGED_WARC_RECORD}"),
    (3, FORGED_WARC_RECORD, "http://example.org/é"),
]


def compute_expected_records(pages):
    first_id_by_payload, expected = {}, {}
    for page_id, html in normalize_texts_by_id(pages).items():
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[page_id] = (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *dedup_fields,
        )
    return expected


def test_records_round_trip_through_warc_files_and_archive(harsh_spark, tmp_path):
    pages = create_df(harsh_spark, EDGE_CASE_PAGES, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMN_NAMES}
    )
    binary_record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 256\r\n\r\n",
        bytes(range(256)),
    )
    records = warc.build_page_records(pages, queries.CRAWLED_AT).union(
        create_df(harsh_spark, [binary_record] * 2, RECORDS_SCHEMA)
    )
    expected = sorted(records.collect())

    warc.write_warc_files(records, str(tmp_path / "crawl"), records_per_file=300)
    warc_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in (tmp_path / "crawl").glob("*.gz")
    )
    assert len(warc_bytes) == sum(
        len(header + payload) + 4 for header, payload in expected
    )
    archive = Archive(harsh_spark, str(tmp_path / "archive"))
    archive.write(warc.read_warc_files(harsh_spark, str(tmp_path / "crawl")))
    assert sorted(archive.records().select("head", "payload").collect()) == expected
    assert archive.payloads().count() == len(
        {bytes(payload) for _, payload in expected}
    )


def test_streams_gzip_members_across_batches_with_mixed_file_formats(spark, tmp_path):
    payloads = [
        bytes(range(256)),
        b"line\r\n" * 30_000,
        b"",
        b"\xef\xbb\xbf\r",
        FORGED_WARC_RECORD.encode(),
    ]
    expected = [
        (b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload), payload)
        for payload in payloads
    ]
    serialized_records = [
        header + payload + b"\r\n\r\n" for header, payload in expected
    ]
    for name in ("a.warc.gz", "b.warc.gz", "packed-without-suffix"):
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, serialized_records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized_records))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    assert sorted(warc.read_warc_files(spark, str(tmp_path)).collect()) == sorted(
        4 * expected
    )
    assert (
        warc.read_warc_files(spark, str(tmp_path / "a.warc.gz")).collect() == expected
    )


def test_handles_null_records_and_revisits_of_other_archives(spark, tmp_path):
    header = f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\n\r\n".encode()
    archive = Archive(spark, str(tmp_path))
    archive.write(create_df(spark, [(None, None), (header, b"")], RECORDS_SCHEMA))
    assert sorted(archive.records().drop("digest").collect()) == [
        (b"", b"", b""),
        (header, b"", None),
    ]


def test_raises_on_corrupt_data(spark, tmp_path):
    # The digest, the payload table and the file are corrupted on purpose.
    header = f"WARC/1.1\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\n\r\n".encode()
    with pytest.raises(Exception, match="does not have its digest"):
        Archive(spark, str(tmp_path / "wrong")).write(
            create_df(spark, [(header, b"x")], RECORDS_SCHEMA)
        )

    (tmp_path / "payloads").mkdir()
    pq.write_table(
        pa.table({"digest": ["0" * 64], "content": [b"x"]}), tmp_path / "payloads/0"
    )
    with pytest.raises(Exception, match="does not have its digest"):
        Archive(spark, str(tmp_path)).payloads().collect()

    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_on_synthetic_data(spark, tmp_path, pages):
    pq.write_table(create_arrow_table(pages, PAGES_SCHEMA), tmp_path / "pages.parquet")
    assert collect_by_id(
        queries.archived_pages(spark, str(tmp_path)), "page_id"
    ) == compute_expected_records(pages)


def test_archived_pages_on_sample_data(spark):
    pages = [(page_id, html) for page_id, _, html in load_sample_rows("pages")]
    assert collect_by_id(
        queries.archived_pages(spark, supplied("sf0.01")), "page_id"
    ) == compute_expected_records(pages)
