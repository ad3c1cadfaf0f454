"""Tests for auditing and refreshing stored PDFs. Invoices are synthetic; some files are deliberately corrupt."""

from __future__ import annotations

import os
import zlib
from contextlib import closing
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from clinicflow.session import get_shuffle_partitions
from clinicflow.sources import documents
from clinicflow.sources.tables import Table
from tests.support import create_df

URL = "https://files.example/"


def page(id_, patient="é (x)", amount="60.00", status="PENDING", deflated=False):
    lines = [
        "INVOICE",
        f"Invoice ID: {id_}",
        "Date: 2024-01-01",
        f"Patient ID: {patient}",
    ]
    lines += [f"Amount Due: ${amount}", f"Status: {status}"]
    content = " ".join(f"<{line.encode('cp1252').hex()}>Tj" for line in lines).encode()
    stream = zlib.compress(content) if deflated else content
    return b"%PDF-1.4\nstream\n" + stream + b"\nendstream\n%%EOF\n"


def invoice(id_, key, status="PAID", patient="é (x)"):
    return (id_, key, Decimal(60), status, f"{URL}invoices/{key}.pdf", patient, None)


UPLOADS = [
    (seq, f"invoices/{key}.pdf", content)
    for seq, (key, content) in enumerate(
        [
            ("1", page(9, status="PAID")),
            ("1", page(1, deflated=True)),
            ("2", page(2)),
            ("3", page(3)[:-4]),
            ("4", page(44, status="PAID")),
            ("5", page(5, patient="null", amount="6.00")),
            ("7", page(7)),
        ]
    )
]
INVOICES = [
    invoice(1, "1"),
    invoice(2, "2"),
    invoice(3, "2", "PENDING", "other"),
    invoice(4, "3"),
    invoice(5, "4"),
    invoice(6, "5", "paid", None),
    invoice(7, "6"),
]


@pytest.fixture
def tables(spark):
    return create_df(spark, UPLOADS, "invoice_documents"), create_df(
        spark, INVOICES, "invoices"
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_new_file_uses_rename_only_without_hard_link_support(
    tmp_path, monkeypatch, has_links
):
    def raise_permission_error(*_):
        raise PermissionError

    replace_calls, original_replace = [], os.replace
    monkeypatch.setattr(
        os, "replace", lambda *paths: replace_calls.append(original_replace(*paths))
    )
    if not has_links:
        monkeypatch.setattr(os, "link", raise_permission_error)
    with closing(documents._StoreClient(f"file:{tmp_path}")) as client:
        for name, content in [
            ("1", b"%PDF-old"),
            ("2", b"%PDF-other"),
            ("1", b"%PDF-new"),
        ]:
            client.put(f"invoices/{name}.pdf", content)
        assert [client.get(f"invoices/{n}.pdf") for n in "123"] == [
            b"%PDF-new",
            b"%PDF-other",
            None,
        ]
    assert len(replace_calls) == (1 if has_links else 3)


@pytest.mark.parametrize("kind", ["s3", "hdfs"])
def test_put_sets_content_type_and_writes_atomically(monkeypatch, kind):
    def open_output_stream(path, compression, metadata):
        open_calls.append((path, metadata))
        return pa.BufferOutputStream()

    open_calls, moves = [], {}
    fake_fs = SimpleNamespace(
        type_name=kind,
        create_dir=str,
        open_output_stream=open_output_stream,
        move=moves.setdefault,
    )
    monkeypatch.setattr(documents, "open_file_system", lambda uri: (fake_fs, "root"))
    documents._StoreClient(f"{kind}://root").put("invoices/1.pdf", b"%PDF-")
    [(path, metadata)] = open_calls
    assert metadata == {"Content-Type": "application/pdf"}
    assert moves.get(path, path) == "root/invoices/1.pdf" and bool(moves) == (
        kind == "hdfs"
    )


def test_failed_write_preserves_document_and_leaves_no_temp_file(tmp_path):
    with pytest.raises(TypeError), closing(
        documents._StoreClient(f"file:{tmp_path}")
    ) as client:
        client.put("invoices/1.pdf", b"%PDF-old")
        client.put("invoices/1.pdf", object())
    assert sorted(tmp_path.rglob("*")) == [
        tmp_path / "invoices",
        tmp_path / "invoices/1.pdf",
    ]
    assert (tmp_path / "invoices/1.pdf").read_bytes() == b"%PDF-old"


def test_small_input_is_written_by_all_shuffle_partitions(spark, tmp_path):
    keys_df = spark.range(200).selectExpr("concat('invoices/', id) AS object_key")
    store = documents.DocumentStore(spark, str(tmp_path), URL)
    store._store(
        keys_df.groupBy("object_key").count(),
        lambda *_: b"%d" % TaskContext.get().partitionId(),
    )
    partition_ids = [file.read_bytes() for file in (tmp_path / "invoices").iterdir()]
    assert (len(partition_ids), len(set(partition_ids))) == (
        200,
        get_shuffle_partitions(spark),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["invoices"]
