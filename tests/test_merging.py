"""Tests for merging duplicate patient records. All names and contact details are synthetic."""

from __future__ import annotations

import json

import pytest

from clinicflow.plans.patients.merging import merge_patients, build_merge_report
from clinicflow.sources.tables import Table
from tests.support import create_df, collect_sorted_rows

PATIENT_DOCUMENTS = {
    "a": {"name": "Ann Lee", "age": 30, "phone": "1", "gender": "", "notes": None},
    "b": {
        "name": " ann lee",
        "age": 30.0,
        "phone": "1",
        "email": "A@x.example",
        "gender": None,
    },
    "c": {
        "name": "Anne Lee",
        "age": 30,
        "email": "a@x.example",
        "gender": "f",
        "tags": [{"k": 1}],
    },
    "d": {"name": "Ann Lee", "age": 30, "phone": "2"},
    "e": {"name": "Bo Ek", "age": 30, "phone": "1"},
    "f": {"name": "Ann Lee", "age": 31, "phone": "1"},
}


def test_transitive_duplicates_are_merged_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def open_tables():
        return [
            Table(spark, tmp_path / name)
            for name in ("patients", "visits", "bills", "merges")
        ]

    original_df = create_df(
        spark,
        [(id_, json.dumps(doc)) for id_, doc in PATIENT_DOCUMENTS.items()],
        "patients",
    )
    patients, appointments, invoices, merges = open_tables()
    patients.replace(original_df)
    for table, patient_ids in (
        (appointments, ["a", "b", "b", "B", None]),
        (invoices, ["c", "d"]),
    ):
        table.replace(
            create_df(
                spark, list(enumerate(patient_ids)), "id bigint, patient_id string"
            )
        )
    monkeypatch.setattr(invoices, "replace", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_patients(patients, appointments, invoices, merges)

    patients, appointments, invoices, merges = open_tables()
    merge_patients(patients, appointments, invoices, merges)
    assert collect_sorted_rows(build_merge_report(original_df, merges.read())) == [
        ("a", "a", "", 0, 0),
        ("b", "a", "email", 2, 0),
        ("c", "a", "gender,tags", 0, 1),
        *[(id_, id_, "", 0, 0) for id_ in "def"],
    ]
    assert [
        patient_id for _, patient_id in collect_sorted_rows(appointments.read())
    ] == ["a", "a", "a", "B", None]
    assert [patient_id for _, patient_id in collect_sorted_rows(invoices.read())] == [
        "a",
        "d",
    ]
    merged_doc = PATIENT_DOCUMENTS["a"] | {
        "email": "A@x.example",
        "gender": "f",
        "tags": [{"k": 1}],
    }
    stored_docs = {
        id_: json.loads(doc) for id_, doc in collect_sorted_rows(patients.read())
    }
    assert stored_docs == {
        "a": merged_doc,
        **{id_: PATIENT_DOCUMENTS[id_] for id_ in "def"},
    }
    assert (
        json.loads(dict(collect_sorted_rows(merges.read()["id", "doc"]))["c"])
        == PATIENT_DOCUMENTS["c"]
    )
