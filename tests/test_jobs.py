"""Tests for job side effects: tables, messages, files and quarantined records.

All hashes, names, addresses, log lines and malformed messages are synthetic.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from clinicflow.plans.accounts import users, validation
from clinicflow.plans.billing import upkeep
from clinicflow.plans.bookings import booking, events, metrics
from clinicflow.plans.dashboard import figures
from clinicflow.plans.labs import results
from clinicflow.plans.labs.queries import lab_report_values
from clinicflow.plans.logs import entries, reports, templates
from clinicflow.plans.logs.collecting import collect_logs
from clinicflow.plans.patients import directory, records
from clinicflow.plans.warehouse.export import export_tables
from clinicflow.sources import schemas
from clinicflow.sources.documents import DocumentStore
from clinicflow.sources.exports import (
    ExportFolder,
    export_path,
    read_export,
    stream_export,
)
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.sources.topics import FileTopic, open_exported_topic
from clinicflow.sql_text import load_statement
from clinicflow.streaming import analytics, billing, dashboard, logs, patients
from clinicflow.streaming.job import Job
from tests import awkward_rows
from tests.awkward_rows import at, event
from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    supplied,
)


@pytest.fixture
def read(spark, awkward_dir):
    return lambda name: read_export(spark, awkward_dir, name)


@pytest.fixture
def table(spark, awkward_dir, tmp_path):
    """Return a factory for test tables, each seeded from the export of the same name, if any."""

    def open_table(name):
        target = Table(spark, tmp_path / name)
        return (
            target.adopt(export_path(awkward_dir, name))
            if name in schemas.TABLE_SCHEMAS
            else target
        )

    return open_table


@pytest.fixture
def bookings(spark, awkward_dir):
    return open_exported_topic(spark, awkward_dir, "booking_messages")


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/topic").create()


@pytest.fixture
def job(spark, tmp_path):
    return Job(spark, f"{tmp_path}/job")


@pytest.fixture
def store(spark, tmp_path):
    return DocumentStore(spark, f"{tmp_path}/documents", "https://files.example")


def counts(df, column):
    return Counter(value for (value,) in collect_sorted_rows(df.select(column)))


def test_booking_stores_publishes_and_quarantines_once(read, table, topic, tmp_path):
    for _ in range(2):
        outcomes_df = booking.run_booking(
            read("api_requests"), table("appointments"), topic, tmp_path
        )
    booked_df = outcomes_df.filter("outcome = 'booked'")
    inserted_df = booked_df.select(
        "appointment_id", "patient_id", "doctor_id", "slot_time"
    )
    assert_results_equal(
        table("appointments").read(), read("appointments").union(inserted_df)
    )
    assert [
        json.loads(payload) for *_, payload in collect_sorted_rows(topic.read())
    ] == [
        dict(
            zip(
                events.EVENT_KEYS,
                (events.CREATED_EVENT, id_, patient, doctor, submitted),
            )
        )
        for _, _, id_, patient, doctor, _, submitted in collect_sorted_rows(booked_df)
    ]
    rejected_df = outcomes_df.filter("outcome != 'booked'").select("seq", "outcome")
    assert_results_equal(table("refused").read().select("seq", "outcome"), rejected_df)


def test_registration_is_idempotent_and_does_not_leak_password_hashes(
    read, table, awkward_dir
):
    requests_df = read("api_requests")
    first_success_seq = next(
        r[0] for r in awkward_rows.API_REQUESTS if "fake$new" in (r[4] or "")
    )
    initial_df, incremental_df, replay_df = (
        users.register(table("user_accounts"), batch_df, table("refused"))
        for batch_df in (
            requests_df.filter(f"seq <= {first_success_seq}"),
            requests_df,
            requests_df,
        )
    )
    outcomes_df = initial_df.union(incremental_df).union(replay_df)
    assert_matches_sql(outcomes_df, load_statement("register_users"), awkward_dir)
    new_accounts = [
        (id_, email, "fake$new")
        for _, email, _, id_ in collect_sorted_rows(outcomes_df)
        if id_
    ]
    assert (
        collect_sorted_rows(table("user_accounts").read())
        == awkward_rows.USER_ACCOUNTS + new_accounts
    )
    assert_results_equal(
        table("refused").read(), outcomes_df.filter("user_id IS NULL").drop("user_id")
    )


def test_requests_are_split_into_accepted_and_rejected_tables(read, table):
    validation.sort_requests(read("api_requests"), table("accepted"), table("refused"))
    assert set(counts(table("accepted").read(), "accepted")) == {True}
    assert set(counts(table("refused").read(), "accepted")) == {False}


def test_new_patients_get_unique_uuids_and_invalid_writes_are_rejected(read, table):
    patients_df = records.apply_writes(
        table("patients"), read("api_requests"), table("rejected")
    )
    new_ids = [
        row.id for row in patients_df.filter("startswith(record_ref, 'new:')").collect()
    ]
    assert len(set(new_ids)) == 2
    assert all(str(uuid.UUID(id_, version=4)) == id_ for id_ in new_ids)
    assert counts(table("rejected").read(), "reason") == {
        "bad_body": 5,
        "bad_target": 5,
    }


def test_search_is_literal_and_case_insensitive(read):
    assert collect_sorted_rows(directory.search(read("patients"), "LÉN")) == [
        ("P2", "Ada Lén", "name")
    ]
    assert directory.search(read("patients"), "A%a").isEmpty()


def test_invalid_messages_are_quarantined_with_payload_and_reason(read, table):
    messages_df = read("booking_messages")
    events.store_typed_events(messages_df, table("events"), table("invalid"))
    invalid_df = table("invalid").read()
    assert_results_equal(
        invalid_df.drop("reason"),
        messages_df.join(table("events").read(), "msg_offset", "anti"),
    )
    reasons = set(counts(invalid_df, "reason"))
    assert {"empty", "malformed", "not_object", "missing_keys:time"} < reasons


def test_backfill_overwrites_previous_results(spark, read, table):
    single_message_df = create_df(spark, [(1, at(0), event())], "booking_messages")
    for archive_df in (read("booking_messages"), single_message_df):
        metrics.backfill_metrics(archive_df, table("history"))
    assert table("history").read().count() == 1


def test_metrics_from_latest_offset_are_published_as_json(spark, topic, job, tmp_path):
    output_topic = FileTopic(spark, f"{tmp_path}/results")
    for batch_id in range(2):
        messages = [(2 * batch_id, at(0), event()), (2 * batch_id + 1, at(0), "{")]
        topic.publish(
            create_df(spark, messages, "booking_messages"), WriteToken("test", batch_id)
        )
        query = analytics.start_booking_metrics(topic, output_topic, job, "latest")
        query.awaitTermination()
    assert query.lastProgress.observedMetrics["input"].rejected == 1
    assert [payload for *_, payload in collect_sorted_rows(output_topic.read())] == [
        '{"metricType":"AppointmentAnalytics","totalEventsCreated":1,'
        '"avgAppointmentsPerHour":1000.0,"windowStartTime":1714604400000,'
        '"windowEndTime":1714604400000,"timestamp":1714604400000}'
    ]
    assert collect_sorted_rows(job.quarantine().read().drop("arrival_ts")) == [
        (3, "{", "malformed")
    ]


def test_watermarked_counts_are_final_and_late_events_are_quarantined(
    spark, topic, job, tmp_path
):
    for batch_id, seconds in enumerate([(1, 63), (58, 70), (30, 200)]):
        messages = [
            (10 * batch_id + i, at(1000 * second), event())
            for i, second in enumerate(seconds)
        ]
        topic.publish(
            create_df(spark, messages, "booking_messages"), WriteToken("test", batch_id)
        )
        analytics.start_final_minute_counts(
            topic, f"{tmp_path}/out", job
        ).awaitTermination()
    assert [
        n for *_, n in collect_sorted_rows(Table(spark, f"{tmp_path}/out").read())
    ] == [2, 2]
    assert collect_sorted_rows(job.quarantine().read()["msg_offset", "reason"]) == [
        (20, "late")
    ]


def test_published_updates_reach_running_dashboard(
    spark, read, bookings, topic, job, tmp_path
):
    def read_dashboard_row():
        return tuple(Table(spark, f"{tmp_path}/row").read().first())

    summary_df = figures.summary(spark, appointments=read("appointments"))
    live_job = Job(spark, f"{tmp_path}/live", interval="100 milliseconds")
    overlay_query = dashboard.start_overlay(
        topic, summary_df, f"{tmp_path}/row", live_job
    )
    try:
        assert read_dashboard_row() == (0, len(awkward_rows.APPOINTMENTS), 0, "N/A")
        dashboard.start_updates(bookings, topic, job).awaitTermination()
        time.sleep(0.2)
        overlay_query.processAllAvailable()
        assert read_dashboard_row() == (
            0,
            events.filter_created_messages(bookings.read()).count(),
            0,
            "7",
        )
    finally:
        overlay_query.stop()


def test_summary_defaults_omitted_source_to_zero_and_fails_on_unreadable_source(
    spark, tmp_path
):
    assert collect_sorted_rows(figures.summary(spark)) == [(0, 0, 0, "$0")]
    with pytest.raises(AnalysisException):
        figures.summary(spark, read_export(spark, str(tmp_path), "patients"))


def test_topic_replay_does_not_duplicate_invoices(spark, table, bookings, tmp_path):
    row_counts = []
    for name in ("first", "replay"):
        job = Job(spark, f"{tmp_path}/{name}")
        billing.start_invoicing(
            bookings, table("new").path, None, job, True
        ).awaitTermination()
        row_counts.append(table("new").read().count())
    assert (
        row_counts[0]
        == row_counts[1]
        < counts(job.quarantine().read(), "reason")["already_billed"]
    )


def test_invoicing_preserves_concurrent_payments(
    read, table, bookings, job, monkeypatch
):
    original_insert = upkeep.insert_invoices
    pending_payments = [read("payments")]

    def pay_then_insert(*args):
        if pending_payments:
            upkeep.apply_payments(table("invoices"), pending_payments.pop())
        original_insert(*args)

    monkeypatch.setattr(upkeep, "insert_invoices", pay_then_insert)
    billing.start_invoicing(
        bookings, table("invoices").path, None, job
    ).awaitTermination()
    statuses = dict(collect_sorted_rows(table("invoices").read()["id", "status"]))
    assert (statuses[2], statuses[41]) == ("PAID", "PENDING")


def test_invoice_updates_are_idempotent(read, table):
    def apply_updates():
        upkeep.backfill_patients(table("invoices"), read("appointments"))
        paid_df = upkeep.apply_payments(table("invoices"), read("payments"))
        overdue_df = upkeep.mark_overdue(table("invoices"), date(2024, 5, 1))
        return counts(paid_df.union(overdue_df), "changed")[True], collect_sorted_rows(
            table("invoices").read()
        )

    (first_changes, first_rows), (second_changes, second_rows) = (
        apply_updates(),
        apply_updates(),
    )
    assert (first_changes, second_changes) == (6, 0) and first_rows == second_rows


def test_constraints_reject_invalid_rows_and_default_created_at(spark):
    rows = [
        ("1", "1.005", "PAID"),
        (None, "1", "PAID"),
        ("3", "1e9", "PAID"),
        ("4", "1", None),
    ]
    schema = "appointment_id string, amount string, status string, patient_id string"
    df = create_df(spark, [(*row, None) for row in rows], schema)
    now = datetime(2024, 5, 1, tzinfo=UTC)
    valid_df, rejected_df = upkeep.enforce_constraints(df, now)
    assert [
        (str(a), ts) for a, ts in collect_sorted_rows(valid_df["amount", "created_at"])
    ] == [("1.01", now)]
    assert set(counts(rejected_df, "reason")) == {
        "no_appointment_id",
        "amount_overflow",
        "no_status",
    }


def test_export_overwrites_tables_and_excludes_password_hashes(
    spark, read, awkward_dir, tmp_path
):
    for data_dir in (supplied("sf0.001"), awkward_dir):
        export_tables(ExportFolder(spark, data_dir), str(tmp_path))
    for name in ("appointments", "invoices", "user_accounts"):
        exported_df = Table(spark, tmp_path / name).read()
        assert_results_equal(
            exported_df.drop("period"), read(name).drop("password_hash")
        )
    assert list(tmp_path.glob("appointments/*/period=2042-11"))


def test_log_store_filters_by_label_and_date(
    spark, read, awkward_dir, job, tmp_path, capsys
):
    lines_path = export_path(awkward_dir, "log_lines")
    store_path = f"{tmp_path}/store"
    logs.start_log_ingest(
        lines_path, read("pods"), store_path, job, timedelta(days=6)
    ).awaitTermination()
    expired_df = (
        job.quarantine().read().filter("pod_uid = 'u1'").select("message", "reason")
    )
    assert collect_sorted_rows(expired_df) == [
        ("exactly a week old", "too_old"),
        ("too old", "too_old"),
    ]

    day = date(2024, 4, 22)
    labels = {"node": "node-1", "log_stream": "stderr"}
    selected_df = reports.select_entries(
        Table(spark, store_path).read(), labels, day, day
    )
    assert selected_df.count() == 2
    archived_df = reports.select_from_archive(
        read("log_lines"), read("pods"), labels, day, day
    )
    assert_results_equal(selected_df, archived_df)
    selected_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*log_date#\d+ >= 2024-04-22", capsys.readouterr().out
    )
    with pytest.raises(ValueError):
        reports.select_entries(selected_df, {"message": "x"})


def test_log_entry_is_reassembled_across_rotated_files(spark, read, job, tmp_path):
    container_dir = tmp_path / "pods" / "default_billing-1_u1" / "billing"
    container_dir.mkdir(parents=True)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    store_path = f"{tmp_path}/store"
    for text in (f"{now} stdout F one\n{now} stdout P t\n", f"{now} stdout F wo\n"):
        (container_dir / "0.log").write_text(text)
        collect_logs(
            spark, f"{tmp_path}/pods", f"{tmp_path}/lines", job.table("unread")
        )
        logs.start_log_ingest(
            f"{tmp_path}/lines", read("pods"), store_path, job
        ).awaitTermination()
        (container_dir / "0.log").rename(container_dir / "0.log.20240420-101010")
    stored_df = Table(spark, store_path).read()["message", "app"]
    assert collect_sorted_rows(stored_df) == [
        ("one", "billing-service"),
        ("two", "billing-service"),
    ]


def test_repeated_log_lines_are_deduplicated(spark):
    lines = [("u", "c", 1, at(0), "2024-05-01T00:00:00Z stdout P a")] * 500
    lines.append(("u", "c", 2, at(0), "2024-05-01T00:00:00Z stdout F b"))
    parsed_df = entries.parse_entries(create_df(spark, lines, "log_lines"))
    assert collect_sorted_rows(parsed_df["message", "pieces"]) == [("ab", 2)]


def test_index_rebuild_overwrites_only_selected_dates(read, tmp_path):
    stored_df = entries.build_stored_entries(read("log_lines"), read("pods"))
    before_df = reports.rebuild_index(stored_df, str(tmp_path)).read()
    days = [date(2024, 4, 20), date(2024, 4, 23)]
    after_df = reports.rebuild_index(
        stored_df.filter("pod_uid = 'u2'"), str(tmp_path), days
    ).read()
    assert_results_equal(
        after_df, before_df.filter("pod_uid = 'u2' OR day(log_date) NOT IN (20, 23)")
    )


def test_templates_mask_values_infer_wildcards_and_flag_rare_lines(spark):
    messages = [
        f"sent {n} bytes to 192.0.2.{n} for {uuid.uuid4()}\n" for n in range(30)
    ]
    messages += [f"user {name} signed in" for name in "ann bo cy di ed flo".split()]
    messages += [
        "cache warm",
        '{"level":"info","msg":"cache warm"}',
        "cache cold",
        "cache \t cold",
    ]
    messages += ["disk on fire", "", ""]
    schema = "line_no int, message string, logged_at timestamp, app string, log_stream string"
    df = create_df(
        spark, [(n, m, at(n), None, None) for n, m in enumerate(messages)], schema
    )
    templates_df = templates.mine_templates(
        df.selectExpr("*", "'u' AS pod_uid", "'c' AS container")
    )
    assert collect_sorted_rows(templates_df["template", "entries", "rare"]) == [
        ("", 2, False),
        ("cache cold", 2, False),
        ("cache warm", 1, True),
        ("cache warm level=<*>", 1, True),
        ("disk on fire", 1, True),
        ("sent <n> bytes to <ip> for <id>", 30, False),
        ("user <*> signed in", 6, False),
    ]


def test_only_currently_attached_reports_are_listed_per_patient(
    spark, table, awkward_dir, job
):
    uploads_df = stream_export(spark, awkward_dir, "lab_uploads")
    paths = [table(name).path for name in ("patients", "reports", "attachments")]
    patients.start_lab_ingest(uploads_df, *paths, job).awaitTermination()
    attached_df = patients.get_attached_reports(table("attachments"))[
        "patient_id", "file_name"
    ]
    assert collect_sorted_rows(attached_df) == [
        ("p1", "a.pdf"),
        ("p1", "résumé #.png"),
        ("p2", "copy.pdf"),
        ("p2", "tie.pdf"),
    ]


def test_lab_results_update_patient_documents_idempotently(read, table):
    for _ in range(2):
        results.record_results(
            read("lab_uploads"), *map(table, ("patients", "results", "unread"))
        )
    assert collect_sorted_rows(
        table("results").read()["patient_id", "panel", "marker", "value", "unit"]
    ) == [
        ("p1", "blood", "iron", 9.0, "umol/L"),
        ("p1", "blood", "marker A", -2.5, None),
        ("p1", "blood", "marker A", 7.5, None),
        ("p2", "blood", "iron", 9.0, "umol/L"),
        ("p2", "blood", "marker A", 7.5, None),
    ]
    docs_before = dict(awkward_rows.PATIENTS)
    docs_after = dict(collect_sorted_rows(table("patients").read()))
    for patient_id, marker_a in [("p1", -2.5), ("p2", 7.5)]:
        document = json.loads(docs_after.pop(patient_id))
        latest_results = [
            (item["marker"], item["value"])
            for item in document.pop(results.RESULTS_FIELD)
        ]
        assert latest_results == [("iron", 9), ("marker A", marker_a)]
        assert document == json.loads(docs_before.pop(patient_id))
    assert docs_after == docs_before


def test_all_markers_are_extracted_from_sample_reports(spark):
    uploads_sql = f"FROM ({load_statement('current_uploads')}) WHERE patient_id IN (SELECT id FROM patients)"
    expected = sorted(
        (upload["object_key"], marker.decode(), float(value))
        for upload in run_sql(uploads_sql, supplied("sf0.01")).to_pylist()
        for marker, value in re.findall(
            rb"\((marker \w): ([\d.]+)\)", upload["file_bytes"]
        )
    )
    actual_df = lab_report_values(spark, supplied("sf0.01"))
    assert (
        expected
        and collect_sorted_rows(actual_df["object_key", "marker", "value"]) == expected
    )
