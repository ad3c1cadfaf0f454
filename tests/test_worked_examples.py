"""Tests with hand-computed expected results. All messages, names and lab values are synthetic."""

from __future__ import annotations

import json
import re
import time
from datetime import date

from clinicflow.plans.billing import drafts, replies
from clinicflow.plans.bookings import events, metrics
from clinicflow.plans.dashboard.queries import (
    metric_delivery_faults,
    metric_messages_parse,
)
from clinicflow.plans.labs import results
from clinicflow.plans.logs import entries, templates
from clinicflow.plans.patients.queries import patient_directory, patient_field_loss
from clinicflow.sources import schemas
from clinicflow.sources.tables import Table
from tests.awkward_rows import at, event, make_lab_pdf
from tests.support import (
    create_df,
    collect_sorted_rows,
    write_tables,
    capture_write_plans,
)


def make_message_rows(*payloads):
    return [(offset, at(0), payload) for offset, payload in enumerate(payloads)]


def make_event_with_raw_number(key, number):
    return event(**{key: "?"}).replace('"?"', number)


def test_json_with_trailing_content_is_malformed(spark):
    suffixes = [',"end-of-text"] junk', ',"end-of-text"', "]", ",1", " x", " \n"]
    messages_df = create_df(
        spark,
        make_message_rows(*[event() + suffix for suffix in suffixes]),
        "booking_messages",
    )
    classifications = [
        row[1:] for row in collect_sorted_rows(events.classify_messages(messages_df))
    ]
    assert classifications == [("malformed", None, False, False)] * 5 + [
        ("object", "", True, True)
    ]


def test_preserves_decimal_precision_in_events(spark, tmp_path):
    payloads = [
        make_event_with_raw_number("doctorId", number)
        for number in ("0.0005", "12345678.5")
    ]
    ids = ("12345678.5", "123456789012345678.9", "12345678.0")
    payloads += [make_event_with_raw_number("appointmentId", number) for number in ids]
    messages_df = create_df(spark, make_message_rows(*payloads), "booking_messages")
    drafts_df = drafts.preview_invoices(messages_df)[
        "msg_offset", "appointment_id", "amount", "reject_reason"
    ]
    assert [row[1:] for row in collect_sorted_rows(drafts_df)] == [
        ("1", 60, None),
        ("1", None, "amount_overflow"),
        *[(number, 120, None) for number in ids],
    ]
    events_table = Table(spark, tmp_path / "events")
    events.store_typed_events(
        messages_df, events_table, Table(spark, tmp_path / "invalid")
    )
    truncated_ids = [
        id_
        for _, id_ in collect_sorted_rows(
            events_table.read()["msg_offset", "appointment_id"]
        )
    ]
    assert truncated_ids == [1, 1, 12345678, 123456789012345678, 12345678]


def test_preserves_decimal_precision_in_nested_and_long_values(spark):
    long_decimal = "0." + "1234567891" * 5
    expected_by_input = {
        '[0.0005, {"b": 12345678.50, "a": -0.0}, 7, -3]': '[0.0005,{"b":12345678.5,"a":-0.0},7,-3]',
        r'["1.50 \" 2.50\\", 1.5e1, 100.00, true]': r'["1.50 \" 2.50\\",15.0,100.0,true]',
        f"[{'1,' * 50_000}0.0005]": f"[{'1,' * 50_000}0.0005]",
        long_decimal: long_decimal,
    }
    payloads = [
        make_event_with_raw_number("appointmentId", value)
        for value in expected_by_input
    ]
    drafts_df = drafts.preview_invoices(
        create_df(spark, make_message_rows(*payloads), "booking_messages")
    )
    assert [
        id_ for _, id_ in collect_sorted_rows(drafts_df["msg_offset", "appointment_id"])
    ] == [*expected_by_input.values()]


def test_preserves_decimal_precision_in_patient_documents(spark, tmp_path):
    update_request = (1, at(0), schemas.REPLACE_PATIENT_ROUTE, "p", "{}")
    data_dir = write_tables(
        tmp_path, patients=[("p", '{"age":0.0005}')], api_requests=[update_request]
    )
    assert collect_sorted_rows(
        patient_directory(spark, data_dir)["age_text", "age"]
    ) == [("0.0005", 0)]
    assert collect_sorted_rows(patient_field_loss(spark, data_dir)) == [
        (1, "age", "p", "0.0005")
    ]


def test_parses_metric_messages_and_detects_delivery_faults(spark, tmp_path):
    def make_metric_payload(total, metric_type=metrics.METRIC_TYPE):
        fields = {
            "metricType": metric_type,
            "totalEventsCreated": total,
            "avgAppointmentsPerHour": 2,
        }
        return json.dumps(
            {**fields, "windowStartTime": 10, "windowEndTime": 20, "timestamp": "x"}
        )

    totals = [5, 6, 6, 9, 1, "2"]
    messages = make_message_rows(
        *map(make_metric_payload, totals),
        make_metric_payload(50, "Other"),
        "{",
        make_metric_payload(2),
    )
    data_dir = write_tables(tmp_path, metric_messages=messages)
    parsed_rows = collect_sorted_rows(
        metric_messages_parse(spark, data_dir).drop("arrival_ts")
    )
    assert parsed_rows[0] == (0, 5, 2.0, 10, 20, None)
    assert [row[1] for row in parsed_rows] == [5, 6, 6, 9, 1, None, 2]
    faults_df = metric_delivery_faults(spark, data_dir)
    assert collect_sorted_rows(faults_df.drop("arrival_ts")) == [
        (2, 6, "repeated", 0),
        (3, 9, "gap", 2),
    ]


def test_renderer_replies_are_counted_by_outcome(spark):
    render_replies = [
        (1, '{"pdfUrl":"u"}'),
        (1, '{"body":{"pdfUrl":"u"}}'),
        (2, '{"pdfUrl":""}'),
    ]
    render_replies += [(3, '{"errorType":"Timeout"}'), (4, '{"pdfU'), (5, None)]
    rows = [
        (index, offset, at(0), reply)
        for index, (offset, reply) in enumerate(render_replies)
    ]
    assert collect_sorted_rows(
        replies.count_daily_outcomes(create_df(spark, rows, "render_replies"))
    ) == [
        (date(2024, 5, 1), "error", "Timeout", 1, 1),
        (date(2024, 5, 1), "linked", None, 2, 1),
        (date(2024, 5, 1), "no_link", None, 1, 1),
        (date(2024, 5, 1), "unreadable", None, 2, 2),
    ]


def test_reassembles_partial_log_lines_in_linear_time(spark):
    fragments = [f"{number:01000d}" for number in range(16_000)]
    lines = [
        ("u", "c", n, at(0), f"2024-05-01T00:00:00Z stdout P {fragment}")
        for n, fragment in enumerate(fragments)
    ]
    lines.append(("u", "c", len(lines), at(0), "2024-05-01T00:00:00Z stdout F "))
    lines_df = create_df(spark, lines, "log_lines")
    start_time = time.perf_counter()
    assert collect_sorted_rows(
        entries.parse_entries(lines_df)["message", "pieces"]
    ) == [("".join(fragments), 16_001)]
    assert time.perf_counter() - start_time < 25


def test_template_mining_infers_parameters_and_suffixes_without_merging_long_messages(
    spark,
):
    names = "ann bo cy di ed flo".split()
    cities = "ayr bath cork deal ely fife".split()
    long_messages = [f"{word} " * 50 + "end" for word in ("alpha", "omega")]
    messages = [
        f"user {name} from {city}" for name in names for city in cities
    ] + long_messages
    messages += [f"state dump: {' '.join(cities[n:])}" for n in range(6)]
    schema = "line_no int, message string, logged_at timestamp, app string, log_stream string"
    entries_df = create_df(
        spark, [(n, m, at(n), "a", None) for n, m in enumerate(messages)], schema
    )
    templates_df = templates.mine_templates(
        entries_df.selectExpr("*", "'u' AS pod_uid", "'c' AS container")
    )
    assert collect_sorted_rows(templates_df["template", "entries"]) == [
        *[(message, 1) for message in long_messages],
        ("state dump: <...>", 6),
        ("user <*> from <*>", 36),
    ]


def test_detects_variable_suffixes_at_any_depth_without_broadcasting_tokens(
    spark, monkeypatch
):
    prefixes = [
        f"{word} " * size for word, size in zip("abcdefg", (2, 3, 4, 7, 8, 31, 100))
    ]
    suffixes = [f"{word} " * size for size, word in enumerate("vwxyz", 1)]
    messages = [prefix + suffix for prefix in prefixes for suffix in suffixes]
    schema = "line_no int, message string, logged_at timestamp, app string, log_stream string"
    entries_df = create_df(
        spark, [(n, m, at(n), "a", None) for n, m in enumerate(messages)], schema
    )
    plans = capture_write_plans(monkeypatch)
    templates_df = templates.mine_templates(
        entries_df.selectExpr("*", "'u' AS pod_uid", "'c' AS container")
    )
    assert collect_sorted_rows(templates_df["template", "entries"]) == [
        (f"{prefix}<...>", 5) for prefix in prefixes
    ]
    assert plans and not any(
        re.search("BroadcastHashJoin .*(Inner|BuildLeft)", p) for p in plans
    )


def test_every_lab_line_is_parsed_or_reported_as_unparsed(spark):
    lines = [
        "troponin: <0.01 ng/mL",
        "HIV: positive",
        "potassium: 6.9 mmol/L HIGH",
        "WBC: 5.1 10^9/L",
    ]
    report = make_lab_pdf("blood panel 1", *lines, "call back", "hex") + b"%%EOF"
    files = {
        "a.pdf": report.replace(b"(hex)", b"<%b>" % b"iron: 9".hex().encode()),
        "b.pdf": b"%PDF-1.4 %%EOF",
        "c.pdf": b"%PDF-1.4",
        "d.pdf": b"\x89PNG",
    }
    uploads = [
        (f"lab-reports/p/{name}", at(0), content) for name, content in files.items()
    ]
    patients_df = create_df(spark, [("p", "{}")], "patients")
    reports_df = results.parse_reports(
        create_df(spark, uploads, "lab_uploads"), patients_df
    )
    assert [
        row[5:] for row in collect_sorted_rows(results.extract_results(reports_df))
    ] == [
        ("troponin", 0.01, "ng/mL", "<", None, "<0.01 ng/mL"),
        ("HIV", None, None, None, None, "positive"),
        ("potassium", 6.9, "mmol/L", None, "HIGH", "6.9 mmol/L HIGH"),
        ("WBC", 5.1, "10^9/L", None, None, "5.1 10^9/L"),
        ("iron", 9.0, None, None, None, "9"),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(results.find_unparsed_content(reports_df))
    ] == [
        ("unread_line", "call back"),
        ("no_text", None),
        ("cut", None),
        ("not_pdf", None),
    ]
