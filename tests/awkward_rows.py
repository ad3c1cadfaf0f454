"""A small clinic dataset in which every row covers an edge case.

All names, contacts, hashes and corrupted texts are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

BASE_TIME = datetime(2024, 5, 1, 23, 0)
ABSENT = object()


def at(milliseconds: float) -> datetime:
    return BASE_TIME + timedelta(milliseconds=milliseconds)


def body(**fields: object) -> str:
    present_fields = {
        key: value for key, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, separators=(",", ":"), ensure_ascii=False)


def event(appointment_id: object = 1, **overrides: object) -> str:
    defaults = {
        "event": "AppointmentCreated",
        "appointmentId": appointment_id,
        "patientId": "p1",
        "doctorId": "7",
        "time": "2024-05-07T16:30",
    }
    return body(**{**defaults, **overrides})


DOCTOR_IDS = [
    *(
        "7",
        "007",
        "7 ",
        "d1",
        "0",
        "-0",
        "",
        " 3",
        "\xa08",
        "\u20039",
        "3.9",
        "+4",
        "12abc",
    ),
    *(
        "-9",
        "1e3",
        "0x1A",
        "-0X1a",
        "0x",
        "0xg",
        "0x" + "f" * 20,
        "0x" + "0" * 30 + "2",
        "٣",
    ),
    *("9999994", "9999995", "9" * 45, "ALL", "null", "\uffee", "😀", None),
]

_BOOKING_PAYLOADS = [
    *[event(100 + i, doctorId=doctor_id) for i, doctor_id in enumerate(DOCTOR_IDS)],
    *[
        event(2, doctorId=doctor_id)
        for doctor_id in (7, 3.9, True, ["7"], {"a": 1}, "[7]", ABSENT)
    ],
    *[
        event(id_)
        for id_ in (12, "12", " 12 ", "012", -3.75, "4.5", True, "true", False, None)
    ],
    *[
        event(id_)
        for id_ in ("", "../../x", "a/b", "é" * 255, "x" * 256, [5], {"n": 5}, ABSENT)
    ],
    *[
        event(3, patientId=p)
        for p in ("y" * 256, None, "", 'Zoë "(1)\\ 漢\n', {"r": 1}, ABSENT)
    ],
    *[
        event(4, event=event_type)
        for event_type in ("Other", "appointmentcreated", None, ["x"], ABSENT)
    ],
    *[event(5, time=ABSENT), event(5, time=[]), event(6, extra={"doctorId": "1"})],
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{event()}]",
        event()[:-9],
        f"\n {event(9)} ",
    ],
    *[
        event().replace('"', "'"),
        event() + " x",
        event() + "]",
        event() * 2,
        f"{event()},1",
    ],
    *[event()[:-1] + ',"time":1}', event(8).replace("Created", "\\u0043reated")],
]
# Boundary values for the rate's floor, the window end and the out-of-order tolerance.
_ARRIVAL_TIMES_MS = [
    0,
    1_000,
    3_600,
    3_600_000,
    3_600_000.9,
    3_600_001,
    3_595_001,
    3_595_000,
    -90_000_000,
]

BOOKING_MESSAGES = [
    *[(2**32 + i, at(ms), event(2)) for i, ms in enumerate(_ARRIVAL_TIMES_MS)],
    *[
        (2**40 + 3 * i, at(7_200_001 + i // 2 * 1_200_000 - i % 5 * 9_000), payload)
        for i, payload in enumerate(_BOOKING_PAYLOADS)
    ],
    *[(2**41 + i, at(21 * 86_400_000), event(20)) for i in range(9)],
]


def _make_metric_payload(
    total: object, rate: object = 1.25, kind: str = "AppointmentAnalytics"
) -> str:
    return body(
        metricType=kind,
        totalEventsCreated=total,
        avgAppointmentsPerHour=rate,
        windowStartTime=1.5,
        windowEndTime=2**63,
        timestamp=3,
    )


def _make_analytics_update_payload(total: object, doctor_id: object) -> str:
    return body(
        type="analytics-update", totalAppointments=total, popularDoctor=doctor_id
    )


METRIC_MESSAGES = [
    (10 * i, at(i // 2 * 5_000_000 - i % 3 * 4_000_000), payload)
    for i, payload in enumerate(
        [
            *[
                _make_metric_payload(5),
                _make_metric_payload(5, 9),
                _make_metric_payload(1, kind="QueueDepth"),
                _make_metric_payload(6, "7"),
            ],
            *[
                _make_metric_payload(2, None),
                _make_metric_payload("1"),
                _make_metric_payload(1.5),
                _make_metric_payload(1),
                _make_metric_payload(0),
                _make_metric_payload(8),
            ],
            *[
                _make_analytics_update_payload(4, "d4"),
                _make_analytics_update_payload(-6, 7),
                _make_analytics_update_payload(0, " "),
                _make_analytics_update_payload("9", ""),
            ],
            *[
                _make_analytics_update_payload(2**63, None),
                _make_metric_payload(1_234_567, 1234.25),
                _make_analytics_update_payload(2.5, ABSENT),
            ],
            *[None, "", " ", "{}", _make_metric_payload(9)[:-1]],
        ]
    )
]

_REPLIES = [
    (0, 0, body(pdfUrl="https://x.example/1")),
    (0, 0, body(errorType="Busy")),
    (1, 61_000, body(pdfUrl="", body={"pdfUrl": "https://x.example/2"})),
    (2, 63_600.001, body(body=body(pdfUrl="https://x.example/3"))),
    (3, 3_599_999, body(pdfUrl=7, body={"pdfUrl": None})),
    (4, 3_600_009, None),
    (4, 3_600_002.8, body(pdfUrl="top", body={"pdfUrl": "inner"})),
    (5, 3_600_001, '{"pdfUrl":"cut'),
    (77, 5, body(pdfUrl="https://x.example/4")),
]
RENDER_REPLIES = [
    (i, 2**32 + message_index, at(ms), payload)
    for i, (message_index, ms, payload) in enumerate(_REPLIES)
]

APPOINTMENTS = [
    (1, "p1", "7", datetime(2024, 3, 10, 2, 30)),
    (2, "p1", "7", datetime(2024, 4, 9, 2, 30)),
    (3, "p1", "8", datetime(2024, 5, 9, 2, 30, 0, 1)),
    (4, "p1", "", datetime(2024, 5, 9, 2, 30, 0, 1)),
    (5, "p1", "7", None),
    (6, "p1", "7", datetime(2024, 7, 1)),
    (7, "p2", "7", datetime(2024, 7, 1)),
    (8, None, "7", datetime(2024, 7, 1)),
    (9, "", None, datetime(2024, 7, 4, 12, 0)),
    (10, " P2 ", None, datetime(2042, 11, 2, 1, 30)),
    (12, "p2", "9", datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    (13, 'Zoë "1"\\\t\x01😀', "9", datetime(2024, 6, 30, 23, 59, 59)),
    (20, "p1", "7", None),
    *[
        (100 + i, "p1" if i % 2 else "walk-in", doctor_id, at(i * 40_000_000))
        for i, doctor_id in enumerate(DOCTOR_IDS)
    ],
]

INVOICES = [
    (id_, appointment_id, Decimal(amount), status, url, patient_id, created_at)
    for id_, appointment_id, amount, status, url, patient_id, created_at in [
        (1, "1", "120.00", "PENDING", None, None, datetime(2024, 3, 31, 23, 59, 59)),
        (2, "2", "120.00", "PENDING", "", "", datetime(2024, 4, 1)),
        (3, "2", "1234.50", "PAID", None, "p2", datetime(2024, 4, 1, 0, 0, 1)),
        (4, "2", "0.00", "PAID", "https://x.example/2", "p1", None),
        (5, "012", "-40.00", "OVERDUE", None, None, datetime(2024, 1, 31)),
        (6, "12", "99999999.99", "paid", " ", None, datetime(2024, 2, 1)),
        (7, "../up", "60.00", "PENDING ", "", "0", None),
        (8, "8", "60.00", "PENDING", "https://x.example/8", "", datetime(2024, 6, 1)),
        (9, "9", "60.00", "PENDING", None, "P1", datetime(2024, 3, 2)),
        (10, "9", "60.00", "VOID", None, " ", datetime(2024, 3, 1)),
        (11, "3 ", "0.10", "PENDING", None, None, None),
        (
            40,
            "124",
            "10.00",
            "PENDING",
            "https://x.example/124",
            "walk-in",
            datetime(2024, 2, 1),
        ),
    ]
]

PAYMENTS = [
    (2, datetime(2024, 5, 1)),
    (2, datetime(2024, 5, 1)),
    (3, datetime(2024, 4, 2)),
    (3, datetime(2024, 6, 3)),
    (3, datetime(2024, 6, 3)),
    (5, datetime(2024, 1, 1)),
    (7, datetime(2024, 6, 3)),
    (99, datetime(2024, 4, 2)),
    (None, datetime(2024, 6, 30)),
]

PATIENTS = [
    (
        "p1",
        body(
            name="Ada Linn",
            age=41,
            gender="Female",
            phone="1",
            tags=["a"],
            insured=False,
        ),
    ),
    (
        "p2",
        body(
            name=" ADA LIN ",
            age=41.0,
            gender="female",
            phone=" 1 ",
            email="A@x.example",
        ),
    ),
    (
        "P2",
        body(
            name="Ada Lén",
            age=41,
            email="a@x.example ",
            phone="2",
            address={"z": 1, "a": 2},
        ),
    ),
    ("p3", body(name="ada lin", age=41, email="2", condition="Gout")),
    ("p4", body(name="Ada Lin", age="41 years", phone=2, email=" ", gender=["Male"])),
    (
        "p5-adamant",
        body(name={"first": "Ada"}, age=17.9, phone="2", email="", gender=None),
    ),
    ("p6", body(name="😀", age=120.5, Name="Case")),
    ("p7", body(name="x", age=120.5, gender="Other")),
    ("p8", body(name=" ", age=120.5)),
    ("p9", body(name="", age=-0.5)),
    ("ADA", body(name="Nada", age="0x")),
    ("q1", body(age=2**31)),
    ("q2", body(age=" -0x10z")),
    ("q3", '[{"name":"Ada"}]'),
    ("q4", '{"name":"Ada"'),
    ("q5", '{"name":"Ada","name":"Eve"}'),
]

USER_ACCOUNTS = [
    (1, "a@x.example", "fake$1"),
    (2, "A@x.example ", None),
    (3, "a@x.example", "fake$3"),
    (4, None, "fake$4"),
    (5, " ", "fake$5"),
    (6, "", "fake$6"),
    (9, "É@x.example", "fake$9"),
    (10, "é@x.example", "fake$10"),
]

APPOINTMENT_TIMES = [
    *(
        "2024-07-04T09:30",
        "2024-07-04 09:30:15",
        "2024-03-10T02:30:00.123456789Z",
        "2024-07-04",
    ),
    *(
        "2024-07-04T09:30-05:00",
        "2024-09-31T09:00",
        "2024-02-29T24:00",
        "2024-07-04T09:30\n",
    ),
    *(
        " 2024-07-04T09:30",
        "2024-7-4T9:30",
        "2024-07-04T09:30:60",
        "soon",
        " ",
        "",
        None,
        5,
    ),
]
_MALFORMED_PAYLOADS = [None, "", "[]", '{"id":"p1"', "null"]
_LOGIN_PAYLOADS = [
    *[body(email=email, passwordHash="") for email in ("b@x.example", "a@x.example")],
    body(email="b@x.example", passwordHash="f" * 256),
    *[
        body(email=email, passwordHash="fake$new")
        for email in (
            "b@x.example",
            "b@x.example",
            "B@x.example",
            "a@x.example",
            " ",
            0,
            None,
        )
    ],
    *_MALFORMED_PAYLOADS,
]
_REQUESTS = [
    *[
        ("POST /appointments", None, body(patientId="p1", doctorId="7", time=t))
        for t in APPOINTMENT_TIMES
    ],
    *[
        (
            "POST /appointments",
            None,
            body(patientId=patient_id, doctorId=doctor_id, time=APPOINTMENT_TIMES[0]),
        )
        for patient_id, doctor_id in [
            (0, False),
            ("😀" * 255, "9" * 45),
            ("p", "d" * 256),
            (ABSENT, "1"),
        ]
    ],
    *[("POST /appointments", None, payload) for payload in _MALFORMED_PAYLOADS],
    *[("POST /patients", None, body(name="New", age=0))] * 2,
    *[
        ("POST /patients", "p3", body(id=id_, age=None))
        for id_ in ("p1", "fresh", "", None, 5)
    ],
    *[
        ("PATCH /patients/:id", path_id, payload)
        for path_id, payload in [
            ("P2", ' {"name": "", "AGE": 3, "phone": null} '),
            ("P2", "{}"),
            ("P2", "{}"),
            ("p2", body(id="p1", name="Moved")),
            ("q3", body(age=1)),
            ("q5", body(age=1)),
            ("nobody", body(name=False)),
            ("nobody", body(age=2)),
            ("", "{}"),
            (None, "{}"),
            *[("p4", payload) for payload in _MALFORMED_PAYLOADS],
        ]
    ],
    *[
        ("GET /patients/:id", id_, None)
        for id_ in ("p1", "p1", "P1", "p1 ", "q4", "", None)
    ],
    *[
        (route, None, payload)
        for route in ("POST /register", "POST /login")
        for payload in _LOGIN_PAYLOADS
    ],
    ("GET /", None, None),
]
API_REQUESTS = [
    (2 * i + 1, at(i * 700_000 - i % 4 * 900_000), *request)
    for i, request in enumerate(_REQUESTS)
]

INGESTED_AT = datetime(2024, 4, 25)
_RAW_LOG_LINES = [
    "2024-04-18T00:00:00.000000999Z stdout F exactly a week old",
    "2024-04-17T23:59:59.999999Z stdout F too old",
    "2024-04-20T10:00:00Z stdout P appoint",
    "2024-04-20T10:00:01Z stderr P other ",
    "no format appointment=1",
    "2024-04-20T10:00:02Z stdout P ment=2 appointment=02 ",
    "2024-04-31T10:00:02Z stdout F no such day",
    "2024-04-20T10:00:03+02:00 stdout F appointment=2 Appointment=3 appointment=",
    "2024-04-20t10:00:04z stderr F stream ✔",
    "2024-04-20T10:00:05Z stdout F ",
    "2024-04-20T10:00:05Z stdout F",
    "2024-04-20T10:00:05Z  stdout F two spaces",
    "",
    '2024-04-20T10:00:06Z stdout P {"log":"wrapped\\n",',
    '2024-04-20T10:00:07Z stdout F "stream":"stderr"}',
    '2024-04-20T10:00:08Z stdout F {"log":7,"stream":""}',
    '2024-04-20T10:00:08Z stdout F {"log":"a"} trailing',
    '{"log":"bare wrapper","stream":null}',
    *[
        f"2024-04-21T23:{minute}:30Z stderr F burst {minute}"
        for minute in (58, 57, 57, 59)
    ],
    "2024-04-22T00:00:30Z stderr F burst across midnight\nsecond line",
    "2024-04-22T00:01:30.000001Z stderr F just apart",
    *[f"2024-04-23T10:00:00Z stdout P piece {i};" for i in range(40)],
    "2024-04-23T10:00:01Z stdout F end",
    "2024-04-23T10:00:02Z stdout P never ",
    "2024-04-23T10:00:02Z stdout P finished",
]
_LOG_SOURCES = [
    ("u1", "billing", None),
    ("u1", "POD", 4),
    ("u2", "pod", 24),
    ("gone", "billing", 4),
]
LOG_LINES = [
    (pod, container, 5 * i, INGESTED_AT, line)
    for pod, container, max_lines in _LOG_SOURCES
    for i, line in enumerate(_RAW_LOG_LINES[:max_lines])
    for _ in range(2 if i % 5 == 2 else 1)
]

PODS = [
    ("u1", "billing", "default", "billing-1", "node-1", "billing-service"),
    ("u1", "billing", "default", "billing-1", "node-1", "billing-service"),
    ("u1", "POD", "default", "billing-1", "node-1", "billing-service"),
    ("u2", "pod", "staging", "tool-1", None, None),
]


def make_lab_pdf(*lines: str) -> bytes:
    text_operators = " ".join(f"({line}) '" for line in lines)
    return f"%PDF-1.4\nstream\nBT {text_operators} ET\nendstream\n".encode()


_BLOOD_PANEL_PDF = make_lab_pdf("blood panel 1", "marker A: 7.5", "iron: 9 umol/L")
LAB_UPLOADS = [
    ("lab-reports/p1/a.pdf", at(2_000), _BLOOD_PANEL_PDF),
    ("lab-reports/p1/a.pdf", at(2_000), _BLOOD_PANEL_PDF),
    ("lab-reports/p1/a.pdf", at(1_000), make_lab_pdf("blood panel 0", "marker A: 1.0")),
    (
        "lab-reports/p1/résumé #.png",
        at(3_000),
        make_lab_pdf("Blood Panel 2", "marker A: -2.5"),
    ),
    ("lab-reports/p1/spoiled.pdf", at(0), _BLOOD_PANEL_PDF),
    ("lab-reports/p2/tie.pdf", at(0), b"%PDF-one"),
    ("lab-reports/p2/copy.pdf", at(0), _BLOOD_PANEL_PDF),
    ("lab-reports/p2/old/copy.pdf", at(0), _BLOOD_PANEL_PDF),
    ("lab-reports/P1/copy.pdf", at(0), _BLOOD_PANEL_PDF),
    ("lab-reports//x.pdf", at(0), b"\x89PNG\xff"),
    ("lab-reports/p1/", at(0), b"\x89PNG\xff"),
    ("lab-reports/p3/empty.pdf", at(0), b""),
    ("lab-reports/p2/tie.pdf", at(0), b"%PDF-two"),
    ("lab-reports/p1/spoiled.pdf", at(1), b""),
]

ROWS_BY_TABLE = {
    "api_requests": API_REQUESTS,
    "appointments": APPOINTMENTS,
    "booking_messages": BOOKING_MESSAGES,
    "invoice_documents": [],
    "invoices": INVOICES,
    "lab_uploads": LAB_UPLOADS,
    "log_lines": LOG_LINES,
    "metric_messages": METRIC_MESSAGES,
    "patients": PATIENTS,
    "payments": PAYMENTS,
    "pods": PODS,
    "render_replies": RENDER_REPLIES,
    "user_accounts": USER_ACCOUNTS,
}
