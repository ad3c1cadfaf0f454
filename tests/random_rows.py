"""Random clinic test data with skewed keys, malformed JSON and rows shuffled across files.

All names, contact details, hashes and malformed strings are synthetic.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from clinicflow.sources import schemas
from tests.awkward_rows import ABSENT, DOCTOR_IDS, PODS, APPOINTMENT_TIMES, make_lab_pdf
from tests.support import create_arrow_table

FILES_PER_TABLE = 3
BASE_TIME = datetime(2024, 3, 9, 20)
MALFORMED_VALUES = [
    *(
        None,
        ABSENT,
        True,
        False,
        0,
        -1,
        3.5,
        12.0,
        10**20,
        [],
        [1, "a"],
        {},
        {"z": 1, "a": None},
    ),
    *("", " ", "null", "ALL", "\t5", 'é"\\', "a\u2028b", "\x00", "x" * 300),
]


class ClinicDataGenerator:
    """Generate random test data, with one method per table yielding roughly ``size`` rows."""

    def __init__(self, seed: int, size: int):
        self.draw, self.size = random.Random(seed), size
        self._message_times = self._timed_ids(size)

    def write(self, folder: Path) -> str:
        for table_name in schemas.TABLE_SCHEMAS:
            rows = list(getattr(self, table_name)())
            self.draw.shuffle(rows)
            (folder / f"{table_name}.parquet").mkdir(parents=True)
            for part in range(FILES_PER_TABLE):
                part_table = create_arrow_table(rows[part::FILES_PER_TABLE], table_name)
                pq.write_table(
                    part_table, folder / f"{table_name}.parquet" / f"{part}.parquet"
                )
        return str(folder)

    def booking_messages(self) -> Iterator[tuple]:
        for offset, arrival_ts in self._message_times:
            yield offset, arrival_ts, self._or_null(
                self._json(
                    event=self._pick(*["AppointmentCreated"] * 6, "Other"),
                    appointmentId=self._pick(self._serial(), str(self._serial())),
                    patientId=self._patient(),
                    doctorId=self._doctor(),
                    time="soon",
                )
            )

    def metric_messages(self) -> Iterator[tuple]:
        for offset, arrival_ts in self._timed_ids(self.size):
            metric = self._json(
                metricType="AppointmentAnalytics",
                totalEventsCreated=self._below(7) - 1,
                avgAppointmentsPerHour=self._pick(self.draw.random() * 99, 2.25, 5),
                timestamp=3,
            )
            update = self._json(
                type="analytics-update",
                totalAppointments=self._below(3),
                popularDoctor="7",
            )
            yield offset, arrival_ts, self._or_null(self._pick(metric, update))

    def render_replies(self) -> Iterator[tuple]:
        for reply_id in self._ids(self.size):
            offset, arrival_ts = self._pick(
                self._message_times[0], self._pick(*self._message_times)
            )
            delay_us = self._pick(0, -1, 60_000_000, 60_000_001, self._below(10**8))
            body = {"pdfUrl": self._pick("inner", "", None, 3)}
            reply = self._json(
                pdfUrl=self._pick("top", ""), body=body, errorType="Busy"
            )
            yield reply_id, offset, arrival_ts + timedelta(
                microseconds=delay_us
            ), self._or_null(reply)

    def appointments(self) -> Iterator[tuple]:
        for id_ in self._ids(self.size):
            yield id_, *map(
                self._or_null, (self._patient(), self._doctor(), self._time(200))
            )

    def invoice_documents(self) -> Iterator[tuple]:
        yield 1, "invoices/invoice_1.pdf", b""

    def invoices(self) -> Iterator[tuple]:
        for id_ in self._ids(self.size):
            yield (
                id_,
                self._pick(
                    *[str(self._serial())] * 20, "", "+3", "03", "3.0", " 3", "-0"
                ),
                Decimal(self._pick(12_000, -4_000, self._below(10**10))) / 100,
                self._pick("PAID", "PENDING", "OVERDUE", "paid", ""),
                self._pick(None, "", "https://x.example/1"),
                self._or_null(self._patient()),
                self._or_null(self._time(120) - timedelta(days=60)),
            )

    def payments(self) -> Iterator[tuple]:
        for _ in range(self.size):
            yield self._or_null(self._serial()), self._time(90)

    def patients(self) -> Iterator[tuple]:
        for index in range(self.size // 5 + 1):
            yield f"p{index}", self._json(
                name="".join(
                    self.draw.choices(["A", "a", "da", " ", "é"], k=self._below(5))
                ),
                age=self._pick(self._below(3), 17.99, 64, 121, "0x1f"),
                gender=self._pick("Male", "Other"),
                phone=str(self._below(self.size // 5 + 1)),
                email=self._email(),
            )

    def user_accounts(self) -> Iterator[tuple]:
        for id_ in self._ids(self.size // 9 + 1):
            yield id_, self._or_null(self._email()), self._or_null("fake$1")

    def api_requests(self) -> Iterator[tuple]:
        for seq, request_ts in self._timed_ids(2 * self.size):
            slot = self._pick(*APPOINTMENT_TIMES[:3] * 5, *APPOINTMENT_TIMES)
            booking = self._json(
                patientId=self._patient(), doctorId=self._doctor(), time=slot
            )
            patient = self._json(
                id=self._pick(ABSENT, ABSENT, self._patient()), name="n", age=1.5
            )
            login = self._json(email=self._email(), passwordHash="fake$2")
            route, body = self._pick(
                (schemas.BOOK_ROUTE, booking),
                (schemas.CREATE_PATIENT_ROUTE, patient),
                (schemas.REPLACE_PATIENT_ROUTE, patient),
                (schemas.READ_PATIENT_ROUTE, None),
                (schemas.REGISTER_ROUTE, login),
                (schemas.LOGIN_ROUTE, login),
            )
            yield seq, request_ts, route, self._or_null(self._patient()), self._or_null(
                body
            )

    def log_lines(self) -> Iterator[tuple]:
        line_counts = {
            ("u1", "billing"): 2 * self.size,
            ("u2", "pod"): 99,
            ("u1", "POD"): 9,
            ("", ""): 9,
        }
        for source, size in line_counts.items():
            for line_no, unscaled_ts in self._timed_ids(size):
                event_ts = BASE_TIME + (unscaled_ts - BASE_TIME) / 60
                json_log = self._json(
                    log="appointment=3", stream=self._pick("stderr", "stdout")
                )
                content = self._pick(
                    f"appointment={self._below(9)}", "1", "", "é \n", json_log
                )
                iso_ts = event_ts.isoformat() + self._pick("Z", "-00:30")
                header = (
                    f"{iso_ts} {self._pick('stdout', 'stderr')} {self._pick(*'PPF')} "
                )
                ingest_ts = event_ts + timedelta(hours=self._pick(0, 0, 0, 168, 169))
                row = (
                    *source,
                    line_no,
                    ingest_ts,
                    self._pick(*[header] * 7, "") + content,
                )
                yield from [row] * self._pick(1, 1, 1, 3)

    def pods(self) -> list[tuple]:
        return PODS

    def lab_uploads(self) -> Iterator[tuple]:
        for _ in range(self.size):
            folder = self._pick(*["lab-reports/"] * 5, "inbox/", "")
            key = folder + self._patient() + self._pick("/a", "/b", "/c\n", "/", "/a/b")
            report = make_lab_pdf("blood panel", f"marker A: {self._below(30)}")
            yield key, self._time(3), self._pick(
                b"", b"%PDF", b"%PDF-\xff", report, report
            )

    def _pick(self, *choices):
        return self.draw.choice(choices)

    def _below(self, limit: int) -> int:
        return self.draw.randrange(limit)

    def _or_null(self, value):
        return value if self._below(15) else None

    def _serial(self) -> int:
        return self._below(2 * self.size) - 5 if self._below(3) else 3

    def _patient(self) -> str:
        return self._pick(
            *["p0"] * 3, *[f"p{self._below(self.size // 4 + 1)}"] * 5, "", " P1"
        )

    def _doctor(self) -> str | None:
        return self._pick(
            "7", "7", *[str(self._below(12))] * 2, self._pick(*DOCTOR_IDS)
        )

    def _email(self) -> str:
        return (
            f"{self._pick('a', 'A', ' a')}{self._below(self.size // 5 + 1)}@x.example"
        )

    def _time(self, days: int) -> datetime:
        unit = self._pick(
            timedelta(days=1), timedelta(hours=1), timedelta(microseconds=1)
        )
        return BASE_TIME + unit * self._below(timedelta(days=days) // unit)

    def _ids(self, count: int) -> list[int]:
        return sorted(self.draw.sample(range(-5, 2 * count), count))

    def _timed_ids(self, count: int) -> list[tuple[int, datetime]]:
        """Return increasing IDs with timestamps that include ties, gaps and out-of-order values."""
        pairs, ts = [], BASE_TIME
        for id_ in self._ids(count):
            ts += timedelta(
                seconds=self._pick(0, 0, 0.0004, 5, 5, 60, 1_200, 1_200, 3_600)
            )
            pairs.append(
                (id_, ts - timedelta(seconds=self._pick(*[0] * 6, 5, 100_000)))
            )
        return pairs

    def _json(self, **fields: object) -> str:
        members = [
            (k, v if self._below(8) else self._pick(*MALFORMED_VALUES))
            for k, v in fields.items()
        ]
        if not self._below(10):
            self.draw.shuffle(members)
        text = json.dumps(
            {key: value for key, value in members if value is not ABSENT},
            separators=(",", ":") if self._below(5) else (", ", ": "),
            ensure_ascii=not self._below(5),
        )
        malformed = self._pick(
            text[: self._below(len(text))], f"[{text}]", f"{text}}}", "5"
        )
        return text if self._below(15) else malformed
