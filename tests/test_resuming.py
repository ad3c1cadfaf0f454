"""Tests that job results are unchanged by incremental input and crashes after writes."""

from __future__ import annotations

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinicflow import sql_text
from clinicflow.catalog import named_queries
from clinicflow.plans import workbench
from clinicflow.plans.bookings import queries as booking_queries
from clinicflow.sources.locations import Location
from clinicflow.sources.tables import Table
from clinicflow.streaming import queries as streaming_queries
from tests.awkward_rows import ROWS_BY_TABLE
from tests.support import (
    create_arrow_table,
    assert_results_equal,
    collect_sorted_rows,
    run_cases_concurrently,
    run_sql,
)

NUM_BATCHES = 3
# Maps each resumable query to the tables it consumes incrementally.
INCREMENTAL_TABLES_BY_QUERY = {
    "book_appointments": ["api_requests"],
    "booking_to_billing_run": ["api_requests"],
    "booking_metrics_stream": ["booking_messages"],
    "booking_patient_enrich_stream": ["booking_messages"],
    "bookings_per_minute_stream": ["booking_messages"],
    "busiest_doctors_approx_stream": ["booking_messages"],
    "dashboard_live_overlay": ["metric_messages"],
    "dashboard_updates_stream": ["booking_messages"],
    "doctor_metrics_stream": ["booking_messages"],
    "invoice_once_stream": ["booking_messages"],
    "invoice_stream": ["booking_messages"],
    "invoice_table_load": [],
    "lab_report_ingest": ["lab_uploads"],
    "latest_metrics_panel": ["metric_messages"],
    "live_billing_totals_stream": ["payments"],
    "live_metrics_relay": ["metric_messages"],
    "log_error_rates_stream": ["log_lines"],
    "log_ingest_stream": ["log_lines"],
    "patient_records_upsert": ["api_requests"],
    "patient_version_history": ["api_requests"],
    "register_users": ["api_requests"],
    "render_timeouts_stream": ["booking_messages", "render_replies"],
    "sliding_hourly_rate_stream": ["booking_messages"],
}
# Crashes are injected in the middle batch, except for jobs that write nothing in that batch.
CRASH_BATCH_BY_QUERY = {"invoice_table_load": 0, "register_users": 2}
REGISTRATION_TABLES = ("user_accounts", "refused")
REFERENCE_SQL_NAMES = {
    "busiest_doctors_approx_stream": "bookings_per_doctor",
    "patient_records_upsert": "current_patient_records",
}
# Boundaries fall inside an open window, between log entry fragments and between duplicate rows.
# They also make replies arrive before, in the same batch as, and after their requests.
BATCH_BOUNDARIES = {
    "api_requests": (2, 34),
    "booking_messages": (4, 47),
    "lab_uploads": (1, 12),
    "log_lines": (3, 55),
    "metric_messages": (11, 16),
    "payments": (1, 3),
    "render_replies": (1, 6),
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def results(request, harsh_spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("resuming")
    current_query = threading.local()
    crashed_dirs_by_query: dict[str, set[str]] = {}
    original_rename = Location.rename

    def rename_then_crash(self, target):
        """Crash after the first rename in each directory, since every commit ends in a rename."""
        original_rename(self, target)
        directory = Path(target.uri.removeprefix("file:")).parent.relative_to(base_dir)
        crashed_dirs = crashed_dirs_by_query.get(directory.parts[0])
        if crashed_dirs is not None and str(directory) not in crashed_dirs:
            crashed_dirs.add(str(directory))
            raise SimulatedCrash("simulated crash")

    def get_or_create_dir(spark, label):
        directory = base_dir / current_query.name / label
        directory.mkdir(exist_ok=True)
        return str(directory)

    def run_with_retries(name):
        while True:
            try:
                return named_queries()[name](
                    harsh_spark, f"{base_dir}/{name}/data"
                ).toArrow()
            except Exception as error:
                if "simulated crash" not in str(error):
                    raise

    def run_case(name):
        current_query.name = name
        for batch_id in range(NUM_BATCHES):
            _write_input_batch(
                base_dir / name / "data", INCREMENTAL_TABLES_BY_QUERY[name], batch_id
            )
            should_crash = batch_id == CRASH_BATCH_BY_QUERY.get(name, 1)
            if should_crash:
                crashed_dirs_by_query[name] = set()
            result = run_with_retries(name)
            if should_crash:
                crashed_dirs = crashed_dirs_by_query.pop(name)
        return (
            read_registration_tables(name) if name == "register_users" else result
        ), crashed_dirs

    def read_registration_tables(name):
        """Read all stored outcomes, since a registration run returns only its own requests."""
        accounts_df, rejected_df = (
            Table(harsh_spark, base_dir / name / t).read() for t in REGISTRATION_TABLES
        )
        return accounts_df.toArrow(), rejected_df.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", rename_then_crash)
        for module in (workbench, booking_queries, streaming_queries):
            patch.setattr(module, "new_folder", get_or_create_dir)
        yield from run_cases_concurrently(request, run_case)


def _write_input_batch(data_dir, incremental_tables, batch_id):
    for table, rows in ROWS_BY_TABLE.items():
        if table in incremental_tables:
            bounds = (0, *BATCH_BOUNDARIES[table], len(rows))
            ordered_rows = rows[::-1] if table == "render_replies" else rows
            rows = ordered_rows[bounds[batch_id] : bounds[batch_id + 1]]
        elif batch_id > 0:
            continue
        (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, table),
            data_dir / f"{table}.parquet/{batch_id}.parquet",
        )


@pytest.mark.parametrize("name", INCREMENTAL_TABLES_BY_QUERY)
def test_incremental_runs_with_crashes_match_reference_sql(results, awkward_dir, name):
    result, crashed_dirs = results[name,].result()
    expected = run_sql(
        sql_text.load_statement(REFERENCE_SQL_NAMES.get(name, name)), awkward_dir
    )
    if name == "register_users":
        accounts, result = result
        new_accounts = [
            (id_, email) for _, email, _, id_ in collect_sorted_rows(expected) if id_
        ]
        assert [row[:2] for row in collect_sorted_rows(accounts)][
            len(ROWS_BY_TABLE["user_accounts"]) :
        ] == new_accounts
        expected = expected.filter(expected["user_id"].is_null()).drop("user_id")
    assert_results_equal(result.select(expected.schema.names), expected)
    # The relay uses Spark's built-in file sink, which bypasses our commits, so no crash is injected.
    assert crashed_dirs or name == "live_metrics_relay"
