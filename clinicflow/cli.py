"""Run a job against your own tables and topics, or a named query over a directory of exports.

A TOPIC is a directory or kafka://<servers>/<name>. Kafka credentials are read from the environment
variables CLINICFLOW_KAFKA_USERNAME and CLINICFLOW_KAFKA_PASSWORD, and publishers store their record
counts in the directory set by CLINICFLOW_KAFKA_LEDGER. A TABLE is a directory managed by these jobs.
ROWS are a TABLE, Parquet files or, for patients, *.jsonl files. A FEED is a directory of incoming
Parquet files, read as a stream.
"""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinicflow.catalog import named_queries
from clinicflow.plans.accounts import users, validation
from clinicflow.plans.billing import documents, store_checks, upkeep
from clinicflow.plans.bookings import booking, events, metrics
from clinicflow.plans.dashboard import figures
from clinicflow.plans.labs import results
from clinicflow.plans.logs import reports as log_reports
from clinicflow.plans.logs.collecting import collect_logs
from clinicflow.plans.patients import merging, records
from clinicflow.plans.warehouse.export import export_tables
from clinicflow.session import build_session
from clinicflow.sources import schemas
from clinicflow.sources.documents import DocumentStore
from clinicflow.sources.drop_folders import stream_uploaded_files
from clinicflow.sources.exports import (
    Database,
    ExportFolder,
    read_patient_jsonl,
    stream_parquet,
)
from clinicflow.sources.tables import Table
from clinicflow.sources.topics import Credentials, FileTopic, KafkaTopic, Topic
from clinicflow.streaming import (
    analytics,
    billing,
    dashboard,
    flow,
    logs,
    patients,
    renderer,
)
from clinicflow.streaming.delivery import start_ordered_delivery
from clinicflow.streaming.job import Job


@dataclass(frozen=True)
class Option:
    """A command-line option type: its metavar and the converter from string to job argument."""

    kind: str
    convert: Callable[[SparkSession, argparse.Namespace, str], object]


def _parse_topic(spark: SparkSession, given: argparse.Namespace, text: str) -> Topic:
    if not text.startswith("kafka://"):
        return FileTopic(spark, text)
    servers, _, name = text.removeprefix("kafka://").partition("/")
    username = os.environ.get("CLINICFLOW_KAFKA_USERNAME")
    credentials = (
        Credentials(username, os.environ["CLINICFLOW_KAFKA_PASSWORD"])
        if username
        else None
    )
    ledger_dir = os.environ.get("CLINICFLOW_KAFKA_LEDGER")
    return KafkaTopic(
        spark,
        servers,
        name,
        credentials,
        getattr(given, "batch_size", None),
        ledger_dir,
    )


def _stream_deliveries(
    spark: SparkSession, given: argparse.Namespace, text: str
) -> DataFrame:
    if text.startswith("kafka://"):
        return _parse_topic(spark, given, text).deliveries()
    return stream_parquet(spark, text, schemas.DELIVERIES)


def _read_table_or_parquet(
    spark: SparkSession, _: argparse.Namespace, path: str
) -> DataFrame:
    if path.endswith(".jsonl"):
        return read_patient_jsonl(spark, path)
    table = Table(spark, path)
    return table.read() if table.exists else spark.read.parquet(path)


def _stream_lab_uploads(
    spark: SparkSession, _: argparse.Namespace, text: str
) -> DataFrame:
    if text.startswith("raw:"):
        return stream_uploaded_files(spark, text.removeprefix("raw:"))
    return stream_parquet(spark, text, schemas.LAB_UPLOADS)


def _parse_source(
    spark: SparkSession, _: argparse.Namespace, text: str
) -> Database | ExportFolder:
    if not text.startswith("jdbc:"):
        return ExportFolder(spark, text)
    env_vars = {"user": "CLINICFLOW_DB_USERNAME", "password": "CLINICFLOW_DB_PASSWORD"}
    credentials = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return Database(spark, text, credentials)


def _value_option(metavar: str, parse: Callable[[str], object] = str) -> Option:
    return Option(metavar, lambda spark, given, text: parse(text))


def _stream_option(schema: str) -> Option:
    return Option(
        "FEED", lambda spark, given, path: stream_parquet(spark, path, schema)
    )


TOPIC = Option("TOPIC", _parse_topic)
ARCHIVE = Option(
    "TOPIC", lambda spark, given, text: _parse_topic(spark, given, text).read()
)
ROWS = Option("ROWS", _read_table_or_parquet)
TABLE = Option("TABLE", lambda spark, given, path: Table(spark, path))
JOB = Option("FOLDER", lambda spark, given, path: Job(spark, path, given.interval))
STORE = Option(
    "FOLDER", lambda spark, given, path: DocumentStore(spark, path, given.base_url)
)
TABLE_PATH = _value_option("TABLE")
FOLDER = _value_option("FOLDER")
START = _value_option("earliest|latest")
DATE = _value_option("DATE", date.fromisoformat)
DAYS = _value_option("DAYS", int)
DATES = _value_option(
    "DATE,...", lambda text: [date.fromisoformat(day) for day in text.split(",")]
)
HOURS = _value_option("HOURS", lambda text: timedelta(hours=float(text)))
LABELS = _value_option(
    "NAME=VALUE,...", lambda text: dict(p.split("=", 1) for p in text.split(","))
)
SWITCH = _value_option("yes|no", {"yes": True, "no": False}.__getitem__)


def _define_job(
    function: Callable, **options: Option
) -> tuple[Callable, dict[str, Option]]:
    return function, options


_BOOKING_JOB_OPTIONS = {"bookings": TOPIC, "job": JOB}
_RESULT_JOB_OPTIONS = {"results": TOPIC, "job": JOB}
_LOG_JOB_OPTIONS = {"log_folder": FOLDER, "pods": ROWS, "job": JOB, "max_age": HOURS}

JOBS = {
    "adopt": _define_job(Table.adopt, self=TABLE, parquet_path=_value_option("FILES")),
    "compact": _define_job(Table.compact, self=TABLE, sort_by=_value_option("COLUMN")),
    "read": _define_job(Table.read, self=TABLE),
    "flow": _define_job(
        flow.run_flow, requests=ROWS, folder=FOLDER, base_url=_value_option("URL")
    ),
    "book": _define_job(
        booking.run_booking,
        requests=ROWS,
        appointments=TABLE,
        events=TOPIC,
        job_folder=FOLDER,
    ),
    "republish": _define_job(events.republish, appointments=ROWS, topic=TOPIC),
    "deliver": _define_job(
        start_ordered_delivery,
        deliveries=Option("FEED|TOPIC", _stream_deliveries),
        sink=TOPIC,
        job=JOB,
    ),
    "decode-events": _define_job(
        events.store_typed_events, messages=ARCHIVE, events=TABLE, invalid=TABLE
    ),
    "backfill-metrics": _define_job(
        metrics.backfill_metrics, messages=ARCHIVE, history=TABLE
    ),
    "metrics": _define_job(
        analytics.start_booking_metrics,
        **_BOOKING_JOB_OPTIONS,
        results=TOPIC,
        start=START,
    ),
    "doctor-metrics": _define_job(
        analytics.start_doctor_metrics,
        **_BOOKING_JOB_OPTIONS,
        table_path=TABLE_PATH,
        start=START,
    ),
    "minute-counts": _define_job(
        analytics.start_minute_counts, **_BOOKING_JOB_OPTIONS, table_path=TABLE_PATH
    ),
    "final-minutes": _define_job(
        analytics.start_final_minute_counts,
        **_BOOKING_JOB_OPTIONS,
        table_path=TABLE_PATH,
    ),
    "sliding-rate": _define_job(
        analytics.start_sliding_rate, **_BOOKING_JOB_OPTIONS, table_path=TABLE_PATH
    ),
    "invoice": _define_job(
        billing.start_invoicing,
        **_BOOKING_JOB_OPTIONS,
        invoices_path=TABLE_PATH,
        store=STORE,
        once_per_appointment=SWITCH,
    ),
    "migrate-invoices": _define_job(upkeep.prepare_table, invoices=TABLE),
    "load-invoices": _define_job(
        upkeep.load_invoices,
        invoices=TABLE,
        rows=ROWS,
        key=_value_option("COLUMN"),
        origin=_value_option("NAME"),
        loaded_at=_value_option("TIME", datetime.fromisoformat),
        refused=TABLE,
    ),
    "pay": _define_job(upkeep.apply_payments, invoices=TABLE, payments=ROWS),
    "mark-overdue": _define_job(
        upkeep.mark_overdue, invoices=TABLE, as_of=DATE, days=DAYS
    ),
    "backfill-patients": _define_job(
        upkeep.backfill_patients, invoices=TABLE, appointments=ROWS
    ),
    "backfill-documents": _define_job(
        documents.backfill_documents, invoices=TABLE, store=STORE, as_of=DATE
    ),
    "refresh-documents": _define_job(
        store_checks.refresh_stale,
        invoices=ROWS,
        store=STORE,
        unreadable=TABLE,
        as_of=DATE,
    ),
    "render": _define_job(documents.render_documents, messages=ARCHIVE, store=STORE),
    "live-totals": _define_job(
        billing.start_live_totals,
        payments=_stream_option(schemas.PAYMENTS),
        invoices=ROWS,
        totals_path=TABLE_PATH,
        job=JOB,
    ),
    "watch-renderer": _define_job(
        renderer.start_timeout_watch,
        **_BOOKING_JOB_OPTIONS,
        replies=_stream_option(schemas.RENDER_REPLIES),
        table_path=TABLE_PATH,
    ),
    "summary": _define_job(
        figures.summary, patients=ROWS, appointments=ROWS, invoices=ROWS
    ),
    "relay": _define_job(
        dashboard.start_relay, **_RESULT_JOB_OPTIONS, serving_folder=FOLDER, start=START
    ),
    "metrics-panel": _define_job(
        dashboard.start_metrics_panel, **_RESULT_JOB_OPTIONS, panel_path=TABLE_PATH
    ),
    "overlay": _define_job(
        dashboard.start_overlay,
        **_RESULT_JOB_OPTIONS,
        summary=ROWS,
        table_path=TABLE_PATH,
    ),
    "updates": _define_job(
        dashboard.start_updates, **_BOOKING_JOB_OPTIONS, results=TOPIC
    ),
    "busiest": _define_job(
        dashboard.start_busiest_doctors, **_BOOKING_JOB_OPTIONS, summary_path=TABLE_PATH
    ),
    "validate": _define_job(
        validation.sort_requests, requests=ROWS, accepted=TABLE, refused=TABLE
    ),
    "register": _define_job(
        users.register, accounts=TABLE, requests=ROWS, refused=TABLE
    ),
    "update-patients": _define_job(
        records.apply_writes, patients=TABLE, requests=ROWS, rejected=TABLE
    ),
    "merge-patients": _define_job(
        merging.merge_patients,
        patients=TABLE,
        appointments=TABLE,
        invoices=TABLE,
        merges=TABLE,
    ),
    "start-history": _define_job(records.start_history, history=TABLE, patients=ROWS),
    "extend-history": _define_job(records.extend_history, history=TABLE, requests=ROWS),
    "enrich": _define_job(
        patients.start_booking_enrichment,
        **_BOOKING_JOB_OPTIONS,
        patients_path=TABLE_PATH,
        table_path=TABLE_PATH,
    ),
    "ingest-labs": _define_job(
        patients.start_lab_ingest,
        uploads=Option("FEED|raw:FOLDER", _stream_lab_uploads),
        patients_path=TABLE_PATH,
        reports_path=TABLE_PATH,
        attachments_path=TABLE_PATH,
        job=JOB,
    ),
    "lab-results": _define_job(
        results.record_results,
        uploads=ROWS,
        patients=TABLE,
        results=TABLE,
        unread=TABLE,
    ),
    "collect-logs": _define_job(
        collect_logs, log_folder=FOLDER, lines_folder=FOLDER, unread=TABLE
    ),
    "ingest-logs": _define_job(
        logs.start_log_ingest, **_LOG_JOB_OPTIONS, store_path=TABLE_PATH
    ),
    "error-rates": _define_job(
        logs.start_error_rates, **_LOG_JOB_OPTIONS, table_path=TABLE_PATH
    ),
    "select-logs": _define_job(
        log_reports.select_entries,
        entries=ROWS,
        labels=LABELS,
        first_day=DATE,
        last_day=DATE,
    ),
    "index-logs": _define_job(
        log_reports.rebuild_index, entries=ROWS, index_path=TABLE_PATH, days=DATES
    ),
    "export": _define_job(
        export_tables, source=Option("FOLDER|JDBC-URL", _parse_source), target=FOLDER
    ),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clinicflow", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", metavar="FOLDER", help="store any result instead of showing it"
    )

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="Run a named query."
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the exported tables"
    )

    for name, (function, options) in JOBS.items():
        help_kwargs = {
            "help": _get_docstring_summary(function),
            "description": inspect.getdoc(function),
        }
        job_parser = subparsers.add_parser(name, parents=[output_parser], **help_kwargs)
        parameters = inspect.signature(function).parameters
        for parameter, option in options.items():
            flag = "table" if parameter == "self" else parameter.removesuffix("_path")
            job_parser.add_argument(
                f"--{flag.replace('_', '-')}",
                dest=parameter,
                metavar=option.kind,
                required=parameters[parameter].default is inspect.Parameter.empty,
            )
        if "job" in options:
            job_parser.add_argument(
                "--interval", help="keep running, with a batch every '10 seconds'"
            )
        if "job" in options and TOPIC in options.values():
            job_parser.add_argument(
                "--batch-size", type=int, help="most Kafka messages per batch"
            )
        if "store" in options:
            job_parser.add_argument(
                "--base-url", required=True, help="where the store is served"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(named_queries().items()):
            print(f"{name:36}{_get_docstring_summary(function)}")
        return

    spark = build_session(args.master)
    if args.command == "query":
        result = named_queries()[args.name](spark, args.data)
    else:
        result = _run_job(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.out:
        result.write.parquet(args.out)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> object:
    function, options = JOBS[given.command]
    kwargs = {
        parameter: option.convert(spark, given, getattr(given, parameter))
        for parameter, option in options.items()
        if getattr(given, parameter) is not None
    }
    if "spark" in inspect.signature(function).parameters:
        kwargs["spark"] = spark
    return function(**kwargs)
