"""Tests for tailing log files written by the container runtime. All log lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from clinicflow.plans.logs.collecting import collect_logs, read_collected_lines
from clinicflow.sources.locations import Location
from clinicflow.sources.tables import Table
from clinicflow.streaming.job import Job
from clinicflow.streaming.logs import start_log_ingest
from tests.awkward_rows import at
from tests.support import create_df, collect_sorted_rows


def test_lines_are_collected_exactly_once_across_rotation_and_restart(
    spark, tmp_path, monkeypatch
):
    def run_collector():
        collect_logs(
            spark,
            f"{tmp_path}/pods",
            f"{tmp_path}/lines",
            Table(spark, tmp_path / "unread"),
        )

    def fail_on_run_commit(source, target, original_rename=Location.rename):
        if "/run-0" in target.uri:
            raise InterruptedError
        original_rename(source, target)

    container_dir = tmp_path / "pods/default_billing-1_u-1/billing"
    container_dir.mkdir(parents=True)
    (container_dir / "0.log").write_bytes(b"one\n\nthr")
    (container_dir / "notes.txt").write_bytes(b"no log")
    run_collector()

    (container_dir / "0.log").write_bytes(b"one\n\nthree\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", fail_on_run_commit)
        run_collector()

    (container_dir / "0.log.20240420-101010.gz").write_bytes(
        gzip.compress(b"one\n\nthree\none\n")
    )
    (container_dir / "0.log.20240421-101010").write_bytes("fünf \n".encode())
    (container_dir / "0.log.20240421-101010.gz").write_bytes(b"being written")
    (container_dir / "0.log").write_bytes(b"six")
    (container_dir / "10.log").write_bytes(b"seven\n")
    run_collector()
    run_collector()

    lines_df = read_collected_lines(spark, f"{tmp_path}/lines").drop("ingested_at")
    expected = ["one", "", "three", "one", "fünf ", "six", "seven"]
    assert collect_sorted_rows(lines_df) == [
        ("u-1", "billing", n, t, 1 + (n > 2)) for n, t in enumerate(expected, 1)
    ]
    skipped_files = collect_sorted_rows(Table(spark, tmp_path / "unread").read())
    assert skipped_files == [
        ("default_billing-1_u-1/billing/notes.txt", "unknown_name")
    ]


def test_out_of_order_line_is_quarantined(spark, tmp_path):
    job = Job(spark, f"{tmp_path}/job")
    pods_df = create_df(spark, [("u", "c", "n", "p", None, None)], "pods")
    for line_numbers in ((1, 3), (2, 4)):
        lines_df = create_df(
            spark,
            [("u", "c", n, at(0), f"line {n}") for n in line_numbers],
            "log_lines",
        )
        lines_df.write.mode("append").parquet(f"{tmp_path}/lines")
        start_log_ingest(
            f"{tmp_path}/lines", pods_df, f"{tmp_path}/store", job
        ).awaitTermination()
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/store").read().select("line_no")
    ) == [(1,), (3,), (4,)]
    assert collect_sorted_rows(job.quarantine().read()["message", "reason"]) == [
        ("line 2", "out_of_order")
    ]
