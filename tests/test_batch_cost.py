"""Tests that the read and write cost of a small batch does not grow with table history."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow.dataset as ds
import pyarrow.parquet as pq

from clinicflow.operators.joins import build_pushdown_filter
from clinicflow.sources.tables import WriteToken, Table
from clinicflow.streaming.job import Job
from clinicflow.streaming.logs import start_log_ingest
from tests.support import create_arrow_table, create_df, collect_sorted_rows

HISTORY_ROW_COUNT = 1_000_000


def count_scanned_rows(df):
    """Count the rows output by Parquet scans before filtering. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_small_batches_do_not_rewrite_historical_data(spark, tmp_path):
    table = Table(spark, tmp_path, key=["id"])
    table.append(spark.range(HISTORY_ROW_COUNT).selectExpr("id", "0L AS batch"))
    for batch_id in range(1, 41):
        table.append(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id}L AS batch"
            )
        )

    rows_written = sum(
        ds.dataset(path).count_rows() for path in tmp_path.glob("table_write=*")
    )
    assert rows_written - HISTORY_ROW_COUNT <= 2 * 40 * 2
    assert len(list(tmp_path.glob("table_write=*"))) - len(table.unused_folders()) <= 10
    updated_rows = dict(Table(spark, tmp_path).read().filter("batch > 0").collect())
    assert updated_rows == {id_: min(id_, 40) for id_ in range(1, 42)}
    assert table.read().count() == HISTORY_ROW_COUNT


def test_small_writes_to_partitioned_table_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clinicflow.sources.tables._MAX_UNMERGED_WRITES", 3)
    table = Table(spark, tmp_path, partition_by="day")
    for batch_id in range(4):
        table.append(
            spark.range(2).selectExpr("id AS day", "'same' AS text"), count=batch_id
        )
    assert (len(table.unused_folders()), table.read().count(), table.notes) == (
        4,
        8,
        {"count": 3},
    )


def test_empty_batch_is_committed_without_data_directory(spark, tmp_path):
    table = Table(spark, tmp_path)
    empty_df = (
        spark.range(9)
        .selectExpr("id", "now() AS at", "'' AS text", "1.5 AS amount")
        .filter("id < 0")
    )
    table.append(empty_df, WriteToken("job", 0))
    assert table.has(WriteToken("job", 0)) and table.read().isEmpty()
    assert not list(tmp_path.glob("table_write=*"))


def test_pending_log_fragment_is_written_once_across_batches(spark, tmp_path):
    pods = create_df(spark, [("u", "c", "default", "pod", "node", "app")], "pods")
    job = Job(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "lines"
    now = datetime(2024, 5, 1, tzinfo=UTC)
    batches = [
        ["stdout P a", "stderr P x"],
        ["stdout P b", "stderr F y", "stderr P z"],
        ["stdout P c"],
        ["stdout F d", "stderr F !", "stdout P e"],
    ]
    input_dir.mkdir()
    for batch_id, lines in enumerate(batches):
        rows = [
            ("u", "c", n, now, f"{now:%FT%TZ} {line}")
            for n, line in enumerate(lines, 10 * batch_id)
        ]
        pq.write_table(
            create_arrow_table(rows, "log_lines"), input_dir / f"{batch_id}.parquet"
        )
        start_log_ingest(
            str(input_dir), pods, f"{tmp_path}/store", job
        ).awaitTermination()

    stored_df = Table(spark, tmp_path / "store").read()["line_no", "message"]
    assert collect_sorted_rows(stored_df) == [(11, "xy"), (30, "abcd"), (31, "z!")]
    write_dirs = (tmp_path / "job" / "pieces").glob("table_write=*")
    assert sum(ds.dataset(path).count_rows() for path in write_dirs) == len("axbzce")


def test_pushdown_filter_scans_only_pages_with_batch_keys(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(
        spark.range(HISTORY_ROW_COUNT).selectExpr("md5(string(id)) AS patient")
    )
    table.compact(sort_by="patient")
    batch_df = spark.range(2).selectExpr("md5(string(id)) AS patient")
    matched_df = table.read().filter(build_pushdown_filter(batch_df, "patient"))
    assert (
        matched_df.count() == 2
        and count_scanned_rows(matched_df) <= HISTORY_ROW_COUNT / 20
    )
