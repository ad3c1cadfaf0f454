"""Tests for tables, topics and readers. All credentials, patients and corrupt bytes are synthetic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from clinicflow import scratch
from clinicflow.sources import documents, drop_folders, exports, schemas, topics
from clinicflow.sources.tables import ConcurrentModificationError, WriteToken, Table
from clinicflow.streaming.job import Job
from tests.awkward_rows import USER_ACCOUNTS, at
from tests.support import create_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_is_idempotent_per_write_token(spark, tmp_path):
    for writer, position in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        df = create_df(spark, [(writer, position)], KEY_VALUE_SCHEMA)
        Table(spark, tmp_path).append(df, WriteToken(writer, position))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
    ]


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(create_df(spark, [("a", 1), ("b", 0)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="BY_ZERO"):
        table.replace(snapshot_df.withColumn("value", 1 % col("value")))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("a", 1), ("b", 0)]

    table.replace(snapshot_df.filter("value = 1"))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("a", 1)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 0)]
    assert len(table.unused_folders()) == 2


def test_rejects_write_from_stale_table_version(spark, tmp_path):
    stale_table = Table(spark, tmp_path).ensure(KEY_VALUE_SCHEMA)
    Table(spark, tmp_path).append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(ConcurrentModificationError):
        stale_table.replace(stale_table.read())
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("a", 1)]


def test_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clinicflow.sources.tables._MAX_UNMERGED_WRITES", 3)
    table = Table(spark, tmp_path, key=["key"])
    table.append(
        create_df(spark, [("a", 9), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA),
        WriteToken("w", 4),
    )
    table.append(create_df(spark, [("a", 2), (None, 2)], KEY_VALUE_SCHEMA))
    table.append(create_df(spark, [("a", 3)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (None, 2),
        ("a", 3),
        ("b", 1),
    ]
    table.append(create_df(spark, [("b", 0)], KEY_VALUE_SCHEMA))
    assert len(table.unused_folders()) == 4
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (None, 2),
        ("a", 3),
        ("b", 0),
    ]
    assert table.has(WriteToken("w", 4))


def test_schema_evolution_is_idempotent_and_rejects_type_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(create_df(spark, [("old",)], "key string"))
    table.ensure(KEY_VALUE_SCHEMA).ensure(KEY_VALUE_SCHEMA).append(
        create_df(spark, [("new", 1)], KEY_VALUE_SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [("new", 1), ("old", None)]
    with pytest.raises(schemas.SchemaMismatch):
        table.ensure("value string")


def test_update_returns_extra_columns_without_adding_them_to_table(spark, tmp_path):
    table = Table(spark, tmp_path).ensure("key string")
    assert collect_sorted_rows(
        table.update(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    ) == [("a", 1)]
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("a",)]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "typo").read()


def test_plain_parquet_is_not_mistaken_for_an_empty_table(spark, tmp_path):
    create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="adopt"):
        Table(spark, tmp_path / "plain").ensure(KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(
        Table(spark, tmp_path / "table").adopt(f"{tmp_path}/plain").read()
    ) == [("a", 1)]


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scope():
        scoped_dir = Path(scratch.new_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists() and scoped_dir.parent.is_dir()
    assert outer_df.count() == 3


def test_materialized_cleans_up_intermediate_files(spark):
    @scratch.materialized
    def double_twice(df):
        staged_dfs.append(scratch.stage(df.selectExpr("2 * id AS id")))
        staged_files.extend(staged_dfs[0].inputFiles())
        return staged_dfs[0].selectExpr("2 * id AS id")

    staged_dfs, staged_files = [], []
    assert collect_sorted_rows(double_twice(spark.range(2))) == [(0,), (4,)]
    assert staged_files and not any(
        Path(file.removeprefix("file:")).exists() for file in staged_files
    )


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


@given(st.text(), st.text())
def test_keys_map_to_unique_safe_paths(key, other_key):
    for part in documents.key_to_path_parts(key):
        assert "/" not in part and "\0" not in part and part.strip(".")
        assert len(part.encode()) <= 255
    paths = {documents.key_to_path_parts(f"s/{name}") for name in (key, other_key)}
    assert len(paths) == len({key, other_key})


def test_kafka_topic_builds_reader_options_and_hides_password_in_repr(spark):
    # Dummy credentials.
    topic = topics.KafkaTopic(
        spark, "host:1", "events", topics.Credentials("me", 'pa"ss'), 50
    )
    options = topic.reader_options("latest")
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="me" password="pa\\"ss";'
    )
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "50",
    )
    assert (options["includeHeaders"], options["minPartitions"]) == ("true", "4")
    assert 'pa"ss' not in repr(topic)
    with pytest.raises(ValueError):
        topic.reader_options("newest")


def test_converts_to_and_from_kafka_records(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    input_rows = [(0, 6, at(0), None), (0, 5, at(0), b"a\xff"), (1, 0, at(0), b"")]
    null_headers = lit(None).cast("array<struct<key: string, value: binary>>")
    records_df = create_df(spark, input_rows, schema).withColumn(
        "headers", null_headers
    )
    messages_df = topics.from_kafka_records(records_df.filter("partition = 0"))
    assert (
        messages_df.dtypes == schemas.empty_dataframe(spark, schemas.DELIVERIES).dtypes
    )
    sequenced_df = messages_df.withColumn("sequence_no", col("msg_offset") - 4)
    output_rows = topics.to_kafka_records(sequenced_df, WriteToken("job", 0)).collect()
    assert [row.value for row in output_rows] == ["a\N{REPLACEMENT CHARACTER}", None]
    assert dict(output_rows[1].headers) == {
        "writer": b"job",
        "sequence": b"2",
        "offset": b"6",
    }
    with pytest.raises(PySparkException, match="single partition"):
        topics.from_kafka_records(records_df).collect()


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    id_range_df = create_df(spark, [(1, 10)], "low int, high int")
    load_results = [id_range_df, create_df(spark, USER_ACCOUNTS, "user_accounts")]
    load_calls = []

    def fake_load(self, **options):
        load_calls.append(options)
        return load_results.pop(0)

    monkeypatch.setattr(exports.Database, "_load", fake_load)
    database = exports.Database(spark, "jdbc:none")
    assert database.read("user_accounts").count() == len(USER_ACCOUNTS)
    expected_options = {
        "dbtable": "users",
        "partitionColumn": "id",
        "lowerBound": 1,
        "upperBound": 11,
    }
    assert expected_options.items() <= load_calls[1].items()


def test_rejects_export_with_schema_mismatch(spark, tmp_path):
    accounts_df = create_df(spark, [("1", "a")], "id string, email string")
    accounts_df.write.parquet(f"{tmp_path}/user_accounts.parquet")
    with pytest.raises(
        schemas.SchemaMismatch, match="id is string.*password_hash is missing"
    ):
        exports.ExportFolder(spark, str(tmp_path)).read("user_accounts")


def test_patient_jsonl_is_read_verbatim_from_all_pages(spark, tmp_path):
    patient_docs = ['{"id": "a", "extra": {"z": [1]}}', '{"name":"Zoë","id":"b"}']
    for page, document in enumerate(patient_docs):
        (tmp_path / f"page-{page}.jsonl").write_text(
            f"{document}\n\n", encoding="utf-8"
        )
    assert collect_sorted_rows(
        exports.read_patient_jsonl(spark, str(tmp_path))
    ) == list(zip("ab", patient_docs))
    (tmp_path / "page-9.jsonl").write_text('{"name":"No id"}')
    with pytest.raises(PySparkException, match="has no id"):
        exports.read_patient_jsonl(spark, str(tmp_path)).collect()


def _run_stream_to_completion(stream_df, base_dir):
    job = Job(stream_df.sparkSession, f"{base_dir}/job")
    job.writer(stream_df).format("parquet").start(f"{base_dir}/out").awaitTermination()
    return stream_df.sparkSession.read.parquet(f"{base_dir}/out")


def test_upload_stream_preserves_object_keys(spark, tmp_path):
    key = "lab-reports/p1/a b+#%41.pdf"
    (tmp_path / "in box" / key).parent.mkdir(parents=True)
    (tmp_path / "in box" / key).write_bytes(b"%PDF-")
    uploads_df = _run_stream_to_completion(
        drop_folders.stream_uploaded_files(spark, f"{tmp_path}/in box"), tmp_path
    )
    assert collect_sorted_rows(uploads_df.select("object_key", "file_bytes")) == [
        (key, b"%PDF-")
    ]
