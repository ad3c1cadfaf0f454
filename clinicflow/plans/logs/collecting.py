"""Incrementally ingest lines from the container runtime's log directory, handling log rotation.

A container writes to ``<namespace>_<pod>_<pod uid>/<container>/<restart>.log``. Rotation renames that
file to ``<restart>.log.<time>`` and later compresses it. A read position therefore records the latest
fully read rotation and the number of lines read from the next file, regardless of its current name.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    regexp_extract,
    row_number,
    substr,
    when,
)

from clinicflow.operators import ordered
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.logs.entries import CONTAINER_KEYS
from clinicflow.scratch import scope, stage
from clinicflow.session import register_pickle_by_value, get_shuffle_partitions
from clinicflow.sources import schemas
from clinicflow.sources.locations import Location
from clinicflow.sources.tables import Table
from clinicflow.sources.task_files import open_file_system

register_pickle_by_value(__name__)

_LOG_PATH_PATTERN = r"\A(?:[^/_]+_[^/_]+_)?([^/]+)/([^/]+)/([0-9]{1,9})\.log(?:\.([0-9]{8}-[0-9]{6})(?:\.gz)?)?\z"
# Sentinel rotation value for the live file; sorts after every rotation timestamp.
_LIVE_ROTATION = "live"
_LOG_KEYS = [*CONTAINER_KEYS, "restart"]
_FILE_KEYS = [*_LOG_KEYS, "rotation"]
_LOG_KEY_SCHEMA = "pod_uid string, container string, restart int"
_POSITIONS_SCHEMA = (
    f"{_LOG_KEY_SCHEMA}, rotated_through string, live_lines bigint, lines bigint"
)
_BATCH_BYTES = 4 << 20


def collect_logs(
    spark: SparkSession, log_folder: str, lines_folder: str, unread: Table
) -> None:
    """Append the lines written since the last run to ``lines_folder`` for downstream log jobs.

    ``line_no`` continues across runs per container, and ``run_no`` identifies the run. A live file's
    partial last line is deferred until it is complete. Lines and read positions are committed in a
    single rename, so an interrupted run causes no data loss or duplicates. Files with unrecognized
    names are listed in ``unread``; a corrupt file fails the run.
    """
    root = Location(spark, log_folder)
    target = Location(spark, lines_folder)
    target.make_folder()
    run_dirs = [name for name in target.names() if name.startswith("run-")]
    positions = schemas.empty_dataframe(spark, _POSITIONS_SCHEMA)
    run_no = 1
    if run_dirs:
        positions = spark.read.parquet(f"{target.uri}/{run_dirs[-1]}/_state/positions")
        run_no += int(run_dirs[-1].removeprefix("run-"))

    with scope():
        files = stage(_list_log_files(spark, root))
        unrecognized_files = files.filter("restart IS NULL").select(
            "file", lit("unknown_name").alias("reason")
        )
        unread.replace(unrecognized_files)
        pending_files = stage(_find_pending_files(files.dropna(), positions))
        raw_lines = pending_files.repartition(get_shuffle_partitions(spark)).mapInArrow(
            partial(_read_lines, root=root.uri),
            f"{_LOG_KEY_SCHEMA}, rotation string, place bigint, raw_line string",
        )
        lines = _exclude_newly_rotated(
            stage(raw_lines), files, _list_log_files(spark, root)
        )

        staging_dir = target / f"_draft-{uuid.uuid4().hex}"
        _assign_line_numbers(lines, positions).withColumn(
            "run_no", lit(run_no)
        ).write.parquet(staging_dir.uri)
        _advance_positions(positions, pending_files, lines).write.parquet(
            f"{staging_dir.uri}/_state/positions"
        )
        staging_dir.rename(target / f"run-{run_no:010d}")


def read_collected_lines(spark: SparkSession, lines_folder: str) -> DataFrame:
    reader = spark.read.schema(f"{schemas.LOG_LINES}, run_no int")
    return reader.option("recursiveFileLookup", True).parquet(lines_folder)


def _list_log_files(spark: SparkSession, root: Location) -> DataFrame:
    """List non-empty files. ``restart`` is null for paths that do not match the runtime's naming scheme."""
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root.uri)
    )
    files = paths.select(
        substr("path", lit(len(root.uri.rstrip("/")) + 2)).alias("file")
    )
    pod_uid, container, restart, rotation = (
        regexp_extract("file", _LOG_PATH_PATTERN, n) for n in range(1, 5)
    )
    rotation = when(rotation == "", _LIVE_ROTATION).otherwise(rotation)
    return files.withColumns(
        dict(zip(_FILE_KEYS, (pod_uid, container, restart.try_cast("int"), rotation)))
    )


def _find_pending_files(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Find files not yet fully read, with the line count to ``skip`` and whether they can still grow."""
    # A file is listed twice during compression. Keep the uncompressed copy, which is complete.
    deduplicated = files.groupBy(*_FILE_KEYS).agg(F.min("file").alias("file"))
    is_first_pending = (
        row_number().over(Window.partitionBy(*_LOG_KEYS).orderBy("rotation")) == 1
    )
    is_latest_restart = col("restart") == F.max("restart").over(
        Window.partitionBy(*CONTAINER_KEYS)
    )
    return (
        deduplicated.join(positions, _LOG_KEYS, "left")
        .fillna({"rotated_through": "", "live_lines": 0})
        .filter("rotation > rotated_through")
        .select(
            *_FILE_KEYS,
            "file",
            when(is_first_pending, col("live_lines")).otherwise(0).alias("skip"),
            (is_latest_restart & (col("rotation") == _LIVE_ROTATION)).alias("grows"),
        )
    )


def _read_lines(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = open_file_system(root)
    for batch in batches:
        for row_index, file_info in enumerate(batch.to_pylist()):
            with io.BufferedReader(
                file_system.open_input_stream(f"{root_path}/{file_info['file']}")
            ) as reader:
                line_offset = sum(1 for _ in islice(reader, file_info["skip"]))
                while lines := reader.readlines(_BATCH_BYTES):
                    has_partial_line = file_info["grows"] and not lines[-1].endswith(
                        b"\n"
                    )
                    complete_lines = lines[:-1] if has_partial_line else lines
                    decoded_lines = [
                        line.removesuffix(b"\n").decode(errors="replace")
                        for line in complete_lines
                    ]
                    yield pa.record_batch(
                        {
                            **{
                                name: pa.repeat(
                                    batch[name][row_index], len(decoded_lines)
                                )
                                for name in _FILE_KEYS
                            },
                            "place": pa.array(
                                range(line_offset, line_offset + len(decoded_lines)),
                                pa.int64(),
                            ),
                            "raw_line": pa.array(decoded_lines, pa.string()),
                        }
                    )
                    line_offset += len(decoded_lines)
                    if has_partial_line:
                        break


def _exclude_newly_rotated(
    lines: DataFrame, files_before: DataFrame, files_after: DataFrame
) -> DataFrame:
    """Exclude lines from live files that were rotated during this run.

    It is unknown whether the old or the new file was read, so they are deferred to the next run.
    """
    rotations = [
        files.filter(col("rotation") != _LIVE_ROTATION).select(_FILE_KEYS)
        for files in (files_after, files_before)
    ]
    newly_rotated = stage(
        DataFrame.subtract(*rotations).withColumn("rotation", lit(_LIVE_ROTATION))
    )
    return lookup_join(
        lines, newly_rotated, _FILE_KEYS, spread_by=["place"], how="left_anti"
    )


def _assign_line_numbers(lines: DataFrame, positions: DataFrame) -> DataFrame:
    numbered_lines = ordered.scan(
        lines, ["restart", "rotation", "place"], CONTAINER_KEYS, new=ordered.position()
    )
    previous_totals = positions.groupBy(*CONTAINER_KEYS).agg(
        F.sum("lines").alias("earlier")
    )
    return (
        lookup_join(
            numbered_lines,
            previous_totals,
            CONTAINER_KEYS,
            spread_by=["place"],
            like=lines,
        )
        .fillna(0, ["earlier"])
        .select(
            *CONTAINER_KEYS,
            (col("earlier") + col("new")).alias("line_no"),
            current_timestamp().alias("ingested_at"),
            "raw_line",
        )
    )


def _advance_positions(
    positions: DataFrame, pending_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the read positions after ingesting ``lines``. A new rotation resets the live line count."""
    is_live = col("rotation") == _LIVE_ROTATION
    progress = (
        pending_files.join(lines.groupBy(*_FILE_KEYS).count(), _FILE_KEYS, "left")
        .groupBy(*_LOG_KEYS)
        .agg(
            F.max(when(~is_live, col("rotation"))).alias("rotated"),
            F.sum(when(is_live, col("count"))).alias("new_live"),
            F.sum("count").alias("new"),
        )
    )
    live_line_offset = when(isnull("rotated"), col("live_lines")).otherwise(0)
    return (
        positions.join(progress, _LOG_KEYS, "full")
        .fillna(0)
        .select(
            *_LOG_KEYS,
            greatest("rotated_through", "rotated").alias("rotated_through"),
            (live_line_offset + col("new_live")).alias("live_lines"),
            (col("lines") + col("new")).alias("lines"),
        )
    )
