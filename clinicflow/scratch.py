"""Stage intermediate results in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clinicflow.session import setting
from clinicflow.sources.locations import Location

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_staged_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _register_for_cleanup(folder: Location) -> None:
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.fs.deleteOnExit(folder.path)
    else:
        tracked_folders.append(folder)


def _make_folder(spark: SparkSession, label: str) -> Location:
    folder = (
        Location(spark, _get_scratch_root(spark))
        / f"clinicflow-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    _register_for_cleanup(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Create a folder, deleted when the enclosing `scope` (or, if none, the application) exits."""
    return _make_folder(spark, label).uri


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block (see `new_folder`)."""
    tracked_folders: list[Location] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.fs.delete(folder.path, True)


def stage(rows: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads those files.

    This truncates the lineage, enables column pruning in later passes, and gives the planner an
    accurate size for broadcast decisions. ``extra_dfs`` must have the same columns. They are
    appended sequentially, so a `materialized` operator keeps shuffle files for only one at a time.
    """
    return stage_with_compression("zstd", rows, *extra_dfs)


def stage_with_compression(
    compression: str, rows: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Like `stage`, with a given Parquet codec, for data such as hashes that compresses poorly."""
    spark = rows.sparkSession
    folder = _make_folder(spark, "stage")
    for df in (rows, *extra_dfs):
        df.write.parquet(f"{folder.uri}/rows", mode="append", compression=compression)
    staged = spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
    _staged_locations[staged] = folder
    return staged


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files of `stage` results that won't be read again. Ignore other DataFrames."""
    for df in staged_dfs:
        if folder := _staged_locations.pop(df, None):
            folder.fs.delete(folder.path, True)


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass operator to run eagerly and keep only its staged result.

    Shuffle files are deleted after each pass, so their peak disk usage is that of the largest pass
    rather than the sum of all passes.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scope(), setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            tracked_folders = _scoped_folders.get()
            result = operator(rows, *args, **kwargs)
            if _staged_locations.get(result) not in tracked_folders:
                result = stage(result)
            tracked_folders.remove(_staged_locations[result])
        _register_for_cleanup(_staged_locations[result])
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, so that multiple outputs can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
