"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and a plain append is neither atomic nor idempotent. Each
write therefore goes to a new directory and is committed by a numbered snapshot file listing the
table's directories. Readers never see partial writes, and no stored row is overwritten or deleted.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct
from pyspark.sql.types import StructType

from clinicflow.sources.locations import Location
from clinicflow.sources.schemas import SchemaMismatch, to_struct_type, empty_dataframe

_WRITE_ID_COLUMN = "table_write"
# Above this many writes, the recent small ones are compacted into one.
_MAX_UNMERGED_WRITES = 32
# An empty Parquet file contains only its schema, so larger writes can skip the emptiness check.
_MAX_BYTES_PER_EMPTY_COLUMN = 200
_MAX_EMPTY_FILE_BYTES = 400


@dataclass(frozen=True)
class WriteToken:
    """An idempotency token for one write. Positions increase monotonically per writer."""

    writer: str
    position: int


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified the table after it was opened. Reopen it and retry."""


@dataclass(frozen=True)
class _Snapshot:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    key: Sequence[str] = ()
    adopted: Sequence[str] = ()
    folders: Sequence[str] = ()
    write_bytes: dict[str, int] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A snapshot of the table at ``path`` when opened, plus commits made through this instance.

    ``partition_by`` is the partition column, with one directory per value. With a ``key``, appends
    are upserts: a new row replaces the stored row with the same key. Both are fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.uri
        self._version = self._latest_version() or _Snapshot(
            partition_by=partition_by, key=key
        )

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return StructType.fromJson(self._version.schema)

    @property
    def notes(self) -> dict:
        """Custom metadata recorded with the latest commit."""
        return self._version.notes

    def position(self, writer: str) -> int | None:
        """Return the last position that ``writer`` committed to this table, if any."""
        return self._version.positions.get(writer)

    def has(self, token: WriteToken | None) -> bool:
        last_position = self.position(token.writer) if token else None
        return last_position is not None and last_position >= token.position

    def unseen(self, rows: DataFrame, writer: str, position_col: str) -> DataFrame:
        """Return the rows whose ``position_col`` exceeds the writer's last committed position."""
        last_position = self.position(writer)
        return (
            rows
            if last_position is None
            else rows.filter(col(position_col) > last_position)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.schema)

    def adopt(self, parquet_path: str) -> Table:
        """Initialize a new table from existing Parquet files without copying or modifying them."""
        if not self.exists:
            if self._version.key or self._version.partition_by:
                raise ValueError(
                    "Only a table without key or partitions can adopt files"
                )
            source_uri = Location(self.spark, parquet_path).uri
            schema = self._widened(self.spark.read.parquet(source_uri).schema)
            self._commit(schema=schema, adopted=[source_uri])
        return self

    def ensure(self, required_schema: StructType | str) -> Table:
        """Create the table or add any missing columns. New columns are null in existing rows."""
        schema = self._widened(to_struct_type(required_schema))
        if schema != self._version.schema:
            self._commit(schema=schema, notes=self.notes)
        return self

    def append(
        self, rows: DataFrame, token: WriteToken | None = None, **notes: object
    ) -> None:
        """Append ``rows``, unless ``token`` has already been committed."""
        if self.has(token):
            return
        schema = self._widened(rows.schema)
        self._commit(
            token,
            notes,
            schema=schema,
            folders=[*self._version.folders, *self._put(rows)],
        )
        if len(self._writes()) > _MAX_UNMERGED_WRITES:
            self._merge_recent()

    def replace(
        self, rows: DataFrame, token: WriteToken | None = None, **notes: object
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from `read`."""
        if not self.has(token):
            schema = self._widened(rows.schema)
            self._commit(
                token, notes, schema=schema, adopted=[], folders=self._put(rows)
            )

    def update(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back from storage.

        Columns outside the table schema carry change metadata. They are returned without
        recomputation, but are not added to the table schema.
        """
        write_schema = StructType.fromJson(self._widened(rows.schema))
        self._commit(
            schema=self.schema.jsonValue(), adopted=[], folders=self._put(rows)
        )
        return self._read(write_schema).select(*rows.columns)

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[object] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``emptied``."""
        schema = self._widened(rows.schema)
        new_dirs = self._put(rows)
        replaced_partitions = {data_dir.partition("/")[2] for data_dir in new_dirs}
        replaced_partitions.update(
            f"{self._version.partition_by}={value}" for value in emptied
        )
        retained_dirs = [
            d
            for d in self._version.folders
            if d.partition("/")[2] not in replaced_partitions
        ]
        self._commit(schema=schema, folders=retained_dirs + new_dirs)

    def mark(self, token: WriteToken, **notes: object) -> None:
        """Commit ``token`` without writing any rows."""
        if not self.has(token):
            self._commit(token, notes, schema=self._widened(StructType()))

    def compact(self, sort_by: str | None = None) -> None:
        """Compact the table into a few large files. Set ``sort_by`` to a stream's lookup column."""
        self.replace(
            _sort_or_rebalance(
                self.read(), [sort_by] if sort_by else self._version.key
            ),
            **self.notes,
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write directories.

        They are safe to delete once no reader is using an older snapshot.
        """
        next_write_prefix = f"{_WRITE_ID_COLUMN}={self._version.number + 1:010d}"
        active_writes = self._writes()
        return [
            f"{self.path}/{name}"
            for name in self._root.names()
            if name.startswith(_WRITE_ID_COLUMN)
            and name < next_write_prefix
            and name not in active_writes
        ]

    def _merge_recent(self) -> None:
        """Compact the latest writes, stopping at the first one larger than their combined size.

        This bounds write amplification: a row is rewritten only as often as its write can double
        in size.
        """
        sizes = self._version.write_bytes
        older_writes = sorted(self._writes())
        recent_writes = [older_writes.pop(), older_writes.pop()]
        while older_writes and sizes[older_writes[-1]] <= sum(
            map(sizes.get, recent_writes)
        ):
            recent_writes.append(older_writes.pop())
        dirs_to_compact = [
            d for d in self._version.folders if _extract_write_id(d) in recent_writes
        ]
        read = self._read_newest if self._version.key else self._scan
        compacted_df = _sort_or_rebalance(
            read(self.schema, dirs_to_compact).select(*self.schema.names),
            self._version.key,
        )
        retained_dirs = [
            d for d in self._version.folders if _extract_write_id(d) in older_writes
        ]
        self._commit(notes=self.notes, folders=retained_dirs + self._put(compacted_df))

    def _read(self, schema: StructType) -> DataFrame:
        snapshot = self._version
        if snapshot.key and len(self._writes()) > 1:
            return self._read_newest(schema, snapshot.folders)
        dfs = [self._scan(schema, snapshot.folders)] if snapshot.folders else []
        if snapshot.adopted:
            dfs.append(self.spark.read.schema(schema).parquet(*snapshot.adopted))
        dfs = [df.select(*schema.names) for df in dfs]
        return (
            reduce(DataFrame.union, dfs) if dfs else empty_dataframe(self.spark, schema)
        )

    def _read_newest(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        """Return the latest row for each key (merge-on-read).

        Only delta rows are ranked, so the large base write need not be shuffled.
        """
        key_cols = list(self._version.key)
        base_write = min(map(_extract_write_id, data_dirs))
        df = self._scan(schema, data_dirs)
        is_delta = col(_WRITE_ID_COLUMN) != base_write.partition("=")[2]
        recency_rank = row_number().over(
            Window.partitionBy(*key_cols).orderBy(desc(_WRITE_ID_COLUMN))
        )
        upserts_df = (
            df.filter(is_delta)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age")
        )
        changed_keys_df = df.filter(is_delta).select(struct(*key_cols).alias("_key"))
        join_condition = [col(name).eqNullSafe(col("_key")[name]) for name in key_cols]
        unchanged_df = df.filter(~is_delta).join(
            changed_keys_df, join_condition, "left_anti"
        )
        return unchanged_df.union(upserts_df).select(*schema.names)

    def _scan(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        )
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        return reader.option("basePath", self.path).parquet(*paths)

    def _writes(self) -> set[str]:
        return set(map(_extract_write_id, self._version.folders))

    def _widened(self, incoming_schema: StructType) -> dict:
        """Return the table schema merged with ``incoming_schema``. Called before every change."""
        if not self.exists and self._holds_other_data():
            raise FileExistsError(
                f"{self.path} is not a table; adopt it into one at another path"
            )
        schema = self.schema if self.exists else StructType()
        for column in incoming_schema.toNullable():
            if column.name not in schema.names:
                schema.add(column.name, column.dataType)
            elif schema[column.name].dataType != column.dataType:
                existing = schema[column.name].simpleString()
                raise SchemaMismatch(
                    f"{self.path} holds {existing}, not {column.simpleString()}"
                )
        return schema.jsonValue()

    def _holds_other_data(self) -> bool:
        names = self._root.names() if self._root.exists() else []
        return any(not name.startswith(("_", ".", _WRITE_ID_COLUMN)) for name in names)

    def _put(self, rows: DataFrame) -> list[str]:
        write_id = f"{_WRITE_ID_COLUMN}={self._version.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        target = self._root / write_id
        partition_col = self._version.partition_by
        if partition_col:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(target.uri)
            data_dirs = [
                f"{write_id}/{d}"
                for d in target.names()
                if d.startswith(f"{partition_col}=")
            ]
        else:
            rows.write.parquet(target.uri)
            data_dirs = [write_id] if self._holds_rows(target, rows.schema) else []
        if not data_dirs:
            target.fs.delete(target.path, True)
        return data_dirs

    def _holds_rows(self, write_dir: Location, schema: StructType) -> bool:
        if write_dir.size() > _MAX_EMPTY_FILE_BYTES + _MAX_BYTES_PER_EMPTY_COLUMN * len(
            schema
        ):
            return True
        return not self.spark.read.schema(schema).parquet(write_dir.uri).isEmpty()

    def _commit(
        self, token: WriteToken | None = None, notes: dict | None = None, **changes
    ) -> None:
        new_positions = {token.writer: token.position} if token else {}
        snapshot = dataclasses.replace(
            self._version,
            number=self._version.number + 1,
            positions={**self._version.positions, **new_positions},
            notes=notes or {},
            **changes,
        )
        cached_sizes = snapshot.write_bytes
        writes = set(map(_extract_write_id, snapshot.folders))
        sizes = {
            write: cached_sizes.get(write) or (self._root / write).size()
            for write in writes
        }
        snapshot = dataclasses.replace(snapshot, write_bytes=sizes)
        try:
            (self._root / "_versions").create_file(
                f"{snapshot.number:010d}.json", json.dumps(dataclasses.asdict(snapshot))
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(self.path) from error
        self._version = snapshot

    def _latest_version(self) -> _Snapshot | None:
        """Load the latest snapshot, if any.

        Version numbers are consecutive, so an exponential search avoids a directory listing.
        """

        def get_snapshot_file(version: int) -> Location:
            return self._root / f"_versions/{version:010d}.json"

        latest, stride = 0, 1
        while stride:
            if get_snapshot_file(latest + stride).exists():
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return (
            _Snapshot(**json.loads(get_snapshot_file(latest).read_text()))
            if latest
            else None
        )


def _extract_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _sort_or_rebalance(rows: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    return rows.orderBy(*sort_by) if sort_by else rows.hint("rebalance")
