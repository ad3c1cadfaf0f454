"""A document store with one PDF per key, written and read on the executors."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from clinicflow.functions.pdf import PDF_CONTENT_TYPE, page_title, text_page
from clinicflow.session import setting, register_pickle_by_value
from clinicflow.sources.locations import Location
from clinicflow.sources.task_files import open_file_system

register_pickle_by_value(__name__)

_MAX_NAME_BYTES = 255
_MAX_CONCURRENT_REQUESTS = 16
_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@dataclass(frozen=True)
class DocumentStore:
    """Documents keyed by ``<section>/<name>``, stored under ``path`` and served at ``base_url``."""

    spark: SparkSession
    path: str
    base_url: str

    def url(self, key: Column | str) -> Column:
        return concat(lit(f"{self.base_url.rstrip('/')}/"), key)

    def write(
        self, pages_df: DataFrame, layout: Sequence[tuple[int, int, int]]
    ) -> None:
        """Render each row's ``lines`` as a PDF and store it under the row's ``object_key``.

        ``layout`` gives the ``(x, y, size)`` of each line. Keys must be unique. Rendering is
        deterministic, so task retries are idempotent. Each document is written atomically, with
        its content type.
        """

        def render(key: str, lines: list[str]) -> bytes:
            return text_page(
                key,
                [
                    (text, *placement)
                    for text, placement in zip(lines, layout, strict=True)
                ],
            )

        self._store(pages_df.select("object_key", "lines"), render)

    def upload(self, files_df: DataFrame) -> None:
        """Store each row's ``file_bytes`` unchanged under its unique ``object_key``."""
        self._store(
            files_df.select("object_key", "file_bytes"), lambda _, content: content
        )

    def _store(self, rows: DataFrame, content: Callable[..., bytes]) -> None:
        """Write the result of ``content(key, value)`` for each ``(key, value)`` row."""
        root = Location(self.spark, self.path).uri

        def put_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def put(key: str, value: object) -> None:
                client.put(key, content(key, value))

            with contextlib.closing(_StoreClient(root)) as client:
                for batch in batches:
                    client.for_each(put, *batch.to_pydict().values())
                    yield pa.record_batch({"written": [batch.num_rows]})

        # Cost scales with file count, not bytes, so stop AQE from coalescing small partitions.
        with setting(rows.sparkSession, _COALESCE_PARTITIONS_CONF, "false"):
            rows.mapInArrow(put_files, "written bigint").write.format("noop").mode(
                "append"
            ).save()

    def with_files(self, rows: DataFrame) -> DataFrame:
        """Add the ``file_bytes`` stored under each row's ``object_key``, or null if missing."""
        root = Location(self.spark, self.path).uri

        def get_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = _StoreClient(root)
            for batch in batches:
                contents = client.for_each(client.get, batch["object_key"].to_pylist())
                yield batch.append_column("file_bytes", pa.array(contents, pa.binary()))

        return rows.mapInArrow(get_files, f"{rows.schema.toDDL()}, file_bytes binary")

    def read_back(self, keys_df: DataFrame) -> DataFrame:
        """Read the file for each ``object_key`` and return its embedded key and its size.

        Lookups by key keep the work on the executors; the directory is too large to list.
        """
        root = Location(self.spark, self.path).uri
        arrow_schema = pa.schema({"object_key": pa.string(), "size_bytes": pa.int64()})

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = _StoreClient(root)
            for batch in batches:
                contents = filter(
                    None, client.for_each(client.get, batch[0].to_pylist())
                )
                records = [
                    {"object_key": page_title(c), "size_bytes": len(c)}
                    for c in contents
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

        output_schema = "object_key string, size_bytes bigint"
        return keys_df.select("object_key").mapInArrow(read_files, output_schema)


def key_to_path_parts(key: str) -> tuple[str, str]:
    """Split a free-text key into a directory and file name, escaped to prevent path traversal."""
    section, _, name = key.partition("/")
    return _safe_file_name(section), _safe_file_name(name)


def _safe_file_name(text: str) -> str:
    name = quote(text, safe="")
    if name.strip(".") and len(name) <= _MAX_NAME_BYTES:
        return name
    # URL encoding always escapes "+", so a hashed name cannot collide with an encoded one.
    return f"+{hashlib.sha256(text.encode()).hexdigest()}.pdf"


def _write_local_atomically(content: bytes, staging_path: str, target: str) -> None:
    """Write ``content`` to a new file at ``staging_path`` and atomically move it to ``target``.

    Cross-directory renames contend for one lock per file system. New documents are hard-linked
    into place to avoid it, and replacements are flushed to disk before the rename acquires it.
    """
    with io.FileIO(staging_path, "x") as file:
        remaining = memoryview(content)
        while remaining:
            remaining = remaining[file.write(remaining) :]
        # Where extended attributes are unsupported, the file extension gives the content type.
        with contextlib.suppress(OSError, AttributeError):
            os.setxattr(file.fileno(), "user.mime_type", PDF_CONTENT_TYPE.encode())
    try:
        os.link(staging_path, target)
    except OSError:
        # The target already exists, or the file system does not support hard links.
        with contextlib.suppress(OSError, AttributeError), io.FileIO(
            staging_path
        ) as file:
            os.posix_fadvise(file.fileno(), 0, 0, os.POSIX_FADV_DONTNEED)
        os.replace(staging_path, target)
    else:
        os.unlink(staging_path)


class _StoreClient:
    """A per-task client for the document store."""

    def __init__(self, root: str):
        self._is_local = root.startswith("file:")
        self._files, self._path = open_file_system(root)
        self._sections: set[str] = set()
        self._drafts = f".drafts+{uuid.uuid4().hex}"

    def for_each(self, func: Callable, *columns: list) -> list:
        """Map ``func`` over ``columns``, concurrently for remote stores to hide network latency."""
        if self._is_local:
            return list(map(func, *columns))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(func, *columns))

    def put(self, key: str, content: bytes) -> None:
        section, name = key_to_path_parts(key)
        target = f"{self._section(section)}/{name}"
        if self._is_local:
            _write_local_atomically(
                content, f"{self._section(self._drafts)}/draft", target
            )
            return
        # Object store writes are atomic. Other file systems need a staging file and a rename;
        # a per-task staging directory avoids contention with other tasks.
        is_object_store = self._files.type_name in _OBJECT_STORE_TYPES
        write_path = (
            target
            if is_object_store
            else f"{self._section(self._drafts)}/{uuid.uuid4().hex}"
        )
        metadata = {"Content-Type": PDF_CONTENT_TYPE}
        with self._files.open_output_stream(
            write_path, None, metadata=metadata
        ) as file:
            file.write(content)
        if not is_object_store:
            self._files.move(write_path, target)

    def get(self, key: str) -> bytes | None:
        open_file = io.FileIO if self._is_local else self._files.open_input_file
        try:
            with open_file("/".join((self._path, *key_to_path_parts(key)))) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def close(self) -> None:
        """Delete this task's staging directory, if it was created."""
        if self._drafts in self._sections:
            self._files.delete_dir(f"{self._path}/{self._drafts}")

    def _section(self, name: str) -> str:
        path = f"{self._path}/{name}"
        if name not in self._sections:
            self._files.create_dir(path)
            self._sections.add(name)
        return path
