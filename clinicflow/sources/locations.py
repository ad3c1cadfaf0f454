"""Hadoop FileSystem path helpers for directories and small metadata files."""

from __future__ import annotations

import copy
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A fully qualified path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway._gateway_client
        raw_path = self._hadoop_path(str(path))
        self.fs = raw_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self.fs.makeQualified(raw_path)
        self.uri: str = self.path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.uri = f"{self.uri.rstrip('/')}/{name}"
        child.path = self._hadoop_path(child.uri)
        return child

    def _hadoop_path(self, uri: str):
        return JavaClass("org.apache.hadoop.fs.Path", self._gateway)(uri)

    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def is_file(self) -> bool:
        return self.fs.isFile(self.path)

    def make_folder(self) -> None:
        self.fs.mkdirs(self.path)

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self.fs.listStatus(self.path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.fs.getContentSummary(self.path).getLength()

    def rename(self, target: Location) -> None:
        """Atomically rename this file or directory. Never overwrites ``target``."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self.fs.rename(self.path, target.path):
            raise (FileExistsError if target.exists() else OSError)(target.uri)

    def read_text(self) -> str:
        stream = self.fs.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create the file ``name`` in this directory. It must not already exist."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self.fs.create(staging_file.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.rename(self / name)
