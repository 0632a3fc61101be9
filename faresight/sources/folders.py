"""Directory operations on any file system configured in Spark: local, HDFS or object storage."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A thin Hadoop FileSystem wrapper with the operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        return self._files.makeQualified(self._location).toString().rstrip("/")

    def fresh(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def holds(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path is under this directory."""
        return qualified_path.startswith(f"{self.uri}/")

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._files.listStatus(self._location, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time. Object stores ignore this, but reset the time on a move."""
        self._files.setTimes(self._location, epoch_millis, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this directory or file to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete this directory. Use only on directories created by the current job."""
        self._files.delete(self._location, True)

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically."""
        temp_file = self.fresh("_draft")
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_json(self, name: str) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
